"""What each quality filter removes, alone and behind the others in every order.

The corpus is a sparse matrix of documents and words. Words are encoded by one
dictionary for the whole corpus, and each task builds its documents' rows in
compressed form. A row's sum is the number of words and its number of entries
that of distinct words, which decides two of the filters.

Five filters can be put in 120 orders. What a filter removes depends only on
which filters came before it, so documents are counted once per set of failed
filters, and all orders follow from these counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.text import IS_SPACE, slices, span_hashes, spans
from rulestream.operators.sizing import materialize

#: Filters by letter: few words, repeated words, many capitals, symbols, copies.
FILTERS = "ABCDE"
LEAST_WORDS = 50
LEAST_DISTINCT_PERCENT = 65
MOST_CAPITALS_PERCENT = 5
SYMBOLS = "#$%&*|"
KNOWN_WORDS = 500_000
_COPY = 1 << FILTERS.index("E")

_is_symbol = np.zeros(256, dtype=bool)
_is_symbol[[ord(c) for c in SYMBOLS]] = True


@dataclass
class TermRows:
    """Rows of the document-term matrix: entries ``bounds[i]`` to ``bounds[i + 1]``
    of ``codes`` and ``counts`` are those of row ``i``."""

    bounds: np.ndarray
    codes: np.ndarray
    counts: np.ndarray

    def sums(self) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(self.counts)])[self.bounds])

    def entries(self) -> np.ndarray:
        return np.diff(self.bounds)


class Dictionary:
    """The code of every word of the corpus.

    A code is a 64-bit fingerprint of the word, so tasks need no copy of the
    dictionary. Words that share a fingerprint have codes of their own in
    ``special``. ``bits`` shortens fingerprints.
    """

    def __init__(self, bits: int = 64, special: dict[bytes, int] | None = None) -> None:
        self.bits, self.special = bits, special or {}
        self._shared = np.array(sorted({self._prints(*_one(w))[0] for w in self.special}), dtype=np.uint64)

    def _prints(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return span_hashes(data, starts, ends) >> np.uint64(64 - self.bits)

    def codes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        codes = self._prints(data, starts, ends)
        for i in np.flatnonzero(np.isin(codes, self._shared)) if len(self._shared) else ():
            codes[i] = self.special.get(data[starts[i] : ends[i]].tobytes(), codes[i])
        return codes


def _one(word: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)])


def _distinct_words(dictionary: Dictionary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                solid = ~IS_SPACE[data]
                starts, ends = spans(solid, offsets)
                bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
                words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data[solid])])
                fresh = set(words.unique().to_pylist()) - known
                if not fresh:
                    continue
                known = fresh if len(known) > KNOWN_WORDS else known | fresh
                column = list(fresh)
                ends = np.cumsum([len(word) for word in column])
                codes = dictionary.codes(np.frombuffer(b"".join(column), np.uint8), np.append(0, ends[:-1]), ends)
                yield pa.record_batch([pa.array(codes.view(np.int64)), pa.array(column, pa.binary())], names=["code", "word"])

    return run


def corpus_dictionary(docs: DataFrame, *, text_col: str = "text", bits: int = 64) -> Dictionary:
    """One dictionary for all words of ``docs``.

    All distinct words meet by code, so two words with one code are always
    found. With 64 bits that is about one pair in six billion distinct words;
    only such words reach the driver.
    """
    plain = Dictionary(bits)
    texts = docs.select(F.col(text_col).alias("text"))
    words = materialize(texts.mapInArrow(_distinct_words(plain), "code long, word binary").distinct(), "dictionary")
    shared = words.groupBy("code").count().where("count > 1").select("code")
    clashing = sorted(bytes(r["word"]) for r in words.join(shared, "code").select("word").collect())
    return Dictionary(bits, {word: 2**64 - 1 - k for k, word in enumerate(clashing)}) if clashing else plain


def term_rows(data: np.ndarray, offsets: np.ndarray, dictionary: Dictionary) -> TermRows:
    """The matrix rows of the texts of a slice. Words are runs of anything but
    ASCII white space, case-sensitive."""
    starts, ends = spans(~IS_SPACE[data], offsets)
    codes, place = np.unique(dictionary.codes(data, starts, ends), return_inverse=True)
    first = np.searchsorted(starts, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    cells, counts = np.unique(row * max(1, len(codes)) + place, return_counts=True)
    bounds = np.searchsorted(cells, np.arange(len(offsets)) * max(1, len(codes)))
    return TermRows(bounds, codes[cells % max(1, len(codes))], counts)


def _per_row(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[offsets])


def _judge(dictionary: Dictionary):
    """Which of the filters A to D each document fails, as bits, and its digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(2)):
                matrix = term_rows(data, offsets, dictionary)
                words, distinct = matrix.sums(), matrix.entries()
                capitals = _per_row((data >= 65) & (data <= 90), offsets)
                length = _per_row((data & 0xC0) != 0x80, offsets)
                tests = (
                    words < LEAST_WORDS,
                    100 * distinct < LEAST_DISTINCT_PERCENT * words,
                    100 * capitals > MOST_CAPITALS_PERCENT * length,
                    _per_row(_is_symbol[data], offsets) > 0,
                )
                fails = sum(test.astype(np.int32) << k for k, test in enumerate(tests))
                digests = [hashlib.sha256(data[a:b]).digest() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
                columns = [c.slice(row, end - row) for c in batch.columns[:2]]
                yield pa.record_batch([*columns, pa.array(fails), pa.array(digests)], names=["id", "part", "fails", "digest"])

    return run


def _counted(judged: DataFrame) -> DataFrame:
    """Documents (``n``) per part, labels and set of failed filters.

    Of each distinct text the document with the smallest id is no copy. Texts are
    counted per part before they meet, so no task gets all copies of a text.
    """
    last = F.coalesce("id", F.lit(2**63 - 1))
    texts = materialize(
        judged.groupBy("digest", "part", "fails", "good", "toxic").agg(F.count("*").alias("n"), F.min(last).alias("first")), "texts"
    )
    originals = texts.groupBy("digest").agg(F.min(F.struct("first", "part", "fails", "good", "toxic")).alias("o")).select("o.*")
    cell = ("part", "good", "toxic")
    counts = (
        texts.select(*cell, F.col("fails").bitwiseOR(_COPY).alias("fails"), "n")
        .union(originals.select(*cell, F.col("fails").bitwiseOR(_COPY), F.lit(-1)))
        .union(originals.select(*cell, "fails", F.lit(1)))
    )
    return counts.groupBy(*cell, "fails").agg(F.sum("n").alias("n"))


def _orders(docs: DataFrame) -> DataFrame:
    """The 600 steps of all orders, with the filter's number and those before it as bits."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, k in enumerate(order, 1):
            rows.append(("".join(FILTERS[i] for i in order), step, k, before))
            before |= 1 << k
    return docs.sparkSession.createDataFrame(rows, "filter_order string, step int, filter int, before int")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "source",
    code_bits: int = 64,
) -> DataFrame:
    """Apply five filters to ``docs`` in all 120 orders and count, per part of the corpus.

    A document fails A with under 50 words, B if under 65 % of its words are
    distinct, C if over 5 % of its characters are capitals, D if it holds one of
    ``#$%&*|``, and E if a document with a smaller id has the same text, in any part.
    ``labels`` has ``quality`` and ``toxic`` (0 or 1) for some ids.

    Returns a row per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (failing but removed earlier), failing this
    filter only (``unique_fails``), removed with label good (``good_lost``) or toxic
    (``toxic_lost``), and ``shapley``, what the filter removes over all orders.

    * A null text is empty; a null part is the empty string.
    * Rows without an id count as the last ones. Of rows that repeat the smallest
      id of a text, one is the original and the others are copies.
    * An empty table gives no row; other columns are not read.
    """
    dictionary = corpus_dictionary(docs, text_col=text_col, bits=code_bits)
    part = F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), part, F.col(text_col).alias("text"))
    judged = rows.mapInArrow(_judge(dictionary), "id long, part string, fails int, digest binary")
    of_label = [F.coalesce(F.max(F.col(c) == 1), F.lit(False)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))]
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(*of_label)
    labelled = judged.join(marks, "id", "left").fillna(False, ["good", "toxic"])
    sets = _counted(labelled).withColumn("filter", F.explode(F.sequence(F.lit(0), F.lit(len(FILTERS) - 1))))
    sets = sets.withColumn("before", F.explode(F.sequence(F.lit(0), F.lit(2 ** len(FILTERS) - 1))))
    sets = sets.withColumn("own", F.expr("shiftleft(1, filter)")).where("before & own = 0")

    def count(condition: str, number: str = "n"):
        return F.sum(F.expr(f"IF({condition}, {number}, 0)")).cast("long")

    removed = "fails & own <> 0 AND fails & before = 0"
    totals = sets.groupBy("part", "filter", "before").agg(
        count("fails & (before | own) = 0").alias("kept"),
        count(removed).alias("removed"),
        count("fails & own <> 0 AND fails & before <> 0").alias("redundant"),
        count("fails = own").alias("unique_fails"),
        count(f"{removed} AND good").alias("good_lost"),
        count(f"{removed} AND toxic").alias("toxic_lost"),
        # Of the filters a document fails, each comes first in an equal share of the orders.
        count("fails & own <> 0", "n * 120 DIV bit_count(fails)").alias("shapley"),
    )
    return totals.join(F.broadcast(_orders(docs)), ["filter", "before"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
