"""Spelling variants: words of a corpus that are one edit apart, and their usual form.

Comparing every word with every other is out of the question, and so is joining
every possible edit with the vocabulary: a word has several hundred. So the
vocabulary is held in blocked Bloom filters, one per word length, that fit in
every task. Each word's edits are probed there, and only the few that a filter
holds are joined with the vocabulary, which removes the filters' mistakes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.text import LOWER, mix, slices, spans
from rulestream.operators.sizing import materialize

LEAST_LETTERS = 5
LEAST_COUNT = 3
FILTER_BYTES = 64 << 20
BITS_PER_WORD = 24
WORDS_PER_TASK = 20_000
_CELLS = 1 << 18
_AZ = np.zeros(256, dtype=bool)
_AZ[97:123] = True

_rng = np.random.default_rng(31)
#: What a word sets in its block of 64 bits: one of 4096 patterns of six bits.
_PATTERNS = np.array([sum(1 << int(b) for b in _rng.choice(64, 6, replace=False)) for _ in range(4096)], dtype=np.uint64)


def letters(data: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased UTF-8 belong to a-z or to U+00C0 to U+00FF.
    The latter are exactly the two-byte characters that begin with C3."""
    lead = data == 0xC3
    found = _AZ[data] | lead
    found[1:] |= lead[:-1]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in slices(batch.column(0)):
            data = LOWER[data]
            inside = letters(data)
            starts, ends = spans(inside, offsets)
            bounds = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
            buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data[inside])]
            counts = pa.Array.from_buffers(pa.string(), len(starts), buffers).value_counts()
            yield pa.record_batch([counts.field("values"), counts.field("counts")], names=["word", "n"])


def count_words(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of all runs of letters in ``docs``, A-Z lower-cased."""
    return docs.select(F.col(text_col).alias("text")).mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of words of equal length, in blocks of bounded size, and their
    letters as a matrix. Every letter is one byte in Latin-1."""
    coded = [w.encode("latin-1") for w in words.to_pylist()]
    sizes = np.fromiter(map(len, coded), np.int64, len(coded))
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        step = max(1, _CELLS // size)
        for k in range(0, len(rows), step):
            some = rows[k : k + step]
            yield some, np.frombuffer(b"".join([coded[i] for i in some]), dtype=np.uint8).reshape(-1, size)


def _signs(matrix: np.ndarray, shift: int = 0) -> np.ndarray:
    """A hash of each letter at its place, ``shift`` places to the left."""
    places = (np.arange(matrix.shape[1]) - shift).astype(np.uint64) << np.uint64(8)
    return mix(places + matrix + np.uint64(1))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each word's length and its key: all letter hashes, xor-ed. A key of
    an edited word then follows from the word's own in one step."""
    for batch in batches:
        size, key = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows, np.uint64)
        for rows, matrix in _by_length(batch.column(0)):
            size[rows] = matrix.shape[1]
            key[rows] = np.bitwise_xor.reduce(_signs(matrix), axis=1)
        yield pa.record_batch([*batch.columns, pa.array(size), pa.array(key.view(np.int64))], names=["word", "n", "size", "key"])


def _block(keys: np.ndarray, blocks: int) -> np.ndarray:
    return ((keys >> np.uint64(36)) * np.uint64(blocks)) >> np.uint64(28)


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return (keys >> np.uint64(12) & np.uint64(0xFFFFFF)) % np.uint64(parts)


class LengthFilters:
    """Blocked Bloom filters, one per word length, over one part of the keys."""

    def __init__(self, part: int, parts: int, bits: dict[int, np.ndarray]) -> None:
        self.part, self.parts, self.bits = part, parts, bits

    def hold(self, size: int, keys: np.ndarray) -> np.ndarray:
        bits = self.bits.get(size)
        if bits is None:
            return np.zeros(keys.shape, dtype=bool)
        need = _PATTERNS[keys & np.uint64(4095)]
        found = bits[_block(keys, len(bits))] & need == need
        return found & (_part(keys, self.parts) == self.part) if self.parts > 1 else found


def length_filters(vocabulary: DataFrame, filter_bytes: int) -> Iterator[LengthFilters]:
    """Filters over all words of ``vocabulary``, in as many parts as it takes to
    keep each under about ``filter_bytes``. Tasks set the bits; the driver only
    gets the finished blocks."""
    counts = {r["size"]: r["count"] for r in vocabulary.groupBy("size").count().collect()}
    parts = max(1, -(-sum(counts.values()) * BITS_PER_WORD // (8 * filter_bytes)))
    blocks = {size: 1 + n * BITS_PER_WORD // (64 * parts) for size, n in counts.items()}
    for part in range(parts):

        def set_bits(batches: Iterator[pa.RecordBatch], part: int = part) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                size, keys = np.asarray(batch.column(0)), np.asarray(batch.column(1)).view(np.uint64)
                mine = _part(keys, parts) == part
                size, keys = size[mine], keys[mine]
                at = _block(keys, np.array([blocks[s] for s in size.tolist()], dtype=np.uint64))
                columns = [size, at.astype(np.int64), _PATTERNS[keys & np.uint64(4095)].view(np.int64)]
                yield pa.record_batch([pa.array(c) for c in columns], names=["size", "block", "bits"])

        rows = vocabulary.select("size", "key").mapInArrow(set_bits, "size int, block long, bits long")
        found = rows.groupBy("size", "block").agg(F.bit_or("bits").alias("bits")).toArrow()
        size, at, bits = (found[c].to_numpy() for c in ("size", "block", "bits"))
        shards = {s: np.zeros(n, dtype=np.uint64) for s, n in blocks.items()}
        for s in np.unique(size).tolist():
            shards[s][at[size == s]] = bits[size == s].view(np.uint64)
        yield LengthFilters(part, parts, shards)


def _edits(matrix: np.ndarray, alphabet: list[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Keys of the words one edit away: length, keys, and which of them count.

    Leaving out a letter and putting a later letter of the alphabet in its
    place reach each pair of near words from one side, which is enough.
    """
    size = matrix.shape[1]
    signs = _signs(matrix)
    whole = np.bitwise_xor.reduce(signs, axis=1)[:, None]
    moved = np.bitwise_xor.accumulate(_signs(matrix, 1)[:, ::-1], axis=1)[:, ::-1]
    left_out = np.bitwise_xor.accumulate(signs, axis=1) ^ signs
    left_out[:, :-1] ^= moved[:, 1:]
    counts = np.ones(matrix.shape, dtype=bool)
    counts[:, :-1] = matrix[:, :-1] != matrix[:, 1:]  # leaving out either of two equal letters is one edit
    yield size - 1, left_out, counts
    for letter in alphabet:
        yield size, whole ^ signs ^ _signs(np.full((1, size), letter, dtype=np.uint8)), matrix < letter


def _probe(filters, alphabet: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in _by_length(batch.column(0)):
                for size, keys, counts in _edits(matrix, alphabet):
                    row, place = np.nonzero(filters.value.hold(size, keys) & counts)
                    if len(row):
                        at = pa.array(rows[row])
                        found = pa.array(keys[row, place].view(np.int64))
                        yield pa.record_batch([batch.column(0).take(at), batch.column(1).take(at), found], names=["word", "n", "key"])

    return run


def near_words(vocabulary: DataFrame, *, filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, deleted or
    replaced letter: ``word``, ``n``, ``near`` and ``near_n``.

    ``vocabulary`` has distinct ``word`` values of lower-case letters with their ``n``.
    """
    words = vocabulary.select("word", "n")
    keyed = materialize(words.mapInArrow(_keys, "word string, n long, size int, key long"), "vocabulary")
    alphabet = [ord(r[0]) for r in keyed.select(F.explode(F.split("word", ""))).distinct().collect() if r[0]]
    tasks = max(keyed.sparkSession.sparkContext.defaultParallelism, -(-keyed.count() // WORDS_PER_TASK))
    dealt = keyed.select("word", "n").repartition(tasks)
    known = keyed.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    found = None
    for filters in length_filters(keyed, filter_bytes):
        shared = keyed.sparkSession.sparkContext.broadcast(filters)
        possible = dealt.mapInArrow(_probe(shared, sorted(alphabet)), "word string, n long, key long")
        pairs = possible.join(known.hint("shuffle_hash"), "key").where(F.levenshtein("word", "near", 1) == 1)
        pairs = materialize(pairs.select("word", "n", "near", "near_n"), "near-words")
        shared.destroy()
        found = pairs if found is None else found.union(pairs)
    return found.union(found.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word`` to ``form`` to the last form. Each turn doubles the steps
    taken; as counts at least double along a chain, chains are short."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        roots = step.select("word", "root")
        if step.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(
    docs: DataFrame,
    *,
    text_col: str = "text",
    least_letters: int = LEAST_LETTERS,
    least_count: int = LEAST_COUNT,
    filter_bytes: int = FILTER_BYTES,
) -> DataFrame:
    """Group the words of ``docs`` by their most usual spelling.

    A word is a run of letters (a-z and U+00C0 to U+00FF, A-Z lower-cased) with
    at least ``least_letters`` letters and ``least_count`` occurrences. Its form is
    the most frequent word one edit away (the first in code-point order among
    equals) if that one is at least twice as frequent. Returns one row per word:

    * ``word``, ``form`` (null without one) and ``root``, the last form reached
      from form to form (the word itself without one);
    * ``n``, ``n_near`` (number of words one edit away) and ``form_n``.

    Null and empty texts have no words, repeated rows count each, an empty table
    gives no row, and other columns of ``docs`` are not read.
    """
    counted = count_words(docs, text_col=text_col)
    vocabulary = materialize(counted.where((F.length("word") >= least_letters) & (F.col("n") >= least_count)), "words")
    best = (
        near_words(vocabulary, filter_bytes=filter_bytes)
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best"))
    )
    usual = F.col("best.near_n") >= 2 * F.col("n")
    words = materialize(
        vocabulary.join(best, "word", "left").select(
            "word",
            F.when(usual, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(usual, F.col("best.near_n")).alias("form_n"),
        ),
        "forms",
    )
    roots = _roots(words.where("form IS NOT NULL"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
