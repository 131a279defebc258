"""Near duplicates by SimHash: an inverted index over the bytes of fingerprints.

Two fingerprints of eight bytes that differ in at most two bits share at least
six bytes at equal places. Each fingerprint is posted under every four of its
first six bytes; any such pair meets in at least one posting. There the bytes
shared at equal places are tallied for each pair, pairs that reach six are kept,
and their bits are compared.

Postings of very large families of near copies are indexed once more, under
every six of the eight bytes. Only two bytes are then free, so these postings
hold 65,536 fingerprints at most.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from rulestream.llm.components import connected_components
from rulestream.operators.sizing import materialize

SEED = 42
MOST_BITS = 2
LEAST_SHARED = 8 - MOST_BITS
CROWDED = 128
FREQUENT = 1000
_PART_BYTES = 1 << 20
_SPACE = re.compile(rb"[ \t\n\v\f\r]")


def _word_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    at = 0
    while at < len(text):
        cut = _SPACE.search(text, at + _PART_BYTES)
        end = cut.end() if cut else len(text)
        yield text[at:end].split()
        at = end


def fingerprint(text: str | None, size: int) -> int:
    """SimHash of all runs of ``size`` words, repeats included; see ``simhash_classes``."""
    votes, many, words = np.zeros(64, np.int64), 0, []

    def vote(runs) -> int:
        found = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), dtype="<u8")
        if len(found):
            votes[:] += np.unpackbits(found.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        return len(found)

    for more in _word_lists((text or "").encode().lower()):
        words += more
        if len(words) >= size:
            many += vote(zip(*(words[k:] for k in range(size))))
            words = words[len(words) - size + 1 :]
    if not many and words:
        many = vote([words])
    bits = np.packbits(2 * votes > many, bitorder="little")
    return int(bits.view("<i8")[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), size) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(prints, pa.int64())], names=["id", "print"])

    return run


def _posted(prints: DataFrame, places: list[tuple[int, ...]]) -> DataFrame:
    """Post every fingerprint under its bytes at each tuple of places, and bring
    the postings together."""
    masks = [sum(255 << 8 * p for p in some) for some in places]
    masks = [m - 2**64 if m >= 2**63 else m for m in masks]
    entries = F.array(*[F.struct(F.lit(k).alias("place"), F.col("print").bitwiseAND(F.lit(m)).alias("bytes")) for k, m in enumerate(masks)])
    rows = prints.select(F.explode(entries).alias("e"), "id", "print").select("e.place", "e.bytes", "id", "print")
    return rows.repartition("place", "bytes").sortWithinPartitions("place", "bytes")


def _tally(key: np.ndarray, ids: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one posting (equal ``key``, side by side) with enough shared bytes
    and few enough different bits."""
    a, b = [], []
    at = np.arange(len(key))
    for shift in range(1, len(key)):
        at = at[at < len(key) - shift]
        at = at[key[at] == key[at + shift]]
        if not len(at):
            break
        differ = prints[at] ^ prints[at + shift]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = at[(shared >= LEAST_SHARED) & (np.bitwise_count(differ) <= MOST_BITS)]
        a.append(ids[near])
        b.append(ids[near + shift])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


_FEW_BITS = [1 << a | 1 << b for a in range(16) for b in range(a, 16)]


def _classes(ids: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of a large posting in which all but two bytes are equal: each
    member with the smallest id that it reaches inside the posting.

    The free bytes are a place in a table, so a member's possible partners are
    looked up and not searched.
    """
    differ = np.bitwise_or.reduce(prints ^ prints[0])
    free = [p for p in range(8) if int(differ) >> 8 * p & 255]
    place = np.zeros(len(prints), dtype=np.int64)
    for k, p in enumerate(free):
        place |= (prints >> np.uint64(8 * p) & np.uint64(255)).astype(np.int64) << 8 * k
    nobody = np.iinfo(np.int64).max
    label = np.full(1 << 16, nobody)
    label[place] = ids
    while True:
        before = label[place]
        for bits in _FEW_BITS:
            label[place] = np.minimum(label[place], label[place ^ bits])
        if (label[place] == before).all():
            return ids, before


def _linked(last: bool):
    """Links within postings. Members of a crowded posting come back without a
    partner, for the finer index, unless this is the ``last`` one."""

    def links(key: np.ndarray, ids: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        _, start, many = np.unique(key, return_index=True, return_counts=True)
        crowded = np.repeat(many > CROWDED, many)
        a, b = _tally(key[~crowded], ids[~crowded], prints[~crowded])
        found = [(a, b, np.zeros(len(a), np.uint64), np.ones(len(a), bool))]
        if not last:
            rest = ids[crowded]
            found.append((rest, rest, prints[crowded], np.zeros(len(rest), bool)))
        else:
            for at, n in zip(start[many > CROWDED].tolist(), many[many > CROWDED].tolist()):
                a, b = _classes(ids[at : at + n], prints[at : at + n])
                found.append((a, b, np.zeros(n, np.uint64), np.ones(n, bool)))
        a, b, prints, done = (np.concatenate(c) for c in zip(*found))
        differ = (a != b) | ~done
        columns = [a[differ], b[differ], prints[differ].view(np.int64), done[differ]]
        return pa.record_batch([pa.array(c) for c in columns], names=["a", "b", "print", "done"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = np.stack([np.asarray(c).astype(np.int64) for c in batch.columns])
            rows = rows if held is None else np.concatenate([held, rows], axis=1)
            if not rows.shape[1]:
                continue
            key = np.cumsum(np.concatenate([[0], (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)]))
            open_from = int(np.searchsorted(key, key[-1]))
            held = rows[:, open_from:]
            if open_from:
                yield links(key[:open_from], rows[2, :open_from], rows[3, :open_from].copy().view(np.uint64))
            if not last and held.shape[1] > 2 * CROWDED:  # enough stay to know the posting as crowded
                yield links(np.zeros(held.shape[1], np.int64), held[2], held[3].copy().view(np.uint64))
                held = held[:, : CROWDED + 1]
        if held is not None and held.shape[1]:
            yield links(np.zeros(held.shape[1], np.int64), held[2], held[3].copy().view(np.uint64))

    return run


def _links(prints: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between different fingerprints (``id``, ``print``)."""
    schema = "a long, b long, print long, done boolean"
    first = _posted(prints, list(combinations(range(6), 4))).mapInArrow(_linked(last=False), schema)
    first = materialize(first, "postings")
    crowded = first.where("NOT done").select(F.col("a").alias("id"), "print").distinct()
    finer = _posted(crowded, list(combinations(range(8), LEAST_SHARED))).mapInArrow(_linked(last=True), schema)
    return first.where("done").select("a", "b").union(finer.select("a", "b"))


def simhash_classes(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """Classes of documents whose fingerprints differ in at most two bits.

    A fingerprint has a bit where more than half of the text's shingles have it
    in their hash (XXH64 with seed 42 of the words, A-Z lower-cased, joined by
    single spaces). Returns ``id``, ``print`` and ``component_id``, the smallest id a
    document reaches over links, for every row of ``docs``:

    * a text with fewer words than ``shingle_words`` is one shingle;
    * null and blank texts have the fingerprint zero and are linked like others;
    * rows without an id are left out, repeated rows are returned each;
    * other columns of ``docs`` are not read, whatever their names.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    prints = materialize(texts.mapInArrow(_fingerprints(shingle_words), "id long, print long"), "fingerprints")
    distinct = materialize(prints.groupBy("print").agg(F.min("id").alias("id"), F.count("*").alias("n")), "distinct")
    found = connected_components(_links(distinct.select("id", "print")))
    labels = materialize(
        distinct.join(found, "id", "left").select("print", "n", F.coalesce("component", "id").alias("component_id")), "labels"
    )
    # Fingerprints of more than a thousandth of all rows are fewer than a thousand.
    often = labels.where(F.col("n") > prints.count() / FREQUENT).drop("n")
    common = prints.join(F.broadcast(often), "print")
    others = prints.join(F.broadcast(often.select("print")), "print", "left_anti").join(labels.drop("n"), "print")
    return common.union(others).select("id", "print", "component_id")
