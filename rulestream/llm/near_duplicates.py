"""Near-duplicate documents: fast similarity sketches, banding, exact checks.

A document is the set of its word shingles. Its sketch has one coordinate per
bin: in each round every shingle falls into one hashed bin with a hashed value,
and a bin keeps the smallest value of the first round that reached it. Rounds
go on until no bin is empty; after as many rounds as there are bins, round by
round one bin takes all shingles, so every sketch fills. Two sketches agree in
a coordinate with the probability of their sets' Jaccard similarity, with the
concentration of independent samples, at the cost of about one pass.

Documents that share a band of coordinates are candidates. Each candidate pair
is confirmed on the full sets before it links two documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.components import connected_components
from rulestream.llm.text import mix, shingle_sets, slices, word_hashes
from rulestream.operators.sizing import materialize

BANDS = 48
ROWS = 6
BLOCK = 512
_LATER = np.uint64(1) << np.uint64(52)


def sketch(sets: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Sketches (one row each, ``size`` coordinates) of sorted hash sets laid
    end to end. Empty sets keep the largest value everywhere."""
    docs = len(bounds) - 1
    empty = np.uint64(2**64 - 1)
    out = np.full(docs * size, empty, dtype=np.uint64)
    owner = np.repeat(np.arange(docs), np.diff(bounds))
    element = sets
    for turn in range(size):
        h = mix(element + np.uint64((turn * 0x9E3779B97F4A7C15 + 1) % 2**64))
        place = ((h >> np.uint64(40)) * np.uint64(size)) >> np.uint64(24)
        value = (h & (_LATER - np.uint64(1))) + np.uint64(turn) * _LATER
        np.minimum.at(out, owner * size + place.astype(np.int64), value)
        left = (out.reshape(docs, size) == empty).any(axis=1)[owner]
        if not left.any():
            return out.reshape(docs, size)
        if not left.all():
            element, owner = element[left], owner[left]
    table = out.reshape(docs, size)
    for place in np.flatnonzero((table[np.unique(owner)] == empty).any(axis=0)):
        h = mix(element + np.uint64(((size + int(place)) * 0x9E3779B97F4A7C15 + 1) % 2**64))
        fill = np.full(docs, empty, dtype=np.uint64)
        np.minimum.at(fill, owner, h & (_LATER * np.uint64(1024) - np.uint64(1)))
        table[:, place] = np.where(table[:, place] == empty, fill, table[:, place])
    return table


def _bands(table: np.ndarray, bands: int, rows: int) -> np.ndarray:
    out = np.tile(np.arange(bands, dtype=np.uint64), (len(table), 1))
    for k in range(rows):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + table[:, k : bands * rows : rows])
    return out


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.view(np.int64)))


def _sketched(size: int, bands: int, rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                sets, bounds = shingle_sets(*word_hashes(data, offsets), size)
                number = np.diff(bounds)
                sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(sets + np.uint64(77)))])
                keys = _bands(sketch(sets, bounds, bands * rows), bands, rows)
                many = np.where(number > 0, bands, 0)
                yield pa.record_batch(
                    [
                        batch.column(0).slice(row, end - row),
                        pa.array(number.astype(np.int64)),
                        pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                        _lists(keys[number > 0].ravel(), np.concatenate([[0], np.cumsum(many)])),
                    ],
                    names=["id", "n", "print", "bands"],
                )

    return run


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in slices(batch.column(1)):
                sets, bounds = shingle_sets(*word_hashes(data, offsets), size)
                yield pa.record_batch([batch.column(0).slice(row, end - row), _lists(sets, bounds)], names=["id", "set"])

    return run


def _sets_of(wanted: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """Full shingle sets of the documents in ``wanted`` (column ``id``).

    The wanted ids grow with the corpus, so they are dealt out, not broadcast.
    """
    chosen = texts.join(wanted.distinct().hint("shuffle_hash"), "id", "left_semi").select("id", "text")
    return materialize(chosen.mapInArrow(_sets(size), "id long, set array<long>").dropDuplicates(["id"]), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough.

    Each pair first meets the set of its larger id and then that of its smaller
    one, which may have very many partners: that join has plain inputs on both
    sides, so adaptive execution can split it.
    """
    right = pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("of_b")), "b")
    both = right.join(sets.select(F.col("id").alias("a"), F.col("set").alias("of_a")), "a")
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return (
        both.select("a", "b", "of_a", "of_b", common.alias("common"))
        .where(F.col("common") * 100 >= union * percent)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Classes of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, A-Z lower-cased. Returns
    ``id``, ``n_shingles`` and ``component_id``, the smallest id a document
    reaches over links, for every row of ``docs``:

    * null or blank texts have no shingles and are alone in their class;
    * fewer words than ``shingle_words`` form one shingle;
    * rows without an id are left out; an id on several rows is one document as
      long as its text is the same, and is returned once per row;
    * other columns of ``docs`` are not read, whatever their names.

    Equal sets are merged before banding, so thousands of copies cost one
    sketch. In a bucket every member is checked against the smallest one. Where
    members of a bucket then still lie in different classes, the pairs across
    those classes are checked as well, so no bucket hides a link. With 48 bands
    of 6 coordinates a pair at exactly 80 % misses all buckets in about one of
    two million cases.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    sketches = materialize(
        texts.mapInArrow(_sketched(shingle_words, bands, rows), "id long, n long, print long, bands array<long>"),
        "sketches",
    )
    full = sketches.where("n > 0")
    classes = materialize(
        full.groupBy("print", "n").agg(F.min_by("bands", "id").alias("bands"), F.min("id").alias("id")), "classes"
    )
    rows_by_band = classes.select("id", "n", F.explode("bands").alias("band"))
    buckets = materialize(
        rows_by_band.groupBy("band")
        .agg(F.min(F.struct("id", "n")).alias("low"), F.max(F.struct("id", "n")).alias("high"), F.count("*").alias("many"))
        .where("many > 1"),
        "buckets",
    )
    crowded = buckets.where("many > 2").select("band", F.col("low.id").alias("first"), F.col("low.n").alias("first_n"))
    members = materialize(rows_by_band.join(crowded, "band"), "members")
    alike = f"least(n, first_n) * 100 >= greatest(n, first_n) * {percent}"
    pairs = (
        buckets.where("many = 2")
        .select(F.col("low.id").alias("a"), F.col("high.id").alias("b"), F.col("high.n").alias("n"), F.col("low.n").alias("first_n"))
        .union(members.where("id > first").select(F.col("first"), F.col("id"), "n", "first_n"))
        .where(alike)
        .select("a", "b")
        .distinct()
    )
    pairs = materialize(pairs, "pairs")
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), texts, shingle_words)
    links = materialize(_confirmed(pairs, sets, percent), "confirmed")
    found = connected_components(links)
    grouped = _open_groups(members, found)
    unread = grouped.select("id").distinct().join(sets.select("id"), "id", "left_anti")
    sets = sets.union(_sets_of(unread, texts, shingle_words))
    more = materialize(_links_across(grouped, sets, percent), "across")
    if not more.isEmpty():
        found = connected_components(links.union(more))
    of_class = materialize(
        classes.select("id", "print", "n").join(found, "id", "left")
        .select("print", "n", F.coalesce("component", "id").alias("component")),
        "labels",
    )
    return sketches.select("id", "n", "print").join(of_class, ["print", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def _open_groups(members: DataFrame, found: DataFrame) -> DataFrame:
    """All members (``group``, ``id``, ``class``) of buckets that hold several classes.

    Buckets whose first members are of one class are looked at together, so a
    document is there once and not once per band.
    """
    label = F.coalesce("component", "id")
    placed = members.join(found, "id", "left").select("band", "id", "first", label.alias("class"))
    split = placed.groupBy("band").agg(F.min("class").alias("x"), F.max("class").alias("y")).where("x <> y")
    firsts = found.select(F.col("id").alias("first"), F.col("component").alias("first_class"))
    rows = placed.join(split.select("band"), "band").join(firsts, "first", "left")
    grouped = rows.select(F.coalesce("first_class", "first").alias("group"), "id", "class")
    led = rows.select(F.coalesce("first_class", "first").alias("group"), F.col("first").alias("id"), F.coalesce("first_class", "first").alias("class"))
    return materialize(grouped.union(led).distinct(), "open")


def _links_across(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one group that still lie in different classes.

    ``sets`` must hold every document of ``grouped``. A group is compared in
    blocks of bounded size, and only links leave a task.
    """
    sizes = grouped.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    dealt = (
        grouped.join(materialize(sizes, "sizes"), "group")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "id", "class")
    )
    return (
        dealt.join(sets, "id")
        .groupBy("group", "low", "high")
        .applyInArrow(_linked(percent), "a long, b long")
        .distinct()
    )


def _linked(percent: int):
    def run(table: pa.Table) -> pa.Table:
        ids, label, own = (np.asarray(table[c]) for c in ("id", "class", "own"))
        lists = table["set"].combine_chunks()
        bounds, values = np.asarray(lists.offsets).astype(np.int64), np.asarray(lists.values)
        sizes = np.diff(bounds)
        within = bool((own == own[0]).all())
        labels, where, many = np.unique(label, return_inverse=True, return_counts=True)
        order = np.argsort(-many[where] * len(labels) - where, kind="stable")  # the largest class first
        a, b = [], []
        for k, one in enumerate(order.tolist()):
            before = order[:k]
            fits = (label[before] != label[one]) & (within | (own[before] != own[one]))
            fits &= np.minimum(sizes[before], sizes[one]) * 100 >= np.maximum(sizes[before], sizes[one]) * percent
            before = before[fits]
            if not len(before):
                continue
            length = sizes[before]
            ends = np.cumsum(length)
            at = np.repeat(bounds[before] - (ends - length), length) + np.arange(ends[-1])
            mine = np.sort(values[bounds[one] : bounds[one + 1]])
            found = np.searchsorted(mine, values[at])
            same = mine[np.minimum(found, len(mine) - 1)] == values[at]
            common = np.add.reduceat(same, ends - length, dtype=np.int64)
            near = before[common * 100 >= (length + len(mine) - common) * percent]
            a += np.minimum(ids[near], ids[one]).tolist()
            b += np.maximum(ids[near], ids[one]).tolist()
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run
