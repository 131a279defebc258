"""Packing tokenized documents into training sequences of a fixed length.

A grouping genetic algorithm works on whole sequences as genes. Crossover
injects well-filled sequences of one parent into another, dissolves those that
now hold a document twice, and puts their other documents where they fit best.
Each task evolves regions of a few thousand pieces on several islands whose
elites migrate in a ring. Then the documents of poorly filled sequences leave
their regions, meet in new ones and are packed once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tokens import END_ID, encoded
from rulestream.operators.sizing import materialize

SEQUENCE = 1024
REGION = 8192
WELL_FILLED = 0.995


def _pieces(tokenizer_file: str, end_id: int | None, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, bounds in encoded(batches, tokenizer_file, end_id):
            counts = np.diff(bounds)
            number = -(-counts // capacity)
            row = np.repeat(np.arange(len(keys)), number)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
            head = counts - (number - 1) * capacity
            start = np.where(piece > 0, head[row] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[row])
            edges = np.concatenate([[0], np.cumsum(length)]).astype(np.int32) * 4
            tokens = pa.Array.from_buffers(
                pa.binary(), len(row), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4", copy=False))]
            )
            yield pa.record_batch(
                [keys.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), tokens],
                names=["doc_id", "piece", "start", "length", "tokens"],
            )

    return run


def cut_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int | None = END_ID,
    capacity: int = SEQUENCE,
) -> DataFrame:
    """Tokenize documents and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``tokens`` (ids as
    little-endian unsigned 32-bit integers). All pieces of a cut document but
    the first are full. Null and empty texts are just the end id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(
        _pieces(tokenizer_file, end_id, capacity), "doc_id long, piece int, start long, length long, tokens binary"
    )


def best_fit(sizes: list[int], items: list[int], bins: list[int], room: list[int], capacity: int) -> None:
    """Put each item, in the given order, into the open bin it fills best.

    ``bins`` gets the bin of each item and ``room`` what is left in each bin. A
    bit per amount of room tells the best one without a search over bins.
    """
    having: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0
    for b, left in enumerate(room):
        if left:
            having[left].append(b)
            present |= 1 << left
    for item in items:
        size = sizes[item]
        fitting = present >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            b = having[left].pop()
            if not having[left]:
                present ^= 1 << left
        else:
            b, left = len(room), capacity
            room.append(capacity)
        bins[item] = b
        left -= size
        room[b] = left
        if left:
            having[left].append(b)
            present |= 1 << left


class Packing:
    """One solution: the bin of every item and the room left in every bin."""

    def __init__(self, bins: np.ndarray, room: np.ndarray, capacity: int) -> None:
        self.bins, self.room = bins, room
        # few bins first; among equals, room gathered in few bins is worth more
        self.cost = (len(room), -float(np.square(room / capacity).sum()))


def _fresh(sizes: np.ndarray, capacity: int, rng: np.random.Generator, noise: float) -> Packing:
    order = np.argsort(-(sizes * (1 + noise * rng.random(len(sizes)))), kind="stable")
    bins, room = [0] * len(sizes), []
    best_fit(sizes.tolist(), order.tolist(), bins, room, capacity)
    return Packing(np.array(bins), np.array(room), capacity)


def crossover(one: Packing, other: Packing, sizes: np.ndarray, capacity: int, rng: np.random.Generator) -> Packing:
    """Inject about half of the well-filled bins of ``other`` into ``one``."""
    good = other.room <= np.median(other.room)
    chosen = good & (rng.random(len(good)) < 0.5)
    injected = chosen[other.bins]
    dissolved = np.zeros(len(one.room), dtype=bool)
    dissolved[one.bins[injected]] = True
    displaced = np.flatnonzero(dissolved[one.bins] & ~injected)
    kept = ~dissolved
    place_one = np.cumsum(kept) - 1
    place_other = np.cumsum(chosen) - 1 + int(kept.sum())
    bins = np.where(injected, place_other[other.bins], place_one[one.bins]).tolist()
    room = np.concatenate([one.room[kept], other.room[chosen]]).tolist()
    order = displaced[np.argsort(-sizes[displaced], kind="stable")]
    best_fit(sizes.tolist(), order.tolist(), bins, room, capacity)
    return Packing(np.array(bins), np.array(room), capacity)


def evolve(
    sizes: np.ndarray, capacity: int, *, islands: int = 2, population: int = 3, epochs: int = 3, generations: int = 3, seed: int = 0
) -> Packing:
    """Pack ``sizes`` (each 1 to ``capacity``) into few bins of ``capacity``.

    Ends as soon as no packing could have fewer bins.
    """
    rng = np.random.default_rng(seed)
    least = -(-int(sizes.sum()) // capacity)
    best = _fresh(sizes, capacity, rng, 0.0)
    if len(best.room) <= least:
        return best
    worlds = [[best, *(_fresh(sizes, capacity, rng, 0.1) for _ in range(population - 1))] for _ in range(islands)]
    for _ in range(epochs):
        for world in worlds:
            for _ in range(generations):
                a, b = rng.choice(population, 2, replace=False)
                world.append(crossover(world[a], world[b], sizes, capacity, rng))
                world.sort(key=lambda p: p.cost)
                world.pop()
        elites = [world[0] for world in worlds]
        best = min([best, *elites], key=lambda p: p.cost)
        if len(best.room) <= least:
            break
        for k, world in enumerate(worlds):
            world[-1] = elites[k - 1]
    return best


def _packed(capacity: int, region: int, base: int):
    """Pack the pieces of a task, ``region`` at a time, whatever columns follow
    ``length``, and add ``sequence_id``, ``offset`` and ``filled``."""

    def emit(table: pa.Table, bins: np.ndarray, room: np.ndarray, first: int) -> Iterator[pa.RecordBatch]:
        order = np.argsort(bins, kind="stable")
        sizes = np.asarray(table["length"])[order]
        ends = np.cumsum(sizes)
        at_bin = bins[order]
        opening = np.searchsorted(at_bin, at_bin)
        out = table.take(pa.array(order))
        out = out.append_column("sequence_id", pa.array(at_bin + first))
        out = out.append_column("offset", pa.array(ends - sizes - (ends - sizes)[opening]))
        out = out.append_column("filled", pa.array((capacity - room)[at_bin]))
        yield from out.combine_chunks().to_batches(max_chunksize=4096)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = base + (TaskContext.get().partitionId() << 32)
        waiting: list[pa.RecordBatch] = []
        many = 0
        for batch in batches:
            sizes = np.asarray(batch.column("length"))
            full = sizes == capacity
            if full.any():
                alone = pa.Table.from_batches([batch.filter(pa.array(full))])
                yield from emit(alone, np.arange(len(alone)), np.zeros(len(alone), np.int64), following)
                following += len(alone)
                batch = batch.filter(pa.array(~full))
            waiting.append(batch)
            many += len(batch)
            while many >= region:
                table = pa.Table.from_batches(waiting)
                found = evolve(np.asarray(table["length"])[:region], capacity, seed=following % 2**32)
                yield from emit(table.slice(0, region), found.bins, found.room, following)
                following += len(found.room)
                waiting = table.slice(region).to_batches()
                many -= region
        if many:
            table = pa.Table.from_batches(waiting)
            found = evolve(np.asarray(table["length"]), capacity, seed=following % 2**32)
            yield from emit(table, found.bins, found.room, following)

    return run


def pack(pieces: DataFrame, *, capacity: int = SEQUENCE, region: int = REGION) -> DataFrame:
    """Assign every row of ``pieces`` to a sequence of at most ``capacity``.

    ``pieces`` needs a column ``length`` from 1 to ``capacity``; its other
    columns are carried along, except ``sequence_id``, ``offset`` and
    ``filled``, which are replaced. ``offset`` is the row's place in its
    sequence, without gaps. ``filled`` is how many tokens the sequence holds.

    Sequences filled to 99.5 % stay as the first pass made them. The rows of
    the others, a small share, are dealt anew and packed again.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset", "filled")
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long, filled long"
    first = materialize(pieces.mapInArrow(_packed(capacity, region, 0), schema), "packed")
    well = F.col("filled") >= WELL_FILLED * capacity
    rest = first.where(~well).drop("sequence_id", "offset", "filled")
    tasks = max(1, rest.count() // (4 * region))
    again = materialize(rest.repartition(tasks).mapInArrow(_packed(capacity, region, 1 << 60), schema), "repacked")
    return first.where(well).union(again)
