"""Nearest neighbours by multiprobe p-stable hashing.

A table projects vectors on a few random directions and cuts each projection
into intervals; the intervals make a bucket. A query visits the buckets around
its own in the order in which they are likely to hold neighbours (the squared
distance from the query to the bucket's edges), until those visited hold a set
share of all vectors. Candidates of several tables are scored exactly and the
best ones merged.

For the largest inner product, vectors get one more coordinate that makes them
equally long; distance and inner product then give the same order.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulestream.operators.sizing import materialize

TABLES = 4
DIRECTIONS = 3
INTERVALS = 5
SHARE = 0.4
BLOCK = 4096


class Tables:
    """Random directions, interval borders and bucket counts of all tables."""

    def __init__(self, size: int, sample: np.ndarray, longest: float, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.longest = longest
        self.directions = rng.normal(size=(TABLES, size + 1, DIRECTIONS))
        self.borders = np.zeros((TABLES, DIRECTIONS, INTERVALS + 1))
        for t in range(TABLES):
            p = self.lengthened(sample) @ self.directions[t]
            width = np.maximum(p.std(axis=0), 1e-12) * 5 / INTERVALS
            shift = rng.uniform(-0.25, 0.25, DIRECTIONS) * width
            middle = np.median(p, axis=0) + shift
            self.borders[t] = (middle + width * (np.arange(INTERVALS + 1)[:, None] - INTERVALS / 2)).T
        self.borders[:, :, 0], self.borders[:, :, -1] = -np.inf, np.inf
        self.cells = np.array(list(product(range(INTERVALS), repeat=DIRECTIONS)))
        self.held = np.zeros((TABLES, len(self.cells)), dtype=np.int64)

    def lengthened(self, x: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - np.square(x).sum(axis=1), 0))
        return np.hstack([x, rest[:, None]])

    def buckets(self, x: np.ndarray) -> np.ndarray:
        """Bucket of each vector in each table."""
        x, out = self.lengthened(x), []
        for t in range(TABLES):
            p = x @ self.directions[t]
            code = np.zeros(len(x), dtype=np.int64)
            for d in range(DIRECTIONS):
                code = code * INTERVALS + np.searchsorted(self.borders[t, d, 1:-1], p[:, d], side="right")
            out.append(code)
        return np.stack(out, axis=1)

    def probes(self, queries: np.ndarray, table: int, least: int) -> np.ndarray:
        """Which buckets each query visits: at least ``least`` vectors, if there are as many."""
        rest = np.zeros((len(queries), 1))  # a query looks for the direction, not for its own length
        size = np.maximum(np.linalg.norm(queries, axis=1, keepdims=True), 1e-300)
        p = np.hstack([queries / size * self.longest, rest]) @ self.directions[table]
        low = self.borders[table, np.arange(DIRECTIONS), self.cells]
        high = self.borders[table, np.arange(DIRECTIONS), self.cells + 1]
        gap = np.maximum(low - p[:, None], 0) + np.maximum(p[:, None] - high, 0)
        order = np.argsort(np.square(gap).sum(axis=2), axis=1, kind="stable")
        before = np.cumsum(self.held[table][order], axis=1) - self.held[table][order]
        visit = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(visit, order, before < max(SHARE * self.held[table].sum(), least), axis=1)
        return visit & (self.held[table] > 0)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of pairs of rows, summed coordinate by coordinate, so
    that equal vectors have equal scores wherever they stand."""
    total = np.zeros(len(queries))
    for d in range(queries.shape[1]):
        total += queries[:, d] * vectors[:, d]
    return total


def nearest(
    vectors: DataFrame, is_query, *, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row.

    ``is_query`` is a condition on ``id``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id and a query is not
    its own neighbour. Null or zero vectors, vectors with a null or non-finite
    component and rows without an id take no part; all others must have as many
    components as most have. Of rows that repeat an id and score alike, one is
    returned.

    Buckets with many vectors or queries are dealt out in blocks, and a block
    reports at most ``k`` rows per query.
    """
    spark = vectors.sparkSession
    numbers = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), numbers.alias("v")).where("id is not null and v is not null")
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(usable & F.exists("v", lambda x: x != 0))
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)).alias("square")
    )
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return empty
    rows = rows.where(F.size("v") == most["size"])
    sample = np.array([r.v for r in rows.orderBy(F.xxhash64("id"), "id").limit(2000).collect()])
    tables = Tables(most["size"], sample, float(np.sqrt(most["square"])))

    def placed(batches):
        for batch in batches:
            for start in range(0, len(batch), 2048):
                part = batch.slice(start, 2048)
                codes = tables.buckets(_matrix(part.column(1)))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, TABLES, dtype=np.int32)), pa.array(codes.ravel()))
                yield pa.record_batch([part.column(0), part.column(1), lists], names=["id", "v", "bucket"])

    stored = materialize(rows.mapInArrow(placed, "id long, v array<double>, bucket array<long>"), "hashed")
    spread = stored.select("id", "v", F.posexplode("bucket").alias("table", "cell"))
    for r in spread.groupBy("table", "cell").count().collect():  # at most 4 x 125 rows
        tables.held[r.table, r.cell] = r["count"]
    queries = stored.where(is_query)
    query_blocks = max(1, -(-queries.count() // BLOCK))
    blocks = np.maximum(-(-tables.held // BLOCK), 1)

    def asking(batches):
        for batch in batches:
            for start in range(0, len(batch), 512):
                part = batch.slice(start, 512)
                q = _matrix(part.column(1))
                for t in range(TABLES):
                    who, cell = np.nonzero(tables.probes(q, t, 20 * k))
                    many = blocks[t][cell]
                    who, cell = np.repeat(who, many), np.repeat(cell, many)
                    block = np.arange(len(who)) - np.repeat(np.cumsum(many) - many, many)
                    for at in range(0, len(who), 8192):
                        s = slice(at, at + 8192)
                        yield pa.record_batch(
                            [part.column(k).take(pa.array(who[s])) for k in (0, 1)]
                            + [pa.array(np.full(len(who[s]), t)), pa.array(cell[s]), pa.array(block[s])],
                            names=["id", "v", "table", "cell", "block"],
                        )

    count = F.lit(blocks.ravel().tolist())[(F.col("table") * len(tables.cells) + F.col("cell")).cast("int")]
    offered = spread.withColumn("table", F.col("table").cast("long")).select(
        "id", "v", "table", "cell", F.pmod(F.xxhash64("id"), count).alias("block"),
        F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"), F.lit(False).alias("asks"),
    )
    asked = queries.select("id", "v").mapInArrow(asking, "id long, v array<double>, table long, cell long, block long").select(
        "*", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int").alias("part"), F.lit(True).alias("asks")
    )

    def best(group: pa.Table) -> pa.Table:
        asks = np.asarray(group["asks"])
        ids, v = np.asarray(group["id"]), _matrix(group["v"])
        q, c = np.flatnonzero(asks), np.flatnonzero(~asks)
        c = c[np.argsort(ids[c], kind="stable")]
        found = []
        for start in range(0, len(q) if len(c) else 0, 256):
            some = q[start : start + 256]
            rough = v[some] @ v[c].T
            rough[ids[some][:, None] == ids[c][None, :]] = -np.inf
            if len(c) > k:
                least = np.partition(rough, len(c) - k, axis=1)[:, len(c) - k]
            else:
                least = np.full(len(some), -1e300)
            who, what = np.nonzero((rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None]) & (rough > -np.inf))
            exact = _scores(v[some][who], v[c][what])
            order = np.lexsort((ids[c][what], -exact, who))
            who, what, exact = who[order], what[order], exact[order]
            keep = np.arange(len(who)) - np.searchsorted(who, who) < k
            found.append((ids[some][who[keep]], ids[c][what[keep]], exact[keep]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    near = offered.unionByName(asked).groupBy("table", "cell", "block", "part").applyInArrow(
        best, "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
