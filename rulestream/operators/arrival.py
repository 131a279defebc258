"""Arrival order and lateness.

Rows of an input file arrive in file order. The event time already seen when
a row arrives is the running maximum of ``ts`` over all earlier rows. Computed
as a distributed prefix scan: rows are cut into chunks of ``chunk_rows`` by
``(file, row index)``; one small table holds each chunk's maximum, and its
exclusive running maximum gives what earlier chunks saw; inside a chunk a
window ordered by row index adds the rest. Chunks go by a running number there,
so that sorted rows need not carry the name of their file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulestream.operators.sizing import broadcast_if_small, pin

FILE, ROW = "_arr_file", "_arr_row"


def with_arrival(df: DataFrame) -> DataFrame:
    """Adds the file name and the row index within the file (parquet scans)."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE), F.col("_metadata.row_index").alias(ROW))


def seen_before(df: DataFrame, ts: str = "ts", chunk_rows: int = 1_000_000) -> DataFrame:
    """Adds ``seen_ts``: the latest ``ts`` among rows that arrived earlier."""
    chunked = df.withColumn("_arr_chunk", F.floor(F.col(ROW) / F.lit(chunk_rows)))
    per_chunk = pin(chunked.groupBy(FILE, "_arr_chunk").agg(F.max(ts).alias("_chunk_max")))
    n = per_chunk.count()
    order = Window.orderBy(FILE, "_arr_chunk")
    before = F.max("_chunk_max").over(order.rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_chunk.select(FILE, "_arr_chunk", before.alias("_before_chunk"), F.row_number().over(order).alias("_arr_no"))
    inside = Window.partitionBy("_arr_no").orderBy(ROW).rowsBetween(Window.unboundedPreceding, -1)
    joined = chunked.join(broadcast_if_small(prefix, n), [FILE, "_arr_chunk"], "left")
    seen = F.greatest(F.col("_before_chunk"), F.max(ts).over(inside))
    return joined.withColumn("seen_ts", seen).drop("_arr_chunk", "_before_chunk", "_arr_no")
