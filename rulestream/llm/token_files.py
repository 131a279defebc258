"""Token ids of a corpus as Parquet files that allow selective reads.

Files follow ascending document ids. Each row holds one document: its id, its
number of tokens, its place within the file's shard and its ids as a list. Ids
are dictionary-encoded (a vocabulary fits one dictionary page, so an id takes
its bits and no more); the other columns are delta-encoded. Small row groups,
short pages and their page indexes let a reader fetch the tokens of a few
documents, or all lengths without any token.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.llm.tokens import END_ID, encoded

SCHEMA = "shard int, doc_id long, n_tokens long, first long, tokens array<int>"
ROW_GROUP_BYTES = 32 << 20
PAGE_ROWS = 1000
KNOWN_PIECES = 500_000


def _shard(tokenizer_file: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for keys, ids, bounds in encoded(batches, tokenizer_file, end_id, KNOWN_PIECES):
            counts = np.diff(bounds)
            tokens = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.record_batch(
                [pa.array(np.full(len(keys), shard, np.int32)), keys, pa.array(counts), pa.array(before + bounds[:-1]), tokens],
                names=["shard", "doc_id", "n_tokens", "first", "tokens"],
            )
            before += int(bounds[-1])

    return run


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    end_id: int | None = END_ID,
    row_group_bytes: int = ROW_GROUP_BYTES,
    page_rows: int = PAGE_ROWS,
) -> None:
    """Encode ``docs`` and write ``path``/tokens and ``path``/shards.

    Null and empty texts have only the end id. Rows that repeat an id each keep
    a row; rows without an id come first. Other columns are not read. An empty
    table gives empty files. ``shards`` holds how many ids come before each
    shard, one row per written file.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (
        ordered.mapInArrow(_shard(tokenizer_file, end_id), SCHEMA)
        .write.mode("overwrite")
        .option("parquet.writer.version", "v2")
        .option("parquet.enable.dictionary", "false")
        .option("parquet.enable.dictionary#tokens.list.element", "true")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.row.count.limit", page_rows)
        .parquet(f"{path}/tokens")
    )
    sizes = spark.read.schema(SCHEMA).parquet(f"{path}/tokens").groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard")) - F.col("n")
    sizes.select("shard", before.alias("before")).coalesce(1).write.mode("overwrite").parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Rows of ``doc_id``, ``start`` (ids of all documents before), ``n_tokens``
    and ``tokens``. Only selected columns and, with a condition on ``doc_id``,
    only matching row groups and pages are fetched."""
    rows = spark.read.schema(SCHEMA).parquet(f"{path}/tokens")
    if where is not None:
        rows = rows.where(where)
    shards = spark.read.schema("shard int, before long").parquet(f"{path}/shards")  # one row per file
    return rows.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "tokens"
    )


def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the last column, lists of ids, by the crc32 of each list's ids as
    little-endian unsigned 32-bit integers."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        bounds = np.asarray(lists.offsets)
        ids = np.asarray(lists.values).astype("<u4", copy=False)
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.record_batch([*batch.columns[:-1], pa.array(sums, pa.int64())], names=[*batch.schema.names[:-1], "ids_crc32"])
