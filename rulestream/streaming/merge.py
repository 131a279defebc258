"""Persistent current-state tables kept up to date from changelog batches.

Each micro-batch of changes is merged into a table keyed by the identity:
the change with the higher ``seq`` wins, deletes are kept as tombstones (so an
older change arriving later cannot revive an identity) and invalid active
changes are ignored. Batch ``k`` reads version ``k-1`` of the table and writes
version ``k``; a replayed batch recomputes the same version, and merging a
batch twice changes nothing, since the merge keeps the maximum ``seq``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rulestream.operators import changelog as cl
from rulestream.session import new_run_dir
from rulestream.sources import fs
from rulestream.sources.tables import read_table, write_table
from rulestream.streaming.common import run_until_drained

FILTER_TABLE = ["region_id", "filter_id", "seq", "is_active", "ts", "filter_type", "operator", "operand"]
RULE_TABLE = ["rule_id", "seq", "is_active", "ts", "scope_space", "scope_region", "operator", "threshold"]


def _merge_stream(
    spark: SparkSession, folder: str, table: str, out: str, identity: tuple[str, ...], prepare, columns: list[str], max_files_per_trigger: int | None
) -> DataFrame:
    changes = read_table(spark, folder, table, streaming=True, check=True, max_files_per_trigger=max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = prepare(batch).select(*columns)
        prev = f"{out}/table/v={batch_id - 1}"
        if fs.exists(spark, f"{prev}/_SUCCESS"):
            incoming = spark.read.parquet(prev).select(*columns).unionByName(incoming)
        merged = cl.latest_per_identity(incoming, identity).select(*columns)
        write_table(merged, f"{out}/table/v={batch_id}")

    run_until_drained(changes.writeStream.foreachBatch(each_batch), f"{out}/_checkpoint")
    versions = [int(n.split("=", 1)[1]) for n in fs.list_names(spark, f"{out}/table") if n.startswith("v=")]
    if not versions:
        return spark.createDataFrame([], ", ".join(f"{c} string" for c in columns))
    return spark.read.parquet(f"{out}/table/v={max(versions)}").where("is_active")


def _valid_filters(batch: DataFrame) -> DataFrame:
    return cl.accept_valid(cl.validate_filter_changes(cl.flatten_filter_changes(batch)), "skip")


def _valid_rules(batch: DataFrame) -> DataFrame:
    return cl.accept_valid(cl.validate_rule_changes(cl.flatten_rule_changes(batch)), "skip")


def merge_filter_changes(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current-filters table after merging every batch of filter changes."""
    out = out or new_run_dir(spark, "merge_filter_changes")
    table = _merge_stream(spark, folder, "filter_changes", out, cl.FILTER_IDENTITY, _valid_filters, FILTER_TABLE, max_files_per_trigger)
    return table.select("region_id", "filter_id", "seq", "ts", "filter_type", "operator", "operand")


def merge_rule_changes(
    spark: SparkSession, folder: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The current-rules table after merging every batch of rule changes."""
    out = out or new_run_dir(spark, "merge_rule_changes")
    table = _merge_stream(spark, folder, "rule_changes", out, cl.RULE_IDENTITY, _valid_rules, RULE_TABLE, max_files_per_trigger)
    return cl.with_alert_key(table).select(
        "rule_id", "seq", "ts", "scope_space", "scope_region", "alert_key", "operator", "threshold"
    )
