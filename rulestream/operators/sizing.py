"""Size checks in front of broadcasts, and lineage cuts for small derived tables."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.session import broadcast_rows, new_run_dir


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Write a derived table to the shared folder and read it back.

    Used for tables that are counted (to decide a broadcast) and then joined,
    or read by several branches of a plan: they are computed once, and a lost
    executor re-reads the files instead of re-running their lineage.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Keep a small derived control table (a few rows per filter or rule) in
    executor memory, spilling to disk; the first action computes it. A lost
    block is recomputed from its short lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)


STRATEGIES = ("auto", "broadcast", "partitioned")


def broadcast_if_small(df: DataFrame, rows: int, strategy: str = "auto") -> DataFrame:
    """Choose how a control table joins the data.

    ``auto`` hints a broadcast only when ``rows`` (already counted) is under
    the bound; beyond it the side is left to a shuffle join, which adaptive
    query execution can still split when keys are skewed. ``broadcast`` copies
    the table to every task regardless; ``partitioned`` hash-partitions both
    sides on the join key (the keyed form).
    """
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}")
    if strategy == "broadcast" or (strategy == "auto" and rows <= broadcast_rows(df.sparkSession)):
        return F.broadcast(df)
    if strategy == "partitioned":
        return df.hint("shuffle_hash")
    return df


def counted_broadcast(df: DataFrame) -> DataFrame:
    """Count ``df`` and broadcast it if it is small enough."""
    return broadcast_if_small(df, df.count())


def split_by_size(rows: dict[str, int], bound: int) -> tuple[list[str], list[str]]:
    """Split the groups of a control table, given their row counts, into those
    that fit a broadcast together (smallest first) and all others."""
    small, total = [], 0
    for name in sorted(rows, key=lambda g: (rows[g], g)):
        total += rows[name]
        if total <= bound:
            small.append(name)
    return small, sorted(set(rows) - set(small))
