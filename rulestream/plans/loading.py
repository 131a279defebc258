"""Landing the raw inputs as typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators import changelog as cl
from rulestream.session import new_run_dir
from rulestream.sources.tables import land, read_table


def _land(spark: SparkSession, df: DataFrame, name: str, out: str | None) -> DataFrame:
    return land(df, out or new_run_dir(spark, name))


def load_sensor_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sensor metrics read with the declared schema and landed unchanged."""
    return _land(spark, read_table(spark, folder, "sensor_metrics", check=True), "sensor_metrics", out)


def load_space_readings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Space readings read with the declared schema and landed unchanged."""
    return _land(spark, read_table(spark, folder, "space_readings", check=True), "space_readings", out)


def load_filter_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The filter changelog, one row per distinct seq, descriptor flattened."""
    flat = cl.flatten_filter_changes(read_table(spark, folder, "filter_changes", check=True))
    cols = ["seq", "region_id", "filter_id", "is_active", "ts", "filter_type", "operator", "operand"]
    return _land(spark, flat.select(*cols), "filter_changes_flat", out)


def load_rule_changes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The rule changelog, one row per distinct seq, scope and check flattened."""
    flat = cl.flatten_rule_changes(read_table(spark, folder, "rule_changes", check=True))
    out_df = flat.select(
        "seq",
        "rule_id",
        "is_active",
        "ts",
        "scope_space",
        "scope_region",
        cl.rule_scope_keys(F.col("applied_on"), F.col("has_description")).alias("scope_keys"),
        "operator",
        "threshold",
    )
    return _land(spark, out_df, "rule_changes_flat", out)
