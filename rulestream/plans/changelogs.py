"""Tables derived from the two changelogs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators import changelog as cl
from rulestream.operators.alerting import Rules
from rulestream.operators.filtering import Filters, timeline
from rulestream.session import new_run_dir
from rulestream.sources.tables import land, read_table


def filters_of(spark: SparkSession, folder: str, on_invalid: str = "skip") -> Filters:
    return Filters(read_table(spark, folder, "filter_changes"), on_invalid=on_invalid)


def rules_of(spark: SparkSession, folder: str, on_invalid: str = "skip") -> Rules:
    return Rules(read_table(spark, folder, "rule_changes"), on_invalid=on_invalid)


def _with_quarantine(
    spark: SparkSession, checked: DataFrame, name: str, quarantine: str | None, on_invalid: str
) -> DataFrame:
    """Land the invalid changes (whole rows and reason) as a quarantine table,
    then fail or go on."""
    path = quarantine or new_run_dir(spark, name)
    invalid = land(checked.where(~F.col("valid")), path)
    if on_invalid == "fail" and not invalid.isEmpty():
        raise cl.InvalidChanges(f"{invalid.count()} invalid changes, listed in {path}")
    return checked


def validate_filter_changes(
    spark: SparkSession, folder: str, quarantine: str | None = None, on_invalid: str = "fail"
) -> DataFrame:
    """Every distinct filter change with ``valid`` and the first failing reason.

    Invalid changes are landed whole in a quarantine table, from which they can
    be repaired. Then the job fails if there are any, or returns all verdicts
    with ``on_invalid="skip"``.
    """
    checked = _with_quarantine(
        spark, filters_of(spark, folder).validated, "filter_changes_quarantine", quarantine, on_invalid
    )
    return checked.select("seq", "region_id", "filter_id", "is_active", "valid", "reason")


def filter_change_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every filter change, whether or not all are valid."""
    return validate_filter_changes(spark, folder, on_invalid="skip")


def validate_rule_changes(
    spark: SparkSession, folder: str, quarantine: str | None = None, on_invalid: str = "fail"
) -> DataFrame:
    """Every distinct rule change with ``valid`` and the first failing reason;
    quarantine and ``on_invalid`` as in ``validate_filter_changes``."""
    checked = _with_quarantine(
        spark, rules_of(spark, folder).validated, "rule_changes_quarantine", quarantine, on_invalid
    )
    return checked.select("seq", "rule_id", "is_active", "valid", "reason")


def rule_change_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every rule change, whether or not all are valid."""
    return validate_rule_changes(spark, folder, on_invalid="skip")


def current_filters(spark: SparkSession, folder: str, on_invalid: str = "skip") -> DataFrame:
    """The filters in force now: latest valid change per (region_id, filter_id)."""
    return filters_of(spark, folder, on_invalid).current().select(
        "region_id", "filter_id", "seq", "ts", "filter_type", "operator", "operand"
    )


def current_rules(spark: SparkSession, folder: str, on_invalid: str = "skip") -> DataFrame:
    """The rules in force now: latest valid change per rule_id."""
    return rules_of(spark, folder, on_invalid).current().select(
        "rule_id", "seq", "ts", "scope_space", "scope_region", "alert_key", "operator", "threshold"
    )


def filter_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid filter change with its event-time validity interval."""
    return filters_of(spark, folder).versions().select(
        "seq", "region_id", "filter_id", "is_active", "valid_from", "valid_to", "filter_type", "operator", "operand"
    )


def rule_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid rule change with its event-time validity interval."""
    return rules_of(spark, folder).versions().select(
        "seq", "rule_id", "is_active", "valid_from", "valid_to", "scope_space", "scope_region", "operator", "threshold"
    )


def compact_rule_changelog(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Latest valid change per rule, deletes kept as tombstones, landed as a table.

    Replaying this table gives the same current rules as the full changelog.
    """
    latest = cl.latest_per_identity(rules_of(spark, folder).valid, cl.RULE_IDENTITY).select(
        "rule_id", "seq", "is_active", "ts", "scope_space", "scope_region", "operator", "threshold"
    )
    return land(latest, out or new_run_dir(spark, "compact_rule_changelog"))


def ineffective_filter_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Filter changes that changed nothing when they arrived."""
    return cl.ineffective_filter_changes(filters_of(spark, folder).valid)


def ineffective_rule_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rule changes that changed nothing when they arrived."""
    return cl.ineffective_rule_changes(rules_of(spark, folder).valid)


def region_filter_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per region, intervals with a fixed set of filters in force."""
    return timeline(filters_of(spark, folder))


def colliding_rule_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current rules whose display keys are the same string.

    A self equi join on ``alert_key``: only rules sharing a key meet.
    """
    cur = current_rules(spark, folder).select("rule_id", "alert_key")
    a = cur.select(F.col("rule_id").alias("rule_a"), F.col("alert_key"))
    b = cur.select(F.col("rule_id").alias("rule_b"), F.col("alert_key").alias("key_b"))
    return a.join(b, (F.col("alert_key") == F.col("key_b")) & (F.col("rule_a") < F.col("rule_b"))).select(
        "rule_a", "rule_b", "alert_key"
    )


def filters_in_force_at(spark: SparkSession, folder: str, at: str = "2026-02-10 12:00:00") -> DataFrame:
    """The filters in force in each region at one instant (UTC), to answer why
    a single metric was dropped or kept. A change at exactly that instant counts."""
    t = F.lit(f"{at}+00:00").cast("timestamp")
    open_then = (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (F.col("valid_to") > t))
    return filters_of(spark, folder).versions().where(F.col("is_active") & open_then).select(
        "region_id", "filter_id", "seq", "valid_from", "valid_to", "filter_type", "operator", "operand"
    )
