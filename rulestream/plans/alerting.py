"""Batch alerting jobs: replays of the rule changelog over space readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.functions.timecols import day_of
from rulestream.operators import alerting as al
from rulestream.plans.changelogs import rules_of
from rulestream.session import new_run_dir
from rulestream.sources.tables import land, read_table


def readings_of(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "space_readings")


def rule_scope_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Every reading keyed by each rule version in force at its time covering it."""
    return al.fanout(rules_of(spark, folder), readings_of(spark, folder))


def unmatched_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Reading rows no rule in force at their time covers."""
    return al.unmatched(rules_of(spark, folder), readings_of(spark, folder))


def rule_window_aggregates(spark: SparkSession, folder: str, size: str = "1 minute") -> DataFrame:
    """Per rule scope and window: n, total, value and last_ts before any check."""
    aggs = al.window_aggregates_as_of(rules_of(spark, folder), readings_of(spark, folder), size)
    return aggs.select(*al.AGGREGATE_COLUMNS)


def replay_alerting_as_of(
    spark: SparkSession, folder: str, size: str = "1 minute", out: str | None = None
) -> DataFrame:
    """Historical replay of rule alerting, landed as an alert table."""
    alerts = al.alerts_as_of(rules_of(spark, folder), readings_of(spark, folder), size)
    return land(alerts, out or new_run_dir(spark, "replay_alerting_as_of"))


def replay_alerting_hourly(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Rule alerting judged on one-hour window averages."""
    return replay_alerting_as_of(spark, folder, size="1 hour", out=out)


def replay_alerting_snapshot(
    spark: SparkSession, folder: str, size: str = "1 minute", out: str | None = None
) -> DataFrame:
    """Replay of rule alerting with the current rules over all readings, landed."""
    current = rules_of(spark, folder).current()
    alerts = al.alerts_snapshot(current, readings_of(spark, folder), size)
    return land(alerts, out or new_run_dir(spark, "replay_alerting_snapshot"))


def rule_versions_at_close(spark: SparkSession, folder: str) -> DataFrame:
    """For each alert over the received readings, the rule version that judged it
    next to those that scoped its readings: shows changes in mid-window."""
    readings = read_table(spark, folder, "reading_arrivals").dropDuplicates(["arrival_no"])
    return al.explained_alerts(rules_of(spark, folder), readings.select(*al.READING_COLUMNS))


def outside_ten_percent(value: Column, threshold: Column) -> Column:
    """Example custom check: the average lies outside threshold +- 10%."""
    band = F.abs(threshold) * 0.1
    numbers = ~F.isnan(value) & ~F.isnan(threshold)
    return numbers & ((value < threshold - band) | (value > threshold + band))


def alerts_with_custom_check(
    spark: SparkSession,
    folder: str,
    check: Callable[[Column, Column], Column] = outside_ten_percent,
    size: str = "1 minute",
) -> DataFrame:
    """As-of alerting with ``check(value, threshold)`` in place of the operator."""
    return al.alerts_as_of(rules_of(spark, folder), readings_of(spark, folder), size, check=check)


def alert_counts_by_rule_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily alerts per rule and the readings behind them."""
    alerts = replay_alerting_as_of(spark, folder)
    return alerts.groupBy("rule_id", day_of("window_start").alias("day")).agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("n").cast("long").alias("readings")
    )


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts of one scope in back-to-back windows merged into episodes.

    Gaps and islands: an alert starts an episode unless the previous alert of
    its scope ended where it starts; a running sum numbers the episodes. The
    window is partitioned by rule and scope, so each partition holds one
    scope's alerts, at most one per window.
    """
    alerts = replay_alerting_as_of(spark, folder)
    scope = ["rule_id", "scope_space", "scope_region"]
    w = Window.partitionBy(*scope).orderBy("window_start")
    starts = F.coalesce(F.lag("window_end").over(w) != F.col("window_start"), F.lit(True))
    numbered = alerts.withColumn("_new", starts.cast("int")).withColumn(
        "_episode", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy(*scope, "_episode").agg(
        F.min("window_start").alias("episode_start"),
        F.max("window_end").alias("episode_end"),
        F.count(F.lit(1)).alias("windows"),
        F.max("value").alias("max_value"),
        F.min("value").alias("min_value"),
    ).drop("_episode")


def alert_contributions_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Every alert broken down by the building and room of its readings.

    Shows which rooms drove the average of a rule that covers many: ``n`` and
    ``value`` are the room's readings and their mean, ``alert_n`` and
    ``alert_value`` the alert's own.
    """
    alerts = al.alerts_by_room(rules_of(spark, folder), readings_of(spark, folder))
    return alerts.select(
        "rule_id",
        "scope_space",
        "scope_region",
        "window_start",
        "space_id",
        "region_id",
        F.col("room_n").alias("n"),
        (F.col("room_total") / F.col("room_n")).alias("value"),
        F.col("n").alias("alert_n"),
        F.col("value").alias("alert_value"),
        "operator",
        "threshold",
    )


def first_alert_per_rule(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest alert of each rule (ties: smallest scope, nulls first)."""
    alerts = replay_alerting_as_of(spark, folder)
    first = F.min(
        F.struct(
            "window_start",
            F.col("scope_space").isNotNull().alias("_s_set"),
            "scope_space",
            F.col("scope_region").isNotNull().alias("_r_set"),
            "scope_region",
            *[c for c in al.ALERT_COLUMNS if c not in ("rule_id", "window_start", "scope_space", "scope_region")],
        )
    ).alias("_first")
    return alerts.groupBy("rule_id").agg(first).select("rule_id", "_first.*").select(*al.ALERT_COLUMNS)


def top_alerting_keys(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` alert keys that fired most often; a top-k report.

    Counts per key are aggregated first; only the per-key counts are ranked.
    """
    alerts = replay_alerting_as_of(spark, folder)
    counts = alerts.groupBy("alert_key").agg(F.count(F.lit(1)).alias("alerts"))
    ranked = counts.orderBy(F.col("alerts").desc(), F.col("alert_key").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("alert_key").asc())
    return ranked.withColumn("rank", F.row_number().over(w).cast("int"))


def rule_match_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: matched rows, windows with readings, alerts, first and last alert."""
    rules = rules_of(spark, folder)
    readings = readings_of(spark, folder)
    aggs = al.window_aggregates_as_of(rules, readings)
    alerts = al.alerts_as_of(rules, readings)
    per_rule = aggs.groupBy("rule_id").agg(
        F.sum("rows").cast("long").alias("matched_rows"),
        F.count(F.when(F.col("n") > 0, 1)).alias("windows"),
    )
    fired = alerts.groupBy("rule_id").agg(
        F.count(F.lit(1)).alias("alerts"),
        F.min("window_start").alias("first_alert"),
        F.max("window_start").alias("last_alert"),
    )
    ids = rules.versions().where("is_active").select("rule_id").distinct()
    return (
        ids.join(per_rule, "rule_id", "left")
        .join(fired, "rule_id", "left")
        .select(
            "rule_id",
            F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
            F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
            F.coalesce("alerts", F.lit(0)).cast("long").alias("alerts"),
            "first_alert",
            "last_alert",
        )
    )


def space_region_minute_stats(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Reusable per-minute rollup of readings by building and room, landed."""
    stats = al.rollup(readings_of(spark, folder), "1 minute").select(
        "space_id", "region_id", "window_start", "rows", "n", "total", "last_ts"
    )
    return land(stats, out or new_run_dir(spark, "space_region_minute_stats"))


def alert_mode_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Alert keys present in only one of the as-of and snapshot replays."""
    key = ["rule_id", "scope_space", "scope_region", "window_start"]
    a = replay_alerting_as_of(spark, folder).select(*key, F.col("value").alias("a_value"))
    s = replay_alerting_snapshot(spark, folder).select(
        *[F.col(k).alias("s_" + k) for k in key], F.col("value").alias("s_value")
    )
    cond = None
    for k in key:
        c = F.col(k).eqNullSafe(F.col("s_" + k))
        cond = c if cond is None else cond & c
    joined = a.join(s, cond, "full_outer")
    in_a = F.col("rule_id").isNotNull()
    return joined.where(F.col("rule_id").isNull() | F.col("s_rule_id").isNull()).select(
        *[F.when(in_a, F.col(k)).otherwise(F.col("s_" + k)).alias(k) for k in key],
        F.when(in_a, "as_of").otherwise("snapshot").alias("mode"),
        F.when(in_a, F.col("a_value")).otherwise(F.col("s_value")).alias("value"),
    )


EXAMPLE_PROPOSED_RULE = ({"spaceID": "bldg-campus-hq"}, ">=", 30.0)


def rule_backtest(
    spark: SparkSession,
    folder: str,
    applied_on: dict | None = None,
    operator: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Windows where a proposed rule would have fired over all history."""
    if applied_on is None and operator is None and threshold is None:
        applied_on, operator, threshold = EXAMPLE_PROPOSED_RULE
    rule = al.proposed_rule(spark, applied_on, operator, threshold)
    readings = readings_of(spark, folder)
    # The scope's ids are literals: filter on them in the scan as well.
    for key, column in (("spaceID", "space_id"), ("regionID", "region_id")):
        if applied_on and key in applied_on:
            readings = readings.where(F.col(column) == applied_on[key])
    alerts = al.alerts_snapshot(rule, readings)
    return alerts.select("window_start", "window_end", "ts", "value", "n")


def overlapping_rule_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of current rules covering the same reading rows, with the count."""
    return al.overlaps(rules_of(spark, folder).current(), readings_of(spark, folder))


def approx_window_average_quantiles_by_rule(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50 / p95 / p99 of each current rule's window averages."""
    current = rules_of(spark, folder).current()
    aggs = al.window_aggregates_snapshot(current, readings_of(spark, folder))
    live = aggs.where((F.col("n") > 0) & ~F.isnan("value"))
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], 10000)
    return live.groupBy("rule_id").agg(F.count(F.lit(1)).alias("windows"), q.alias("_q")).select(
        "rule_id",
        "windows",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p95"),
        F.col("_q")[2].alias("p99"),
    )


def silent_rule_scopes(
    spark: SparkSession, folder: str, now: str = "2026-02-17 00:00:00", hours: int = 6
) -> DataFrame:
    """Stretches in which a current rule received no reading. An empty window
    never fires, so a rule that warns of low values is silent when it matters."""
    readings = read_table(spark, folder, "space_readings")
    return al.silences(rules_of(spark, folder).current(), readings, F.lit(f"{now}+00:00").cast("timestamp"), hours)
