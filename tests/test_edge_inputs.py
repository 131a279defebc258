"""Inputs at the edge of what a job accepts, and deliveries that come twice."""

import os

import pytest
from pyspark.sql import functions as F

from rulestream.functions.conditions import value_condition, value_eq
from rulestream.operators.changelog import InvalidChanges
from rulestream.plans import alerting, changelogs
from rulestream.sources.schemas import TABLES
from rulestream.sources.tables import SchemaMismatch, read_table
from tests.tables import empty_inputs, filter_change, t
from tests.test_restarts import _file


def test_clock_time_with_a_line_break_is_invalid(spark, folder):
    rows = [filter_change(k, f"f{k}", True, "2022-01-10 09:00:00", "A", "TIMESTAMP", "AFTER", x) for k, x in enumerate(["10:40:00", "10:40:00\n"])]
    _file(spark, folder, "filter_changes", rows, 0)
    empty_inputs(spark, folder)
    assert {r.seq: r.valid for r in changelogs.filter_change_verdicts(spark, folder).collect()} == {0: True, 1: False}
    with pytest.raises(InvalidChanges):
        changelogs.validate_filter_changes(spark, folder)


def test_pushed_range_keeps_values_equal_within_tolerance(spark):
    x, value = 0.0005714285714285715, -0.0004285714285714286
    row = spark.createDataFrame([(value,)], "value double")
    assert row.where(value_eq(x)).count() == row.where(value_condition("==", x)).count() == 1


def test_one_file_without_a_column_fails(spark, folder):
    path = os.path.join(folder, "sensor_metrics.parquet")
    whole = spark.createDataFrame([("s", "A", None, "T", 1.0)], TABLES["sensor_metrics"])
    whole.write.parquet(path)
    read_table(spark, folder, "sensor_metrics", check=True)
    whole.drop("value").write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column value"):
        read_table(spark, folder, "sensor_metrics", check=True)


def test_filters_at_an_instant_are_those_that_judge_its_metrics(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r.region_id, r.filter_id): r.seq for r in changelogs.filters_in_force_at(spark, folder).collect()}
    at = t("2026-02-10 12:00:00")
    versions = changelogs.filter_versions(spark, folder).where("is_active").collect()
    utc = lambda x: x and x.replace(tzinfo=None)
    want = {
        (v.region_id, v.filter_id): v.seq
        for v in versions
        if utc(v.valid_from) <= utc(at) and (v.valid_to is None or utc(v.valid_to) > utc(at))
    }
    assert found == want and found


def test_silent_stretches_equal_a_plain_search(spark, data_root):
    folder = f"{data_root}/sf0.001"
    found = {(r.rule_id, r.silent_from, r.silent_until) for r in alerting.silent_rule_scopes(spark, folder).collect()}
    readings = read_table(spark, folder, "space_readings").where("ts IS NOT NULL AND reading IS NOT NULL").collect()
    now = spark.sql("SELECT timestamp'2026-02-17 00:00:00' AS t").first().t
    want = set()
    for rule in changelogs.current_rules(spark, folder).where(F.col("ts") < F.lit(now)).collect():
        fits = (
            r.ts
            for r in readings
            if rule.ts < r.ts < now
            and rule.scope_space in (None, r.space_id)
            and rule.scope_region in (None, r.region_id)
        )
        times = sorted({rule.ts, now, *fits})
        want |= {(rule.rule_id, a, b) for a, b in zip(times, times[1:]) if (b - a).total_seconds() > 6 * 3600}
    assert found == want and found
