"""Plan shapes: filters and checks stay in the JVM, metrics are not shuffled
for filtering, readings are pre-aggregated before the rule fan-out."""

import os

from rulestream.plans import alerting as pa
from rulestream.plans import quality as pq
from rulestream.plans.changelogs import rules_of
from rulestream.operators import alerting as al


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _ancestors(plan: str, needle: str) -> list[str]:
    lines = plan.splitlines()
    idx = next(i for i, line in enumerate(lines) if needle in line)

    def depth(line):
        return next((k for k, ch in enumerate(line) if ch.isalpha()), len(line))

    out, d = [], depth(lines[idx])
    for line in reversed(lines[:idx]):
        if depth(line) < d:
            out.append(line.strip())
            d = depth(line)
    return out


def test_alerting_rolls_up_before_the_fanout(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rules = rules_of(spark, folder)
    aggs = al.window_aggregates_as_of(rules, pa.readings_of(spark, folder))
    above = _ancestors(_plan(aggs), "space_readings.parquet")
    first_exchange = next(i for i, line in enumerate(above) if "Exchange" in line)
    first_join = next(i for i, line in enumerate(above) if "BroadcastHashJoin" in line and "Inner" in line)
    # nearer the scan comes first: the rollup shuffle precedes the rule join
    assert first_exchange < first_join
    assert any("partial_" in line for line in above[:first_exchange + 1])


def test_snapshot_alerting_shuffles_readings_once(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    aggs = al.window_aggregates_snapshot(rules_of(spark, folder).current(), pa.readings_of(spark, folder))
    above = _ancestors(_plan(aggs), "space_readings.parquet")
    assert len([line for line in above if "Exchange" in line]) == 1


def test_overlapping_rules_meet_in_equi_joins(spark, data_root):
    plan = _plan(pa.overlapping_rule_pairs(spark, os.path.join(data_root, "sf0.001")))
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_distinct_sensors_keep_no_full_size_sketch_per_region(spark, data_root):
    plan = _plan(pq.approx_distinct_sensors_by_region_day(spark, os.path.join(data_root, "sf0.001")))
    assert "approx_count_distinct" not in plan
    above = _ancestors(plan, "sensor_metrics.parquet")
    assert "partial_count" in next(line for line in above if "Aggregate" in line)


def test_lateness_sorts_rows_without_their_file_name(spark, data_root):
    plan = _plan(pq.late_sensor_metrics(spark, os.path.join(data_root, "sf0.001")))
    (window,) = [line for line in plan.splitlines() if "Window [" in line and "_arr_row" in line]
    assert "_arr_file" not in window


def test_rooms_of_alerts_take_one_shuffle_of_readings(spark, data_root):
    plan = _plan(pa.alert_contributions_by_room(spark, os.path.join(data_root, "sf0.001")))
    above = _ancestors(plan, "space_readings.parquet")
    assert len([line for line in above if "Exchange" in line]) == 1
