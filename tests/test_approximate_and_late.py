"""Approximate reports within their allowed error of exact brute-force
results, and lateness reports against a plain running maximum."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rulestream.functions.timecols import day_of
from rulestream.plans import alerting as pa
from rulestream.plans import quality as pq
from tests.tables import empty_inputs, metric, t, write


def _rank_ok(sorted_values, value, q):
    """The value's rank (1-based, any rank among ties) is within 0.01 n + 1 of q n."""
    n = len(sorted_values)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_distinct_sensors_within_five_percent(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    got = {(r.region_id, r.day): (r.rows, r.sensors) for r in pq.approx_distinct_sensors_by_region_day(spark, folder).collect()}
    m = pq.read_table(spark, folder, "sensor_metrics")
    exact = m.groupBy("region_id", day_of("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("sensor_id").alias("sensors"))
    want = {(r.region_id, r.day): (r.rows, r.sensors) for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, (rows, sensors) in want.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - sensors) <= max(1, round(0.05 * sensors)), (k, got[k], sensors)


def test_sensor_with_an_empty_name_is_counted(spark, folder):
    write(spark, folder, "sensor_metrics", [metric(s, "A", "2022-01-31 00:00:00", 1.0) for s in ("", "", "s1")])
    empty_inputs(spark, folder)
    (row,) = pq.approx_distinct_sensors_by_region_day(spark, folder).collect()
    assert (row.rows, row.sensors) == (3, 2)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_reading_quantiles_within_rank_error(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    r = pq.read_table(spark, folder, "space_readings")
    r = r.where(F.col("ts").isNotNull() & F.col("reading").isNotNull() & ~F.isnan("reading"))
    groups = {}
    for row in r.select("space_id", day_of("ts").alias("day"), "reading").collect():
        groups.setdefault((row.space_id, row.day), []).append(row.reading)
    got = pq.approx_reading_quantiles_by_space_day(spark, folder).collect()
    assert len(got) == len(groups)
    for row in got:
        values = sorted(groups[(row.space_id, row.day)])
        assert row.readings == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert _rank_ok(values, v, q), (row, q)


def test_window_average_quantiles_within_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    current = pa.rules_of(spark, folder).current()
    aggs = pa.al.window_aggregates_snapshot(current, pa.readings_of(spark, folder))
    groups = {}
    for row in aggs.where((F.col("n") > 0) & ~F.isnan("value")).select("rule_id", "value").collect():
        groups.setdefault(row.rule_id, []).append(row.value)
    got = pa.approx_window_average_quantiles_by_rule(spark, folder).collect()
    assert {r.rule_id for r in got} == set(groups)
    for row in got:
        values = sorted(groups[row.rule_id])
        assert row.windows == len(values)
        for q, v in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert _rank_ok(values, v, q)


def test_late_metrics_bands_cover_all_rows(spark, folder):
    base = "2022-01-31 00:00:{:02d}"
    rows = [metric("s", "A", base.format(s), 1.0) for s in (10, 5, 20, 19, 40)] + [metric("s", "A", None, 1.0)]
    write(spark, folder, "sensor_metrics", rows)
    empty_inputs(spark, folder)
    bands = {r.band: r for r in pq.late_sensor_metrics(spark, folder, chunk_rows=2).collect()}
    assert bands["on_time"].rows == 3 and bands["up_to_1s"].rows == 1 and bands["up_to_10s"].rows == 1
    assert bands["no_time"].rows == 1
    assert bands["up_to_10s"].max_lateness_s == 5.0
    assert bands["up_to_10s"].covered == pytest.approx(1.0)


def test_broken_clock_does_not_make_later_metrics_late(spark, folder):
    base = t("2022-01-31 00:00:00")
    rows = [metric("s", "A", base + dt.timedelta(seconds=i), 1.0) for i in range(300)]
    rows.insert(5, metric("s", "A", "2032-01-31 00:00:00", 1.0))
    write(spark, folder, "sensor_metrics", rows)
    empty_inputs(spark, folder)
    bands = {r.band: r.rows for r in pq.late_sensor_metrics(spark, folder).collect()}
    assert bands == {"on_time": 300, "implausible": 1}
