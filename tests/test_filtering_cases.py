"""Filtering on hand-built tables: the worked example, identity by region, validation."""

import pytest
from pyspark.sql import functions as F

from rulestream.operators.changelog import InvalidChanges
from rulestream.operators.changelog import InvalidChanges
from rulestream.operators.filtering import Filters, apply_filters
from rulestream.sources.tables import read_table
from tests.tables import DEMO_FILTERS, DEMO_METRICS, empty_inputs, filter_change, write


def _demo(spark, folder, metrics=DEMO_METRICS, filters=DEMO_FILTERS):
    write(spark, folder, "sensor_metrics", metrics)
    write(spark, folder, "filter_changes", filters)
    empty_inputs(spark, folder)


def _times(df):
    return sorted((r.region_id, r.ts.strftime("%H:%M")) for r in df.collect())


def test_invalid_active_change_fails_by_default_and_can_be_skipped(spark, folder):
    # made-up invalid descriptors for the test
    bad = [
        filter_change(5, "X", True, "2022-01-10 09:00:00", "A", "VALUE", ">", "abc"),
        filter_change(6, "Y", True, "2022-01-10 09:00:00", "A", "TIMESTAMP", "BEFORE", "10:00:00"),
        filter_change(7, "ghost", False, "2022-01-10 09:00:00", "Z", "junk", None, None),
    ]
    _demo(spark, folder, filters=DEMO_FILTERS + bad)
    changes = read_table(spark, folder, "filter_changes")
    with pytest.raises(InvalidChanges):
        Filters(changes)
    reasons = {r.seq: r.reason for r in Filters(changes, on_invalid="skip").validated.collect()}
    assert reasons[5] == "bad_operand" and reasons[6] == "bad_operator" and reasons[7] is None
    metrics = read_table(spark, folder, "sensor_metrics")
    assert apply_filters(metrics, changes, on_invalid="skip").count() == 5


def test_removing_a_filter_never_removes_rows(spark, folder):
    _demo(spark, folder)
    changes = read_table(spark, folder, "filter_changes")
    metrics = read_table(spark, folder, "sensor_metrics")
    fewer = changes.where(F.col("seq") != 1)
    assert apply_filters(metrics, fewer, mode="snapshot").count() >= apply_filters(metrics, changes, mode="snapshot").count()


def test_join_strategies_agree(spark, folder):
    _demo(spark, folder)
    changes = read_table(spark, folder, "filter_changes")
    metrics = read_table(spark, folder, "sensor_metrics")
    plans = {}
    for strategy in ("auto", "broadcast", "partitioned"):
        for mode in ("as_of", "snapshot"):
            df = apply_filters(metrics, changes, mode=mode, strategy=strategy)
            plans[(strategy, mode)] = df._jdf.queryExecution().executedPlan().toString()
            assert sorted(r.ts for r in df.collect()) == sorted(
                r.ts for r in apply_filters(metrics, changes, mode=mode).collect()
            )
    assert "BroadcastHashJoin" not in plans[("partitioned", "snapshot")]
    assert "BroadcastHashJoin" in plans[("broadcast", "as_of")]


def test_loading_fails_on_a_different_schema(spark, folder):
    import os

    from rulestream.plans import loading
    from rulestream.sources.tables import SchemaMismatch

    # made-up file whose value column is text instead of a number
    rows = [("s", "A", None, "T", "12.5")]
    spark.createDataFrame(rows, "sensor_id string, region_id string, ts timestamp, data_type string, value string").write.parquet(
        os.path.join(folder, "sensor_metrics.parquet")
    )
    with pytest.raises(SchemaMismatch):
        loading.load_sensor_metrics(spark, folder)


def test_validation_lands_a_quarantine(spark, folder):
    import os

    bad = [filter_change(5, "X", True, "2022-01-10 09:00:00", "A", "VALUE", ">", "abc")]
    _demo(spark, folder, filters=DEMO_FILTERS + bad)
    from rulestream.plans import changelogs

    q = os.path.join(folder, "quarantine")
    checked = changelogs.validate_filter_changes(spark, folder, quarantine=q, on_invalid="skip")
    assert checked.where("NOT valid").count() == 1
    assert [(r.reason, r.operand) for r in spark.read.parquet(q).collect()] == [("bad_operand", "abc")]
    with pytest.raises(InvalidChanges):
        changelogs.validate_filter_changes(spark, folder)
