"""Alerting on hand-built tables: the worked example and rule changes inside a window."""

import pytest

from rulestream.operators.alerting import matched_parts
from rulestream.plans import alerting as pa
from rulestream.plans.changelogs import rules_of
from tests.tables import DEMO_READINGS, DEMO_RULES, empty_inputs, reading, rule_change, write

WANT = {
    ("RULE-1", "00:02"): 7.0, ("RULE-1", "00:03"): 7.5,
    ("RULE-2", "00:00"): 13.0, ("RULE-2", "00:01"): 14.25, ("RULE-2", "00:02"): 16.5, ("RULE-2", "00:03"): 16.5,
    ("RULE-3", "00:00"): 3.0, ("RULE-3", "00:01"): 3.0, ("RULE-3", "00:02"): 3.0, ("RULE-3", "00:03"): 3.0,
}


def _run(spark, folder, rules, readings=DEMO_READINGS, job=pa.replay_alerting_as_of):
    write(spark, folder, "space_readings", readings)
    write(spark, folder, "rule_changes", rules)
    empty_inputs(spark, folder)
    return job(spark, folder).collect()


def _table(rows):
    return {(r.rule_id, r.window_start.strftime("%H:%M")): r.value for r in rows}


@pytest.mark.parametrize("job", [pa.replay_alerting_as_of, pa.replay_alerting_snapshot])
def test_demo_gives_ten_alerts(spark, folder, job):
    rows = _run(spark, folder, DEMO_RULES, job=job)
    assert _table(rows) == WANT
    assert all(r.ts.second == 30 for r in rows)
    assert {r.alert_key for r in rows} == {"RULE-1--BUILDING-1--ROOM-1", "RULE-2--BUILDING-1--", "RULE-3--BUILDING-2--ROOM-55"}


CHANGES = [
    ("threshold lowered mid-window", [rule_change(9, "RULE-1", True, "2022-01-31 00:01:45", {"spaceID": "BUILDING-1", "regionID": "ROOM-1"}, 4.0, ">=")], 11),
    ("deleted mid-window", [rule_change(9, "RULE-3", False, "2022-01-31 00:02:45")], 8),
    ("deleted at a window edge", [rule_change(9, "RULE-3", False, "2022-01-31 00:03:00")], 9),
    ("scope narrowed", [rule_change(9, "RULE-2", True, "2022-01-31 00:00:15", {"spaceID": "BUILDING-1", "regionID": "ROOM-2"}, 10.0, ">=")], 11),
    (
        "deleted and restored",
        [rule_change(9, "RULE-2", False, "2022-01-31 00:01:10"), rule_change(10, "RULE-2", True, "2022-01-31 00:01:40", {"spaceID": "BUILDING-1"}, 10.0, ">=")],
        10,
    ),
    ("empty scope", [rule_change(9, "RULE-4", True, "2022-01-30 00:00:00", {}, 11.0, ">")], 12),
    ("room only, added mid-window", [rule_change(9, "RULE-5", True, "2022-01-31 00:01:15", {"regionID": "ROOM-2"}, 25.0, "<=")], 11),
]


@pytest.mark.parametrize("name,extra,count", CHANGES, ids=[c[0] for c in CHANGES])
def test_rule_changes_inside_windows(spark, folder, name, extra, count):
    rows = _run(spark, folder, DEMO_RULES + extra)
    assert len(rows) == count
    if name == "deleted and restored":
        assert _table(rows)[("RULE-2", "00:01")] == 13.0


def test_colliding_display_keys_stay_apart(spark, folder):
    rules = [
        rule_change(1, "a--b", True, "2022-01-30 00:00:00", {"spaceID": "c"}, 0.0, ">="),
        rule_change(2, "a", True, "2022-01-30 00:00:00", {"spaceID": "b--c"}, 0.0, ">="),
    ]
    readings = [reading("c", "r", "2022-01-31 00:00:00", 1.0), reading("b--c", "r", "2022-01-31 00:00:00", 2.0)]
    rows = _run(spark, folder, rules, readings)
    assert sorted((r.rule_id, r.value) for r in rows) == [("a", 2.0), ("a--b", 1.0)]
    assert {r.alert_key for r in rows} == {"a--b--c--"}
    pairs = pa.overlapping_rule_pairs(spark, folder).collect()
    assert pairs == []


def test_null_readings_count_nowhere_and_nan_never_fires(spark, folder):
    rules = [rule_change(1, "R", True, "2022-01-30 00:00:00", {}, 0.0, ">=")]
    readings = [
        reading("s", "r", "2022-01-31 00:00:10", None),
        reading("s", "r", "2022-01-31 00:00:20", 4.0),
        reading("s", "r", "2022-01-31 00:01:10", float("nan")),
        reading("s", "r", "2022-01-31 00:02:10", None),
    ]
    write(spark, folder, "space_readings", readings)
    write(spark, folder, "rule_changes", rules)
    empty_inputs(spark, folder)
    aggs = {r.window_start.strftime("%H:%M"): r for r in pa.rule_window_aggregates(spark, folder).collect()}
    assert aggs["00:00"].n == 1 and aggs["00:00"].value == 4.0
    assert aggs["00:02"].n == 0 and aggs["00:02"].value is None and aggs["00:02"].last_ts is None
    alerts = pa.replay_alerting_as_of(spark, folder).collect()
    assert [a.window_start.strftime("%H:%M") for a in alerts] == ["00:00"]


def test_a_rule_meets_one_row_per_window_however_many_rooms_it_covers(spark, folder):
    write(spark, folder, "rule_changes", [rule_change(1, "ALL", True, "2022-01-30 00:00:00", {}, 5.0, ">=")])
    readings = [reading("HQ", f"ROOM-{i % 50}", f"2022-01-31 00:0{i % 2}:00", float(i)) for i in range(200)]
    write(spark, folder, "space_readings", readings)
    sums = matched_parts(rules_of(spark, folder), pa.readings_of(spark, folder)).collect()
    assert sorted((r.window_start.minute, r.n, r.total) for r in sums) == [(0, 100, 9900.0), (1, 100, 10000.0)]


def test_readings_outside_the_time_of_a_scope_are_not_summed_for_it(spark, folder):
    write(spark, folder, "rule_changes", [
        rule_change(1, "r", True, "2022-01-10 10:00:00", {"spaceID": "a"}, 1.0, ">="),
        rule_change(2, "r", True, "2022-01-10 10:05:00", {"spaceID": "b"}, 1.0, ">="),
    ])
    clocks = ("09:59:59", "10:00:00", "10:04:59", "10:05:00")
    write(spark, folder, "space_readings", [reading(s, "1", f"2022-01-10 {c}", 2.0) for s in "ab" for c in clocks])
    summed = rules_of(spark, folder).by_scope(pa.readings_of(spark, folder))
    found = summed.selectExpr("scope.a", "date_format(ts, 'HH:mm:ss') AS clock").collect()
    assert sorted(tuple(r) for r in found) == [("a", "10:00:00"), ("a", "10:04:59"), ("b", "10:05:00")]
