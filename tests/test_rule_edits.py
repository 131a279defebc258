"""Impact of rule edits and proposed rules, against reference SQL and by hand."""

import os

import pytest

from rulestream.operators.alerting import Rules, alerts_snapshot
from rulestream.operators.changelog import validate_rule_changes, flatten_rule_changes
from rulestream.plans import reference_sql as sql
from rulestream.plans.rule_edits import propose_room_rules, rule_change_impact
from rulestream.sources.tables import read_table
from tests.compare import assert_same_rows, duck
from tests.tables import reading, rule_change, write


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_impact_matches_reference(spark, data_root, tables):
    folder = os.path.join(data_root, tables)
    assert assert_same_rows(rule_change_impact(spark, folder), duck(folder), sql.RULE_CHANGE_IMPACT_SQL)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_proposals_match_reference(spark, data_root, tables, folder):
    source = os.path.join(data_root, tables)
    rules = propose_room_rules(spark, source, out=f"{folder}/proposals")
    assert assert_same_rows(rules.drop("seq", "rule_id"), duck(source), sql.ROOM_THRESHOLDS_SQL)


def test_impact_of_each_kind_of_edit(spark, folder):
    write(spark, folder, "rule_changes", [
        rule_change(1, "r", True, "2022-01-10 10:00:00", {"spaceID": "a"}, 10.0, ">="),
        rule_change(2, "r", True, "2022-01-10 10:02:30", {"spaceID": "a"}, 20.0, ">="),
        rule_change(3, "r", True, "2022-01-10 10:05:00", {"spaceID": "b"}, 20.0, ">="),
        rule_change(4, "r", True, "2022-01-10 10:07:00", {"spaceID": "b"}, 1.0, "=>"),
        rule_change(5, "r", False, "2022-01-10 10:08:00", described=False),
        rule_change(6, "r", True, "2022-01-10 10:09:00", {}, 20.0, ">="),
        rule_change(7, "r", True, "2022-01-10 10:09:00", None, 20.0, ">="),
    ])
    write(spark, folder, "space_readings", [
        reading("a", "1", "2022-01-10 10:00:10", 15.0),
        reading("a", "1", "2022-01-10 10:02:10", 40.0),
        reading("a", "1", "2022-01-10 10:02:40", 15.0),
        reading("a", "1", "2022-01-10 10:03:10", 25.0),
        reading("a", "1", "2022-01-10 10:05:10", 25.0),
        reading("b", "1", "2022-01-10 10:06:10", 25.0),
        reading("a", "1", "2022-01-10 10:07:10", 25.0),
        reading("b", "1", "2022-01-10 10:07:20", 25.0),
        reading("b", "1", "2022-01-10 10:08:10", 30.0),
        reading("c", "1", "2022-01-10 10:09:10", 30.0),
        reading("c", None, "2022-01-10 10:10:10", None),
        reading("c", None, "2022-01-10 10:10:10", float("nan")),
    ])
    got = {r.seq: (r.previous_seq, r.kept, r.gained, r.lost) for r in rule_change_impact(spark, folder).collect()}
    assert got == {
        1: (None, 0, 2, 0),
        2: (1, 1, 0, 1),
        3: (2, 1, 1, 1),
        5: (3, 0, 0, 1),
        6: (5, 0, 0, 0),
        7: (6, 1, 0, 0),
    }


def test_proposals_are_valid_rare_and_made_once(spark, folder, data_root):
    readings = [reading("a", "1", f"2022-01-10 10:{m:02d}:00", float(m)) for m in range(50)]
    readings += [reading("a", "2", "2022-01-10 10:00:00", 7.0), reading("a", None, "2022-01-10 10:00:00", 7.0)]
    readings += [reading("b", "1", "2022-01-10 10:00:00", float("nan")), reading("b", "2", "2022-01-10 10:00:00", 1.0)]
    changes = [
        rule_change(7, "own", True, "2022-01-10 00:00:00", {"spaceID": "b", "regionID": "2"}, 1.0, ">"),
        rule_change(8, "broad", True, "2022-01-10 00:00:00", {"spaceID": "a"}, 1.0, ">"),
    ]
    write(spark, folder, "space_readings", readings)
    write(spark, folder, "rule_changes", changes)
    rules = propose_room_rules(spark, folder, share=0.1, since="2022-01-11 00:00:00", out=f"{folder}/new")
    got = {(r.scope_space, r.scope_region): (r.threshold, r.windows) for r in rules.collect()}
    assert got == {("a", "1"): (44.0, 50), ("a", "2"): (7.0, 1)}

    new = spark.read.parquet(f"{folder}/new")
    assert validate_rule_changes(flatten_rule_changes(new)).where("not valid").count() == 0
    assert new.where("seq <= 8 or rule_id in ('own', 'broad')").count() == 0
    fired = alerts_snapshot(Rules(new).current(), read_table(spark, folder, "space_readings"))
    assert fired.groupBy("scope_region").count().collect() == [("1", 5)]

    new.write.mode("append").parquet(f"{folder}/rule_changes.parquet")
    assert propose_room_rules(spark, folder, share=0.1).isEmpty()


def test_empty_tables(spark, folder):
    write(spark, folder, "space_readings", [])
    write(spark, folder, "rule_changes", [])
    assert rule_change_impact(spark, folder).isEmpty()
    assert propose_room_rules(spark, folder).isEmpty()


def test_impact_counts_whole_windows_without_shuffling_them(spark, folder):
    write(spark, folder, "rule_changes", [
        rule_change(1, "r", True, "2022-01-10 10:00:00", {"spaceID": "a"}, 10.0, ">="),
        rule_change(2, "r", True, "2022-01-10 10:02:00", {"spaceID": "a"}, 20.0, ">="),
    ])
    write(spark, folder, "space_readings", [reading("a", "1", f"2022-01-10 10:0{m}:10", 15.0) for m in range(4)])
    impact = rule_change_impact(spark, folder)
    assert sorted((r.seq, r.kept, r.gained, r.lost) for r in impact.collect()) == [(1, 0, 2, 0), (2, 0, 0, 2)]
    shuffles = [line for line in impact._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hash" in line]
    assert shuffles and not any("seq#" in line and "window_start#" in line for line in shuffles)
