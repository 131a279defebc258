"""Builds small input tables for tests, with the declared schemas."""

from __future__ import annotations

import datetime as dt
import os

from rulestream.sources.schemas import TABLES

UTC = dt.timezone.utc


def t(text: str) -> dt.datetime:
    """'2022-01-10 10:35:00' (UTC) as an aware datetime."""
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def write(spark, folder: str, name: str, rows: list[tuple]) -> str:
    path = os.path.join(folder, f"{name}.parquet")
    spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode("overwrite").parquet(path)
    return path


def metric(sensor, region, ts, value, data_type="TEMPERATURE"):
    return (sensor, region, t(ts) if isinstance(ts, str) else ts, data_type, value)


def filter_change(seq, filter_id, active, ts, region, kind=None, op=None, operand=None):
    desc = None if kind is None and op is None and operand is None else (kind, op, operand)
    return (seq, filter_id, active, t(ts), region, desc)


def reading(space, region, ts, value):
    return (space, region, t(ts) if isinstance(ts, str) else ts, value)


def rule_change(seq, rule_id, active, ts, scope=None, threshold=None, op=None, described=True):
    desc = (scope, threshold, op) if described else None
    return (seq, rule_id, active, t(ts), desc)


# A hand-built filtering example: filter changes on 2022-01-10 and eleven metrics.
DEMO_FILTERS = [
    filter_change(1, "GT_VALUE", True, "2022-01-10 10:00:00", "B", "VALUE", ">=", "20"),
    filter_change(2, "AFTER_TIME", True, "2022-01-10 10:00:00", "A", "TIMESTAMP", "AFTER", "10:40:00"),
    filter_change(3, "GT_VALUE", True, "2022-01-10 10:00:00", "A", "VALUE", ">", "20"),
    filter_change(4, "GT_VALUE", False, "2022-01-10 11:00:00", "A"),
]
DEMO_METRICS = [
    metric("01", "A", "2022-01-10 10:35:00", 21.0),
    metric("11", "B", "2022-01-10 10:35:00", 15.0),
    metric("01", "A", "2022-01-10 10:40:00", 22.0),
    metric("11", "B", "2022-01-10 10:40:00", 15.0),
    metric("01", "A", "2022-01-10 10:45:00", 20.0),
    metric("11", "B", "2022-01-10 10:45:00", 15.0),
    metric("01", "A", "2022-01-10 10:50:00", 22.0),
    metric("01", "A", "2022-01-10 11:30:00", 18.0),
    metric("11", "B", "2022-01-10 11:30:00", 25.0),
    metric("01", "A", "2022-01-10 11:35:00", 21.0),
    metric("01", "A", "2022-01-10 11:40:00", 15.0),
]

# A hand-built alerting example: three rooms, one reading each per 30 s, and three rules.
_DEMO_COUNTS = [
    ("00:00:00", 3, 23, 3), ("00:00:30", 3, 23, 3), ("00:01:00", 3, 23, 3), ("00:01:30", 6, 25, 3),
    ("00:02:00", 7, 26, 3), ("00:02:30", 7, 26, 3), ("00:03:00", 7, 26, 3), ("00:03:30", 8, 25, 3),
]
DEMO_READINGS = [
    row
    for clock, r1, r2, r55 in _DEMO_COUNTS
    for row in (
        reading("BUILDING-1", "ROOM-1", f"2022-01-31 {clock}", float(r1)),
        reading("BUILDING-1", "ROOM-2", f"2022-01-31 {clock}", float(r2)),
        reading("BUILDING-2", "ROOM-55", f"2022-01-31 {clock}", float(r55)),
    )
]
DEMO_RULES = [
    rule_change(1, "RULE-1", True, "2022-01-30 00:00:00", {"spaceID": "BUILDING-1", "regionID": "ROOM-1"}, 5.0, ">="),
    rule_change(2, "RULE-2", True, "2022-01-30 00:00:00", {"spaceID": "BUILDING-1"}, 10.0, ">="),
    rule_change(3, "RULE-3", True, "2022-01-30 00:00:00", {"spaceID": "BUILDING-2", "regionID": "ROOM-55"}, 2.0, ">="),
]


def empty_inputs(spark, folder: str) -> None:
    for name in TABLES:
        if not os.path.exists(os.path.join(folder, f"{name}.parquet")):
            write(spark, folder, name, [])
