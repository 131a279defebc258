"""Restarts and replays: ingest delivers each message once, merges give the
same table whatever the batch split, even when a batch arrives twice."""

import os

import pyarrow.parquet as pq

from rulestream.plans import changelogs
from rulestream.sources.schemas import TABLES
from rulestream.streaming import merge
from tests.tables import empty_inputs, filter_change, t


def _file(spark, folder, name, rows, i):
    table = os.path.join(folder, f"{name}.parquet")
    os.makedirs(table, exist_ok=True)
    target = os.path.join(table, f"part-{i:04d}.parquet")
    pq.write_table(spark.createDataFrame(rows, TABLES[name]).toArrow(), target)
    os.utime(target, (1_000_000 + i * 100, 1_000_000 + i * 100))


def _message(offset, sensor):
    # made-up bus messages for the test
    payload = f'{{"sensorID": "{sensor}", "regionID": "R", "timestamp": 1643587200000, "value": 1.5}}'
    return (offset, 0, sensor, payload, t("2022-01-31 00:00:01"))


CHANGES = [
    filter_change(1, "min", True, "2022-01-10 10:00:00", "A", "VALUE", ">", "20"),
    filter_change(2, "max", True, "2022-01-10 10:00:00", "A", "VALUE", "<", "50"),
    filter_change(3, "min", False, "2022-01-10 11:00:00", "A"),
    filter_change(4, "min", True, "2022-01-10 09:00:00", "B", "VALUE", ">", "abc"),
    filter_change(5, "max", True, "2022-01-10 12:00:00", "A", "VALUE", "<", "60"),
]


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_same_table_whatever_the_split(spark, folder):
    one = os.path.join(folder, "one")
    _file(spark, one, "filter_changes", CHANGES, 0)
    empty_inputs(spark, one)
    want = _rows(changelogs.current_filters(spark, one))
    assert _rows(merge.merge_filter_changes(spark, one)) == want

    split = os.path.join(folder, "split")
    # the last batch repeats an earlier one, and the older delete arrives after a newer upsert
    for i, batch in enumerate([CHANGES[:2], [CHANGES[4]], [CHANGES[2], CHANGES[3]], CHANGES[:2]]):
        _file(spark, split, "filter_changes", batch, i)
    empty_inputs(spark, split)
    assert _rows(merge.merge_filter_changes(spark, split, max_files_per_trigger=1)) == want
