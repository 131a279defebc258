"""Rules matched in mixed ways, some scope shapes broadcast and some shuffled,
find the same readings as reference SQL, and no join key meets every reading."""

import os

import pytest
from pyspark.sql import functions as F

from rulestream.operators.alerting import COPIES, reading_probes
from rulestream.operators.sizing import split_by_size
from rulestream.plans import alerting
from rulestream.plans import reference_sql as sql
from rulestream.plans.changelogs import rules_of
from rulestream.session import BROADCAST_ROWS_CONF
from tests.compare import assert_same_rows, duck


def test_small_groups_are_broadcast_together():
    assert split_by_size({"a": 5, "b": 1, "c": 3}, 4) == (["b", "c"], ["a"])
    assert split_by_size({"a": 5}, 0) == ([], ["a"])
    assert split_by_size({}, 10) == ([], [])


@pytest.fixture()
def one_shape_broadcast(spark, data_root):
    folder = os.path.join(data_root, "odd")
    groups = rules_of(spark, folder).index().groups
    bound = min(groups.values())
    small, large = split_by_size(groups, bound)
    assert small and large
    spark.conf.set(BROADCAST_ROWS_CONF, str(bound))
    yield folder
    spark.conf.unset(BROADCAST_ROWS_CONF)


CASES = [
    (alerting.rule_scope_fanout, sql.RULE_SCOPE_FANOUT_SQL),
    (alerting.unmatched_readings, sql.UNMATCHED_READINGS_SQL),
    (alerting.replay_alerting_as_of, sql.ALERTS_AS_OF_SQL),
]


@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_mixed_joins_match_reference(spark, one_shape_broadcast, job, reference):
    assert_same_rows(job(spark, one_shape_broadcast), duck(one_shape_broadcast), reference)


def test_rules_without_a_scope_are_met_under_many_keys(spark):
    readings = spark.range(1000).select(F.lit("HQ").alias("space_id"), F.lit("R1").alias("region_id"), "id")
    (probe,) = reading_probes(["any"], readings.columns)
    sizes = [r["count"] for r in readings.groupBy(probe).count().collect()]
    assert len(sizes) == COPIES and max(sizes) < 150
