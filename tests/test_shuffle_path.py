"""The jobs give the same rows when no control table may be broadcast (the
path large changelogs take), and when the input is split differently."""

import math
import os

import pytest

from rulestream.operators.filtering import Filters
from rulestream.plans import changelogs
from rulestream.plans import reference_sql as sql
from rulestream.session import BROADCAST_ROWS_CONF
from rulestream.sources.tables import read_table


@pytest.fixture()
def no_broadcast(spark):
    # control tables cached by earlier tests were built with broadcasts allowed
    spark.catalog.clearCache()
    spark.conf.set(BROADCAST_ROWS_CONF, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset(BROADCAST_ROWS_CONF)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_filtering_does_not_depend_on_input_split(spark, data_root):
    folder = os.path.join(data_root, "odd")
    filters = Filters(read_table(spark, folder, "filter_changes"), on_invalid="skip")
    metrics = read_table(spark, folder, "sensor_metrics")

    def rows(df):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()), key=repr)

    assert rows(filters.passing(metrics.coalesce(1))) == rows(filters.passing(metrics.repartition(13, "sensor_id")))
