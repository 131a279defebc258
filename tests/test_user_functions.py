"""User-supplied conditions and checks, as built-in Columns or pandas UDFs."""

import os

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from rulestream.functions.conditions import custom_condition
from rulestream.operators.alerting import Rules, alerts_as_of
from rulestream.operators.filtering import apply_filters
from rulestream.plans import alerting as pa
from rulestream.sources.tables import read_table


def test_pandas_condition_equals_builtin(spark, data_root):
    @pandas_udf("boolean")
    def moderate(value: pd.Series) -> pd.Series:
        """A condition written in pandas: |value| below 50 (NaN and null fail)."""
        return (value.abs() < 50).fillna(False)

    folder = os.path.join(data_root, "sf0.001")
    metrics = read_table(spark, folder, "sensor_metrics")
    changes = read_table(spark, folder, "filter_changes")
    via_pandas = apply_filters(metrics, changes, on_invalid="skip", extra=custom_condition(moderate, "value"))
    builtin = F.abs(F.col("value")) < 50
    via_builtin = apply_filters(metrics, changes, on_invalid="skip", extra=builtin)
    assert via_pandas.count() == via_builtin.count() > 0


def test_pandas_check_equals_operator_for_at_least_rules(spark, data_root):
    @pandas_udf("boolean")
    def at_least(value: pd.Series, threshold: pd.Series) -> pd.Series:
        return (value >= threshold).fillna(False)

    folder = os.path.join(data_root, "sf0.001")
    rules = Rules(read_table(spark, folder, "rule_changes"), on_invalid="skip")
    readings = pa.readings_of(spark, folder)
    custom = alerts_as_of(rules, readings, check=lambda v, t: at_least(v, t)).where(F.col("operator") == ">=")
    plain = alerts_as_of(rules, readings).where(F.col("operator") == ">=")
    key = ["rule_id", "scope_space", "scope_region", "window_start"]
    assert sorted(map(tuple, custom.select(*key).collect()), key=repr) == sorted(map(tuple, plain.select(*key).collect()), key=repr)
