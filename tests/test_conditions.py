"""Truth tables of the filter conditions and rule checks."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulestream.functions import conditions as C
from rulestream.functions.checks import threshold_check
from tests.tables import t

NAN = float("nan")
# value: (>, <, ==, <=, >=, !=) against operand 20
TABLE = {
    19.999: "FTFTFT",
    19.9995: "FTTTTF",
    20.0: "FFTTTF",
    20.0005: "TFTTTF",
    20.001: "TFFFTT",
    NAN: "FFFFFT",
}


def test_value_truth_table(spark):
    df = spark.createDataFrame([(v,) for v in TABLE], "value double")
    ops = [">", "<", "==", "<=", ">=", "!="]
    rows = df.select("value", *[C.value_condition(op, 20.0).alias(op) for op in ops]).collect()
    for r in rows:
        key = next(k for k in TABLE if (math.isnan(k) and math.isnan(r["value"])) or k == r["value"])
        got = "".join("T" if r[op] else "F" for op in ops)
        assert got == TABLE[key], (r["value"], got)


def test_null_value_never_qualifies(spark):
    df = spark.createDataFrame([(None,)], "value double")
    for op in [">", "<", "==", "<=", ">=", "!="]:
        assert df.where(C.value_condition(op, 20.0)).count() == 0


def test_after_is_strict_daily_cutoff(spark):
    cases = {
        "2022-01-10 10:40:00.001": True,
        "2022-01-11 23:59:59.999": True,
        "2022-01-10 10:39:59.999": False,
        "2022-01-10 10:40:00": False,
        "2022-01-10 10:40:00.000900": False,
        "2022-01-11 00:00:00": False,
    }
    df = spark.createDataFrame([(t(k), v) for k, v in cases.items()], "ts timestamp, want boolean")
    got = df.select("want", C.time_of_day_after("10:40:00").alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got)


def test_clock_parsing_rejects_bad_times():
    assert C.clock_ms("9:05:07") == ((9 * 60 + 5) * 60 + 7) * 1000
    for bad in ["25:00:00", "10:40", "10:60:00", "aa:bb:cc"]:
        with pytest.raises(ValueError):
            C.clock_ms(bad)


def test_threshold_check_is_exact_and_nan_never_fires(spark):
    rows = [(19.9995, ">=", 20.0, False), (20.0, ">=", 20.0, True), (NAN, "<", 1.0, False), (1.0, "<", NAN, False), (5.0, "<=", 5.0, True)]
    df = spark.createDataFrame(rows, "value double, op string, threshold double, want boolean")
    got = df.select("want", threshold_check(F.col("op"), F.col("value"), F.col("threshold")).alias("got")).collect()
    assert all(r["got"] == r["want"] for r in got)


TREE = ("or", ("and", ("value", ">=", 18.0), ("value", "<=", 26.0)), ("not", ("after", "06:00:00")))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32)), min_size=1, max_size=12))
def test_double_negation_and_conjunction_laws(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value double")
    a = C.value_condition(">=", 1.5)
    b = C.value_condition("<", 100.0)
    ids = df.withColumn("i", F.monotonically_increasing_id())
    known = ids.where(a.isNotNull())
    assert sorted(r.i for r in known.where(~~a).collect()) == sorted(r.i for r in known.where(a).collect())
    both = {r.i for r in ids.where(a & b).collect()}
    assert both == {r.i for r in ids.where(a).collect()} & {r.i for r in ids.where(b).collect()}
