"""The bucketed in-force join equals a plain interval check on random input:
open starts and ends, empty intervals, spans longer than the bucket cap (the
flat bucket), and facts far before or after every change."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulestream.operators.asof import InForce

BASE = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
hours = st.one_of(st.none(), st.integers(min_value=-200, max_value=400))
version = st.tuples(st.sampled_from(["a", "b"]), hours, hours)
fact = st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(min_value=-5000, max_value=5000)))


def _ts(h):
    return None if h is None else BASE + dt.timedelta(hours=h, minutes=7)


def _in_force(v, f):
    key, start, end = v
    fkey, at = f
    if fkey is None or at is None or key != fkey:
        return False
    if start is not None and end is not None and not start < end:
        return False
    return (start is None or start <= at) and (end is None or at < end)


@settings(max_examples=12, deadline=None)
@given(st.lists(version, min_size=1, max_size=8), st.lists(fact, min_size=1, max_size=10))
def test_in_force_join_equals_interval_check(spark, versions, facts):
    vdf = spark.createDataFrame(
        [(i, k, _ts(s), _ts(e)) for i, (k, s, e) in enumerate(versions)],
        "vid int, vkey string, valid_from timestamp, valid_to timestamp",
    )
    fdf = spark.createDataFrame([(j, k, _ts(h)) for j, (k, h) in enumerate(facts)], "fid int, fkey string, at timestamp")
    index = InForce(vdf, bucket="1 day", max_span=3)
    pairs = index.join(fdf, at=F.col("at"), key=F.col("vkey"), probes=[F.col("fkey")])
    got = sorted((r.fid, r.vid) for r in pairs.collect())
    want = sorted((j, i) for j, f in enumerate(facts) for i, v in enumerate(versions) if _in_force(v, f))
    assert got == want
    matched = {j for j, _ in want}
    anti = index.join(fdf, at=F.col("at"), key=F.col("vkey"), probes=[F.col("fkey")], how="left_anti")
    semi = index.join(fdf, at=F.col("at"), key=F.col("vkey"), probes=[F.col("fkey")], how="left_semi")
    assert sorted(r.fid for r in anti.collect()) == sorted(set(range(len(facts))) - matched)
    assert sorted(r.fid for r in semi.collect()) == sorted(matched)
    index.release()
