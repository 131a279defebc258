"""As-of window aggregates (rollup split at rule-change instants, then scope
matching) equal a brute force over raw readings, on random rule changes that
often fall inside windows."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from rulestream.operators.alerting import Rules, window_aggregates_as_of
from rulestream.sources.schemas import TABLES

BASE = dt.datetime(2022, 1, 31, tzinfo=dt.timezone.utc)
scope = st.fixed_dictionaries(
    {},
    optional={"spaceID": st.sampled_from(["s1", "s2"]), "regionID": st.sampled_from(["r1", "r2"])},
)
change = st.tuples(st.sampled_from(["A", "B"]), st.booleans(), st.integers(0, 300), scope)
reading = st.tuples(st.sampled_from(["s1", "s2"]), st.sampled_from(["r1", "r2", None]), st.integers(0, 300), st.one_of(st.none(), st.integers(0, 9)))


def _versions(changes):
    """Per rule, changes ordered by (ts, seq) with validity until the next one."""
    out = []
    for rule in {c[0] for c in changes}:
        mine = sorted(((c[2], seq, c) for seq, c in enumerate(changes) if c[0] == rule))
        for k, (t, seq, c) in enumerate(mine):
            end = mine[k + 1][0] if k + 1 < len(mine) else None
            out.append((rule, c[1], t, end, c[3]))
    return out


def _brute(changes, readings):
    groups = {}
    for rule, active, start, end, sc in _versions(changes):
        if not active or (end is not None and start >= end):
            continue
        for space, region, t, value in readings:
            if not (start <= t and (end is None or t < end)):
                continue
            if "spaceID" in sc and sc["spaceID"] != space:
                continue
            if "regionID" in sc and sc["regionID"] != region:
                continue
            key = (rule, sc.get("spaceID"), sc.get("regionID"), t // 60)
            n, total = groups.get(key, (0, 0.0))
            groups[key] = (n + (value is not None), total + (value or 0))
    return {k: (n, total if n else None) for k, (n, total) in groups.items()}


@settings(max_examples=8, deadline=None)
@given(st.lists(change, min_size=1, max_size=6), st.lists(reading, min_size=1, max_size=25))
def test_as_of_aggregates_equal_brute_force(spark, changes, readings):
    rule_rows = [
        (seq, rule, active, BASE + dt.timedelta(seconds=t), (sc, 1.0, ">=") if active else None)
        for seq, (rule, active, t, sc) in enumerate(changes)
    ]
    reading_rows = [(s, r, BASE + dt.timedelta(seconds=t), None if v is None else float(v)) for s, r, t, v in readings]
    rules = Rules(spark.createDataFrame(rule_rows, TABLES["rule_changes"]))
    aggs = window_aggregates_as_of(rules, spark.createDataFrame(reading_rows, TABLES["space_readings"]))
    got = {
        (r.rule_id, r.scope_space, r.scope_region, int((r.window_start - BASE.replace(tzinfo=None)).total_seconds()) // 60): (r.n, r.total)
        for r in aggs.collect()
    }
    want = _brute(changes, readings)
    assert got.keys() == want.keys()
    for k, (n, total) in want.items():
        assert got[k][0] == n
        assert (got[k][1] is None and total is None) or math.isclose(got[k][1], total)
    rules.release()
