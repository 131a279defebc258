"""Laws of the changelog tables on the small copy full of odd rows."""

import os

import pytest
from pyspark.sql import functions as F

from rulestream.operators.alerting import Rules
from rulestream.plans import changelogs


@pytest.mark.parametrize("job,identity", [(changelogs.filter_versions, ["region_id", "filter_id"]), (changelogs.rule_versions, ["rule_id"])])
def test_versions_chain_without_gaps(spark, data_root, job, identity):
    rows = job(spark, os.path.join(data_root, "odd")).collect()
    chains = {}
    for r in rows:
        chains.setdefault(tuple(r[k] for k in identity), []).append(r)
    for versions in chains.values():
        versions.sort(key=lambda r: (r.valid_from, r.seq))
        for a, b in zip(versions, versions[1:]):
            assert a.valid_to == b.valid_from
            assert a.valid_from <= a.valid_to
        assert versions[-1].valid_to is None


def test_replaying_the_compacted_changelog_gives_the_same_rules(spark, data_root):
    folder = os.path.join(data_root, "odd")
    compacted = changelogs.compact_rule_changelog(spark, folder)
    # rebuild changelog rows from the compacted table: scopes as maps again
    scope = F.map_from_entries(
        F.filter(
            F.array(
                F.struct(F.lit("spaceID").alias("key"), F.col("scope_space").alias("value")),
                F.struct(F.lit("regionID").alias("key"), F.col("scope_region").alias("value")),
            ),
            lambda e: e["value"].isNotNull(),
        )
    )
    description = F.when(F.col("is_active"), F.struct(scope.alias("applied_on"), "threshold", "operator"))
    replay = compacted.select("seq", "rule_id", "is_active", "ts", description.alias("description"))
    again = Rules(replay).current().select("rule_id", "seq", "scope_space", "scope_region", "operator", "threshold")
    want = changelogs.current_rules(spark, folder).select("rule_id", "seq", "scope_space", "scope_region", "operator", "threshold")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
