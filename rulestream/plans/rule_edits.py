"""Jobs for people who maintain alert rules: judge past edits, propose new rules."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators import rule_edits
from rulestream.operators.sizing import materialize
from rulestream.plans.changelogs import rules_of
from rulestream.session import new_run_dir
from rulestream.sources.schemas import RULE_CHANGES
from rulestream.sources.tables import read_table, write_table


def rule_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For every rule change, the alert windows it kept, gained and lost against
    leaving the rule as it was, while the change was in force."""
    return rule_edits.impact(rules_of(spark, folder), read_table(spark, folder, "space_readings"))


def propose_room_rules(
    spark: SparkSession, folder: str, share: float = 0.01, since: str | None = None, out: str | None = None
) -> DataFrame:
    """Rules for rooms that have none of their own, set to fire in at most
    ``share`` of the one-minute windows seen so far.

    The proposals are written to ``out`` as active rule changes that take effect
    at ``since`` (UTC; now if left out). Add these files to the rule changelog
    to put the rules in force. Broader rules that cover a room don't count as its own.
    """
    readings = read_table(spark, folder, "space_readings")
    found = rule_edits.room_thresholds(rules_of(spark, folder).current(), readings, share)
    last = read_table(spark, folder, "rule_changes").agg(F.max("seq")).first()[0] or 0
    run = uuid.uuid4().hex[:12]
    proposed = materialize(
        found.withColumn("seq", F.monotonically_increasing_id() + F.lit(last + 1)).select(
            "seq",
            F.concat(F.lit(f"room-{run}-"), F.col("seq") - last).alias("rule_id"),
            F.col("space_id").alias("scope_space"),
            F.col("region_id").alias("scope_region"),
            F.lit(">").alias("operator"),
            "threshold",
            "windows",
        ),
        "proposed_rules",
    )
    scope = F.create_map(F.lit("spaceID"), F.col("scope_space"), F.lit("regionID"), F.col("scope_region"))
    changes = proposed.select(
        "seq",
        "rule_id",
        F.lit(True).alias("is_active"),
        (F.lit(f"{since}+00:00").cast("timestamp") if since else F.current_timestamp()).alias("ts"),
        F.struct(scope.alias("applied_on"), "threshold", "operator").alias("description"),
    )
    write_table(changes.to(RULE_CHANGES), out or new_run_dir(spark, "rule_proposals"))
    return proposed
