"""What edits of alert rules did, and which rules are still to be written.

:func:`impact` compares every rule change with the version it replaced, over
the readings of the time it was in force. :func:`room_thresholds` finds, for
rooms without a rule of their own, the threshold their history suggests.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.functions.checks import threshold_check
from rulestream.functions.timecols import bucket_of
from rulestream.operators import changelog as cl
from rulestream.operators.alerting import Rules, changed_windows, rollup, whole_windows
from rulestream.operators.sizing import counted_broadcast, materialize

CHECKED = ["is_active", "scope_space", "scope_region", "operator", "threshold"]


class Trials(Rules):
    """Rule versions as given, instead of those of a changelog."""

    def __init__(self, versions: DataFrame, *, bucket: str | int = "1 day") -> None:
        self.bucket = bucket
        self._versions, self._index, self._active, self._partial = versions, None, None, {}


def with_previous(rules: Rules) -> DataFrame:
    """Every version next to the one before it: ``previous_seq`` and the
    ``previous_`` form of ``CHECKED``, NULL for the first of a rule."""
    hour = bucket_of("ts", cl.HOUR_MICROS)
    return cl.neighbour(rules.versions(), list(cl.RULE_IDENTITY), ["ts", "seq"], hour, ["seq", *CHECKED], "prev", "previous_")


def _kept_scope() -> Column:
    """Whether an edit left its rule's scope as it was."""
    return F.col("scope_space").eqNullSafe(F.col("previous_scope_space")) & F.col("scope_region").eqNullSafe(
        F.col("previous_scope_region")
    )


def _trials(edits: DataFrame) -> DataFrame:
    """The scopes to try over each version's time. ``rule_id`` says for whom a
    scope is tried: ``new``, ``old``, or ``both`` where the edit kept it, so
    that both are judged by the very same averages."""
    active, before = F.col("is_active"), F.coalesce("previous_is_active", F.lit(False))
    same = _kept_scope()

    def trial(side: str, when: Column, prefix: str = "") -> Column:
        scope = [F.col(prefix + c).alias(c) for c in ("scope_space", "scope_region")]
        return F.when(when, F.struct(F.lit(side).alias("rule_id"), *scope))

    sides = F.array_compact(
        F.array(
            trial("both", active & before & same),
            trial("new", active & ~(before & same)),
            trial("old", before & ~(active & same), "previous_"),
        )
    )
    return edits.select("seq", "valid_from", "valid_to", F.explode(sides).alias("t")).select(
        "seq", "valid_from", "valid_to", "t.*",
        F.lit(True).alias("is_active"), F.lit(None).cast("string").alias("operator"), F.lit(None).cast("double").alias("threshold"),
    )


def impact(rules: Rules, readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """Per rule change, in how many windows it fired and the version before it
    would have too (``kept``), or only one of them (``gained``, ``lost``).

    Only readings of the time in which the change was in force count. Windows
    compare by start, also where the edit moved the scope. Deletes fire nowhere.

    A window in which the change was in force from start to end has its full
    sums at once, so it is judged and counted where it is matched. Only windows
    of edits that moved the scope meet by start, and of those only the ones that fire.
    """
    edits = materialize(with_previous(rules), "rule_edits")
    trials = Trials(_trials(edits), bucket=rules.bucket)
    names = [c for name in ("is_active", "operator", "threshold") for c in (name, "previous_" + name)]
    moved = F.col("is_active") & F.coalesce("previous_is_active", F.lit(False)) & ~_kept_scope()
    checks = counted_broadcast(edits.select("seq", *names, moved.alias("moved")))

    def sums(side: str) -> list[Column]:
        mine = F.col("rule_id") != ("old" if side == "new" else "new")
        return [F.when(mine, F.col(c)).alias(f"{side}_{c}") for c in ("n", "total")]

    def fires(side: str, prefix: str = "") -> Column:
        value = F.when(F.col(f"{side}_n") > 0, F.col(f"{side}_total") / F.col(f"{side}_n"))
        met = threshold_check(F.col(prefix + "operator"), value, F.col(prefix + "threshold"))
        return F.coalesce(F.col(prefix + "is_active"), F.lit(False)) & met

    def judged(windows: DataFrame, meets: Column) -> DataFrame:
        """Windows that fire; ``meets`` is the start of one whose two sides are in separate rows."""
        both = [fires("new").alias("new"), fires("old", "previous_").alias("old")]
        return windows.join(checks, "seq").select("seq", meets.alias("meets"), *both).where("new or old")

    def sided(parts: DataFrame) -> DataFrame:
        return parts.select(F.col("r_seq").alias("seq"), "window_start", *sums("new"), *sums("old"))

    fired = judged(sided(whole_windows(trials, readings, size, ("r_seq",))), F.when(F.col("moved"), F.col("window_start")))
    changed = changed_windows(trials, readings, size, ("r_seq",))
    if changed is not None:
        added = [F.sum(c).alias(c) for c in ("new_n", "new_total", "old_n", "old_total")]
        merged = sided(changed).groupBy("seq", "window_start").agg(*added)
        fired = fired.unionByName(judged(merged, F.lit(None).cast("timestamp")))
    met = fired.groupBy("seq", "meets").agg(
        F.count_if("new").alias("new"), F.count_if("old").alias("old"), F.count_if(F.expr("new and old")).alias("both")
    )
    kept = F.when(F.col("meets").isNull(), F.col("both")).otherwise(F.least("new", "old"))
    counts = met.withColumn("kept", kept).groupBy("seq").agg(
        F.sum("kept").alias("kept"), F.sum(F.col("new") - F.col("kept")).alias("gained"), F.sum(F.col("old") - F.col("kept")).alias("lost")
    )
    none = F.lit(0).cast("long")
    return edits.join(counts, "seq", "left").select(
        "seq", "rule_id", "valid_from", "previous_seq", *[F.coalesce(c, none).alias(c) for c in ("kept", "gained", "lost")]
    )


def room_thresholds(current_rules: DataFrame, readings: DataFrame, share: float, size: str | int = "1 minute") -> DataFrame:
    """For each building and room that no current rule names together: its
    number of ``windows`` with an average, and as ``threshold`` the smallest of
    these averages that at most ``share`` of them exceed.

    Readings are rolled up first, so what is ranked per room is at most one
    average per window, however busy the room is.
    """
    if not 0 <= share < 1:
        raise ValueError("share must be at least 0 and under 1")
    room = ["space_id", "region_id"]
    named = current_rules.where("scope_space is not null and scope_region is not null").select(
        F.col("scope_space").alias("space_id"), F.col("scope_region").alias("region_id")
    )
    averages = (
        rollup(readings.where("space_id is not null and region_id is not null"), size)
        .where("n > 0")
        .select(*room, (F.col("total") / F.col("n")).alias("value"))
        .where(~F.isnan("value"))
    )
    per_room = Window.partitionBy(*room)
    ranked = averages.join(named.distinct(), room, "left_anti").select(
        "*",
        F.count(F.lit(1)).over(per_room).alias("windows"),
        F.row_number().over(per_room.orderBy(F.col("value").desc())).alias("place"),
    )
    above = F.floor(F.lit(Decimal(str(share))) * F.col("windows"))
    return ranked.where(F.col("place") == above + 1).select(*room, "windows", F.col("value").alias("threshold"))
