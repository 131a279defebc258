"""Changelogs of filters and rules: flatten, deduplicate, validate, compact.

A changelog is an append-only table of upserts (``is_active`` true) and deletes
(``is_active`` false). ``seq`` is the arrival order; rows with equal ``seq`` are
repeated deliveries of one change. Identity is ``(region_id, filter_id)`` for
filters and ``rule_id`` for rules.

Two readings of a changelog exist:

* *current* state: per identity the change with the highest ``seq`` decides,
  deletes remove (what a job sees after every change has arrived);
* *versions* in event time: per identity, changes ordered by ``(ts, seq)`` are
  in force from their ``ts`` until the next change's ``ts`` (half-open).

Active changes with an invalid descriptor are reported by the validators and,
when skipped, leave the previous version in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.functions.checks import RULE_OPERATORS
from rulestream.functions.conditions import TIME_OPERATOR, VALUE_OPERATORS
from rulestream.functions.keys import alert_key
from rulestream.functions.timecols import bucket_of


class InvalidChanges(ValueError):
    """Active changes whose descriptors cannot be applied."""


# A VALUE operand: a decimal number (optional sign, fraction, exponent) or
# NaN / Infinity / +Infinity / -Infinity, surrounded by optional white space.
VALUE_OPERAND_PATTERN = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"
# A TIMESTAMP operand: h:mm:ss or hh:mm:ss, hour 0-23.
CLOCK_PATTERN = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

FILTER_IDENTITY = ("region_id", "filter_id")
RULE_IDENTITY = ("rule_id",)


# ---------------------------------------------------------------- flattening


def flatten_filter_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ``seq``, descriptor fields as top-level columns."""
    return changes.dropDuplicates(["seq"]).select(
        "seq",
        "region_id",
        "filter_id",
        "is_active",
        "ts",
        F.col("description").isNotNull().alias("has_description"),
        F.col("description.filter_type").alias("filter_type"),
        F.col("description.operator").alias("operator"),
        F.col("description.value").alias("operand"),
    )


def flatten_rule_changes(changes: DataFrame) -> DataFrame:
    """One row per distinct ``seq``; scope values under spaceID / regionID.

    ``has_description`` and ``applied_on`` are kept for validation and audits.
    """
    scope = F.col("description.applied_on")
    return changes.dropDuplicates(["seq"]).select(
        "seq",
        "rule_id",
        "is_active",
        "ts",
        F.col("description").isNotNull().alias("has_description"),
        scope.alias("applied_on"),
        F.try_element_at(scope, F.lit("spaceID")).alias("scope_space"),
        F.try_element_at(scope, F.lit("regionID")).alias("scope_region"),
        F.col("description.operator").alias("operator"),
        F.col("description.threshold").alias("threshold"),
    )


def rule_scope_keys(applied_on: Column, has_description: Column) -> Column:
    """All keys of the scope in code-point order; empty for a null scope,
    NULL when the rule has no description at all."""
    keys = F.array_sort(F.map_keys(F.coalesce(applied_on, F.create_map().cast("map<string,string>"))))
    return F.when(has_description, keys)


# ---------------------------------------------------------------- validation


def _bad(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(True))


def filter_change_reason(
    is_active: Column, has_description: Column, filter_type: Column, operator: Column, operand: Column
) -> Column:
    """First failing check of an active filter change, NULL when valid."""
    is_value = filter_type == "VALUE"
    is_time = filter_type == "TIMESTAMP"
    bad_type = _bad(~(is_value | is_time))
    bad_operator = _bad(
        F.when(is_value, ~operator.isin(*VALUE_OPERATORS)).otherwise(operator != TIME_OPERATOR)
    )
    bad_operand = _bad(
        F.when(is_value, ~operand.rlike(VALUE_OPERAND_PATTERN)).otherwise(~operand.rlike(CLOCK_PATTERN))
    )
    return (
        F.when(~is_active, F.lit(None).cast("string"))
        .when(~has_description, "no_description")
        .when(bad_type, "bad_type")
        .when(bad_operator, "bad_operator")
        .when(bad_operand, "bad_operand")
    )


def validate_filter_changes(flat: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason`` to flattened filter changes."""
    reason = filter_change_reason(
        F.col("is_active"),
        F.col("has_description"), F.col("filter_type"), F.col("operator"), F.col("operand")
    )
    return flat.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def rule_change_reason(
    is_active: Column, has_description: Column, operator: Column, threshold: Column, applied_on: Column
) -> Column:
    """First failing check of an active rule change, NULL when valid."""

    def null_under(key: str) -> Column:
        return F.coalesce(
            F.map_contains_key(applied_on, F.lit(key)) & F.try_element_at(applied_on, F.lit(key)).isNull(),
            F.lit(False),
        )

    return (
        F.when(~is_active, F.lit(None).cast("string"))
        .when(~has_description, "no_description")
        .when(_bad(~operator.isin(*RULE_OPERATORS)), "bad_operator")
        .when(threshold.isNull(), "no_threshold")
        .when(null_under("spaceID") | null_under("regionID"), "null_scope_value")
    )


def validate_rule_changes(flat: DataFrame) -> DataFrame:
    """Adds ``valid`` and ``reason`` to flattened rule changes."""
    reason = rule_change_reason(
        F.col("is_active"),
        F.col("has_description"),
        F.col("operator"),
        F.col("threshold"),
        F.col("applied_on"),
    )
    return flat.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())


def accept_valid(validated: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Keep the changes that may act.

    ``on_invalid="fail"`` raises :class:`InvalidChanges` when any active change
    is invalid (one small aggregate over the changelog); ``"skip"`` ignores
    them, so the version before stays in force.
    """
    if on_invalid not in ("fail", "skip"):
        raise ValueError("on_invalid must be 'fail' or 'skip'")
    if on_invalid == "fail":
        bad = validated.where(~F.col("valid")).agg(
            F.count(F.lit(1)).alias("n"), F.min("seq").alias("first_seq")
        ).first()
        if bad["n"]:
            raise InvalidChanges(
                f"{bad['n']} invalid active change(s), the first at seq {bad['first_seq']}; "
                "use on_invalid='skip' to ignore them"
            )
    return validated.where(F.col("valid")).drop("valid", "reason")


# ---------------------------------------------------------------- typing


def typed_filters(valid: DataFrame) -> DataFrame:
    """Adds parsed operands: ``x`` (double) for VALUE, ``cutoff_ms`` for TIMESTAMP.

    A delete is valid whatever its descriptor says, so an operand that cannot be
    read gives NULL.
    """
    trimmed = F.regexp_replace(F.col("operand"), r"^\s+|\s+$", "")
    parts = F.split(F.col("operand"), ":")
    cutoff = (
        parts.getItem(0).cast("int") * 3_600_000
        + parts.getItem(1).cast("int") * 60_000
        + parts.getItem(2).cast("int") * 1_000
    )
    return valid.withColumn(
        "x", F.when(F.col("filter_type") == "VALUE", trimmed.try_cast("double"))
    ).withColumn(
        "cutoff_ms",
        F.when((F.col("filter_type") == "TIMESTAMP") & F.col("operand").rlike(CLOCK_PATTERN), cutoff.cast("long")),
    )


# ---------------------------------------------------------------- compaction


def latest_per_identity(changes: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """The change with the highest ``seq`` per identity, deletes included.

    A hash aggregate of ``max_by(row, seq)``: partial aggregation on each
    task collapses a busy identity before the shuffle.
    """
    rest = [c for c in changes.columns if c not in identity]
    latest = F.max_by(F.struct(*rest), "seq").alias("_latest")
    return changes.groupBy(*identity).agg(latest).select(*identity, "_latest.*")


def current(changes: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """Identities whose latest change is an upsert: the state in force now."""
    return latest_per_identity(changes, identity).where("is_active")


HOUR_MICROS = 3_600_000_000


def neighbour(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    bucket: Column,
    values: list[str],
    direction: str,
    prefix: str,
) -> DataFrame:
    """Adds ``prefix + value`` for each of ``values``: the value of the next
    (``direction="next"``) or previous (``"prev"``) row of the same ``keys`` in
    ``order``; NULL at the end.

    ``bucket`` must not decrease along ``order`` (for example the hour of
    ``ts`` when ordering by ``(ts, seq)``). Rows are ordered only within a
    ``(keys, bucket)`` group, so a key with a huge share of the rows is spread
    over many tasks; a small table of each group's first and last row links
    neighbouring groups.
    """
    b = "_nb_bucket"
    data = df.withColumn(b, bucket)
    inner = Window.partitionBy(*keys, b).orderBy(*order)
    fn = F.lead if direction == "next" else F.lag
    edge_fn = F.min_by if direction == "next" else F.max_by
    row = F.struct(*[F.col(c) for c in values])
    ordering = F.struct(*[F.col(c) for c in order])
    data = data.withColumn("_nb_row", fn(row, 1).over(inner)).withColumn(
        "_nb_edge", fn(F.lit(1), 1).over(inner).isNull()
    )
    edges = data.groupBy(*keys, b).agg(edge_fn(row, ordering).alias("_nb_first"))
    across = Window.partitionBy(*keys).orderBy(b)
    edges = edges.withColumn("_nb_other", fn("_nb_first", 1).over(across)).select(
        *[F.col(k).alias("_nb_k_" + k) for k in keys], F.col(b).alias("_nb_kb"), "_nb_other"
    )
    cond = F.col(b) == F.col("_nb_kb")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col("_nb_k_" + k))
    joined = data.join(edges, cond, "left")
    picked = F.when(F.col("_nb_edge"), F.col("_nb_other")).otherwise(F.col("_nb_row"))
    out = joined.withColumn("_nb_pick", picked)
    for v in values:
        out = out.withColumn(prefix + v, F.col("_nb_pick." + v))
    return out.drop(b, "_nb_row", "_nb_edge", "_nb_kb", "_nb_other", "_nb_pick", *["_nb_k_" + k for k in keys])


def _hour(ts: str = "ts") -> Column:
    return bucket_of(ts, HOUR_MICROS)


def versions(changes: DataFrame, identity: tuple[str, ...]) -> DataFrame:
    """Every change as a version ``[valid_from, valid_to)`` in event time.

    Per identity, changes ordered by ``(ts, seq)``; ``valid_to`` is the next
    change's ``ts`` (NULL for the last). Deletes stay, as versions in which the
    identity is absent.
    """
    nxt = neighbour(changes, list(identity), ["ts", "seq"], _hour("ts"), ["ts"], "next", "_next_")
    return nxt.withColumn("valid_from", F.col("ts")).withColumnRenamed("_next_ts", "valid_to").select(
        *changes.columns, "valid_from", "valid_to"
    )


def with_alert_key(df: DataFrame) -> DataFrame:
    return df.withColumn("alert_key", alert_key("rule_id", "scope_space", "scope_region"))


# ---------------------------------------------------------------- audits


SEQ_BUCKET = 1_000_000


def _previous(valid: DataFrame, identity: tuple[str, ...], values: list[str]) -> DataFrame:
    seq = F.col("seq")
    bucket = ((seq - F.pmod(seq, F.lit(SEQ_BUCKET))) / F.lit(SEQ_BUCKET)).cast("long")
    return neighbour(valid, list(identity), ["seq"], bucket, values, "prev", "_prev_")


def ineffective_filter_changes(valid: DataFrame) -> DataFrame:
    """Changes that changed nothing, replayed per identity in ``seq`` order."""
    prev = _previous(valid, FILTER_IDENTITY, ["is_active", "filter_type", "operator", "operand"])
    prev_active = F.col("_prev_is_active")
    same = (
        F.col("_prev_filter_type").eqNullSafe(F.col("filter_type"))
        & F.col("_prev_operator").eqNullSafe(F.col("operator"))
        & F.col("_prev_operand").eqNullSafe(F.col("operand"))
    )
    kind = (
        F.when(~F.col("is_active") & F.coalesce(~prev_active, F.lit(True)), "unknown_delete")
        .when(F.col("is_active") & F.coalesce(prev_active, F.lit(False)) & same, "same_as_current")
    )
    return prev.select("seq", "region_id", "filter_id", kind.alias("kind")).where(F.col("kind").isNotNull())


def _scope_entries(applied_on: Column) -> Column:
    return F.array_sort(F.map_entries(F.coalesce(applied_on, F.create_map().cast("map<string,string>"))))


def ineffective_rule_changes(valid: DataFrame) -> DataFrame:
    """Rule changes that changed nothing; scopes compare as whole maps
    (null equal to empty) and NaN thresholds equal NaN."""
    with_entries = valid.withColumn("_entries", _scope_entries(F.col("applied_on")))
    prev = _previous(with_entries, RULE_IDENTITY, ["is_active", "_entries", "operator", "threshold"])
    prev_active = F.col("_prev_is_active")
    same = (
        F.col("_prev__entries").eqNullSafe(F.col("_entries"))
        & F.col("_prev_operator").eqNullSafe(F.col("operator"))
        & F.col("_prev_threshold").eqNullSafe(F.col("threshold"))
    )
    kind = (
        F.when(~F.col("is_active") & F.coalesce(~prev_active, F.lit(True)), "unknown_delete")
        .when(F.col("is_active") & F.coalesce(prev_active, F.lit(False)) & same, "same_as_current")
    )
    return prev.select("seq", "rule_id", kind.alias("kind")).where(F.col("kind").isNotNull())
