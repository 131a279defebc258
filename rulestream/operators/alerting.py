"""Rule-driven alerting: readings grouped by rule scopes into event-time windows.

A rule's scope (``applied_on``) may name a building (``spaceID``) and a room
(``regionID``); an absent key matches anything, and the scope, not the reading,
defines the grouping key. A window fires when the average of its non-null
readings meets the rule's ``operator`` and ``threshold`` exactly.

Scale design. Readings are first summed per window and scope that some rule
names, with partial aggregation on each task before the shuffle. The rules are
joined to these sums, so a rule meets one row per window, however many rooms it
covers, and its windows need no further shuffle. Matching is an equi join on a scope key: a rule's key is
its shape (building and room, building only, room only, neither) with the ids
it names, and each row probes the key every present shape would give it, so
no theta join is needed. Shapes with few rules are broadcast together; the
others are shuffled, and rules without a scope then answer to ``COPIES`` keys,
so that no key meets every reading.
In ``as_of`` mode the sums meet the rule versions in force for their whole
window. A version that starts or ends inside a window takes the sums of the
whole minutes and seconds it was in force, and single readings only of the
seconds in which it starts and ends.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.functions.checks import RULE_OPERATORS, threshold_check
from rulestream.functions.keys import alert_key
from rulestream.functions.timecols import interval_micros, window_end, window_start
from rulestream.operators import changelog as cl
from rulestream.operators.asof import InForce
from rulestream.operators.sizing import broadcast_if_small, materialize, pin, split_by_size
from rulestream.session import broadcast_rows

READING_COLUMNS = ["space_id", "region_id", "ts", "reading"]
ALERT_COLUMNS = [
    "rule_id",
    "scope_space",
    "scope_region",
    "alert_key",
    "window_start",
    "window_end",
    "ts",
    "value",
    "n",
    "operator",
    "threshold",
]
AGGREGATE_COLUMNS = [
    "rule_id",
    "scope_space",
    "scope_region",
    "window_start",
    "window_end",
    "n",
    "total",
    "value",
    "last_ts",
]

# Keys over which a rule is copied where many readings or rules would share one.
COPIES = 16

# Scope shapes, and for each the reading columns its rules compare.
SHAPES = {
    "space_room": ("space_id", "region_id"),
    "space": ("space_id", None),
    "room": (None, "region_id"),
    "any": (None, None),
}


def _scope_key(shape: Column, space: Column, region: Column) -> Column:
    return F.struct(shape.alias("s"), space.alias("a"), region.alias("b"))


def rule_scope_key() -> Column:
    """Join key of a rule version: its shape and the ids it names ('' if absent)."""
    return _scope_key(F.col("r_shape"), F.coalesce("r_space", F.lit("")), F.coalesce("r_region", F.lit("")))


def copied_scope_key() -> Column:
    """As :func:`rule_scope_key`, but a rule without a scope takes ``COPIES`` rows, each with its own key."""
    copies = F.array(*[_scope_key(F.col("r_shape"), F.lit(str(i)), F.lit("")) for i in range(COPIES)])
    return F.explode(F.when(F.col("r_shape") == "any", copies).otherwise(F.array(rule_scope_key())))


def reading_probes(shapes: Iterable[str], spread: list[str] | None = None) -> list[Column]:
    """One probe per scope shape: the key a rule of that shape covering the
    reading would have. A NULL id never equals a named scope. ``spread`` names
    the columns that choose one of the copies of a rule without a scope."""
    copy = F.lit("") if spread is None else F.pmod(F.xxhash64(*spread), F.lit(COPIES)).cast("string")
    out = []
    for shape in sorted(shapes):
        space_col, region_col = SHAPES[shape]
        space = F.col(space_col) if space_col else copy if shape == "any" else F.lit("")
        out.append(_scope_key(F.lit(shape), space, F.col(region_col) if region_col else F.lit("")))
    return out


def scope_probe(spread: str | None = None) -> Column:
    """The ``scope`` of a row as a join key, which rules of that scope equal.
    ``spread`` chooses one of the copies of a rule without a scope."""
    if spread is None:
        return F.col("scope")
    (copy,) = reading_probes(["any"], [spread])
    return F.when(F.col("scope.s") == "any", copy).otherwise(F.col("scope"))


def by_scope(facts: DataFrame, rules: DataFrame, shapes: dict[str, int]) -> DataFrame:
    """Facts with ``space_id`` and ``region_id`` once for each ``scope`` that
    covers them. ``shapes`` counts the rules per scope shape; if they are few,
    scopes that no rule names are left out. Where rules are versions, so are facts
    from before a scope's first version or after its last."""
    scoped = facts.withColumn("scope", F.explode(F.array(*reading_probes(shapes or SHAPES))))
    if not 0 < sum(shapes.values()) <= broadcast_rows(facts.sparkSession):
        return scoped
    named = rules.select(rule_scope_key().alias("named"), *[c for c in ("valid_from", "valid_to") if c in rules.columns])
    if "valid_from" not in named.columns:
        return scoped.join(F.broadcast(named.distinct()), F.col("scope") == F.col("named"), "left_semi")
    # A bound stays open if it is open for any version.
    since = F.when(F.count("valid_from") == F.count(F.lit(1)), F.min("valid_from")).alias("since")
    until = F.when(F.count("valid_to") == F.count(F.lit(1)), F.max("valid_to")).alias("until")
    used = (F.col("since").isNull() | (F.col("ts") >= F.col("since"))) & (F.col("until").isNull() | (F.col("ts") < F.col("until")))
    return scoped.join(F.broadcast(named.groupBy("named").agg(since, until)), (F.col("scope") == F.col("named")) & used, "left_semi")


def scope_shape(space: Column, region: Column) -> Column:
    """Which of the four scope shapes a rule has, from the ids it names."""
    return (
        F.when(space.isNotNull() & region.isNotNull(), "space_room")
        .when(space.isNotNull(), "space")
        .when(region.isNotNull(), "room")
        .otherwise("any")
    )


def prefixed(df: DataFrame) -> DataFrame:
    """Rule columns renamed with an ``r_`` prefix, ready to join readings."""
    cols = [
        F.col("seq").alias("r_seq"),
        F.col("rule_id").alias("r_rule_id"),
        F.col("scope_space").alias("r_space"),
        F.col("scope_region").alias("r_region"),
        F.col("operator").alias("r_op"),
        F.col("threshold").alias("r_threshold"),
        scope_shape(F.col("scope_space"), F.col("scope_region")).alias("r_shape"),
    ]
    extra = [c for c in ("valid_from", "valid_to") if c in df.columns]
    return df.select(*cols, *extra)


class Rules:
    """A rule changelog, validated, with its versions and current state."""

    def __init__(self, changes: DataFrame, *, on_invalid: str = "fail", bucket: str | int = "1 day") -> None:
        self.validated = cl.validate_rule_changes(cl.flatten_rule_changes(changes))
        self.valid = cl.accept_valid(self.validated, on_invalid)
        self.bucket = bucket
        self._index: InForce | None = None
        self._versions: DataFrame | None = None
        self._active: DataFrame | None = None
        self._partial: dict[str | int, tuple[DataFrame, int]] = {}

    def versions(self) -> DataFrame:
        if self._versions is None:
            self._versions = cl.versions(self.valid, cl.RULE_IDENTITY)
        return self._versions

    def current(self) -> DataFrame:
        return cl.with_alert_key(cl.current(self.valid, cl.RULE_IDENTITY))

    def active(self) -> DataFrame:
        """Active versions, kept for the lookups built from them."""
        if self._active is None:
            self._active = pin(prefixed(self.versions().where("is_active")))
        return self._active

    def index(self) -> InForce:
        """Active versions in event time, prepared once for both lookups:
        matching readings by scope, and the check when a window closes."""
        if self._index is None:
            self._index = InForce(self.active(), bucket=self.bucket, group="r_shape")
        return self._index

    def release(self) -> None:
        if self._index is not None:
            self._index.release()
        if self._active is not None:
            self._active.unpersist()
        for versions, _ in self._partial.values():
            versions.unpersist()

    def by_scope(self, facts: DataFrame) -> DataFrame:
        """Facts once for each scope that covers them and that a rule names."""
        return by_scope(facts, self.active(), self.index().groups)

    def match_scopes(self, sums: DataFrame, at: Column, condition: Column) -> DataFrame:
        """Rows with a ``scope`` and the rule versions of that scope in force at ``at``."""
        index = self.index()
        small, large = split_by_size(index.groups, broadcast_rows(sums.sparkSession))
        found = index.join(sums, at=at, key=rule_scope_key(), probes=[scope_probe()], condition=condition, groups=small)
        if not large:
            return found
        probes = [scope_probe("window_start")]
        rest = index.join(sums, at=at, key=copied_scope_key(), probes=probes, condition=condition, groups=large)
        return found.unionByName(rest) if small else rest

    def match(self, facts: DataFrame, at: Column, how: str = "inner", condition: Column | None = None) -> DataFrame:
        """Facts with ``space_id``/``region_id`` against rule scopes in force at
        ``at``: ``inner`` pairs them, ``left_anti`` keeps facts without a rule."""
        index = self.index()
        small, large = split_by_size(index.groups, broadcast_rows(facts.sparkSession))

        def matched(df: DataFrame, shapes: list[str], key: Column, spread: list[str] | None) -> DataFrame:
            probes = reading_probes(shapes, spread)
            return index.join(df, at=at, key=key, probes=probes, how=how, condition=condition, groups=shapes)

        if how == "left_anti":
            rest = matched(facts, small, rule_scope_key(), None)
            return reduce(lambda df, shape: matched(df, [shape], copied_scope_key(), facts.columns), large, rest)
        if not large:
            return matched(facts, small, rule_scope_key(), None)
        found = matched(facts, large, copied_scope_key(), facts.columns)
        return found.unionByName(matched(facts, small, rule_scope_key(), None)) if small else found

    def check_at(self, facts: DataFrame, at: Column) -> DataFrame:
        """Facts with ``rule_id`` paired with that rule's version in force at ``at``."""
        return self.index().join(facts, at=at, key=F.col("r_rule_id"), probes=[F.col("rule_id")])

    def partial_windows(self, size: str | int) -> tuple[DataFrame, int]:
        """Active versions with each window they are in force in for a part
        only, and their number. A version has at most two such windows: the one
        it starts in and the one it ends in."""
        if size not in self._partial:
            found = pin(self._partial_windows(size))
            self._partial[size] = (found, found.count())
        return self._partial[size]

    def _partial_windows(self, size: str | int) -> DataFrame:
        since, until = F.col("valid_from"), F.col("valid_to")
        edges = F.array_distinct(F.array_compact(F.array(window_start(since, size), window_start(until, size))))
        at = self.active().withColumn("p_window", F.explode(edges))
        start, end = F.col("p_window"), window_end("p_window", size)
        touches = (since < end) & (until.isNull() | ((until > start) & (until > since)))
        whole = (since <= start) & (until.isNull() | (until >= end))
        return at.where(touches & ~whole).withColumn("p_key", rule_scope_key())


def scope_columns(fanned: DataFrame) -> DataFrame:
    """Name the matched rule's columns as the grouping key of an alert."""
    return fanned.withColumnRenamed("r_rule_id", "rule_id").withColumnRenamed(
        "r_space", "scope_space"
    ).withColumnRenamed("r_region", "scope_region")


# ---------------------------------------------------------------- raw matching


def fanout(rules: Rules, readings: DataFrame) -> DataFrame:
    """One row per reading and active rule version in force at its ``ts`` whose
    scope covers it."""
    joined = rules.match(readings, F.col("ts"))
    return scope_columns(joined).select(
        *READING_COLUMNS,
        "rule_id",
        "scope_space",
        "scope_region",
        alert_key("rule_id", "scope_space", "scope_region").alias("alert_key"),
    )


def unmatched(rules: Rules, readings: DataFrame) -> DataFrame:
    """Reading rows that no rule version in force at their time covers."""
    return rules.match(readings, F.col("ts"), "left_anti")


# ---------------------------------------------------------------- rollups


def in_windows(readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """Readings that have a time, with the ``window_start`` of their window."""
    return readings.where(F.col("ts").isNotNull()).withColumn("window_start", window_start("ts", size))


def rollup(readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """Readings per ``(space_id, region_id, window_start)``.

    ``rows`` counts rows, ``n`` non-null readings (NaN included), ``total``
    their sum and ``last_ts`` their latest time.
    """
    timed = readings.where(F.col("ts").isNotNull())
    return timed.groupBy("space_id", "region_id", window_start("ts", size).alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("reading").alias("n"),
        F.sum("reading").alias("total"),
        F.max(F.when(F.col("reading").isNotNull(), F.col("ts"))).alias("last_ts"),
    )


def merge_parts(fanned: DataFrame, size: str | int, carry: list[str] = ()) -> DataFrame:
    """Merge matched rollup parts per rule scope and window: counts and sums
    add, the latest time is the maximum, and value is total / n (NULL for
    n = 0). ``carry`` keeps columns fixed per rule, such as its check."""
    keys = [*PART_KEYS, *carry]
    return averaged(fanned.groupBy(*keys).agg(*_added_sums()), size, carry)


PART_KEYS = ["rule_id", "scope_space", "scope_region", "window_start"]
PART_SUMS = ["rows", "n", "total", "last_ts"]


def _reading_sums() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("reading").alias("n"),
        F.sum("reading").alias("total"),
        F.max(F.when(F.col("reading").isNotNull(), F.col("ts"))).alias("last_ts"),
    ]


def _added_sums() -> list[Column]:
    return [*[F.sum(c).alias(c) for c in ("rows", "n", "total")], F.max("last_ts").alias("last_ts")]


def whole_windows(
    rules: Rules, readings: DataFrame, size: str | int = "1 minute", carry: tuple[str, ...] = (), by: tuple[str, ...] = ()
) -> DataFrame:
    """Sums of the windows that a rule version was in force in from start to
    end, one row per version and window (and per value of the columns ``by``).
    ``carry`` keeps columns of the version (``r_seq``, ``r_op``, ``r_threshold``)."""
    sums = rules.by_scope(in_windows(readings, size)).groupBy("scope", "window_start", *by).agg(*_reading_sums())
    return scope_columns(_in_force_throughout(rules, sums, size)).select(*PART_KEYS, *by, *PART_SUMS, *carry)


def _in_force_throughout(rules: Rules, sums: DataFrame, size: str | int) -> DataFrame:
    """Sums per scope and window with each rule version in force from its start to its end."""
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") >= window_end("window_start", size))
    return rules.match_scopes(sums, F.col("window_start"), lasts)


def changed_windows(
    rules: Rules, readings: DataFrame, size: str | int = "1 minute", carry: tuple[str, ...] = (), by: tuple[str, ...] = ()
) -> DataFrame | None:
    """Sums of the windows that a rule version was in force in for a part only,
    in several rows per version and window; None if there are no such windows.

    The part is made up of whole minutes and seconds, whose readings are summed
    once per scope, and of the readings in the seconds of the change.
    """
    micros = interval_micros(size)
    finer = [s for s in ("1 minute", "1 second") if interval_micros(s) < micros and micros % interval_micros(s) == 0]
    parts = []
    for step, inner in zip([size, *finer], [*finer, None]):
        partial, changed = rules.partial_windows(step)
        if not changed:
            break
        timed = readings.where(F.col("ts").isNotNull()).withColumn("step", window_start("ts", step))
        steps = partial.select(F.col("p_key").alias("scope"), F.col("p_window").alias("step")).distinct()
        if changed <= broadcast_rows(readings.sparkSession):
            # Most readings are in no such step: leave them out before they are repeated per scope.
            timed = timed.join(F.broadcast(steps.select("step").distinct()), "step", "left_semi")
        probed = timed.withColumn("scope", F.explode(F.array(*reading_probes(rules.index().groups))))
        scoped = probed.join(broadcast_if_small(steps, changed), ["scope", "step"], "left_semi")
        since = window_start("ts", inner) if inner else F.col("ts")
        sums = scoped.groupBy("scope", "step", since.alias("since"), *by).agg(*_reading_sums())
        until = window_end("since", inner) if inner else F.timestamp_micros(F.unix_micros("since") + F.lit(1))
        same = (F.col("scope") == F.col("p_key")) & (F.col("step") == F.col("p_window"))
        in_force = (F.col("valid_from") <= F.col("since")) & (F.col("valid_to").isNull() | (until <= F.col("valid_to")))
        matched = sums.join(broadcast_if_small(partial, changed), same & in_force)
        parts.append(
            scope_columns(matched.withColumn("window_start", window_start("step", size))).select(*PART_KEYS, *by, *PART_SUMS, *carry)
        )
    return reduce(DataFrame.unionByName, parts) if parts else None


def matched_parts(
    rules: Rules, readings: DataFrame, size: str | int = "1 minute", carry: tuple[str, ...] = (), by: tuple[str, ...] = ()
) -> DataFrame:
    """Sums of readings under each rule version that covered them at their time."""
    whole, changed = whole_windows(rules, readings, size, carry, by), changed_windows(rules, readings, size, carry, by)
    return whole if changed is None else whole.unionByName(changed)


def averaged(sums: DataFrame, size: str | int, carry: list[str] = ()) -> DataFrame:
    """Sums per rule scope and window as aggregates: with the window's end, and
    the value total / n (NULL for n = 0)."""
    value = F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("value")
    return sums.select(*PART_KEYS, *carry, window_end("window_start", size).alias("window_end"), "rows", "n", "total", value, "last_ts")


def window_aggregates_as_of(rules: Rules, readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """Per rule scope and window: rows, n, total, value and last_ts of the
    readings matched by the versions in force at each reading's time.

    A version in force for a whole window is the only one of its rule there, so
    only windows in which a rule changed are merged.
    """
    whole, changed = averaged(whole_windows(rules, readings, size), size), changed_windows(rules, readings, size)
    return whole if changed is None else whole.unionByName(merge_parts(changed, size))


def fire_as_of(
    rules: Rules,
    aggregates: DataFrame,
    size: str | int = "1 minute",
    check: Callable[[Column, Column], Column] | None = None,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Alerts: aggregates with n > 0 whose value meets the active version of
    their rule in force when the window closes (``from < end <= until``)."""
    live = aggregates.where(F.col("n") > 0)
    at = F.timestamp_micros(F.unix_micros(F.col("window_end")) - F.lit(1))
    joined = rules.check_at(live, at)
    return alerts_from(joined, check, keep)


def alerts_from(
    joined: DataFrame, check: Callable[[Column, Column], Column] | None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Aggregates joined with a rule version (``r_op``, ``r_threshold``) that
    fire, as alert rows. ``check(value, threshold)`` replaces the operator;
    ``keep`` names further columns to return."""
    value, threshold = F.col("value"), F.col("r_threshold")
    fires = (
        threshold_check(F.col("r_op"), value, threshold)
        if check is None
        else F.coalesce(check(value, threshold), F.lit(False))
    )
    return joined.where(fires).select(
        "rule_id",
        "scope_space",
        "scope_region",
        alert_key("rule_id", "scope_space", "scope_region").alias("alert_key"),
        "window_start",
        "window_end",
        F.col("last_ts").alias("ts"),
        "value",
        "n",
        F.col("r_op").alias("operator"),
        F.col("r_threshold").alias("threshold"),
        *keep,
    )


ROOM = ("space_id", "region_id")


def _with_rooms(per_room: DataFrame, keys: list[str]) -> DataFrame:
    """Sums per building and room added up per ``keys``, with those that have
    non-null readings as the array ``rooms``."""
    room = F.struct(*ROOM, F.col("n").alias("room_n"), F.col("total").alias("room_total"))
    return per_room.groupBy(*keys).agg(*_added_sums(), F.collect_list(F.when(F.col("n") > 0, room)).alias("rooms"))


def alerts_by_room(rules: Rules, readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """As-of alerts, one row for each building and room of their non-null
    readings, with that room's ``room_n`` and ``room_total``.

    Readings are shuffled by window alone. The rooms of a scope and window then
    travel as one array through matching and checking, and become rows only for
    alerts, so nothing that grows with rules times readings is shuffled or written.
    """
    version = ("r_op", "r_threshold")
    timed = in_windows(readings, size).repartition("window_start")
    per_room = rules.by_scope(timed).groupBy("scope", "window_start", *ROOM).agg(*_reading_sums())
    whole = _in_force_throughout(rules, _with_rooms(per_room, ["scope", "window_start"]), size)
    whole = averaged(scope_columns(whole), size, [*version, "rooms"])
    alerts, changed = alerts_from(whole.where("n > 0"), None, ("rooms",)), changed_windows(rules, readings, size, by=ROOM)
    if changed is not None:
        merged = _with_rooms(changed.groupBy(*PART_KEYS, *ROOM).agg(*_added_sums()), PART_KEYS)
        alerts = alerts.unionByName(fire_as_of(rules, averaged(merged, size, ["rooms"]), size, keep=("rooms",)))
    return alerts.withColumn("room", F.explode("rooms")).select(*ALERT_COLUMNS, "room.*")


def alerts_as_of(
    rules: Rules,
    readings: DataFrame,
    size: str | int = "1 minute",
    check: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Historical replay: scopes as of each reading, checks as of window close.

    The version in force for a whole window is also the one that judges it.
    """
    version = ("r_op", "r_threshold")
    whole = averaged(whole_windows(rules, readings, size, version), size, version)
    alerts, changed = alerts_from(whole.where("n > 0"), check), changed_windows(rules, readings, size)
    return alerts if changed is None else alerts.unionByName(fire_as_of(rules, merge_parts(changed, size), size, check))


def explained_alerts(rules: Rules, readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """As-of alerts with the rule version that judged them, one row per version
    that scoped some of their non-null readings.

    Sums keep their version until the window is judged. A window's versions are
    those of one rule within its minute, so an alert carries a short list.
    """
    keys = ["rule_id", "scope_space", "scope_region", "window_start"]
    version = ["r_seq", "r_op", "r_threshold"]
    by_version = matched_parts(rules, readings, size, carry=tuple(version)).groupBy(*keys, *version).agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    scoped = F.struct(
        F.col("r_seq").alias("scoped_seq"),
        F.col("r_op").alias("scoped_operator"),
        F.col("r_threshold").alias("scoped_threshold"),
        F.col("n").alias("readings"),
    )
    windows = by_version.where("n > 0").groupBy(*keys).agg(
        (F.sum("total") / F.sum("n")).alias("value"), F.collect_list(scoped).alias("scoped")
    )
    closing = F.timestamp_micros(F.unix_micros(window_end("window_start", size)) - F.lit(1))
    judged = rules.check_at(windows, closing).where(threshold_check(F.col("r_op"), F.col("value"), F.col("r_threshold")))
    rows = judged.withColumn("scoped", F.explode("scoped"))
    return rows.select(
        *keys,
        "scoped.*",
        F.col("r_seq").alias("judged_seq"),
        F.col("r_op").alias("judged_operator"),
        F.col("r_threshold").alias("judged_threshold"),
        F.col("r_space").alias("judged_space"),
        F.col("r_region").alias("judged_region"),
        "value",
        (F.col("scoped.scoped_seq") != F.col("r_seq")).alias("changed"),
    )


# ---------------------------------------------------------------- snapshot


class CurrentRules:
    """Current rules (``rule_id, scope_space, scope_region, operator,
    threshold``), prepared once for matching rows and checking windows."""

    def __init__(self, current_rules: DataFrame) -> None:
        rules = prefixed(current_rules.withColumn("seq", F.lit(0).cast("long")))
        self.side = pin(rules)
        stats = self.side.groupBy("r_shape").agg(F.count(F.lit(1)).alias("c")).collect()
        self.shapes = {r["r_shape"]: r["c"] for r in stats}
        self.rows = sum(self.shapes.values())

    def match(self, parts: DataFrame) -> DataFrame:
        """Rows with ``space_id`` and ``region_id`` joined to the rules whose
        scope covers them: equi joins on the scope key, one probe per shape."""
        if not self.shapes:
            return parts.join(self.side, F.lit(False), "inner")
        small, large = split_by_size(self.shapes, broadcast_rows(parts.sparkSession))
        found = []
        for shapes, key, spread in ((small, rule_scope_key(), None), (large, copied_scope_key(), parts.columns)):
            if shapes:
                side = self.side.where(F.col("r_shape").isin(shapes)).withColumn("_rs_vkey", key)
                side = broadcast_if_small(side, sum(self.shapes[s] for s in shapes))
                probed = parts.withColumn("_rs_probe", F.explode(F.array(*reading_probes(shapes, spread))))
                found.append(probed.join(side, F.col("_rs_probe") == F.col("_rs_vkey")).drop("_rs_probe", "_rs_vkey"))
        return reduce(DataFrame.unionByName, found)

    def match_scopes(self, sums: DataFrame, spread: str = "window_start") -> DataFrame:
        """Rows with a ``scope`` joined to the rules of that scope. ``spread``
        names the column that tells rows of one scope apart."""
        if not self.shapes:
            return sums.join(self.side, F.lit(False))
        small, large = split_by_size(self.shapes, broadcast_rows(sums.sparkSession))
        found = []
        for shapes, key, probe in ((small, rule_scope_key(), scope_probe()), (large, copied_scope_key(), scope_probe(spread))):
            if shapes:
                side = self.side.where(F.col("r_shape").isin(shapes)).withColumn("_rs_vkey", key)
                side = broadcast_if_small(side, sum(self.shapes[s] for s in shapes))
                found.append(sums.join(side, probe == F.col("_rs_vkey")).drop("_rs_vkey"))
        return reduce(DataFrame.unionByName, found)

    def match_windows(self, timed: DataFrame) -> DataFrame:
        """Readings with their ``window_start`` as sums, one row per rule and window.

        Readings are summed per window and scope right away: sums per building
        and room would be nearly as many as the readings, and be shuffled once more.
        """
        sums = by_scope(timed, self.side, self.shapes).groupBy("scope", "window_start").agg(*_reading_sums())
        return self.match_scopes(sums)

    def check(self, aggregates: DataFrame) -> DataFrame:
        """Aggregates with the operator and threshold their rule has now;
        those whose rule is gone are left out."""
        side = self.side.select(F.col("r_rule_id").alias("rule_id"), "r_op", "r_threshold")
        return aggregates.join(broadcast_if_small(side, self.rows), "rule_id")

    def release(self) -> None:
        self.side.unpersist()


def window_aggregates_snapshot(current_rules: DataFrame, readings: DataFrame, size: str | int = "1 minute") -> DataFrame:
    """Aggregates of every reading under the given current rules."""
    matched = CurrentRules(current_rules).match_windows(in_windows(readings, size))
    return averaged(scope_columns(matched), size, carry=["r_op", "r_threshold"])


def alerts_snapshot(
    current_rules: DataFrame,
    readings: DataFrame,
    size: str | int = "1 minute",
    check: Callable[[Column, Column], Column] | None = None,
) -> DataFrame:
    """Replay as if every rule change arrived before any reading."""
    aggs = window_aggregates_snapshot(current_rules, readings, size).where(F.col("n") > 0)
    return alerts_from(aggs, check)


def proposed_rule(spark, applied_on: dict | None, operator: str, threshold: float, rule_id: str = "proposed") -> DataFrame:
    """A one-row current-rules table for a rule that is not deployed yet."""
    scope = applied_on or {}
    if operator not in RULE_OPERATORS:
        raise ValueError(f"operator must be one of {RULE_OPERATORS}")
    if threshold is None:
        raise ValueError("a threshold is required")
    if any(scope.get(k, "") is None for k in ("spaceID", "regionID")):
        raise ValueError("spaceID and regionID may not be null")
    return spark.createDataFrame(
        [(rule_id, scope.get("spaceID"), scope.get("regionID"), operator, float(threshold))],
        "rule_id string, scope_space string, scope_region string, operator string, threshold double",
    )



def silences(current_rules: DataFrame, readings: DataFrame, now: Column, hours: int) -> DataFrame:
    """Stretches of more than ``hours`` in which a current rule met no reading.

    Readings are first rolled up to their earliest and latest time per rule scope
    and block of that many hours: a longer gap never lies within a block.
    What remains per rule is bounded by the calendar.
    """
    seen = readings.where(F.col("ts").isNotNull() & F.col("reading").isNotNull())
    matching = CurrentRules(current_rules)
    block = window_start("ts", f"{hours} hours").alias("block")
    blocks = by_scope(seen, matching.side, matching.shapes).groupBy("scope", block).agg(F.min("ts").alias("low"), F.max("ts").alias("high"))
    met = matching.match_scopes(blocks, "block").select(F.col("r_rule_id").alias("rule_id"), "low", "high")
    rules = current_rules.where(F.col("ts") < now).select("rule_id", "scope_space", "scope_region", F.col("ts").alias("since"))
    times = (
        met.join(rules, "rule_id")
        .where((F.col("high") > F.col("since")) & (F.col("low") < now))
        .select("rule_id", "scope_space", "scope_region", "since", F.greatest("low", "since").alias("low"), F.least("high", now).alias("high"))
        .unionByName(rules.withColumn("low", now).withColumn("high", now))
    )
    before = F.lag("high").over(Window.partitionBy("rule_id").orderBy("low", "high"))
    gaps = times.withColumn("silent_from", F.coalesce(before, F.col("since")))
    long_enough = F.unix_micros("low") - F.unix_micros("silent_from") > hours * 3_600_000_000
    return gaps.where(long_enough).select(
        "rule_id", "silent_from", F.col("low").alias("silent_until"), (F.col("low") == now).alias("ongoing"), "scope_space", "scope_region"
    )


# ---------------------------------------------------------------- overlapping rules


def overlaps(current: DataFrame, readings: DataFrame) -> DataFrame:
    """Pairs of current rules that cover the same reading rows: ``rule_a`` <
    ``rule_b`` and ``shared_rows``.

    Two scopes that overlap are either nested, so they share the rows of the
    narrower one, or a building and a room, which share the readings of that
    room in that building. A rule therefore looks up the few scopes that
    contain its own, and readings are only counted. The wider rules are copied
    ``COPIES`` times, so that one scope with many rules is many join keys.
    """
    timed = readings.where(F.col("ts").isNotNull())
    cells = materialize(timed.groupBy("space_id", "region_id").agg(F.count(F.lit(1)).alias("rows")), "cells")
    covered = cells.cube("space_id", "region_id").agg(
        F.sum("rows").alias("rows"), F.grouping("space_id").alias("all_spaces"), F.grouping("region_id").alias("all_rooms")
    ).where("(all_spaces = 1 or space_id is not null) and (all_rooms = 1 or region_id is not null)")
    own = F.col("scope_space").eqNullSafe(F.col("space_id")) & F.col("scope_region").eqNullSafe(F.col("region_id"))
    rules = materialize(
        current.join(covered, own).select("rule_id", F.col("scope_space").alias("s"), F.col("scope_region").alias("r"), "rows"),
        "covering",
    )

    scope = [F.struct(s.alias("s"), r.alias("r")) for s in (F.col("s"), F.lit(None)) for r in (F.col("r"), F.lit(None))]
    narrow = rules.select(
        "*", F.explode(F.array_distinct(F.array(*scope))).alias("wider"), F.pmod(F.xxhash64("rule_id", "s", "r"), F.lit(COPIES)).alias("copy")
    )
    wide = rules.select(
        F.col("rule_id").alias("w_id"), F.col("s").alias("w_s"), F.col("r").alias("w_r"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))).alias("w_copy"),
    )
    contains = (F.col("copy") == F.col("w_copy")) & F.col("wider.s").eqNullSafe(F.col("w_s")) & F.col("wider.r").eqNullSafe(F.col("w_r"))
    same = F.col("s").eqNullSafe(F.col("w_s")) & F.col("r").eqNullSafe(F.col("w_r"))
    once = (F.col("rule_id") < F.col("w_id")) | (~same & (F.col("rule_id") > F.col("w_id")))
    nested = narrow.join(wide, contains & once).select("rule_id", "w_id", "rows")

    buildings = rules.where("s is not null and r is null").select("rule_id", F.col("s").alias("space_id"))
    rooms = rules.where("s is null and r is not null").select(F.col("rule_id").alias("w_id"), F.col("r").alias("region_id"))
    crossing = cells.join(buildings, "space_id").join(rooms, "region_id").where("rule_id <> w_id").select("rule_id", "w_id", "rows")
    return nested.unionByName(crossing).select(
        F.least("rule_id", "w_id").alias("rule_a"), F.greatest("rule_id", "w_id").alias("rule_b"), F.col("rows").alias("shared_rows")
    )
