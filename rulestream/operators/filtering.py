"""Per-region metric filtering driven by a filter changelog.

A metric passes when every filter in force for exactly its ``region_id``
holds; a region without filters (or a NULL region) passes everything. The
verdict is computed as an anti join of the metrics with the filters that
*fail* for them, so passing rows keep their columns and repeats, and no row
identity is needed.

Two modes say which filters are in force:

* ``as_of``: the version of each filter in force at the metric's own ``ts``;
* ``snapshot``: the current filters, as if every change arrived first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.functions.conditions import filter_holds
from rulestream.functions.timecols import day_of
from rulestream.operators import changelog as cl
from rulestream.operators.asof import InForce
from rulestream.operators.sizing import broadcast_if_small, pin

METRIC_COLUMNS = ["sensor_id", "region_id", "ts", "data_type", "value"]
# What it takes to judge a metric by a filter and to name the filter.
_JUDGED = ["f_filter_id", "f_kind", "f_op", "f_x", "f_cut"]


def prefixed(df: DataFrame) -> DataFrame:
    """Typed filter columns renamed with an ``f_`` prefix, ready to join metrics."""
    cols = [
        F.col("seq").alias("f_seq"),
        F.col("region_id").alias("f_region"),
        F.col("filter_id").alias("f_filter_id"),
        F.col("filter_type").alias("f_kind"),
        F.col("operator").alias("f_op"),
        F.col("x").alias("f_x"),
        F.col("cutoff_ms").alias("f_cut"),
    ]
    extra = [c for c in ("valid_from", "valid_to") if c in df.columns]
    return df.select(*cols, *extra)


def holds() -> Column:
    """Whether the joined filter (``f_*`` columns) holds for the joined metric."""
    return filter_holds(F.col("f_kind"), F.col("f_op"), F.col("f_x"), F.col("f_cut"), "value", "ts")


class Filters:
    """A filter changelog, validated and ready to judge metrics.

    ``on_invalid`` decides what happens to active changes with a bad
    descriptor: ``"fail"`` raises, ``"skip"`` ignores them.
    """

    def __init__(
        self, changes: DataFrame, *, on_invalid: str = "fail", bucket: str | int = "1 day", strategy: str = "auto"
    ) -> None:
        self.validated = cl.validate_filter_changes(cl.flatten_filter_changes(changes))
        self.valid = cl.typed_filters(cl.accept_valid(self.validated, on_invalid))
        self.bucket = bucket
        self.strategy = strategy
        self._index: InForce | None = None
        self._current: tuple[DataFrame, int] | None = None

    # -- tables of the changelog
    def versions(self) -> DataFrame:
        return cl.versions(self.valid, cl.FILTER_IDENTITY)

    def current(self) -> DataFrame:
        return cl.current(self.valid, cl.FILTER_IDENTITY)

    # -- prepared join sides
    def index(self) -> InForce:
        if self._index is None:
            active = prefixed(self.versions().where("is_active"))
            self._index = InForce(active, bucket=self.bucket)
        return self._index

    def current_side(self) -> DataFrame:
        if self._current is None:
            cur = pin(prefixed(self.current()))
            self._current = (cur, cur.count())
        cur, n = self._current
        return broadcast_if_small(cur, n, self.strategy)

    def release(self) -> None:
        """Drop cached join sides (for long-running jobs that rebuild them)."""
        if self._index is not None:
            self._index.release()
        if self._current is not None:
            self._current[0].unpersist()

    # -- metrics with their filters, each metric once
    def in_force(self, metrics: DataFrame, into: str) -> DataFrame:
        """Metrics with the array of filters in force for their region at their time."""
        return self.index().gather(
            metrics, at=F.col("ts"), key="f_region", probe=F.col("region_id"), fields=_JUDGED, into=into, strategy=self.strategy
        )

    def in_force_now(self, metrics: DataFrame, into: str) -> DataFrame:
        """Metrics with the array of current filters of their region."""
        current = prefixed(self.current()).groupBy("f_region").agg(F.collect_list(F.struct(*_JUDGED)).alias("_found"))
        side = pin(current)
        joined = metrics.join(broadcast_if_small(side, side.count(), self.strategy), F.col("region_id") == F.col("f_region"), "left")
        return joined.select(*metrics.columns, F.flatten(F.array_compact(F.array("_found"))).alias(into))

    # -- verdicts
    def passing(self, metrics: DataFrame, mode: str = "as_of") -> DataFrame:
        return self._judge(metrics, mode, "left_anti")

    def dropped(self, metrics: DataFrame, mode: str = "as_of") -> DataFrame:
        return self._judge(metrics, mode, "left_semi")

    def _judge(self, metrics: DataFrame, mode: str, how: str) -> DataFrame:
        cols = metrics.columns
        if mode == "as_of":
            return self.index().join(
                metrics,
                at=F.col("ts"),
                how=how,
                key=F.col("f_region"),
                probes=[F.col("region_id")],
                condition=~holds(),
                strategy=self.strategy,
            )
        if mode == "snapshot":
            cond = (F.col("region_id") == F.col("f_region")) & ~holds()
            return metrics.join(self.current_side(), cond, how).select(*cols)
        raise ValueError("mode must be 'as_of' or 'snapshot'")

    def judged(self, metrics: DataFrame) -> DataFrame:
        """Metrics paired with each active filter version in force at their ts,
        with ``holds``: the detail behind rejections and effectiveness."""
        joined = self.index().join(
            metrics, at=F.col("ts"), how="inner", key=F.col("f_region"), probes=[F.col("region_id")], strategy=self.strategy
        )
        return joined.withColumn("holds", holds())


def apply_filters(
    metrics: DataFrame,
    changes: DataFrame,
    *,
    mode: str = "as_of",
    on_invalid: str = "fail",
    extra: Column | None = None,
    strategy: str = "auto",
) -> DataFrame:
    """Metrics that pass the filters of ``changes`` (and ``extra``, if given).

    ``strategy`` picks the join: ``partitioned`` shuffles metrics and filters
    by region (keyed filtering), ``broadcast`` copies the filters to every
    task, ``auto`` broadcasts when the filter table is under the row bound.

    ``extra`` is any Boolean Column over the metric's columns; rows where it is
    false or NULL are dropped. It is applied first, so Spark can push it into
    the scan.
    """
    if extra is not None:
        metrics = metrics.where(F.coalesce(extra, F.lit(False)))
    return Filters(changes, on_invalid=on_invalid, strategy=strategy).passing(metrics, mode)


def _failing(filters: str) -> Column:
    """The filters of an array column that the row's metric fails."""
    return F.filter(filters, lambda f: ~filter_holds(f["f_kind"], f["f_op"], f["f_x"], f["f_cut"], "value", "ts"))


def rejections(filters: Filters, metrics: DataFrame) -> DataFrame:
    """Dropped metric rows with the sorted ids of the filters they failed."""
    failed = F.transform(_failing("_in_force"), lambda f: f["f_filter_id"])
    judged = filters.in_force(metrics.select(*METRIC_COLUMNS), "_in_force").select(
        *METRIC_COLUMNS, F.array_sort(F.array_distinct(failed)).alias("failed_filters")
    )
    return judged.where(F.size("failed_filters") > 0)


def effectiveness(filters: Filters, metrics: DataFrame) -> DataFrame:
    """Per active filter version: metrics it judged and metrics it failed."""
    judged = filters.judged(metrics.select("region_id", "ts", "value").where(F.col("ts").isNotNull()))
    counts = judged.groupBy("f_seq").agg(
        F.count(F.lit(1)).alias("evaluated"),
        F.count(F.when(~F.col("holds"), 1)).alias("failed"),
    )
    active = filters.versions().where("is_active").select("seq", "region_id", "filter_id")
    return (
        active.join(counts, active["seq"] == counts["f_seq"], "left")
        .select(
            "seq",
            "region_id",
            "filter_id",
            F.coalesce("evaluated", F.lit(0)).cast("long").alias("evaluated"),
            F.coalesce("failed", F.lit(0)).cast("long").alias("failed"),
        )
    )


def pass_rates(filters: Filters, metrics: DataFrame) -> DataFrame:
    """Daily metrics, passed and dropped per region under as-of filtering."""
    judged = filters.in_force(metrics.select("region_id", "ts", "value"), "_in_force").select(
        "region_id", day_of("ts").alias("day"), (F.size(_failing("_in_force")) == 0).alias("passes")
    )
    return judged.groupBy("region_id", "day").agg(
        F.count(F.lit(1)).alias("metrics"), F.count_if("passes").alias("passed"), F.count_if(~F.col("passes")).alias("dropped")
    )


def mode_differences(filters: Filters, metrics: DataFrame) -> DataFrame:
    """Metric rows whose verdict differs between as-of and snapshot filtering."""
    both = filters.in_force_now(filters.in_force(metrics.select(*METRIC_COLUMNS), "_then"), "_now")
    passes = [(F.size(_failing(side)) == 0).alias(name) for side, name in (("_then", "as_of_pass"), ("_now", "snapshot_pass"))]
    return both.select(*METRIC_COLUMNS, *passes).where("as_of_pass <> snapshot_pass")


def unfiltered_regions(filters: Filters, metrics: DataFrame) -> DataFrame:
    """Regions of the metrics that no valid active filter change ever named."""
    named = filters.valid.where("is_active").select(F.col("region_id").alias("f_region")).distinct()
    per_region = metrics.groupBy("region_id").agg(F.count(F.lit(1)).alias("metrics"))
    return per_region.join(named, per_region["region_id"] == named["f_region"], "left_anti")


def timeline(filters: Filters) -> DataFrame:
    """Per region, merged intervals over which one set of filters was in force.

    The change instants of a region cut time into intervals; the filters in
    force at an interval's start hold throughout it (every version boundary
    is an instant). A run starts where the set differs from the interval
    before, and ends where the next run starts. All ordering goes through
    :func:`neighbour` (bounded groups) and the lookup through the bucketed
    as-of join, so a busy region is neither one task nor a quadratic join.
    """
    vers = filters.versions()
    hour = cl.bucket_of("t", cl.HOUR_MICROS)
    cuts = vers.select("region_id", F.col("valid_from").alias("t")).distinct()
    intervals = cl.neighbour(cuts, ["region_id"], ["t"], hour, ["t"], "next", "n_").withColumnRenamed("n_t", "t_end")
    in_force = filters.index().join(
        intervals, at=F.col("t"), how="inner", key=F.col("f_region"), probes=[F.col("region_id")]
    )
    sets = (
        intervals.join(
            in_force.groupBy("region_id", "t").agg(F.collect_set("f_filter_id").alias("_ids")), ["region_id", "t"], "left"
        )
        .withColumn("filter_ids", F.array_sort(F.coalesce("_ids", F.array().cast("array<string>"))))
        .drop("_ids")
    )
    prev = cl.neighbour(sets, ["region_id"], ["t"], hour, ["filter_ids"], "prev", "p_")
    starts = prev.where(F.col("p_filter_ids").isNull() | (F.col("p_filter_ids") != F.col("filter_ids")))
    starts = starts.select("region_id", "t", "filter_ids")
    runs = cl.neighbour(starts, ["region_id"], ["t"], hour, ["t"], "next", "s_")
    return runs.select("region_id", F.col("t").alias("valid_from"), F.col("s_t").alias("valid_to"), "filter_ids")


def rollout(filters: Filters, metrics: DataFrame, proposed: Column, filter_id: str) -> DataFrame:
    """Per region, metrics that pass the current filters now and with a proposed
    one, which replaces a filter of the same id.

    The filters of a region travel as one array, so every metric is judged once
    and only its region's counts are shuffled.
    """

    def fails(side: str) -> Column:
        return F.coalesce(
            F.exists(side, lambda f: ~filter_holds(f["f_kind"], f["f_op"], f["f_x"], f["f_cut"], "value", "ts")), F.lit(False)
        )

    rule = F.struct("f_kind", "f_op", "f_x", "f_cut")
    same = F.col("f_filter_id") == filter_id
    side = prefixed(filters.current()).groupBy("f_region").agg(
        F.collect_list(F.when(~same, rule)).alias("_others"), F.collect_list(F.when(same, rule)).alias("_replaced")
    )
    side = pin(side)
    lean = metrics.where(F.col("region_id").isNotNull()).select("region_id", "ts", "value")
    judged = lean.join(broadcast_if_small(side, side.count()), F.col("region_id") == F.col("f_region"), "left").select(
        "region_id",
        (~fails("_others") & ~fails("_replaced")).alias("now"),
        (~fails("_others") & F.coalesce(proposed, F.lit(False))).alias("then"),
    )
    return judged.groupBy("region_id").agg(
        F.count(F.lit(1)).alias("metrics"),
        F.count_if("now").alias("passing_now"),
        F.count_if("then").alias("passing_then"),
        F.count_if(F.col("now") & ~F.col("then")).alias("newly_dropped"),
        F.count_if(F.col("then") & ~F.col("now")).alias("newly_passing"),
    )
