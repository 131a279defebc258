"""Joins of facts with the versions of a changelog in force at a time.

A version is in force over ``[valid_from, valid_to)``; a NULL bound is open.
Spark has no as-of join, and a plain equi join on the identity with a range
condition makes every fact probe every version of its key. Instead each
version is exploded over the fixed time buckets it touches (one day by
default) and joined on ``(key, bucket)`` with the range as a residual, so a
fact only meets the versions of its own bucket.

Buckets are clamped to the span in which versions change: one bucket before
the first change and one after the last. Open bounds reach those edge
buckets, and a fact outside the span is moved to the edge bucket on its side,
where exactly the versions still in force there wait. A version spanning more
than ``max_span`` buckets goes to one extra bucket (``FLAT``) that every fact
also probes, so the explosion stays bounded. A fact without a time meets no
version.

A fact may look up several keys (``probes``), for example one per shape of a
rule's scope. An inner join explodes the probes and runs as one equi join; an
anti join chains one anti join per probe, all in one pipeline. Where a fact's
versions are wanted together, ``gather`` hands each fact one array of them.

The version side is counted once and broadcast only under the configured row
bound; beyond it the joins shuffle on ``(key, bucket)`` and adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.functions.timecols import bucket_of, interval_micros
from rulestream.operators.sizing import broadcast_if_small, pin

_VKEY, _VB, _FB, _AT, _PROBE, _SET = "_rs_vkey", "_rs_vb", "_rs_fb", "_rs_at", "_rs_probe", "_rs_set"
# Bucket of the versions every fact probes; no real bucket can take this number.
FLAT = -(2**63)


class InForce:
    """Versions prepared for in-force joins on a key.

    The versions are exploded over buckets and kept once; each join names the
    key (a Column over the versions, scalar or struct) that a fact's probe
    must equal, so one prepared side serves several kinds of lookup. ``group``
    names a column by whose values versions are counted (``groups``); a join
    may be limited to some of them.
    """

    def __init__(
        self,
        versions: DataFrame,
        *,
        group: str | None = None,
        valid_from: str = "valid_from",
        valid_to: str = "valid_to",
        bucket: str | int = "1 day",
        max_span: int = 366,
    ) -> None:
        self.valid_from, self.valid_to = valid_from, valid_to
        self.bucket_us = interval_micros(bucket)
        vf, vt = F.col(valid_from), F.col(valid_to)
        start = bucket_of(vf, self.bucket_us)
        end = bucket_of(F.timestamp_micros(F.unix_micros(vt) - 1), self.bucket_us)
        live = pin(versions.where(vf.isNull() | vt.isNull() | (vf < vt)))
        span = live.agg(F.min(start).alias("lo"), F.max(F.greatest(start, end)).alias("hi")).first()
        self.lo = (span["lo"] if span["lo"] is not None else 0) - 1
        self.hi = (span["hi"] if span["hi"] is not None else 0) + 1
        s_b = F.coalesce(start, F.lit(self.lo))
        e_b = F.coalesce(end, F.lit(self.hi))
        buckets = F.when(e_b - s_b + 1 <= max_span, F.sequence(s_b, e_b)).otherwise(
            F.array(F.lit(FLAT).cast("long"))
        )
        self.side = pin(live.withColumn(_VB, F.explode(buckets)))
        gcol = F.col(group) if group else F.lit(None).cast("string")
        stats = (
            self.side.groupBy(gcol.alias("g"), (F.col(_VB) == FLAT).alias("flat"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .collect()
        )
        self._counts = {(r["g"], r["flat"]): r["rows"] for r in stats}
        self._group = group
        self.rows, self.flat_rows = self._sizes(None)
        self.groups = {g: self._sizes([g])[0] for g, _ in self._counts}
        self.columns = [c for c in versions.columns]
        live.unpersist()

    def _sizes(self, groups: list[str] | None) -> tuple[int, int]:
        """Rows of all or some groups, and how many of them every fact probes."""
        some = {k: n for k, n in self._counts.items() if groups is None or k[0] in groups}
        return sum(some.values()), sum(n for (_, flat), n in some.items() if flat)

    def release(self) -> None:
        """Drop the cached version side."""
        self.side.unpersist()

    def _range(self) -> Column:
        return self._holds_at(F.col(self.valid_from), F.col(self.valid_to))

    @staticmethod
    def _holds_at(vf: Column, vt: Column) -> Column:
        at = F.col(_AT)
        return at.isNotNull() & (vf.isNull() | (vf <= at)) & (vt.isNull() | (at < vt))

    def _placed(self, facts: DataFrame, at: Column) -> DataFrame:
        """Facts with the bucket in which their versions wait."""
        bucket = bucket_of(F.col(_AT), self.bucket_us)
        # least / greatest skip NULLs: keep a fact without a time unbucketed
        clamped = F.when(bucket.isNotNull(), F.least(F.greatest(bucket, F.lit(self.lo)), F.lit(self.hi)))
        return facts.withColumn(_AT, at).withColumn(_FB, clamped)

    def gather(
        self, facts: DataFrame, *, at: Column, key: str, probe: Column, fields: list[str], into: str, strategy: str = "auto"
    ) -> DataFrame:
        """Each fact once, with the versions in force at ``at`` as an array of
        ``fields`` in column ``into`` (empty if there are none).

        The versions of a key and bucket travel as one array, so facts are
        neither repeated nor grouped again afterwards.
        """
        entry = F.struct(*dict.fromkeys([*fields, self.valid_from, self.valid_to]))
        sets = self.side.groupBy(F.col(key).alias(_VKEY), _VB).agg(F.collect_list(entry).alias(_SET))
        out, found = self._placed(facts, at), []
        for flat, rows in ((False, self.rows - self.flat_rows), (True, self.flat_rows)):
            if not rows and (flat or self.rows):
                continue
            name = f"{_SET}_{flat}"
            side = sets.where((F.col(_VB) == FLAT) == F.lit(flat)).withColumnRenamed(_SET, name)
            same = (probe == F.col(_VKEY)) if flat else (probe == F.col(_VKEY)) & (F.col(_FB) == F.col(_VB))
            out = out.join(broadcast_if_small(side, rows, strategy), same, "left").drop(_VKEY, _VB)
            found.append(F.col(name))
        versions = F.flatten(F.array_compact(F.array(*found)))
        in_force = F.filter(versions, lambda v: self._holds_at(v[self.valid_from], v[self.valid_to]))
        return out.select(*facts.columns, in_force.alias(into))

    def join(
        self,
        facts: DataFrame,
        *,
        at: Column,
        key: Column,
        probes: list[Column],
        how: str = "inner",
        condition: Column | None = None,
        strategy: str = "auto",
        groups: list[str] | None = None,
    ) -> DataFrame:
        """Join ``facts`` with the versions in force at ``at``.

        ``probes`` are Columns over the facts, each compared with the version
        key. Column names of facts and versions must not overlap. ``how`` is
        ``inner`` (one row per fact and matching version), ``left_anti`` (facts
        with no match) or ``left_semi`` (facts with a match, once each).
        ``strategy`` is ``auto``, ``broadcast`` or ``partitioned`` (see
        :func:`broadcast_if_small`). ``key`` may explode an array, for versions
        that answer to several keys. ``groups`` leaves out all other versions.
        """
        sizes = self._sizes(groups)
        fact_cols = facts.columns
        if sizes[0] == 0 or not probes:
            return self._nothing_in_force(facts, how)
        fb = self._placed(facts, at)
        extra = [condition] if condition is not None else []
        side = self.side if groups is None else self.side.where(F.col(self._group).isin(groups))
        side = side.withColumn(_VKEY, key)
        if how == "inner":
            return self._inner(side, sizes, strategy, fb, fact_cols, probes, extra)
        parts = self._anti_parts(side, sizes, strategy, probes, extra)
        if how == "left_anti":
            out = fb
            for side, cond in parts:
                out = out.join(side, cond, "left_anti")
            return out.select(*fact_cols)
        if how == "left_semi":
            found, rest = [], fb
            for i, (side, cond) in enumerate(parts):
                found.append(rest.join(side, cond, "left_semi"))
                if i + 1 < len(parts):
                    rest = rest.join(side, cond, "left_anti")
            if not found:
                return fb.where(F.lit(False)).select(*fact_cols)
            return reduce(lambda a, b: a.unionByName(b), found).select(*fact_cols)
        raise ValueError(f"unsupported join type {how!r}")

    def _nothing_in_force(self, facts: DataFrame, how: str) -> DataFrame:
        if how == "left_anti":
            return facts
        if how == "left_semi":
            return facts.where(F.lit(False))
        types = {f.name: f.dataType for f in self.side.schema.fields}
        extra = [F.lit(None).cast(types[c]).alias(c) for c in self.columns if c not in facts.columns]
        return facts.select("*", *extra).where(F.lit(False))

    def _inner(
        self, side: DataFrame, sizes: tuple[int, int], strategy: str, fb: DataFrame, fact_cols: list[str],
        probes: list[Column], extra: list[Column],
    ) -> DataFrame:
        rows, flat_rows = sizes
        buckets = [F.col(_FB)] if flat_rows == 0 else [F.col(_FB), F.lit(FLAT).cast("long")]
        if flat_rows == rows:
            buckets = [F.lit(FLAT).cast("long")]
        probe_rows = [F.struct(p.alias("k"), bk.alias("b")) for p in probes for bk in buckets]
        exploded = fb.withColumn(_PROBE, F.explode(F.array(*probe_rows)))
        conds = [F.col(_PROBE + ".k") == F.col(_VKEY), F.col(_PROBE + ".b") == F.col(_VB), self._range(), *extra]
        side = broadcast_if_small(side, rows, strategy)
        out_cols = fact_cols + [c for c in self.columns if c not in fact_cols]
        return exploded.join(side, reduce(lambda a, b: a & b, conds), "inner").select(*out_cols)

    def _anti_parts(
        self, all_side: DataFrame, sizes: tuple[int, int], strategy: str, probes: list[Column], extra: list[Column]
    ) -> list[tuple[DataFrame, Column]]:
        parts = []
        rows, flat_rows = sizes
        bucket_rows = rows - flat_rows
        if bucket_rows:
            side = broadcast_if_small(all_side.where(F.col(_VB) != FLAT), bucket_rows, strategy)
            for p in probes:
                conds = [p == F.col(_VKEY), F.col(_FB) == F.col(_VB), self._range(), *extra]
                parts.append((side, reduce(lambda a, b: a & b, conds)))
        if flat_rows:
            side = broadcast_if_small(all_side.where(F.col(_VB) == FLAT), flat_rows, strategy)
            for p in probes:
                conds = [p == F.col(_VKEY), self._range(), *extra]
                parts.append((side, reduce(lambda a, b: a & b, conds)))
        return parts
