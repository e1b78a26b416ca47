"""Ordered sums and as-of lookups that scale past one task per group.

ROC curves, KS, exact deciles, Wasserstein distances and the exact stratified
split all need running totals over values sorted within a group. A window
partitioned by the group alone would put a whole group (one day, one column,
one label) into a single task. Here each group is cut into value buckets:

1. every row gets a bucket from its value (a fixed domain, or the group's own
   min and max);
2. running totals are taken within (group, bucket), which many tasks share;
3. each bucket's total is summed, and the totals of the earlier buckets of the
   group (a table of at most ``buckets`` rows per group) are added back.

``asof_lookup`` uses the same bucketing to find, for each point, the last
table row at or below it in its group, by a forward fill over the union of the
two sides with a carry-in from earlier buckets, so no pairs are ever formed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def _bucket(value: Column, lo: Column, hi: Column, buckets: int) -> Column:
    width = hi - lo
    raw = F.floor((value - lo) / width * F.lit(float(buckets)))
    b = F.when(width > 0, F.least(F.greatest(raw, F.lit(0)), F.lit(buckets - 1))).otherwise(F.lit(0))
    return b.cast("int")


def _join_on_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Join on group columns with null-safe equality (plus plain extra keys)."""
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}")) for g in groups]
    cond += [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in extra]
    keep = [F.col(f"_r.{c}") for c in right.columns if c not in set(groups) | set(extra)]
    return l.join(r, cond, "inner").select("_l.*", *keep)


def with_buckets(
    df: DataFrame, groups: Sequence[str], value: str, buckets: int, domain: tuple[float, float] | None
) -> DataFrame:
    if domain is not None:
        lo, hi = domain
        return df.withColumn("_bkt", _bucket(F.col(value).cast("double"), F.lit(float(lo)), F.lit(float(hi)), buckets))
    stats = df.groupBy(*groups).agg(
        F.min(F.col(value).cast("double")).alias("_lo"), F.max(F.col(value).cast("double")).alias("_hi")
    )
    if not groups:
        row = stats.collect()[0]  # one row: the overall range
        lo, hi = row["_lo"] or 0.0, row["_hi"] or 0.0
        return df.withColumn("_bkt", _bucket(F.col(value).cast("double"), F.lit(lo), F.lit(hi), buckets))
    joined = _join_on_groups(df, stats, groups)
    return joined.withColumn("_bkt", _bucket(F.col(value).cast("double"), F.col("_lo"), F.col("_hi"), buckets)).drop(
        "_lo", "_hi"
    )


def running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order: str,
    sums: Sequence[str],
    *,
    buckets: int = DEFAULT_BUCKETS,
    domain: tuple[float, float] | None = None,
    tiebreak: Sequence[str] = (),
    with_next: bool = False,
) -> DataFrame:
    """Add ``cum_<s>`` (total of s over the group's rows up to and including
    this one, in ascending (order, *tiebreak)) and ``before_<s>`` (the same,
    excluding this row) for every column s in ``sums``.

    The ordering must be unique within a group (aggregate to distinct values
    first, or pass a tie-breaker). With ``with_next``, ``next_<order>`` holds
    the next larger value in the group (null for the last one).
    """
    groups = list(groups)
    b = with_buckets(df, groups, order, buckets, domain)
    keys = groups + ["_bkt"]
    within = Window.partitionBy(*keys).orderBy(F.col(order), *[F.col(t) for t in tiebreak])
    running = b.withColumns(
        {f"_run_{s}": F.sum(F.col(s)).over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) for s in sums}
    )
    if with_next:
        running = running.withColumn("_next_in", F.lead(F.col(order)).over(within))

    totals = b.groupBy(*keys).agg(*[F.sum(F.col(s)).alias(f"_tot_{s}") for s in sums], F.min(order).alias("_bmin"))
    across = Window.partitionBy(*groups).orderBy("_bkt") if groups else Window.orderBy("_bkt")
    offsets = totals.select(
        *keys,
        *[
            F.coalesce(F.sum(f"_tot_{s}").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
                f"_off_{s}"
            )
            for s in sums
        ],
        *([F.lead("_bmin").over(across).alias("_next_b")] if with_next else []),
    )
    out = _join_on_groups(running, offsets, groups, extra=["_bkt"])
    cols = {}
    for s in sums:
        cols[f"cum_{s}"] = F.col(f"_off_{s}") + F.col(f"_run_{s}")
        cols[f"before_{s}"] = F.col(f"_off_{s}") + F.col(f"_run_{s}") - F.col(s)
    if with_next:
        cols[f"next_{order}"] = F.coalesce(F.col("_next_in"), F.col("_next_b"))
    drop = ["_bkt", *[f"_run_{s}" for s in sums], *[f"_off_{s}" for s in sums]]
    if with_next:
        drop += ["_next_in", "_next_b"]
    return out.withColumns(cols).drop(*drop)


def asof_lookup(
    points: DataFrame,
    table: DataFrame,
    groups: Sequence[str],
    point_value: str,
    table_value: str,
    payload: Sequence[str],
    *,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """For each point, the payload of the table row of its group with the
    largest value at or below the point's value (null if none).

    ``points`` keeps all its columns and gains ``payload`` (prefixed
    ``asof_``) and ``asof_value``. Grouping columns shared by both sides
    (e.g. a column name) must be listed in ``groups``; points may carry extra
    keys (e.g. a day) that the table does not have.

    Buckets span each group's table range. Within a bucket, a sort of the
    union of points and table rows forward-fills the last table row; a point
    before the bucket's first table row takes the carry-in, the last table
    row of the earlier buckets, which comes from a table of at most
    ``buckets`` rows per group. The only large shuffle is the one sort.
    """
    groups = list(groups)
    pcols = points.columns
    carried = ["asof_value", *[f"asof_{c}" for c in payload]]
    rng = table.groupBy(*groups).agg(
        F.min(F.col(table_value).cast("double")).alias("_lo"), F.max(F.col(table_value).cast("double")).alias("_hi")
    )

    if not groups:
        row = rng.collect()[0]  # one row: the table's overall range
        rng = table.sparkSession.createDataFrame([(row["_lo"], row["_hi"])], "_lo double, _hi double")

    def bucketed(df: DataFrame, value: str) -> DataFrame:
        if groups:
            joined = _join_on_groups(df, rng, groups)
        else:
            joined = df.withColumns({"_lo": F.lit(row["_lo"]).cast("double"), "_hi": F.lit(row["_hi"]).cast("double")})
        return joined.withColumn("_bkt", _bucket(F.col(value).cast("double"), F.col("_lo"), F.col("_hi"), buckets)).drop(
            "_lo", "_hi"
        )

    pt_type = points.select(F.struct(*[F.col(c) for c in pcols]).alias("s")).schema["s"].dataType
    p = bucketed(points, point_value).select(
        *groups,
        "_bkt",
        F.col(point_value).cast("double").alias("_v"),
        F.lit(1).alias("_side"),
        F.struct(*[F.col(c) for c in pcols]).alias("_pt"),
        *[F.lit(None).cast(table.schema[c].dataType).alias(f"asof_{c}") for c in payload],
        F.lit(None).cast("double").alias("asof_value"),
    )
    t = bucketed(table, table_value).select(
        *groups,
        "_bkt",
        F.col(table_value).cast("double").alias("_v"),
        F.lit(0).alias("_side"),
        F.lit(None).cast(pt_type).alias("_pt"),
        *[F.col(c).alias(f"asof_{c}") for c in payload],
        F.col(table_value).cast("double").alias("asof_value"),
    )
    keys = groups + ["_bkt"]
    # Table rows sort before points at the same value, so "at or below" holds.
    within = Window.partitionBy(*keys).orderBy("_v", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = p.unionByName(t).withColumns({c: F.last(F.col(c), ignorenulls=True).over(within) for c in carried})
    pts = filled.where(F.col("_side") == 1)

    last_in_bucket = t.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in carried]), F.col("_v")).alias("_last"))
    grid = rng.select(*groups, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("_bkt"))
    across = Window.partitionBy(*groups).orderBy("_bkt") if groups else Window.orderBy("_bkt")
    carry = _join_left_on_groups(grid, last_in_bucket, groups, ["_bkt"]).select(
        *keys, F.last(F.col("_last"), ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry")
    )
    pts = _join_left_on_groups(pts, carry, groups, ["_bkt"])
    use_carry = F.col("asof_value").isNull()
    return pts.select(
        "_pt.*",
        *[F.when(use_carry, F.col(f"_carry.{c}")).otherwise(F.col(c)).alias(c) for c in carried],
    )


def _join_left_on_groups(left: DataFrame, right: DataFrame, groups: Sequence[str], extra: Sequence[str]) -> DataFrame:
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{g}").eqNullSafe(F.col(f"_r.{g}")) for g in groups]
    cond += [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in extra]
    keep = [F.col(f"_r.{c}") for c in right.columns if c not in set(groups) | set(extra)]
    return l.join(r, cond, "left").select("_l.*", *keep)
