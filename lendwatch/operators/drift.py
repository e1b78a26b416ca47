"""Drift of monitored columns against a frozen baseline.

The monitored table is unpivoted once into (keys, column_name, value) rather
than looping over columns, so one plan covers any number of features.

Binned metrics (PSI, Jensen-Shannon) use bins from the baseline's exact
deciles: edge k (k = 1..9) is the smallest used baseline value whose share of
values <= it reaches k/10; repeated edges are merged; a value's bin is the
number of edges strictly below it. Edges are at most nine numbers per column,
so the edge table is broadcast to bin the window rows without a shuffle.

Wasserstein distances are exact integrals of |Fw - Fb| computed from running
totals and as-of lookups into the baseline's cumulative table, never by
pairing each day with every baseline value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import norm_label
from lendwatch.operators.cumulative import _join_on_groups, asof_lookup, running_totals
from lendwatch.operators.monitor import good_rows
from lendwatch.session import cut

PSI_FLOOR = 1e-4


def long_values(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """keys..., column_name, value (double) for every row and column."""
    wide = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in columns])
    return wide.unpivot(list(keys), list(columns), "column_name", "value")


def used(df: DataFrame) -> DataFrame:
    v = F.col("value")
    return df.where(v.isNotNull() & ~F.isnan(v))


def window_values(
    source: DataFrame, columns=S.MONITORED_COLUMNS, segments: Sequence[str] = (), time_key: Column | None = None
) -> DataFrame:
    """Used values of good source rows: day, segments..., column_name, value.

    ``time_key`` puts other windows in the place of days.
    """
    src = good_rows(source).withColumn("day", F.to_date("scored_at") if time_key is None else time_key)
    src = src.withColumns({s: norm_label(s) for s in segments})
    return used(long_values(src, columns, ["day", *segments]))


def baseline_values(baseline: DataFrame, columns=S.MONITORED_COLUMNS, segments: Sequence[str] = ()) -> DataFrame:
    base = good_rows(baseline).withColumns({s: norm_label(s) for s in segments})
    return used(long_values(base, columns, list(segments)))


def value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    return values.groupBy(*keys, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def decile_edges(base_values: DataFrame, segments: Sequence[str] = (), parts: int = 10) -> DataFrame:
    """segments..., column_name, edges (ascending distinct deciles), n_used.

    Value v is edge k when 10 * (count below v) < k * n <= 10 * (count at or
    below v), in exact integer arithmetic.
    """
    groups = [*segments, "column_name"]
    counts = value_counts(base_values, segments)
    cum = running_totals(counts, groups, "value", ["cnt"])
    totals = counts.groupBy(*groups).agg(F.sum("cnt").alias("n_used"))
    cum = _join_on_groups(cum, totals, groups)
    k_lo = F.expr(f"({parts} * before_cnt) div n_used") + 1
    k_hi = F.least(F.expr(f"({parts} * cum_cnt) div n_used"), F.lit(parts - 1))
    edges = cum.where(k_lo <= k_hi).groupBy(*groups).agg(F.array_sort(F.collect_list("value")).alias("edges"))
    return cut(_join_on_groups(totals, edges, groups).select(*groups, "edges", "n_used"))


def _bin_of(value: Column, slots: int) -> Column:
    """Number of edges strictly below the value: plain arithmetic, no lambdas."""
    return sum((F.coalesce((F.col(f"_e{k}") < value).cast("int"), F.lit(0)) for k in range(slots)), F.lit(0))


def bin_counts(values: DataFrame, edges: DataFrame, keys: Sequence[str], segments: Sequence[str]) -> DataFrame:
    """Counts per bin.

    The edges become one column per slot, as many as the longest list needs.
    Without segments there is one row per monitored column, so the table is
    broadcast and value rows never shuffle before their partial counts; with
    segments, adaptive execution chooses the join by the table's measured size.
    """
    slots = edges.agg(F.max(F.size("edges"))).first()[0] or 0
    by_slot = [F.try_element_at("edges", F.lit(k + 1)).alias(f"_e{k}") for k in range(slots)]
    wide = edges.select(*segments, "column_name", *by_slot)
    joined = _join_on_groups(values, wide if segments else F.broadcast(wide), [*segments, "column_name"])
    return joined.groupBy(*keys, "column_name", _bin_of(F.col("value"), slots).alias("bin")).agg(F.count(F.lit(1)).alias("cnt"))


def bin_profile(base_values: DataFrame, edges: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """segments..., column_name, bin, lower, upper, share, n_used: every bin from
    0 to the number of edges, empty ones with share 0."""
    groups = [*segments, "column_name"]
    counts = bin_counts(base_values, edges, segments, segments)
    grid = edges.select(
        *groups, "edges", "n_used", F.explode(F.sequence(F.lit(0), F.size("edges"))).alias("bin")
    )
    prof = _join_left(grid, counts, [*groups, "bin"])
    n_edges = F.size("edges")
    return prof.select(
        *groups,
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("bin") > 0, F.element_at("edges", F.col("bin"))).alias("lower"),
        F.when(F.col("bin") < n_edges, F.element_at("edges", F.col("bin") + 1)).alias("upper"),
        (F.coalesce(F.col("cnt"), F.lit(0)) / F.col("n_used")).alias("share"),
        "n_used",
    )


def _join_left(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    l, r = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    keep = [F.col(f"_r.{c}") for c in right.columns if c not in set(keys)]
    return l.join(r, cond, "left").select("_l.*", *keep)


def binned_shares(window: DataFrame, base: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """day, segments..., column_name, bin, a (window share), b (baseline share), count_used."""
    return binned_shares_with_edges(window, base, decile_edges(base, segments), segments)


def binned_shares_with_edges(window: DataFrame, base: DataFrame, edges: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """As ``binned_shares`` with precomputed baseline edges."""
    return shares_of_counts(bin_counts(window, edges, ["day", *segments], segments), bin_profile(base, edges, segments), segments)


def shares_of_counts(counts: DataFrame, profile: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    """As ``binned_shares`` from the window's counts per bin and the baseline's bin profile."""
    groups = [*segments, "column_name"]
    totals = counts.groupBy("day", *groups).agg(F.sum("cnt").alias("count_used"))
    grid = _join_on_groups(totals, profile.select(*groups, "bin", F.col("share").alias("b")), groups)
    full = _join_left(grid, counts, ["day", *groups, "bin"])
    return full.withColumn("a", F.coalesce(F.col("cnt"), F.lit(0)) / F.col("count_used")).drop("cnt")


def category_shares(source: DataFrame, baseline: DataFrame, columns: Sequence[str], time_key: Column | None = None) -> DataFrame:
    """As ``binned_shares`` for string columns: every label (trimmed, in upper case) is a bin of its own.

    A day's bins are its own labels and the baseline's. Null labels are not used.
    """
    def labels(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        wide = good_rows(df).select(*keys, *[norm_label(c).alias(c) for c in columns])
        long = wide.unpivot(list(keys), list(columns), "column_name", "bin").where("bin is not null")
        return long.groupBy(*keys, "column_name", "bin").agg(F.count(F.lit(1)).alias("cnt"))

    window = labels(source.withColumn("day", F.to_date("scored_at") if time_key is None else time_key), ["day"])
    totals = window.groupBy("day", "column_name").agg(F.sum("cnt").alias("count_used"))
    base = labels(baseline, [])
    base_totals = base.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    base = base.join(base_totals, "column_name").select("column_name", "bin", (F.col("cnt") / F.col("n")).alias("b"))
    expected = totals.join(base, "column_name").select("day", "column_name", "bin", F.lit(0).cast("long").alias("cnt"), "b")
    seen = window.join(base_totals, "column_name", "left_semi").withColumn("b", F.lit(0.0))
    shares = seen.unionByName(expected).groupBy("day", "column_name", "bin").agg(F.sum("cnt").alias("cnt"), F.sum("b").alias("b"))
    return shares.join(totals, ["day", "column_name"]).withColumn("a", F.col("cnt") / F.col("count_used")).drop("cnt")


def psi(shares: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    a = F.greatest(F.col("a"), F.lit(PSI_FLOOR))
    b = F.greatest(F.col("b"), F.lit(PSI_FLOOR))
    return shares.groupBy("day", *segments, "column_name").agg(
        F.sum((a - b) * F.log(a / b)).alias("metric_value"), F.first("count_used").alias("count_used")
    )


def jensen_shannon(shares: DataFrame, segments: Sequence[str] = ()) -> DataFrame:
    a, b = F.col("a"), F.col("b")
    m = (a + b) / 2
    ta = F.when(a > 0, a * F.log2(a / m)).otherwise(F.lit(0.0))
    tb = F.when(b > 0, b * F.log2(b / m)).otherwise(F.lit(0.0))
    return shares.groupBy("day", *segments, "column_name").agg(
        F.sqrt(F.greatest(F.lit(0.5) * F.sum(ta) + F.lit(0.5) * F.sum(tb), F.lit(0.0))).alias("metric_value"),
        F.first("count_used").alias("count_used"),
    )


def mean_shift(window: DataFrame, base: DataFrame) -> DataFrame:
    bm = base.groupBy("column_name").agg(F.avg("value").alias("_bm"))
    wm = window.groupBy("day", "column_name").agg(F.avg("value").alias("_wm"), F.count(F.lit(1)).alias("count_used"))
    return wm.join(bm, "column_name").select(
        "day", "column_name", (F.col("_wm") - F.col("_bm")).alias("metric_value"), "count_used"
    )


STAT_METRICS = ["COUNT", "COUNT_NULL", "MIN", "MAX", "AVG", "SUM"]


def text_stat_report(source: DataFrame, columns: Sequence[str], time_key: Column) -> DataFrame:
    """Per window (``day``) and string column: COUNT and COUNT_NULL."""
    rows = source.where(F.col("scored_at").isNotNull()).withColumn("day", time_key)
    values = rows.select("day", *columns).unpivot(["day"], list(columns), "column_name", "value")
    agg = values.groupBy("day", "column_name").agg(F.count("value").alias("known"), F.count(F.lit(1)).alias("count_used"))
    stacked = F.array(
        F.struct(F.lit("COUNT").alias("metric"), F.col("known").cast("double").alias("metric_value")),
        F.struct(F.lit("COUNT_NULL").alias("metric"), (F.col("count_used") - F.col("known")).cast("double").alias("metric_value")),
    )
    return agg.select("day", "column_name", F.inline(stacked), "count_used")


def stat_report(source: DataFrame, columns=S.MONITORED_COLUMNS, time_key: Column | None = None) -> DataFrame:
    """Per day and column: COUNT (NaN counts), COUNT_NULL, MIN, MAX, AVG, SUM."""
    rows = source.where(F.col("scored_at").isNotNull()).withColumn("day", F.to_date("scored_at") if time_key is None else time_key)
    vals = long_values(rows, columns, ["day"])
    v = F.col("value")
    fin = F.when(~F.isnan(v), v)
    agg = vals.groupBy("day", "column_name").agg(
        F.count(v).cast("double").alias("COUNT"),
        F.count_if(v.isNull()).cast("double").alias("COUNT_NULL"),
        F.min(fin).alias("MIN"),
        F.max(fin).alias("MAX"),
        F.avg(fin).alias("AVG"),
        F.sum(fin).alias("SUM"),
        F.count(F.lit(1)).alias("count_used"),
    )
    stacked = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("metric_value")) for m in STAT_METRICS])
    return agg.select("day", "column_name", F.inline(stacked), "count_used")


def approval_drift(source: DataFrame, baseline: DataFrame) -> DataFrame:
    """Daily approval rate (predicted class 0) against the baseline's, with a two-class PSI."""
    row = good_rows(baseline).agg(F.avg((F.col("predicted_default") == 0).cast("double")).alias("r")).collect()[0]
    base_rate = row["r"]
    daily = (
        good_rows(source)
        .groupBy(F.to_date("scored_at").alias("day"))
        .agg(F.avg((F.col("predicted_default") == 0).cast("double")).alias("approval_rate"), F.count(F.lit(1)).alias("count_used"))
    )
    b = F.lit(base_rate).cast("double")

    def term(a, b):
        a2, b2 = F.greatest(a, F.lit(PSI_FLOOR)), F.greatest(b, F.lit(PSI_FLOOR))
        return (a2 - b2) * F.log(a2 / b2)

    a = F.col("approval_rate")
    return daily.select(
        "day",
        "approval_rate",
        b.alias("baseline_approval_rate"),
        (term(a, b) + term(F.lit(1.0) - a, F.lit(1.0) - b)).alias("psi"),
        "count_used",
    )


# ---------------------------------------------------------------- Wasserstein


def baseline_cdf(base_counts: DataFrame) -> DataFrame:
    """column_name, value, F (share <= value), G (integral of Fb up to value), n.

    One ordered pass gives the running count C and running sum S of
    value x count; then G at any t from baseline point b_j up to the next one
    is (C_j * t - S_j) / n, and at b_j itself (C_j * b_j - S_j) / n.
    """
    totals = base_counts.groupBy("column_name").agg(F.sum("cnt").alias("n"))
    with_sum = base_counts.withColumn("vcnt", F.col("value") * F.col("cnt"))
    cum = running_totals(with_sum, ["column_name"], "value", ["cnt", "vcnt"]).join(totals, "column_name")
    return cut(
        cum.select(
            "column_name",
            "value",
            (F.col("cum_cnt") / F.col("n")).alias("F"),
            ((F.col("cum_cnt") * F.col("value") - F.col("cum_vcnt")) / F.col("n")).alias("G"),
            F.col("cum_cnt").alias("C"),
            F.col("cum_vcnt").alias("S"),
            "n",
        )
    )


def wasserstein(window_counts: DataFrame, base_counts: DataFrame) -> DataFrame:
    """Exact W1 per day and column between window and baseline value counts.

    window_counts: day, column_name, value, cnt; base_counts: column_name,
    value, cnt. With Phi_c(t) = integral up to t of |c - Fb|, the integral of
    |Fw - Fb| is the sum over window values a of Phi_{before/n}(a) minus
    Phi_{cum/n}(a), plus a per-column constant (max b - G(max b)). Each
    term needs G(a) (as-of lookup by value) and, for its level c, the
    crossing point q(c) = smallest baseline value with Fb >= c and G(q)
    (as-of lookup by level), so no value is ever paired with another row.
    """
    groups = ["day", "column_name"]
    window_counts = cut(window_counts)  # read four times below; computed once
    wt = window_counts.groupBy(*groups).agg(F.sum("cnt").alias("count_used"))
    wcum = cut(running_totals(window_counts, groups, "value", ["cnt"]).join(wt, groups))
    cdf = baseline_cdf(base_counts)

    g1 = asof_lookup(wcum, cdf.select("column_name", "value", "C", "S", "n"), ["column_name"], "value", "value", ["C", "S", "n"])
    g_at = F.when(F.col("asof_value").isNull(), F.lit(0.0)).otherwise(
        (F.col("asof_C") * F.col("value") - F.col("asof_S")) / F.col("asof_n")
    )
    rows = g1.withColumn("Ga", g_at).select(*groups, "value", "Ga", "before_cnt", "cum_cnt", "count_used")
    levels = F.array(
        F.struct((F.col("before_cnt") / F.col("count_used")).alias("c"), F.lit(1.0).alias("sign")),
        F.struct((F.col("cum_cnt") / F.col("count_used")).alias("c"), F.lit(-1.0).alias("sign")),
    )
    points = rows.select(*groups, "value", "Ga", F.inline(levels)).withColumn("_nc", -F.col("c"))
    crossing = cdf.select("column_name", (-F.col("F")).alias("nF"), F.col("value").alias("qv"), F.col("G").alias("qG"))
    g2 = asof_lookup(points, crossing, ["column_name"], "_nc", "nF", ["qv", "qG"])

    a, c, ga = F.col("value"), F.col("c"), F.col("Ga")
    q, gq = F.col("asof_qv"), F.col("asof_qG")
    m = F.least(a, q)
    gm = F.when(a <= q, ga).otherwise(gq)
    phi = F.when(c == 0, ga).otherwise(c * (F.lit(2.0) * m - a) + ga - F.lit(2.0) * gm)
    per_group = g2.groupBy(*groups).agg(F.sum(F.col("sign") * phi).alias("_s"))
    last = cdf.groupBy("column_name").agg(F.max_by(F.struct("value", "G"), "value").alias("_last"))
    out = per_group.join(F.broadcast(last), "column_name").join(wt, groups)
    return out.select(
        *groups,
        (F.col("_s") + F.col("_last.value") - F.col("_last.G")).alias("metric_value"),
        "count_used",
    )


def quantile_atoms(base_values: DataFrame, points: int = 1000, accuracy: int = 20000) -> DataFrame:
    """column_name, k (1..points), q: the baseline summarised by ``points``
    equal-mass atoms at the mid-level quantiles (k - 0.5) / points, from a
    mergeable sketch. Its size is points x columns, whatever the baseline's."""
    levels = [(i + 0.5) / points for i in range(points)]
    q = base_values.groupBy("column_name").agg(F.percentile_approx("value", levels, accuracy).alias("_q"))
    return cut(q.select("column_name", F.posexplode("_q").alias("_i", "q")).select(
        "column_name", (F.col("_i") + 1).cast("int").alias("k"), "q"
    ))


def wasserstein_to_atoms(window_counts: DataFrame, atoms: DataFrame, points: int = 1000) -> DataFrame:
    """W1 per day and column between the window's values and equal-mass baseline atoms.

    In quantile form W1 = integral over u of |Qw(u) - Qb(u)|. Atom k holds
    u in ((k-1)/K, k/K]; window value v holds u in (before/n, cum/n]. Each
    value is paired only with the atoms its interval overlaps (at most its
    share of K plus one), so the work is linear in the window's distinct
    values plus K per day and column; the atoms table is broadcast.
    """
    groups = ["day", "column_name"]
    wt = window_counts.groupBy(*groups).agg(F.sum("cnt").alias("count_used"))
    cum = running_totals(window_counts, groups, "value", ["cnt"]).join(wt, groups)
    K = F.lit(points).cast("long")
    first = F.expr(f"(before_cnt * {points}) div count_used") + 1
    last = F.expr(f"(cum_cnt * {points} + count_used - 1) div count_used")
    spread = cum.withColumn("k", F.explode(F.sequence(first.cast("int"), last.cast("int"))))
    joined = spread.join(F.broadcast(atoms), ["column_name", "k"])
    lo = F.greatest(F.col("before_cnt") / F.col("count_used"), (F.col("k") - 1) / K)
    hi = F.least(F.col("cum_cnt") / F.col("count_used"), F.col("k") / K)
    part = F.greatest(hi - lo, F.lit(0.0)) * F.abs(F.col("value") - F.col("q"))
    return joined.groupBy(*groups).agg(F.sum(part).alias("metric_value"), F.first("count_used").alias("count_used"))


def approx_decile_edges(base_values: DataFrame, accuracy: int = 10000) -> DataFrame:
    """column_name, k, edge, n_used from a mergeable quantile sketch."""
    levels = [k / 10 for k in range(1, 10)]
    q = base_values.groupBy("column_name").agg(
        F.percentile_approx("value", levels, accuracy).alias("_q"), F.count(F.lit(1)).alias("n_used")
    )
    return q.select(
        "column_name", F.posexplode("_q").alias("_i", "edge"), "n_used"
    ).select("column_name", (F.col("_i") + 1).cast("int").alias("k"), "edge", "n_used")


def alerts(
    psi_rows: DataFrame,
    perf_rows: DataFrame,
    cal_start,
    cal_end,
    end,
) -> DataFrame:
    """PSI above the calibration maximum of its column, or AUC below the calibration minimum."""
    def cal(df):
        return df.where((F.col("day") >= F.lit(cal_start)) & (F.col("day") < F.lit(cal_end)))

    def watch(df):
        return df.where((F.col("day") >= F.lit(cal_end)) & (F.col("day") < F.lit(end)))

    psi_bound = cal(psi_rows).groupBy("column_name").agg(F.max("metric_value").alias("bound"))
    psi_alerts = (
        watch(psi_rows)
        .join(psi_bound, "column_name")
        .where(F.col("metric_value") > F.col("bound"))
        .select("day", F.lit("POPULATION_STABILITY_INDEX").alias("metric"), "column_name", "metric_value", "bound")
    )
    auc = perf_rows.where((F.col("metric") == "ROC_AUC") & F.col("metric_value").isNotNull())
    bound = cal(auc).agg(F.min("metric_value").alias("bound")).collect()[0]["bound"]  # one number
    if bound is None:
        return psi_alerts
    auc_alerts = watch(auc).where(F.col("metric_value") < F.lit(bound)).select(
        "day",
        F.lit("ROC_AUC").alias("metric"),
        F.lit(None).cast("string").alias("column_name"),
        "metric_value",
        F.lit(bound).alias("bound"),
    )
    return psi_alerts.unionByName(auc_alerts)
