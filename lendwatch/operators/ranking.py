"""Ranking and classification metrics of scores against known outcomes.

Exact AUC, KS and ROC points come from class counts per distinct score: the
rows are first aggregated to (group, score) with map-side partial counts, so
the heavy work is one shuffle of at most one row per distinct score and task.
Running totals over scores (highest first) then use the bucketed operator of
``cumulative``, so a large group never lands in a single task.

AUC = sum over scores of neg * (positives above + positives tied / 2) / (P*N)
(ties count one half); KS = max(cum_pos / P - cum_neg / N), signed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.columns import safe_div
from lendwatch.operators.cumulative import _join_on_groups, running_totals
from lendwatch.session import cut


def used_scores(df: DataFrame, score: str = "prob_default", actual: str = "actual_default") -> DataFrame:
    """Rows with a finite score within [0, 1] and a known outcome."""
    p = F.col(score)
    return df.where(p.isNotNull() & ~F.isnan(p) & (p >= 0) & (p <= 1) & F.col(actual).isNotNull())


def rows_where(condition: Column, weight: str | None) -> Column:
    """Number of rows that meet a condition; with ``weight``, each row stands for that many."""
    return F.count_if(condition) if weight is None else F.sum(F.when(condition, F.col(weight)).otherwise(0))


def class_counts(df: DataFrame, groups: Sequence[str], score: str, actual: str, weight: str | None = None) -> DataFrame:
    return df.groupBy(*groups, F.col(score).cast("double").alias("_s")).agg(
        rows_where(F.col(actual) == 1, weight).alias("pos"), rows_where(F.col(actual) == 0, weight).alias("neg")
    )


def roc_points(
    df: DataFrame,
    groups: Sequence[str] = (),
    score: str = "prob_default",
    actual: str = "actual_default",
    domain: tuple[float, float] | None = (0.0, 1.0),
    weight: str | None = None,
) -> DataFrame:
    """One row per group and distinct score: pos, neg, cum_pos and cum_neg
    (counts at scores >= this one), P and N (group totals)."""
    groups = list(groups)
    # One scan of the scored rows; the counts (one row per group and distinct
    # score) feed the running totals, the bucket totals and the class totals.
    counts = cut(class_counts(df, groups, score, actual, weight).withColumn("_ord", -F.col("_s")))
    dom = (-domain[1], -domain[0]) if domain else None
    cum = running_totals(counts, groups, "_ord", ["pos", "neg"], domain=dom)
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    if groups:
        cum = _join_on_groups(cum, totals, groups)
    else:
        t = totals.collect()[0]  # one row: the overall class totals
        cum = cum.withColumns({"P": F.lit(t["P"] or 0).cast("long"), "N": F.lit(t["N"] or 0).cast("long")})
    return cum.withColumnRenamed("_s", "score").drop("_ord")


def auc_ks(points: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """auc, ks, P and N per group from ``roc_points``; null when a class is absent."""
    both = (F.col("P") > 0) & (F.col("N") > 0)
    agg = points.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("before_pos") + F.col("pos") / F.lit(2.0))).alias("_pairs"),
        F.max(F.when(both, F.col("cum_pos") / F.col("P") - F.col("cum_neg") / F.col("N"))).alias("_ks"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    return agg.select(
        *groups,
        F.when(ok, F.col("_pairs") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auc"),
        F.when(ok, F.greatest(F.col("_ks"), F.lit(0.0))).alias("ks"),
        "P",
        "N",
    )


def ranking_metrics(df: DataFrame, groups: Sequence[str] = (), score: str = "prob_default", actual: str = "actual_default") -> DataFrame:
    """auc, ks, gini per group over rows with a known outcome and valid score."""
    used = used_scores(df, score, actual)
    m = auc_ks(roc_points(used, groups, score, actual), groups)
    n = used.groupBy(*groups).agg(F.count(F.lit(1)).alias("count_used"))
    out = _join_on_groups(m, n, groups) if groups else m.withColumn("count_used", F.lit(used.count()).cast("long"))
    return out.select(
        *groups,
        "auc",
        "ks",
        (F.lit(2.0) * F.col("auc") - F.lit(1.0)).alias("gini"),
        "count_used",
        F.col("P").alias("positives"),
    )


def roc_curve(df: DataFrame, score: str = "prob_default", actual: str = "actual_default") -> DataFrame:
    """ROC points per distinct score plus the origin; empty when a class is absent."""
    pts = roc_points(used_scores(df, score, actual), (), score, actual)
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    curve = pts.where(ok).select(
        F.col("score").alias("threshold"),
        (F.col("cum_pos") / F.col("P")).alias("tpr"),
        (F.col("cum_neg") / F.col("N")).alias("fpr"),
    )
    origin = pts.where(ok).limit(1).select(
        F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("tpr"), F.lit(0.0).alias("fpr")
    )
    return curve.unionByName(origin)


def confusion(
    df: DataFrame, predicted: Column, actual: str = "actual_default", groups: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    a = F.col(actual)
    return df.groupBy(*groups).agg(
        rows_where((predicted == 1) & (a == 1), weight).alias("tp"),
        rows_where((predicted == 1) & (a == 0), weight).alias("fp"),
        rows_where((predicted == 0) & (a == 1), weight).alias("fn"),
        rows_where((predicted == 0) & (a == 0), weight).alias("tn"),
        rows_where(F.lit(True), weight).alias("n"),
    )


def class_metrics(c: DataFrame) -> dict[str, Column]:
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))
    return {
        "PRECISION": safe_div(tp, tp + fp),
        "RECALL": safe_div(tp, tp + fn),
        "F1_SCORE": safe_div(F.lit(2) * tp, F.lit(2) * tp + fp + fn),
        "CLASSIFICATION_ACCURACY": safe_div(tp + tn, n),
    }


def classification_report(df: DataFrame, cutoff: float = 0.5, score: str = "prob_default", actual: str = "actual_default") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages."""
    used = used_scores(df, score, actual)
    pred = (F.col(score) > F.lit(cutoff)).cast("int")
    c = confusion(used, pred, actual)
    tp, fp, fn, tn, n = (F.col(x) for x in ("tp", "fp", "fn", "tn", "n"))

    def f1(p, r):
        return F.when((p + r) != 0, F.lit(2.0) * p * r / (p + r))

    p1, r1 = safe_div(tp, tp + fp), safe_div(tp, tp + fn)
    p0, r0 = safe_div(tn, tn + fn), safe_div(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    acc = safe_div(tp + tn, n)
    wide = c.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        acc.alias("acc"), n.alias("n"),
    )
    P, R, F1, Sp = (F.col(x) for x in ("p0", "r0", "f0", "s0"))
    Q, T, G, Sq = (F.col(x) for x in ("p1", "r1", "f1", "s1"))
    tot = F.col("n").cast("double")

    def wavg(a, b):
        return F.when(tot > 0, (a * Sp + b * Sq) / tot)

    def row(label, p, r, f, support):
        return F.struct(
            F.lit(label).alias("label"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            support.cast("long").alias("support"),
        )

    rows = F.array(
        row("0", P, R, F1, Sp),
        row("1", Q, T, G, Sq),
        row("accuracy", F.col("acc"), F.col("acc"), F.col("acc"), F.col("n")),
        row("macro avg", (P + Q) / 2, (R + T) / 2, (F1 + G) / 2, F.col("n")),
        row("weighted avg", wavg(P, Q), wavg(R, T), wavg(F1, G), F.col("n")),
    )
    return wide.select(F.inline(rows))


def binned_auc(df: DataFrame, groups: Sequence[str], score: str = "prob_default", actual: str = "actual_default", bins: int = 1000) -> DataFrame:
    """AUC per group from a histogram of scores in equal-width bins on [0, 1].

    Pairs within one bin count one half, so the error is at most half the
    share of positive-negative pairs that share a bin. Only bins x groups rows
    are shuffled after the map-side partial counts.
    """
    groups = list(groups)
    b = F.least(F.floor(F.col(score) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    hist = df.groupBy(*groups, b.alias("_bin")).agg(
        F.count_if(F.col(actual) == 1).alias("pos"), F.count_if(F.col(actual) == 0).alias("neg")
    )
    from pyspark.sql import Window

    w = Window.partitionBy(*groups).orderBy(F.col("_bin").desc())
    cum = hist.withColumn(
        "above", F.coalesce(F.sum("pos").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    agg = cum.groupBy(*groups).agg(
        F.sum(F.col("neg") * (F.col("above") + F.col("pos") / F.lit(2.0))).alias("_pairs"),
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
    )
    return agg.select(
        *groups,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_pairs") / (F.col("P") * F.col("N").cast("double"))).alias("auc"),
        (F.col("P") + F.col("N")).alias("count_used"),
        "P",
        "N",
    )
