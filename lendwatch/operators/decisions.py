"""Decision-log operators: policy audit, tiers, summaries and indicators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import clean_number, norm_label, safe_div
from lendwatch.functions.policy import decision, report_tier, screen_tier
from lendwatch.session import cut


def decision_policy_audit(log: DataFrame) -> DataFrame:
    """Logged decisions that disagree with the 0.35 rule or cannot be checked."""
    checked = log.withColumn("expected_decision", decision("prob_default"))
    bad = F.col("expected_decision").isNull() | ~F.col("expected_decision").eqNullSafe(F.col("decision"))
    return checked.where(bad).select("applicant_id", "scored_at", "prob_default", "decision", "expected_decision")


def risk_tiers(log: DataFrame) -> DataFrame:
    return log.select(
        "applicant_id",
        "scored_at",
        "prob_default",
        report_tier("prob_default").alias("risk_tier"),
        screen_tier("prob_default").alias("app_tier"),
    )


def risk_tier_summary(log: DataFrame) -> DataFrame:
    return (
        log.withColumn("risk_tier", report_tier("prob_default"))
        .groupBy("risk_tier")
        .agg(F.count(F.lit(1)).alias("n"), F.avg(clean_number("prob_default")).alias("avg_prob"))
    )


def decision_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("decision").agg(
        F.count(F.lit(1)).alias("n"), F.avg(clean_number("prob_default")).alias("avg_prob")
    )


def threshold_table(scored: DataFrame, thresholds: Sequence[float], label: str = S.LABEL) -> DataFrame:
    """What declining above each threshold would mean for applicants with a probability and an outcome.

    One pass counts the applicants between neighbouring thresholds; sums from
    the top then give those above each one. A threshold that approves or declines
    everybody, or a table without applicants, keeps its rows.
    """
    cuts = sorted(set(thresholds))
    # Stored, so that comparing with every threshold does not compute the probability anew each time.
    known = cut(scored.select(clean_number("prob_default").alias("p"), label).dropna())
    above = sum(((F.col("p") > F.lit(t)).cast("int") for t in cuts), F.lit(0))
    counts = known.groupBy(above.alias("place")).agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("bad"))
    spark = scored.sparkSession
    places = spark.createDataFrame([(0, None), *enumerate(map(float, cuts), start=1)], "place int, threshold double")
    # As many rows as thresholds from here on.
    from_top = Window.orderBy(F.desc("place"))
    sums = places.join(counts, "place", "left").select(
        "place", "threshold", *[F.sum(F.coalesce(c, F.lit(0))).over(from_top).alias(f"{c}_declined") for c in ("n", "bad")]
    )
    everybody = Window.partitionBy()
    totals = {c: F.max(f"{c}_declined").over(everybody) for c in ("n", "bad")}
    table = sums.withColumns({"n_all": totals["n"], "bad_all": totals["bad"]}).where("threshold is not null")
    n_approved, bad_approved = F.col("n_all") - F.col("n_declined"), F.col("bad_all") - F.col("bad_declined")
    return table.select(
        "threshold",
        n_approved.alias("n_approved"),
        "n_declined",
        safe_div(n_approved, F.col("n_all")).alias("approval_rate"),
        safe_div(bad_approved, n_approved).alias("approved_default_rate"),
        safe_div(F.col("bad_declined"), F.col("n_declined")).alias("declined_default_rate"),
        safe_div(F.col("bad_declined"), F.col("bad_all")).alias("defaults_avoided"),
    )


def decision_outcome_indicators(log: DataFrame, latest_outcomes: DataFrame) -> DataFrame:
    """Decisions, approval rate, and the default rate of declined applicants.

    ``latest_outcomes`` has one row per normalised id (``id_key``, ``outcome``);
    it is joined on that key, so the log's side shuffles once by id.
    """
    decisions = log.where(F.col("applicant_id").isNotNull()).withColumn(
        "id_key", norm_label("applicant_id")
    )
    joined = decisions.join(latest_outcomes.select("id_key", "outcome"), on="id_key", how="left")
    is_decline = F.col("decision") == "DECLINE"
    return joined.agg(
        F.count(F.lit(1)).alias("n"),
        safe_div(F.count_if(F.col("decision") == "APPROVE"), F.count(F.lit(1))).alias("approval_rate"),
        F.count_if(is_decline).alias("n_declined"),
        F.count_if(is_decline & F.col("outcome").isNotNull()).alias("declined_with_outcome"),
        F.avg(F.when(is_decline & F.col("outcome").isNotNull(), (F.col("outcome") == 1).cast("double"))).alias(
            "decline_default_rate"
        ),
    )
