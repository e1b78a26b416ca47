"""Late-arriving default outcomes: pick the latest label and attach it to scores.

Outcome records arrive months after scoring, with corrections, copies and ids
in varying case. An applicant's outcome is the label of its record with the
latest ``observed_at`` among non-null labels (ties take the larger label),
matching ids after trimming and upper-casing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.columns import norm_label
from lendwatch.operators.joins import salted_lookup_join


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """One row per normalised id: id_key, outcome, observed_at.

    The maximum of the struct (observed_at, label) picks the latest record
    and, on a tie, the larger label; it is a plain hash aggregate with
    map-side partial results, so a hot id costs one row per task.
    """
    latest = (
        outcomes.where(F.col("default_18m").isNotNull())
        .withColumn("id_key", norm_label("applicant_id"))
        .groupBy("id_key")
        .agg(F.max(F.struct("observed_at", "default_18m")).alias("_m"))
    )
    return latest.select("id_key", F.col("_m.default_18m").alias("outcome"), F.col("_m.observed_at").alias("observed_at"))


def with_latest_outcome(scored: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join of scored rows to their latest outcome on the normalised id.

    The scored side may be heavily skewed (a probe id scored all day); the
    outcome side has one row per key, so hot ids are split over salted
    sub-keys and their single outcome row is copied to each.
    """
    return salted_lookup_join(
        scored.withColumn("id_key", norm_label("applicant_id")),
        latest.withColumnRenamed("observed_at", "outcome_observed_at"),
        "id_key",
        "left",
    )


def attach_latest_outcomes(monitor: DataFrame, outcomes: DataFrame) -> DataFrame:
    joined = with_latest_outcome(monitor.select("applicant_id", "scored_at", "prob_default", "actual_default"), latest_outcomes(outcomes))
    has = F.col("outcome").isNotNull()
    return joined.select(
        "applicant_id",
        "scored_at",
        "prob_default",
        F.when(has, F.col("outcome")).otherwise(F.col("actual_default")).alias("actual"),
        F.when(has, F.lit("outcomes")).when(F.col("actual_default").isNotNull(), F.lit("source")).alias("actual_source"),
        F.when(has, F.col("outcome_observed_at")).alias("observed_at"),
    )


def merge_outcomes(monitor: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The monitor table with each row's actual replaced by its latest outcome.

    No row is added or removed; applying the same outcomes again is a no-op.
    """
    cols = monitor.columns
    joined = with_latest_outcome(monitor, latest_outcomes(outcomes))
    merged = F.coalesce(F.col("outcome"), F.col("actual_default")).cast("int").alias("actual_default")
    return joined.select(*[merged if c == "actual_default" else F.col(c) for c in cols])
