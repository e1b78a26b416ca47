"""Application-history operators: current rows, cleaning, input checks.

The application history holds resubmissions and exact re-sent copies. The
"current" application of an applicant is its row with the latest
``submitted_at``; rows equal in id and time are copies, so any of them will do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import is_used, norm_label


def current_applications(apps: DataFrame, with_submission_count: bool = False) -> DataFrame:
    """One row per applicant: its latest submission, columns unchanged.

    A single hash aggregation keyed by applicant id: ``max_by`` keeps the
    whole row of the latest submission, and partial aggregation folds each
    key's rows map-side, so even a very hot id ships one row per task. With
    ``with_submission_count`` the number of distinct submission times is added
    as ``n_submissions``: distinct (id, time) pairs are shuffled on both
    columns, so a hot id's times spread over many tasks, then counted per id
    with map-side partial counts.
    """
    cols = apps.columns
    latest = apps.groupBy("applicant_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("submitted_at")).alias("_row")
    )
    out = latest.select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    if with_submission_count:
        times = apps.select("applicant_id", "submitted_at").distinct()
        counts = times.groupBy("applicant_id").agg(F.count(F.lit(1)).alias("n_submissions"))
        out = out.join(counts, "applicant_id", "left").withColumn(
            "n_submissions", F.coalesce(F.col("n_submissions"), F.lit(0)).cast("long")
        )
    return out


def normalise_labels(df: DataFrame, columns=("product_type", "channel")) -> DataFrame:
    """Trim white space off the segment labels and upper-case them."""
    return df.withColumns({c: norm_label(c) for c in columns if c in df.columns})


def clean_applications(apps: DataFrame) -> DataFrame:
    """Current applications with normalised product and channel labels and the
    number of distinct submissions per applicant."""
    return normalise_labels(current_applications(apps, with_submission_count=True))


def labelled_current(apps: DataFrame) -> DataFrame:
    """Current applications whose outcome label is known."""
    return current_applications(apps).where(F.col(S.LABEL).isNotNull())


def feature_problems(df: DataFrame) -> DataFrame:
    """Add ``out_of_range`` (NaN or outside the allowed range) and ``missing``
    (null) arrays naming the features, in table column order."""

    def names(conds):
        arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in conds])
        return F.filter(arr, lambda x: x.isNotNull())

    out_conds, miss_conds = [], []
    for f in S.FEATURES_TABLE_ORDER:
        lo, hi = S.FEATURE_RANGES[f]
        x = F.col(f).cast("double")
        out_conds.append((f, x.isNotNull() & (F.isnan(x) | (x < F.lit(lo)) | (x > F.lit(hi)))))
        miss_conds.append((f, F.col(f).isNull()))
    return df.withColumns({"out_of_range": names(out_conds), "missing": names(miss_conds)})


def feature_range_check(apps: DataFrame) -> DataFrame:
    """Rows with at least one missing, NaN or out-of-range feature."""
    checked = feature_problems(apps.select("applicant_id", "submitted_at", *S.FEATURES_TABLE_ORDER))
    return checked.where((F.size("out_of_range") > 0) | (F.size("missing") > 0)).select(
        "applicant_id", "submitted_at", "out_of_range", "missing"
    )


def fill_form_defaults(df: DataFrame, count_column: str | None = "n_filled") -> DataFrame:
    """Replace null and NaN features by the scoring form's defaults.

    Present values are kept, even out of range. With ``count_column`` the
    number of filled features is added.
    """
    filled = {}
    for f in S.FEATURES_TABLE_ORDER:
        default = F.lit(S.FORM_DEFAULTS[f]).cast(S.feature_type(f))
        filled[f] = F.when(is_used(f), F.col(f)).otherwise(default)
    out = df
    if count_column:
        n = sum((F.when(is_used(f), 0).otherwise(1) for f in S.FEATURES_TABLE_ORDER), F.lit(0))
        out = out.withColumn(count_column, n.cast("int"))
    return out.withColumns(filled)


def clip_to_ranges(df: DataFrame) -> DataFrame:
    """Clip every feature into its allowed range (nulls stay null)."""
    clipped = {}
    for f in S.FEATURES_TABLE_ORDER:
        lo, hi = S.FEATURE_RANGES[f]
        t = S.feature_type(f)
        x = F.col(f)
        clipped[f] = (
            F.when(x < F.lit(lo).cast(t), F.lit(lo).cast(t)).when(x > F.lit(hi).cast(t), F.lit(hi).cast(t)).otherwise(x)
        )
    return df.withColumns(clipped)


def apply_form_defaults(apps: DataFrame) -> DataFrame:
    """Current applications with missing features filled from the form defaults."""
    cur = current_applications(apps.select("applicant_id", "submitted_at", *S.FEATURES_TABLE_ORDER))
    return fill_form_defaults(cur).select("applicant_id", *S.FEATURES_TABLE_ORDER, "n_filled")


def without_decision(apps: DataFrame, decision_log: DataFrame) -> DataFrame:
    """Application rows whose applicant id appears in no non-null log id.

    A left anti join on the id. Null log ids are dropped first, so one null in
    the log does not make every row match (the trap of ``NOT IN``). The log
    side is reduced to distinct ids before the shuffle.
    """
    logged = decision_log.where(F.col("applicant_id").isNotNull()).select("applicant_id").distinct()
    return apps.join(logged, on="applicant_id", how="left_anti")


def unscored_applicants(apps: DataFrame, decision_log: DataFrame) -> DataFrame:
    return without_decision(apps.select("applicant_id", "submitted_at", "product_type", "channel"), decision_log)
