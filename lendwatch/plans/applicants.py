"""Reports over the application history, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import applications as A
from lendwatch.operators import features as FE
from lendwatch.operators import profile as P
from lendwatch.plans.sql_parts import CURRENT_APPLICATIONS_CTE
from lendwatch.sources.tables import read_table


def applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The application history read with its declared schema (bound by name)."""
    return read_table(spark, data_dir, "loan_applications", S.application_schema())


def portfolio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.portfolio_overview(applications(spark, data_dir))


def default_rate_by_score_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_score_band(applications(spark, data_dir))


def default_rate_by_four_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.default_rate_by_four_bands(applications(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.feature_correlations(applications(spark, data_dir))


def clean_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.clean_applications(applications(spark, data_dir))


CLEAN_APPLICATIONS_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
n AS (SELECT applicant_id, count(DISTINCT submitted_at)::BIGINT AS n_submissions FROM loan_applications GROUP BY 1)
SELECT cur.* EXCLUDE (product_type, channel),
       upper(regexp_replace(cur.product_type, '^\\s+|\\s+$', '', 'g')) AS product_type,
       upper(regexp_replace(cur.channel, '^\\s+|\\s+$', '', 'g')) AS channel,
       n.n_submissions
FROM cur JOIN n USING (applicant_id)
"""


def feature_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.feature_range_check(applications(spark, data_dir))


def _range_check_sql() -> str:
    oor, miss = [], []
    for f in S.FEATURES_TABLE_ORDER:
        lo, hi = S.FEATURE_RANGES[f]
        oor.append(f"CASE WHEN {f} IS NOT NULL AND (isnan({f}::DOUBLE) OR {f} < {lo!r} OR {f} > {hi!r}) THEN '{f}' END")
        miss.append(f"CASE WHEN {f} IS NULL THEN '{f}' END")
    return (
        "SELECT * FROM (SELECT applicant_id, submitted_at, "
        f"list_filter([{', '.join(oor)}], lambda x: x IS NOT NULL) AS out_of_range, "
        f"list_filter([{', '.join(miss)}], lambda x: x IS NOT NULL) AS missing FROM loan_applications) "
        "WHERE len(out_of_range) > 0 OR len(missing) > 0"
    )


FEATURE_RANGE_CHECK_SQL = _range_check_sql()


def apply_form_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.apply_form_defaults(applications(spark, data_dir))


def _defaults_sql() -> str:
    filled, counts = [], []
    for f in S.FEATURES_TABLE_ORDER:
        used = f"({f} IS NOT NULL AND NOT isnan({f}::DOUBLE))"
        typ = "DOUBLE" if f in S.DOUBLE_FEATURES else "INTEGER"
        filled.append(f"CASE WHEN {used} THEN {f} ELSE {S.FORM_DEFAULTS[f]!r}::{typ} END AS {f}")
        counts.append(f"CASE WHEN {used} THEN 0 ELSE 1 END")
    return (
        f"WITH {CURRENT_APPLICATIONS_CTE}\nSELECT applicant_id, "
        + ", ".join(filled)
        + ", ("
        + " + ".join(counts)
        + ")::INTEGER AS n_filled FROM cur"
    )


APPLY_FORM_DEFAULTS_SQL = _defaults_sql()


def unscored_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_table(spark, data_dir, "decision_log", S.DECISION_LOG_SCHEMA)
    return A.unscored_applicants(applications(spark, data_dir), log)


UNSCORED_APPLICANTS_SQL = """
SELECT applicant_id, submitted_at, product_type, channel FROM loan_applications a
WHERE NOT EXISTS (SELECT 1 FROM decision_log d WHERE d.applicant_id IS NOT NULL AND d.applicant_id = a.applicant_id)
"""


def impute_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return FE.impute_means(A.current_applications(applications(spark, data_dir)))


IMPUTE_TRAINING_MEANS_SQL = (
    f"WITH {CURRENT_APPLICATIONS_CTE}\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{f}' AS feature, avg(CASE WHEN NOT isnan({f}::DOUBLE) THEN {f}::DOUBLE END) AS fill_value, "
        f"count(CASE WHEN NOT isnan({f}::DOUBLE) THEN {f} END)::BIGINT AS n_used, "
        f"sum(CASE WHEN {f} IS NULL OR isnan({f}::DOUBLE) THEN 1 ELSE 0 END)::BIGINT AS n_missing FROM cur"
        for f in S.FEATURES_TABLE_ORDER
    )
)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    cur = A.current_applications(applications(spark, data_dir))
    return FE.standardize(cur)


def _standardize_sql() -> str:
    parts = []
    for f in S.FEATURES_TABLE_ORDER:
        x = f"(CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f}::DOUBLE END)"
        parts.append(
            f"SELECT applicant_id, '{f}' AS feature, CASE WHEN st.s_{f} > 0 THEN ({x} - st.m_{f}) / st.s_{f} END AS z FROM cur, st"
        )
    stats = ", ".join(
        f"avg(CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f}::DOUBLE END) AS m_{f}, "
        f"stddev_samp(CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f}::DOUBLE END) AS s_{f}"
        for f in S.FEATURES_TABLE_ORDER
    )
    return f"WITH {CURRENT_APPLICATIONS_CTE}, st AS (SELECT {stats} FROM cur)\n" + "\nUNION ALL ".join(parts)


STANDARDIZE_FEATURES_SQL = _standardize_sql()


def generate_sample_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synthetic applicant per order key of the orders table."""
    from lendwatch.sources.synthetic import synthetic_applicants

    keys = read_table(spark, data_dir, "orders").select(F.col("o_orderkey").alias("key"))
    return synthetic_applicants(keys, "key")


def default_rate_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vintage view: current applications per submission month and product,
    with their default rate among known outcomes (outcomes lag, so recent
    vintages show few labels)."""
    cur = A.normalise_labels(A.current_applications(applications(spark, data_dir)), ["product_type"])
    return cur.groupBy(
        F.trunc(F.col("submitted_at").cast("date"), "month").alias("vintage"), "product_type"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(S.LABEL).alias("n_labelled"),
        F.avg(F.col(S.LABEL).cast("double")).alias("default_rate"),
    )


DEFAULT_RATE_BY_VINTAGE_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}
SELECT date_trunc('month', submitted_at)::DATE AS vintage,
       upper(regexp_replace(product_type, '^\\s+|\\s+$', '', 'g')) AS product_type,
       count(*)::BIGINT AS n, count(default_18m)::BIGINT AS n_labelled, avg(default_18m::DOUBLE) AS default_rate
FROM cur GROUP BY 1, 2
"""
