"""Profiling of the applicant table: overview, band default rates, correlations.

Each report is one aggregation pass; Spark runs the partial aggregates on the
map side so only a handful of rows cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import clean_number, is_used
from lendwatch.functions.policy import four_band, six_band


def portfolio_overview(apps: DataFrame) -> DataFrame:
    """Rows, default rate, mean credit score and utilization, and the share of
    rows without a 30-day delinquency; all unrounded."""
    d30 = F.col("num_delinq_30_12m")
    return apps.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.avg(F.col(S.LABEL).cast("double")).alias("default_rate"),
        F.avg(F.col("fico_score").cast("double")).alias("avg_fico"),
        F.avg(clean_number("revolving_utilization_pct")).alias("avg_utilization"),
        F.avg(F.when(d30.isNotNull(), (d30 == 0).cast("double"))).alias("pct_zero_delinq"),
    )


PORTFOLIO_OVERVIEW_SQL = """
SELECT count(*)::BIGINT AS total_rows,
       avg(default_18m::DOUBLE) AS default_rate,
       avg(fico_score::DOUBLE) AS avg_fico,
       avg(CASE WHEN NOT isnan(revolving_utilization_pct) THEN revolving_utilization_pct END) AS avg_utilization,
       avg(CASE WHEN num_delinq_30_12m IS NOT NULL THEN (num_delinq_30_12m = 0)::INT::DOUBLE END) AS pct_zero_delinq
FROM loan_applications
"""


def default_rate_by_band(apps: DataFrame, band_expr: Column) -> DataFrame:
    return (
        apps.withColumn("fico_band", band_expr)
        .groupBy("fico_band")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(S.LABEL).alias("n_labelled"),
            F.avg(F.col(S.LABEL).cast("double")).alias("default_rate"),
        )
    )


def default_rate_by_score_band(apps: DataFrame) -> DataFrame:
    """Count and default rate per six-band credit-score tier."""
    return default_rate_by_band(apps, six_band("fico_score"))


def default_rate_by_four_bands(apps: DataFrame) -> DataFrame:
    """Count and default rate per four-band credit-score tier."""
    return default_rate_by_band(apps, four_band("fico_score"))


DEFAULT_RATE_BY_SCORE_BAND_SQL = """
SELECT CASE WHEN fico_score IS NULL THEN NULL
            WHEN fico_score < 580 THEN '1: <580 (Deep Subprime)'
            WHEN fico_score < 620 THEN '2: 580-619 (Subprime)'
            WHEN fico_score < 670 THEN '3: 620-669 (Near Prime)'
            WHEN fico_score < 740 THEN '4: 670-739 (Prime)'
            WHEN fico_score < 800 THEN '5: 740-799 (Super Prime)'
            ELSE '6: 800+ (Exceptional)' END AS fico_band,
       count(*)::BIGINT AS n, count(default_18m)::BIGINT AS n_labelled,
       avg(default_18m::DOUBLE) AS default_rate
FROM loan_applications GROUP BY 1
"""

DEFAULT_RATE_BY_FOUR_BANDS_SQL = """
SELECT CASE WHEN fico_score IS NULL THEN NULL
            WHEN fico_score < 580 THEN '1: <580'
            WHEN fico_score < 670 THEN '2: 580-669'
            WHEN fico_score < 740 THEN '3: 670-739'
            ELSE '4: 740+' END AS fico_band,
       count(*)::BIGINT AS n, count(default_18m)::BIGINT AS n_labelled,
       avg(default_18m::DOUBLE) AS default_rate
FROM loan_applications GROUP BY 1
"""

# Output name and the column pair it correlates.
CORRELATION_PAIRS = [
    ("fico_vantage", "fico_score", "vantage_score"),
    ("fico_util", "fico_score", "revolving_utilization_pct"),
    ("fico_delinq", "fico_score", "num_delinq_30_12m"),
    ("util_default", "revolving_utilization_pct", S.LABEL),
    ("fico_default", "fico_score", S.LABEL),
]


def pearson(x: str, y: str) -> Column:
    """Aggregate giving the sample Pearson correlation over rows where both
    values are non-null and non-NaN; null for fewer than two rows or a
    constant column (built from covariance and deviations, which never divide
    by zero)."""
    both = is_used(x) & is_used(y)
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    guarded = F.when(
        (F.count(xv) >= 2) & (F.stddev_samp(xv) > 0) & (F.stddev_samp(yv) > 0),
        F.covar_samp(xv, yv) / (F.stddev_samp(xv) * F.stddev_samp(yv)),
    )
    return guarded


def feature_correlations(apps: DataFrame, pairs=CORRELATION_PAIRS) -> DataFrame:
    """All correlations of the pairs in a single aggregation pass."""
    return apps.agg(*[pearson(x, y).alias(name) for name, x, y in pairs])


def _corr_sql(x: str, y: str) -> str:
    both = f"({x} IS NOT NULL AND {y} IS NOT NULL AND NOT isnan({x}::DOUBLE) AND NOT isnan({y}::DOUBLE))"
    xv = f"CASE WHEN {both} THEN {x}::DOUBLE END"
    yv = f"CASE WHEN {both} THEN {y}::DOUBLE END"
    return (
        f"CASE WHEN count({xv}) >= 2 AND stddev_samp({xv}) > 0 AND stddev_samp({yv}) > 0 "
        f"THEN covar_samp({xv}, {yv}) / (stddev_samp({xv}) * stddev_samp({yv})) END"
    )


FEATURE_CORRELATIONS_SQL = (
    "SELECT "
    + ",\n       ".join(f"{_corr_sql(x, y)} AS {name}" for name, x, y in CORRELATION_PAIRS)
    + "\nFROM loan_applications"
)
