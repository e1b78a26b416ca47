"""Feature preparation: training-mean fill values and standardisation.

Both need one row of portfolio statistics (17 means, counts or deviations).
That row is computed in a single aggregation pass and then applied as
literals, so the per-row work is a plain projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.columns import clean_number, is_used


def impute_means(fit_rows: DataFrame, features=S.FEATURES_TABLE_ORDER) -> DataFrame:
    """feature, fill_value (mean of non-null non-NaN values), n_used, n_missing."""
    aggs = []
    for f in features:
        aggs += [
            F.avg(clean_number(f)).alias(f"{f}__mean"),
            F.count(clean_number(f)).alias(f"{f}__used"),
            F.sum(F.when(is_used(f), 0).otherwise(1)).cast("long").alias(f"{f}__missing"),
        ]
    wide = fit_rows.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f).alias("feature"),
                F.col(f"{f}__mean").alias("fill_value"),
                F.col(f"{f}__used").alias("n_used"),
                F.coalesce(F.col(f"{f}__missing"), F.lit(0).cast("long")).alias("n_missing"),
            )
            for f in features
        ]
    )
    return wide.select(F.inline(rows))


def fill_with(df: DataFrame, fill_values: dict[str, float | None]) -> DataFrame:
    """Replace exactly the null and NaN values of each feature by its fill value."""
    out = {}
    for f, v in fill_values.items():
        if v is None:
            continue
        out[f] = F.when(is_used(f), F.col(f).cast("double")).otherwise(F.lit(float(v)))
    return df.withColumns(out)


def standardize(rows: DataFrame, features=S.FEATURES_TABLE_ORDER, key: str = "applicant_id") -> DataFrame:
    """One row per key and feature: z = (x - mean) / sample deviation.

    z is null when x is null or NaN, or when the deviation is zero or undefined.
    """
    stats = rows.agg(
        *[F.avg(clean_number(f)).alias(f"{f}__m") for f in features],
        *[F.stddev_samp(clean_number(f)).alias(f"{f}__s") for f in features],
    ).collect()[0]
    zs = {}
    for f in features:
        m, s = stats[f"{f}__m"], stats[f"{f}__s"]
        if m is None or s is None or s == 0 or s != s:
            zs[f] = F.lit(None).cast("double")
        else:
            zs[f] = (clean_number(f) - F.lit(m)) / F.lit(s)
    wide = rows.select(key, *[zs[f].alias(f) for f in features])
    return wide.unpivot([key], list(features), "feature", "z")
