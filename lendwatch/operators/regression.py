"""Error metrics of a numeric prediction, as a regression monitor reports them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.columns import is_finite

REGRESSION_METRICS = ["MSE", "RMSE", "MAE", "MAPE"]


def lineitem_regression_monitor(lineitem: DataFrame) -> DataFrame:
    """A stand-in regression monitor over line items: the net price is the
    actual, 95% of the list price the prediction, the ship date the time."""
    ok = F.col("l_extendedprice").isNotNull() & F.col("l_discount").isNotNull() & F.col("l_shipdate").isNotNull()
    return lineitem.where(ok).select(
        F.to_date("l_shipdate").alias("day"),
        (F.col("l_extendedprice") * (F.lit(1.0) - F.col("l_discount"))).alias("actual"),
        (F.col("l_extendedprice") * F.lit(0.95)).alias("prediction"),
    )


def daily_regression_metrics(df: DataFrame, key: str = "day") -> DataFrame:
    """MSE, RMSE, MAE and MAPE (a fraction, over non-zero actuals) per key."""
    use = df.where(is_finite("actual") & is_finite("prediction"))
    err = F.col("prediction") - F.col("actual")
    nz = F.col("actual") != 0
    agg = use.groupBy(key).agg(
        F.avg(err * err).alias("MSE"),
        F.avg(F.abs(err)).alias("MAE"),
        F.avg(F.when(nz, F.abs(err / F.col("actual")))).alias("MAPE"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(nz).alias("n_nz"),
    )
    def row(metric, value, count):
        return F.struct(F.lit(metric).alias("metric"), value.alias("metric_value"), F.col(count).alias("count_used"))

    rows = F.array(
        row("MSE", F.col("MSE"), "n"),
        row("RMSE", F.sqrt("MSE"), "n"),
        row("MAE", F.col("MAE"), "n"),
        row("MAPE", F.col("MAPE"), "n_nz"),
    )
    return agg.select(key, F.inline(rows))


DAILY_REGRESSION_METRICS_SQL = """
WITH r AS (
  SELECT l_shipdate::DATE AS day, l_extendedprice * (1 - l_discount) AS actual, l_extendedprice * 0.95 AS prediction
  FROM lineitem WHERE l_extendedprice IS NOT NULL AND l_discount IS NOT NULL AND l_shipdate IS NOT NULL
), u AS (SELECT day, actual, prediction, prediction - actual AS err FROM r WHERE isfinite(actual) AND isfinite(prediction)),
a AS (SELECT day, avg(err * err) AS mse, avg(abs(err)) AS mae,
             avg(CASE WHEN actual <> 0 THEN abs(err / actual) END) AS mape,
             count(*)::BIGINT AS n, count(*) FILTER (WHERE actual <> 0)::BIGINT AS n_nz FROM u GROUP BY 1)
SELECT day, 'MSE' AS metric, mse AS metric_value, n AS count_used FROM a
UNION ALL SELECT day, 'RMSE', sqrt(mse), n FROM a
UNION ALL SELECT day, 'MAE', mae, n FROM a
UNION ALL SELECT day, 'MAPE', mape, n_nz FROM a
"""
