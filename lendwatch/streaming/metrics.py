"""Keep daily performance and drift tables current as scored rows stream in.

What the reports need of a day adds up: how often each score met each class and
outcome, and how many values fell into each of the baseline's bins. Each
micro-batch stores these counts of its own rows (one ``epoch=`` folder per
batch, laid out by day), then sums the counts of exactly the days it touched and
replaces those days' reports. Scored rows are read once, in their own batch. Late
rows for an earlier day simply add to it. A replay overwrites its own epoch
folder, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.session import cut
from lendwatch.streaming.common import run_until_caught_up

OUTCOME_COUNTS = "prob_default double, predicted_default int, actual_default int, n bigint, day date"
BIN_COUNTS = "column_name string, bin int, cnt bigint, day date"


def _replace_days(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def refresh_daily_metrics(spark: SparkSession, landing_dir: str, schema: T.StructType, baseline: DataFrame,
                          state_dir: str, checkpoint: str, files_per_batch: int = 1000,
                          trigger_seconds: int | None = None):
    base_values = cut(DR.baseline_values(baseline))
    edges = DR.decile_edges(base_values)
    profile = cut(DR.bin_profile(base_values, edges))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        scored = M.rows_with_outcome(batch).withColumn("day", F.to_date("scored_at"))
        outcomes = scored.groupBy("day", "prob_default", "predicted_default", "actual_default").agg(F.count(F.lit(1)).alias("n"))
        bins = DR.bin_counts(DR.window_values(batch), edges, ["day"], [])
        # Scores without an outcome have bins too, so the bins name every day touched.
        stored = {}
        for name, counts, kind in (("outcome_counts", outcomes, OUTCOME_COUNTS), ("bin_counts", bins, BIN_COUNTS)):
            counts.write.mode("overwrite").partitionBy("day").parquet(f"{state_dir}/{name}/epoch={epoch}")
            stored[name] = spark.read.schema(f"{kind}, epoch bigint").parquet(f"{state_dir}/{name}")
        days = [r["day"] for r in stored["bin_counts"].where(F.col("epoch") == epoch).select("day").distinct().collect()]  # one row per day
        if not days:
            return
        touched = F.col("day").isin(days)
        _replace_days(M.performance_of(stored["outcome_counts"].where(touched), ["day"], weight="n"), f"{state_dir}/performance")
        summed = stored["bin_counts"].where(touched).groupBy("day", "column_name", "bin").agg(F.sum("cnt").alias("cnt"))
        shares = DR.shares_of_counts(summed, profile)
        _replace_days(DR.psi(shares).select("day", "column_name", "metric_value", "count_used"), f"{state_dir}/psi")

    return run_until_caught_up(stream, handle, checkpoint, trigger_seconds)


def read_performance(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/performance").select("day", "metric", "metric_value", "count_used")


def read_psi(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/psi").select("day", "column_name", "metric_value", "count_used")
