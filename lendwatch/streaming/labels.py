"""Recompute daily performance as late outcome records stream in.

Outcome labels arrive up to 18 months after scoring, far too late for
stream-to-stream join state. Scores stay in a day-partitioned table; each
micro-batch of outcomes is stored, the latest label of every id it mentions
is merged into that table (rewriting only the days whose actuals change),
and the performance report of those days is recomputed. A run that is stopped at
any point and started again ends with the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.functions.columns import norm_label
from lendwatch.operators import monitor as M
from lendwatch.plans.jobs import days_to_merge, merge_outcomes_into, read_by_day
from lendwatch.session import is_complete
from lendwatch.streaming.common import run_until_caught_up

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.StringType()),
        T.StructField("default_18m", T.IntegerType()),
        T.StructField("observed_at", T.TimestampNTZType()),
        T.StructField("months_on_book", T.IntegerType()),
        T.StructField("source", T.StringType()),
    ]
)


def _replace_days(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def refresh_on_labels(spark: SparkSession, landing_dir: str, monitor_path: str, state_dir: str, checkpoint: str,
                      files_per_batch: int = 1000, trigger_seconds: int | None = None):
    perf_path = f"{state_dir}/performance"
    if not is_complete(spark, perf_path):
        _replace_days(M.daily_performance(read_by_day(spark, monitor_path)), perf_path)
    stream = spark.readStream.schema(OUTCOME_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/outcomes/epoch={epoch}")
        seen = spark.read.schema(OUTCOME_SCHEMA).parquet(f"{state_dir}/outcomes")
        ids = batch.select(norm_label("applicant_id").alias("_k")).distinct()
        relevant = seen.join(ids, norm_label(seen["applicant_id"]) == ids["_k"], "left_semi")
        # The days are stored before the merge: a replay after a stop finds nothing left to merge, but still has them.
        touched = f"{state_dir}/touched/epoch={epoch}"
        if not is_complete(spark, touched):
            found = [(d,) for d in days_to_merge(spark, monitor_path, relevant)]
            spark.createDataFrame(found, "day date").coalesce(1).write.mode("overwrite").parquet(touched)
        days = [r["day"] for r in spark.read.schema("day date").parquet(touched).collect()]
        merge_outcomes_into(spark, monitor_path, relevant, days)
        if dated := [d for d in days if d is not None]:
            _replace_days(M.daily_performance(read_by_day(spark, monitor_path, dated)), perf_path)

    return run_until_caught_up(stream, handle, checkpoint, trigger_seconds)


def read_performance(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.parquet(f"{state_dir}/performance").select("day", "metric", "metric_value", "count_used")
