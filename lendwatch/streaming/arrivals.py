"""Score new applications as their batches land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.policy import decision
from lendwatch.operators.scorecard import Scorecard
from lendwatch.streaming.common import run_until_caught_up

LOG_COLUMNS = ["applicant_id", "batch_id", "prob_default", "decision", "scored_at"]


def score_arrivals(batch: DataFrame, card: Scorecard) -> DataFrame:
    return batch.select(
        "applicant_id",
        "batch_id",
        card.probability().alias("prob_default"),
    ).select(
        "applicant_id",
        "batch_id",
        "prob_default",
        decision("prob_default").alias("decision"),
        F.localtimestamp().alias("scored_at"),
    )


def score_on_arrival(spark: SparkSession, landing_dir: str, card: Scorecard, log_dir: str, checkpoint: str,
                     files_per_batch: int = 1000, trigger_seconds: int | None = None):
    """Stream landed arrival files (read with the declared schema, bound by
    name), score and decide each row once, append to the decision log.

    Each micro-batch writes its own ``epoch=`` folder of the log with
    overwrite, so a replayed batch replaces its earlier output.
    """
    stream = (
        spark.readStream.schema(S.application_schema(with_label=False, arrivals=True))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        score_arrivals(batch, card).write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch}")

    return run_until_caught_up(stream, handle, checkpoint, trigger_seconds)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    return spark.read.parquet(log_dir).select(*LOG_COLUMNS)
