"""Ingest bureau extract files continuously as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lendwatch.sources import bureau as BU
from lendwatch.streaming.common import run_until_caught_up

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def ingest_bureau_files(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                        files_per_batch: int = 1000, archive_dir: str | None = None,
                        trigger_seconds: int | None = None, csv: bool = False):
    """Stream landed extract files (all lines of a file land together) through
    the same parse as the batch load; append loaded and rejected lines.

    Files are Parquet tables of lines, or with ``csv`` plain ``.csv`` files.

    With ``archive_dir`` the source moves each processed file there, marking
    it done so it can be purged.
    """
    reader = spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    if csv:
        stream = BU.text_parts(reader.schema("value string").option("pathGlobFilter", "*.csv").text(landing_dir))
    else:
        stream = reader.parquet(landing_dir)

    def handle(batch: DataFrame, epoch: int) -> None:
        parsed = BU.parse_lines(BU.numbered_lines(batch) if csv else batch).cache()
        try:
            BU.good_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/loaded/epoch={epoch}")
            BU.rejected_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/rejects/epoch={epoch}")
        finally:
            parsed.unpersist()

    return run_until_caught_up(stream, handle, checkpoint, trigger_seconds)


def read_loaded(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/loaded").select(*BU.OUTPUT_COLUMNS, "file_name", "line_no")
