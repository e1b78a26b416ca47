"""Session settings and the shared folder that jobs write into.

Jobs that persist tables (decision logs, model versions, monitor tables,
stream checkpoints) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder, so a run never
overwrites the output of another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


# Longest plan text Spark builds for logs and events; deep plans stay cheap.
PLAN_STRING_LIMIT = 200_000


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "lendwatch") -> SparkSession:
    """A local session with the settings the library expects."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.maxPlanStringLength", str(PLAN_STRING_LIMIT))
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job outputs and stages.

    spark.checkpoint.dir if set, else the context's checkpoint folder, else a
    sub-folder of the session's warehouse (the other location a cluster
    configures for all executors).
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError(
                "No shared folder configured: set spark.checkpoint.dir to a folder every executor can reach"
            )
        path = f"{warehouse.rstrip('/')}/_lendwatch_work"
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared folder."""
    base = shared_dir(spark)
    path = f"{base.rstrip('/')}/lendwatch/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished. Storage faults are raised, not taken for a missing table."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def last_change(spark: SparkSession, path: str) -> tuple[int, int]:
    """Latest modification time and total size of the files of a table."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    times = [f.getModificationTime() for f in store.listStatus(root)]
    return max(times, default=0), store.getContentSummary(root).getLength()


def cut(df: DataFrame) -> DataFrame:
    """Materialise an intermediate result as a Parquet table in the shared folder.

    Used at stage boundaries of multi-step operators: it ends the lineage, so
    later steps neither recompute the earlier ones nor carry their whole plan,
    a lost executor costs only the steps after the cut, and the columnar copy
    is cheap to write and read back with column pruning.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stages")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
