"""Model registry: versions table and alias history.

A version is a saved fitted pipeline plus one row in a versions table (name,
version, time, signature, source table, comment, metrics). Aliases are an
append-only history of (alias, version, set_at, set_by); the latest
assignment of an alias is current, so re-pointing it is an append, and
rolling back is another append.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch.session import is_complete
from lendwatch import schema as S
from lendwatch.functions.columns import norm_name

ALIAS_SCHEMA = T.StructType(
    [
        T.StructField("alias", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("set_at", T.TimestampNTZType()),
        T.StructField("set_by", T.StringType()),
    ]
)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("signature", T.ArrayType(T.StringType())),
        T.StructField("source_table", T.StringType()),
        T.StructField("comment", T.StringType()),
        T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    ]
)


def resolve_alias(aliases: DataFrame, alias: str) -> str | None:
    """The version (lower case) an alias points to now, or None if unknown."""
    rows = (
        aliases.where(norm_name("alias") == F.lit(alias.strip().lower()))
        .orderBy(F.col("set_at").desc())
        .select(norm_name("model_version").alias("v"))
        .limit(1)
        .collect()
    )
    return rows[0]["v"] if rows else None


def current_aliases(aliases: DataFrame) -> DataFrame:
    """One row per alias: its latest assignment, names in lower case."""
    latest = aliases.groupBy(norm_name("alias").alias("alias")).agg(
        F.max_by(norm_name("model_version"), "set_at").alias("model_version"), F.max("set_at").alias("set_at")
    )
    return latest.select("alias", "model_version", "set_at")


def append_assignment(spark: SparkSession, history_path: str, alias: str, version: str, set_at: datetime, set_by: str) -> None:
    """Let an alias mean a version from ``set_at`` on; earlier assignments stay in the history."""
    row = spark.createDataFrame([(alias.strip().lower(), version.strip().lower(), set_at, set_by)], ALIAS_SCHEMA)
    row.write.mode("append").parquet(history_path)


def repoint_alias(
    spark: SparkSession,
    aliases_path: str,
    weights: DataFrame,
    alias: str,
    version: str,
    set_at: datetime,
    set_by: str,
) -> DataFrame:
    """Append an alias assignment after checking the version has a scorecard.

    Fails, writing nothing, for a version without scorecard rows. Returns the
    current assignment of every alias, read back from the stored history.
    """
    v = version.strip().lower()
    known = weights.where(norm_name("model_version") == F.lit(v)).limit(1).count() > 0
    if not known:
        raise ValueError(f"version {version!r} has no scorecard rows; alias {alias!r} not changed")
    append_assignment(spark, aliases_path, alias, v, set_at, set_by)
    return current_aliases(spark.read.schema(ALIAS_SCHEMA).parquet(aliases_path))


def _versions(spark: SparkSession, versions_path: str) -> DataFrame | None:
    return spark.read.schema(VERSION_SCHEMA).parquet(versions_path) if is_complete(spark, versions_path) else None


def register_version(
    spark: SparkSession,
    registry_dir: str,
    model,
    model_name: str,
    metrics: dict[str, float],
    comment: str,
    source_table: str,
    version_name: str | None = None,
    signature: list[str] | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Save a fitted model as a version and append its row to the versions table.

    A version name already used for the model (ignoring case) fails before
    anything is written. An omitted name is generated. Returns the new row.
    """
    versions_path = f"{registry_dir}/versions"
    name = version_name or f"v_{uuid.uuid4().hex[:12]}"
    existing = _versions(spark, versions_path)
    if existing is not None:
        clash = existing.where(
            (norm_name("model_name") == F.lit(model_name.strip().lower()))
            & (norm_name("version_name") == F.lit(name.strip().lower()))
        ).limit(1).count()
        if clash:
            raise ValueError(f"model {model_name!r} already has a version named {name!r}")
    model_path = f"{registry_dir}/models/{model_name}/{name}"
    model.write().save(model_path)
    row = spark.createDataFrame(
        [
            (
                model_name,
                name,
                created_at or datetime.now().replace(microsecond=0),
                list(signature or S.FEATURES_MODEL_ORDER),
                source_table,
                comment,
                {k: float(v) for k, v in metrics.items()},
            )
        ],
        VERSION_SCHEMA,
    )
    row.write.mode("append").parquet(versions_path)
    return row


def version_path(spark: SparkSession, registry_dir: str, model_name: str, version_name: str) -> str:
    """Where a version's fitted model is stored; names match ignoring case."""
    existing = _versions(spark, f"{registry_dir}/versions")
    if existing is None:
        raise KeyError(f"no versions registered under {registry_dir}")
    rows = (
        existing.where(
            (norm_name("model_name") == F.lit(model_name.strip().lower()))
            & (norm_name("version_name") == F.lit(version_name.strip().lower()))
        )
        .select("model_name", "version_name")
        .limit(1)
        .collect()
    )
    if not rows:
        raise KeyError(f"model {model_name!r} has no version {version_name!r}")
    return f"{registry_dir}/models/{rows[0]['model_name']}/{rows[0]['version_name']}"


def point_model_alias(
    spark: SparkSession, registry_dir: str, model_name: str, alias: str, version_name: str, set_at: datetime, set_by: str
) -> None:
    """Let an alias of a trained model mean a registered version from ``set_at`` on; an unknown version fails.

    Pointing it back to an earlier version rolls the model back.
    """
    version_path(spark, registry_dir, model_name, version_name)
    append_assignment(spark, f"{registry_dir}/aliases/{model_name.strip().lower()}", alias, version_name, set_at, set_by)


def load_aliased_model(spark: SparkSession, registry_dir: str, model_name: str, alias: str) -> PipelineModel:
    """The fitted pipeline of the version that the alias means now."""
    path = f"{registry_dir}/aliases/{model_name.strip().lower()}"
    history = spark.read.schema(ALIAS_SCHEMA).parquet(path) if is_complete(spark, path) else None
    version = resolve_alias(history, alias) if history is not None else None
    if version is None:
        raise KeyError(f"model {model_name!r} has no alias {alias!r}")
    return PipelineModel.load(version_path(spark, registry_dir, model_name, version))
