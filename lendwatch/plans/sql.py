"""Parameterised SQL over named DataFrames, fetched lazily."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sql_report(spark: SparkSession, text: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run SQL text with named parameters (``:name``) over DataFrames bound as
    temporary views; values are bound by Spark, never formatted into the text."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params or None)
