"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but the six ASCII white-space characters; bytes.split() finds the same runs.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fresh_name(df: DataFrame, name: str) -> str:
    """A column name starting with ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def id_remainder(id_col: str, divisor: int) -> Column:
    """crc32 of the id written as text, modulo ``divisor``: a fixed fold of every row (null ids: fold 0)."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % divisor, F.lit(0))


def utf8(text: str | None) -> bytes:
    return b"" if text is None else text.encode("utf-8", "replace")


def slices(texts, limit: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of a batch, each holding about ``limit`` characters at most (one row at least)."""
    start = chars = 0
    for i, text in enumerate(texts):
        n = len(text) if text is not None else 0
        if i > start and chars + n > limit:
            yield start, i
            start, chars = i, 0
        chars += n
    if len(texts) > start:
        yield start, len(texts)
