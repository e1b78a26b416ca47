"""Mix sources to target weights by weighted fair queueing.

Documents are shuffled inside their source (by a hash of their id), and each
gets a virtual finish time: the source's words served up to the middle of the
document, divided by the source's target. Serving in the order of finish times
gives every source its share at any moment. The targets add up to the budget, so
the budget is spent at finish time 1, where the schedule ends; each source is then
within half a document of its target. A source whose target is above its size
comes round again, up to a fixed number of passes.

Running totals are taken inside (source, hash range) cells and shifted by the
totals of earlier cells, so no source, however large, meets in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.common import WORD_PATTERN, fresh_name, table

MAX_SOURCES = 100_000


def source_targets(sizes: list[tuple[str | None, int]], weight_of: Callable[[int], float], passes: int) -> list[tuple]:
    """(source, size, target) of each source: shares by weight, none above ``passes`` times its size.

    Sources are ranked by code point, null last; ``weight_of`` maps the rank to
    a weight. What a full source cannot take is shared again by weight, so the
    targets add up to the sum of all sizes.
    """
    ranked = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weighted = [(source, size, weight_of(i)) for i, (source, size) in enumerate(ranked)]
    left, weights, targets = float(sum(size for _, size, _ in weighted)), sum(w for *_, w in weighted), {}
    for source, size, weight in sorted(weighted, key=lambda s: s[1] / s[2]):
        targets[source] = min(passes * size, left * weight / weights) if weights > 0 else 0.0
        left, weights = left - targets[source], weights - weight
    return [(source, size, float(targets[source])) for source, size, _ in weighted]


def words_in(text_col: str) -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weight_of: Callable[[int], float] = lambda rank: 1 + rank % 3,
    passes: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: list[str] | None = None,
    names: tuple[str, str, str, str, str] = ("size", "source_size", "target", "copies", "finish"),
) -> DataFrame:
    """``keep`` columns (all by default) of every row, plus the columns in ``names``.

    These are its words, its source's words, its source's target, how often the
    mix takes it, and the virtual finish time of its first copy. A null text has
    no words. Rows without words finish at time 0 and are taken once: they cost
    nothing. Null is a source of its own. Repeated rows are served one by one.
    An empty table gives an empty result. Names already used in ``docs`` get a
    trailing underscore. More than 100,000 sources raise an error.
    """
    keep = docs.columns if keep is None else keep
    names = [fresh_name(docs.select(keep), n) for n in names]
    rows = docs.select(
        F.struct(*keep).alias("doc"),
        F.col(source_col).alias("source"),
        words_in(text_col).alias("size"),
        (F.xxhash64(F.col(id_col)) / 2.0**64 + 0.5).alias("place"),
    )
    sizes = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).limit(MAX_SOURCES + 1).collect()
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    targets = docs.sparkSession.createDataFrame(
        source_targets([(r["source"], r["size"]) for r in sizes], weight_of, passes), "of string, source_size long, target double"
    )
    cells = 4 * math.isqrt(sum(r["rows"] for r in sizes)) + 1
    rows = rows.withColumn("cell", F.floor(F.col("place") * cells))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy("source", "cell").agg(F.sum("size").alias("n"))
    bases = bases.select(F.col("source").alias("s"), F.col("cell").alias("c"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    upto = Window.partitionBy("source", "cell").orderBy("place", "size").rowsBetween(Window.unboundedPreceding, 0)
    middle = F.col("base") + F.col("upto") - F.col("size") / 2
    served = (
        rows.withColumn("upto", F.sum("size").over(upto))
        .join(bases, F.col("source").eqNullSafe(F.col("s")) & (F.col("cell") == F.col("c")))
        .join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
        .withColumn("finish", F.when(F.col("size") > 0, middle / F.col("target")).otherwise(0.0))
    )
    again = F.try_divide("source_size", "target")
    taken = sum((F.col("finish") + p * again <= 1).cast("int") for p in range(passes))
    served = served.withColumn("copies", F.when(F.col("size") > 0, taken).otherwise(1))
    added = ("size", "source_size", "target", "copies", "finish")
    return served.select("doc.*", *[F.col(c).alias(n) for c, n in zip(added, names, strict=True)])


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every taken copy as a row with the columns of ``docs``, range-sorted by finish time."""
    names = tuple(fresh_name(docs, f"_mix_{n}") for n in ("size", "source_size", "target", "copies", "finish"))
    size, source_size, target, copies, finish = names
    again = F.coalesce(F.try_divide(F.col(source_size), F.col(target)), F.lit(0.0))
    times = F.transform(F.sequence(F.lit(0), F.col(copies) - 1), lambda p: F.col(finish) + p * again)
    mix = mix_sources(docs, names=names, **options).where(F.col(copies) > 0).withColumn(finish, F.explode(times))
    return mix.repartitionByRange(finish).sortWithinPartitions(finish).select(*docs.columns)


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with source weights 1, 2, 3, repeating, takes of every document."""
    mix = mix_sources(table(spark, data_dir, "documents"), keep=["doc_id"])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
