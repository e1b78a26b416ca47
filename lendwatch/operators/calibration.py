"""Calibrated default rates: the best non-decreasing fit of outcomes to scores.

The fit pools neighbouring scores until the default rate rises from each pool
to the next. Pooling in parts and then pooling the pools gives the same
result as pooling all at once, so scores are first counted per distinct value
and pooled inside range partitions as a stream; only the pools left over meet
in one task. Their rates rise strictly within a partition and are ratios of
whole numbers, so there are at most about (labelled rows)^(2/3) of them, and a
few hundred in practice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwatch.functions.policy import decision

POOLS = "score_from double, score_to double, count_used long, defaults long"


def pool(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbouring rows, given in order of score, until the default rate rises strictly."""
    pools: list[tuple[float, float, int, int]] = []
    for batch in batches:
        columns = (batch[c].tolist() for c in ("score_from", "score_to", "count_used", "defaults"))
        for low, high, count, defaults in zip(*columns, strict=True):
            while pools and pools[-1][3] * count >= defaults * pools[-1][2]:
                low, _, more, more_defaults = pools.pop()
                count, defaults = count + more, defaults + more_defaults
            pools.append((low, high, count, defaults))
    yield pd.DataFrame(pools, columns=["score_from", "score_to", "count_used", "defaults"])


def calibrate(scored: DataFrame, score: str = "prob_default", actual: str = "actual_default") -> DataFrame:
    """One row per calibrated default rate, with the range of scores that get it.

    ``scored`` holds rows with a score and a known outcome of 0 or 1; repeated
    rows count as often as they occur. No rows give an empty result.
    """
    counts = scored.groupBy(F.col(score).cast("double").alias("score_from")).agg(
        F.count(F.lit(1)).alias("count_used"), F.sum(F.col(actual).cast("long")).alias("defaults")
    )
    by_score = counts.select("score_from", F.col("score_from").alias("score_to"), "count_used", "defaults")
    parts = by_score.repartitionByRange("score_from").sortWithinPartitions("score_from").mapInPandas(pool, POOLS)
    pools = parts.repartition(1).sortWithinPartitions("score_from").mapInPandas(pool, POOLS)
    rate = F.col("defaults") / F.col("count_used")
    return pools.select("score_from", "score_to", rate.alias("default_rate"), "count_used", "defaults", decision(rate).alias("decision"))
