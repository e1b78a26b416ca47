"""Even shards by minimax contiguous partition.

Rows with the same text form an atomic group: they never part. Groups are
ordered by the MD5 of their text, and the ordered line of group sizes is cut
into contiguous shards so that the largest shard is as small as possible. The
smallest feasible capacity comes from a binary search, each candidate checked
greedily.

The line itself never reaches the driver. It sees totals of key ranges (4,096
at first) and splits only those ranges in which a cut may still fall, until the
greedy check with known boundaries and the most hopeful one agree; the capacity
is then exact. Groups above an even share (at most one less than there are
shards) take a shard each before the search, so one huge group leaves the other
shards even.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwatch.llm.common import table
from lendwatch.session import cut

ROW_OVERHEAD = 8
FIRST_PREFIX = 3


class _Line:
    """Totals of consecutive key ranges; a range with one key cannot be cut inside."""

    def __init__(self, ranges: list[tuple[str, str, bool, int]]):
        self.ranges = sorted(ranges)
        self.sizes = np.array([r[3] for r in self.ranges], dtype=np.int64)
        self.single = np.array([r[2] for r in self.ranges], dtype=bool)
        self.ends = np.concatenate([[0], np.cumsum(self.sizes)])
        self.total = int(self.ends[-1])

    def known_cut(self, start: int, capacity: int) -> int:
        return int(self.ends[np.searchsorted(self.ends, start + capacity, side="right") - 1])

    def hoped_cut(self, start: int, capacity: int) -> int:
        reach = start + capacity
        at = int(np.searchsorted(self.ends, reach, side="right")) - 1
        if at >= len(self.sizes) or not self.single[at]:
            return min(reach, self.total)
        return int(self.ends[at])

    def path(self, cut_after: Callable[[int, int], int], capacity: int, shards: int) -> list[int]:
        cuts = [0]
        for _ in range(shards):
            cuts.append(max(cuts[-1], cut_after(cuts[-1], capacity)))
        return cuts[1:]

    def smallest(self, cut_after: Callable[[int, int], int], shards: int) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.path(cut_after, middle, shards)[-1] >= self.total:
                high = middle
            else:
                low = middle + 1
        return low


def _ranges(keyed: DataFrame, length: int) -> list[tuple[str, str, bool, int]]:
    """(prefix, last key, holds one key, total size) of each key range that shares a prefix."""
    rows = (
        keyed.groupBy(F.substring("key", 1, length).alias("prefix"))
        .agg(F.min("key").alias("first"), F.max("key").alias("last"), F.sum("size").alias("size"))
        .collect()
    )
    return [(r["prefix"], r["last"], r["first"] == r["last"], r["size"]) for r in rows]


def minimax_cuts(keyed: DataFrame, shards: int) -> list[str]:
    """The last key of each shard but the final one, for ``keyed`` rows of (key, size)."""
    line = _Line(_ranges(keyed, FIRST_PREFIX))
    if not line.total:
        return []
    while True:
        high, low = line.smallest(line.known_cut, shards), line.smallest(line.hoped_cut, shards)
        if low == high:
            break
        windows = list(zip(line.path(line.known_cut, low, shards), line.path(line.hoped_cut, high, shards), strict=True))
        open_ranges = [
            r[0]
            for i, r in enumerate(line.ranges)
            if not r[2] and any(line.ends[i] <= b and line.ends[i + 1] >= a for a, b in windows)
        ]
        if not open_ranges:
            break
        split = []
        for length in {len(p) for p in open_ranges}:
            of_length = [p for p in open_ranges if len(p) == length]
            split += _ranges(keyed.where(F.substring("key", 1, length).isin(of_length)), length + 1)
        line = _Line([r for r in line.ranges if r[0] not in set(open_ranges)] + split)
    ends = line.path(line.known_cut, high, shards)
    return [line.ranges[int(np.searchsorted(line.ends, e)) - 1][1] for e in ends if e < line.total]


def assign_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, size, text_crc32, shard (0 to ``shards`` - 1) and slot (gapless from 0 in its shard).

    A row's size is its text's UTF-8 bytes plus 8. A null text counts as an
    empty one and shares its group. Repeated rows each get a slot. An empty
    table gives no rows; with fewer groups than shards, some shards stay empty.
    Other input columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    staged = cut(
        docs.select(
            F.col(id_col),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.md5(text).alias("key"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    total = staged.agg(F.sum("size")).first()[0] or 0
    largest = staged.groupBy("key").agg(F.sum("size").alias("size")).orderBy(F.desc("size"), "key").limit(shards - 1)
    own_shard: list[str] = []
    for group in largest.collect():
        if group["size"] * (shards - len(own_shard)) <= total:
            break
        own_shard.append(group["key"])
        total -= group["size"]
    rest = staged.where(~F.col("key").isin(own_shard)) if own_shard else staged
    cuts = minimax_cuts(rest.select("key", "size"), shards - len(own_shard))

    shard = F.lit(len(own_shard))
    for last_key in cuts:
        shard = shard + (F.col("key") > last_key).cast("int")
    for i, key in enumerate(own_shard):
        shard = F.when(F.col("key") == key, i).otherwise(shard)
    placed = staged.withColumn("shard", shard.cast("int")).withColumn("part", F.shiftright("row", 33))

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = placed.groupBy("part", "shard").agg(F.count(F.lit(1)).alias("n"))
    bases = bases.select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    in_part = F.row_number().over(Window.partitionBy("part", "shard").orderBy("row"))
    return (
        placed.withColumn("in_part", in_part)
        .join(bases, ["part", "shard"])
        .select(id_col, "size", "text_crc32", "shard", (F.col("base") + F.col("in_part") - 1).alias("slot"))
    )


def even_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Put every document into one of 24 shards of nearly equal bytes."""
    placed = assign_shards(table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
