"""Joins of a large, possibly skewed table to a one-row-per-key table.

Scored rows are heavily skewed by id (a health-check probe is scored all
day; one id may hold a third of the rows), while lookup tables such as the
latest outcome per id have one row per key. Keys whose share of the large
side exceeds ``1 / max_hot`` are found with an exact count (at most
``max_hot`` keys can qualify, so the list is bounded) that shuffles few rows.
Rows of those keys are spread over ``salts`` sub-keys by a hash of their own
content (deterministic, so retried tasks see the same split), and only the
matching lookup rows are copied once per sub-key. Other keys join as usual.
Adaptive execution's skew handling still applies on top.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 32
DEFAULT_MAX_HOT = 64
#: Groups of keys, by their hash, whose rows are counted before those of single keys.
HASH_GROUPS = 4096


def hot_keys(big: DataFrame, key: str, max_hot: int = DEFAULT_MAX_HOT) -> list:
    """Keys holding more than 1/max_hot of the rows (at most max_hot of them)."""
    # Rows are counted by the keys' hash first: only keys in a group that is large enough are counted one by one.
    group = F.pmod(F.xxhash64(key), F.lit(HASH_GROUPS))
    sizes = {r["g"]: r["n"] for r in big.groupBy(group.alias("g")).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    large = [g for g, n in sizes.items() if n * max_hot > total]
    if not large:
        return []
    counts = big.where(group.isin(large)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    rows = counts.where(F.col("_n") * max_hot > total).limit(max_hot).collect()
    return [r[key] for r in rows if r[key] is not None]


def salted_lookup_join(
    big: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    salt_columns: Sequence[str] | None = None,
    salts: int = DEFAULT_SALTS,
    max_hot: int = DEFAULT_MAX_HOT,
) -> DataFrame:
    """``big.join(lookup, key, how)`` with hot keys split over sub-keys."""
    hot = hot_keys(big, key, max_hot)
    if not hot:
        return big.join(lookup, key, how)
    content = [F.col(c) for c in (salt_columns or big.columns)]
    is_hot = F.col(key).isin(hot)
    salted_big = big.withColumn("_salt", F.when(is_hot, F.pmod(F.xxhash64(*content), F.lit(salts))).otherwise(F.lit(0)))
    copies = F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_lookup = lookup.withColumn("_salt", F.explode(copies))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")
