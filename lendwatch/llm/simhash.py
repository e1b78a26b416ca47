"""Near-duplicate documents by SimHash, found by meet-in-the-middle ball hashing.

Two fingerprints within ``distance`` bits have a common variant: a value at
most half that distance from both. Every distinct fingerprint therefore stands
for all its variants within half the distance, and fingerprints that share a
variant are candidates.

All variants together would be two thousand rows a fingerprint, so the shuffle
deals them by their leading bits: a fingerprint travels once to each leading
pattern that its variants have (a few dozen), and the variants themselves are
made there, sorted, and compared. Fingerprints sharing a variant form chains,
never all pairs, so large groups cost no more than small ones.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import fresh_name, table, utf8
from lendwatch.llm.components import connected_components
from lendwatch.session import cut

SEED = 42
BLOCK = 1 << 15
#: Variants compared at once in a task. Each takes 40 bytes while they are sorted together with their owners.
VARIANTS_AT_ONCE = 500_000


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit SimHash of the lower-cased word shingles; 0 for a text without words."""
    words = utf8(text).lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    width = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1]])[: len(words) - width + 1].tolist()
    stops = (ends[width - 1 :] - 1).tolist()
    digest, total, counts = xxhash.xxh64_intdigest, len(starts), np.zeros(64, np.int64)
    for at in range(0, total, BLOCK):
        hashes = [digest(joined[a:b], SEED) for a, b in zip(starts[at : at + BLOCK], stops[at : at + BLOCK], strict=True)]
        bits = np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big")


def fingerprints(shingle: int):
    @F.pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))

    return signed


@lru_cache(maxsize=256)
def masks(bits: int, most: int) -> np.ndarray:
    """Every value of ``bits`` bits with at most ``most`` of them set."""
    return np.array([sum(1 << b for b in c) for n in range(most + 1) for c in combinations(range(bits), n)], dtype=np.uint64)


def bucket_links(prints: np.ndarray, pattern: int, lead: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Chains of the fingerprints that share a variant whose first ``lead`` bits are ``pattern``."""
    shift = np.uint64(64 - lead)
    flipped = np.bitwise_count((prints >> shift) ^ np.uint64(pattern))
    tails = [masks(64 - lead, radius - used) for used in range(radius + 1)]
    size = sum(int((flipped == used).sum()) * len(t) for used, t in enumerate(tails))
    if size > VARIANTS_AT_ONCE and lead < 48:
        halves = []  # too many for one go: deal the variants by one more bit
        for longer in (2 * pattern, 2 * pattern + 1):
            reach = np.bitwise_count((prints >> (shift - np.uint64(1))) ^ np.uint64(longer)) <= radius
            halves.append(bucket_links(prints[reach], longer, lead + 1, radius))
        return tuple(np.concatenate(x) for x in zip(*halves, strict=True))
    low = prints & ((np.uint64(1) << shift) - np.uint64(1))
    owner = np.concatenate([np.repeat(np.flatnonzero(flipped == u), len(t)) for u, t in enumerate(tails)])
    values = np.concatenate([(low[flipped == u][:, None] ^ t[None, :]).ravel() for u, t in enumerate(tails)])
    order = np.argsort(values)
    values, owner = values[order], owner[order]
    same = np.flatnonzero(values[1:] == values[:-1])
    pairs = np.unique(np.sort(np.stack([owner[same], owner[same + 1]], axis=1), axis=1), axis=0)
    a, b = prints[pairs[:, 0]], prints[pairs[:, 1]]
    near = np.bitwise_count(a ^ b) <= 2 * radius
    return a[near], b[near]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) joining all distinct fingerprints ``fp`` within ``distance`` bits, directly or in chains."""
    if distance % 2 or not 0 <= distance <= 8:
        raise ValueError("distance must be even, and 8 at most")
    radius = distance // 2
    lead = max(4, min(24, (prints.count() // 2000).bit_length()))

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        values = rows["fp"].to_numpy(np.int64).view(np.uint64)
        a, b = bucket_links(values, int(rows["pattern"].iloc[0]), lead, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    flips = F.array(*[F.lit(m) for m in masks(lead, radius).astype(np.int64).tolist()])
    head = F.shiftrightunsigned("fp", 64 - lead)
    dealt = prints.select("fp", F.explode(F.transform(flips, lambda m: head.bitwiseXOR(m))).alias("pattern"))
    return dealt.groupBy("pattern").applyInPandas(links, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None
) -> tuple[DataFrame, str, str, str]:
    """``keep`` columns (all by default) of every row, with its fingerprint, component id and representative flag.

    Returns the table and the names of the three added columns, which gain
    underscores where ``docs`` has them. The component id is the smallest id in
    the row's component; exactly one row of each component is its
    representative (of repeated ids, one row). A null text is one without words:
    fingerprint 0, linked like any other. Null ids come last; a component of
    null ids has a null component id. An empty table gives an empty result.
    """
    keep = docs.columns if keep is None else keep
    fp, component, first = (fresh_name(docs, n) for n in ("fingerprint", "component_id", "representative"))
    staged = cut(
        docs.select(F.struct(*keep).alias("doc"), F.col(id_col).alias("id"), fingerprints(shingle)(F.col(text_col)).alias("fp"))
        .withColumn("row", F.monotonically_increasing_id())
    )
    best = F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")
    prints = cut(staged.groupBy("fp").agg(F.min(best).alias("best")))
    roots = connected_components(fingerprint_links(prints.select("fp"), distance))
    rooted = prints.join(roots, F.col("fp") == F.col("node"), "left").select("fp", "best", F.coalesce("root", "fp").alias("root"))
    heads = rooted.groupBy("root").agg(F.min("best").alias("head"))
    heads = cut(rooted.join(heads, "root").select("fp", "head"))
    return (
        staged.join(heads, "fp").select(
            "doc.*",
            F.lpad(F.lower(F.hex("fp")), 16, "0").alias(fp),
            F.col("head.id").alias(component),
            (F.col("row") == F.col("head.row")).alias(first),
        ),
        fp,
        component,
        first,
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document: 4-word shingles, 4 differing bits at most."""
    return near_duplicates(table(spark, data_dir, "documents"), keep=["doc_id"])[0].drop("representative")
