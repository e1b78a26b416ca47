"""Near-duplicate embeddings by exact comparison, skipping clusters too far away.

Centroids from a bounded sample order the vectors by cluster. The vectors are
then taken in portions, as queries, and each portion meets all vectors from its
own place on. A query is compared with a block of a cluster only if the block's
centre and radius allow a cosine at the limit (triangle inequality on angles), so
no link is missed, whatever the size of a group or its place. Each pair is seen once
and counts for both sides.

The work grows with the square of the number of vectors that lie too near to
each other to be skipped. Memory does not: a task holds one portion and one
block. Vectors with equal components travel once.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import table
from lendwatch.llm.components import connected_components
from lendwatch.session import cut

CLUSTER_SIZE = 1500
MOST_CLUSTERS = 16_384
SAMPLE_VALUES = 1_000_000
#: Components of the queries that travel to all tasks at a time, vectors a stored file, and vectors compared at once.
QUERY_VALUES = 4_000_000
FILE_ROWS = 4096
BLOCK = 1024


def unit(vectors) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centroids(distinct: DataFrame, rows: int, size: int, rounds: int = 8) -> np.ndarray:
    """Spherical k-means on about ``SAMPLE_VALUES`` components of the vectors, chosen by their hash."""
    sample = max(1000, SAMPLE_VALUES // size)
    chosen = distinct.where(F.pmod("key", F.lit(1 << 20)) < (1 << 20) * min(1.0, sample / max(1, rows))).select("embedding", "key")
    points = unit([r["embedding"] for r in chosen.orderBy("key").limit(2 * sample).collect()] or [[1.0] * size])
    count = min(len(points), MOST_CLUSTERS, -(-rows // CLUSTER_SIZE))
    centroids = points[np.random.default_rng(0).choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centroids)
    return centroids


def _nearest_cluster(centroids: Broadcast):
    @F.pandas_udf("int")
    def nearest(embeddings: pd.Series) -> pd.Series:
        return pd.Series((unit(embeddings) @ centroids.value.T).argmax(axis=1).astype(np.int32))

    return nearest


def portions(stored: DataFrame, most: int) -> list[tuple[int, int]]:
    """Key ranges (first, end) of ``most`` rows each; keys are those of ``monotonically_increasing_id``."""
    starts, room = [], 0
    for part, rows in stored.groupBy(F.shiftright("key", 33).alias("part")).count().orderBy("part").collect():
        at = 0
        while at < rows:
            if not room:
                starts.append((part << 33) + at)
                room = most
            step = min(room, rows - at)
            at, room = at + step, room - step
    return list(zip(starts, [*starts[1:], (1 << 63) - 1], strict=True))


def _compare(portion: Broadcast, least: float):
    """Links between the portion's queries and rows of higher keys: (key, tied_to, links), for both sides."""
    reach = np.arccos(least) + 1e-6

    def compare(batches):
        queries, keys, copies = portion.value
        group, links = np.arange(len(keys)), np.zeros(len(keys), dtype=np.int64)
        for batch in batches:
            out = []
            edges = np.flatnonzero(np.diff(batch["cluster"], prepend=-1))
            for first, end in zip(edges, [*edges[1:], len(batch)], strict=True):
                for at in range(first, end, BLOCK):
                    rows = batch.iloc[at : min(end, at + BLOCK)]
                    points, own, uses = unit(rows["embedding"]), rows["key"].to_numpy(), rows["copies"].to_numpy()
                    centre = points.sum(axis=0)
                    centre /= max(np.linalg.norm(centre), 1e-9)
                    radius = np.arccos(np.clip((points @ centre).min(), -1, 1))
                    near = np.flatnonzero((queries @ centre >= np.cos(min(np.pi, radius + reach)) - 1e-9) & (keys < own.max()))
                    for part in np.split(near, range(4 * BLOCK, len(near), 4 * BLOCK)):
                        hits = queries[part] @ points.T >= least
                        if len(part) and keys[part[-1]] >= own.min():
                            hits &= keys[part][:, None] < own
                        linked = np.flatnonzero(hits.any(axis=0))
                        if not len(linked):
                            continue
                        some = np.flatnonzero(hits.any(axis=1))
                        part, hits = part[some], hits[np.ix_(some, linked)]
                        links[part] += np.where(hits, uses[linked], 0).sum(axis=1)
                        theirs = np.where(hits, copies[part][:, None], 0).sum(axis=0)
                        for i, row in enumerate(linked):
                            joined = group[part[hits[:, i]]]
                            if (joined != joined[0]).any():
                                group[np.isin(group, joined)] = joined[0]
                            out.append((own[row], keys[joined[0]], theirs[i]))
            yield pd.DataFrame(out, columns=["key", "tied_to", "links"], dtype=np.int64)
        some = np.flatnonzero(links)
        yield pd.DataFrame({"key": keys[some], "tied_to": keys[group[some]], "links": links[some]})

    return compare


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, n_links, component_id) of every row.

    n_links counts the other rows whose cosine is ``least`` or more; the
    component id is the smallest id that links reach. Vectors that are null,
    zero, hold null or non-finite components, or have another length than most,
    link with nothing. Repeated rows link with each other. An empty table gives
    an empty result. Other input columns are ignored.
    """
    numbers = F.col(vector_col).cast("array<double>")
    sound = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(sound, numbers).alias("embedding"))
    usual = rows.where("embedding is not null").groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual else 0
    rows = cut(rows.select("id", F.when(F.size("embedding") == size, F.col("embedding")).alias("embedding")))
    lone = rows.where("embedding is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    distinct = rows.where("embedding is not null").groupBy("embedding").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    distinct = cut(distinct.withColumn("key", F.monotonically_increasing_id()))
    count = distinct.count()
    if not count:
        return lone.select(F.col("id").alias(id_col), "n_links", "component_id")
    context = vectors.sparkSession.sparkContext
    nearest = _nearest_cluster(context.broadcast(fit_centroids(distinct, count, size)))
    placed = cut(distinct.select("embedding", "first", "copies", nearest("embedding").alias("cluster")))
    ordered = placed.repartitionByRange(-(-count // FILE_ROWS), "cluster", "embedding").sortWithinPartitions("cluster", "embedding")
    stored = cut(ordered.withColumn("key", F.monotonically_increasing_id()))
    found = []
    for first, end in portions(stored, max(1, QUERY_VALUES // size)):
        own = stored.where(F.col("key").between(first, end - 1)).select("key", "embedding", "copies").toArrow().to_pandas().sort_values("key")
        portion = context.broadcast((unit(own["embedding"]), own["key"].to_numpy(), own["copies"].to_numpy()))
        rows_on = stored.where(F.col("key") >= first).select("key", "embedding", "copies", "cluster")
        found.append(cut(rows_on.mapInPandas(_compare(portion, least), "key long, tied_to long, links long")))
        portion.destroy()
    links = reduce(DataFrame.union, found)
    counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("key").alias("a"), F.col("tied_to").alias("b")))
    rooted = stored.join(counts, "key", "left").join(roots, F.col("key") == F.col("node"), "left")
    rooted = cut(rooted.select("embedding", "first", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "key").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    result = rooted.join(smallest, "root").select("embedding", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(result, "embedding").select("id", "n_links", "component_id").union(lone).withColumnRenamed("id", id_col)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate component of every embedding; the first of each component is kept."""
    found = near_duplicate_vectors(table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
