"""Quality rules: fixed limits, then gradient-boosted trees over document statistics.

The trees are grown here on a bounded sample of labelled documents. A feature
can be held to one direction: with a monotonic constraint, more repetition or
more symbols never raise a document's score. The fitted trees are flattened
into node arrays, so that a batch of documents walks all trees level by level in
NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import fresh_name, table, utf8

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\v\f\r"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Features with their direction: -1, a higher value never raises the score; 1, it never lowers it; 0, free.
DIRECTIONS = {
    "log_words": 0,
    "mean_word_chars": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_share": -1,
    "distinct_share": 1,
    "top_word_share": -1,
    "upper_share": -1,
    "digit_share": 0,
    "exclamations_per_word": -1,
    "words_per_line": 0,
}


def statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts named in COUNTS and the features named in DIRECTIONS; all 0 for a text without words."""
    text = text or ""
    words = utf8(text).split()
    n = len(words)
    if not n:
        return [0, 0, sum(map(text.count, SYMBOLS)), 0, 0], [0.0] * len(DIRECTIONS)
    seen: set[str] = set()
    repeated_lines = lines = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            lines += 1
            repeated_lines += line in seen
            seen.add(line)
    ids: dict[bytes, int] = {}
    row = np.array([ids.setdefault(w, len(ids)) for w in words], dtype=np.int64)
    repeated = 0
    if n > 3:
        _, pairs = np.unique(row[:-1] * len(ids) + row[1:], return_inverse=True)
        _, place, uses = np.unique(pairs[:-1] * len(ids) + row[2:], return_inverse=True, return_counts=True)
        again = np.flatnonzero(uses[place] > 1)
        covered = np.zeros(n, dtype=bool)
        for step in range(3):
            covered[again + step] = True
        repeated = int(covered.sum())
    chars = len(text) - sum(map(text.count, WHITE_SPACE))
    symbols = sum(map(text.count, SYMBOLS))
    raw = np.frombuffer(utf8(text), dtype=np.uint8)
    upper = int(((raw >= 65) & (raw <= 90)).sum())
    digits = int(((raw >= 48) & (raw <= 57)).sum())
    top = int(np.bincount(row).max())
    return [n, chars, symbols, repeated_lines, repeated], [
        float(np.log1p(n)), chars / n, symbols / n, repeated_lines / lines, repeated / n, len(ids) / n,
        max(0, top - 1) / n, upper / chars, digits / chars, text.count("!") / n, n / lines,
    ]


@dataclass
class Trees:
    """Boosted trees as node arrays; a leaf points to itself, so a fixed number of steps reaches every leaf."""

    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        at = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = np.where(rows[at, self.feature[node]] <= self.limit[node], self.left[node], self.right[node])
        return 1.0 / (1.0 + np.exp(-self.base - self.value[node].sum(axis=1)))


def fit_trees(
    rows: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3, rate: float = 0.2, least: float = 5.0
) -> Trees:
    """Second-order boosting on the logistic loss over quantile bins, with monotonic constraints.

    A split that would break its feature's direction is not taken, and the
    halves of a constrained split may not cross its middle value further down.
    """
    if not len(rows):
        return Trees(*[np.zeros(0, dtype=np.int64)] * 6, depth=depth, base=0.0)
    edges = [np.unique(np.quantile(x, np.linspace(0, 1, 65)[1:-1])) for x in rows.T]
    bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, rows.T, strict=True)], axis=1)
    rate_good = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(rate_good / (1 - rate_good)))
    nodes: list[list[float]] = []
    roots, margin = [], np.full(len(rows), base)

    def leaf_value(g: float, h: float, low: float, high: float) -> float:
        return float(np.clip(-g / (h + 1.0), low, high))

    def grow(own: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, level: int, low: float, high: float) -> int:
        at, g, h = len(nodes), gradient[own].sum(), hessian[own].sum()
        value = leaf_value(g, h, low, high)
        nodes.append([0, np.inf, at, at, rate * value])
        best = (1e-6, None)
        for f, direction in enumerate(directions if level < depth else []):
            if not len(edges[f]):
                continue
            gl = np.bincount(bins[own, f], gradient[own], len(edges[f]) + 1).cumsum()[:-1]
            hl = np.bincount(bins[own, f], hessian[own], len(edges[f]) + 1).cumsum()[:-1]
            left, right = np.clip(-gl / (hl + 1), low, high), np.clip(-(g - gl) / (h - hl + 1), low, high)
            gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
            gain[(hl < least / 10) | (h - hl < least / 10) | (direction * (right - left) < 0)] = 0
            if gain.max() > best[0]:
                cut_at = int(gain.argmax())
                best = (float(gain[cut_at]), (f, cut_at, left[cut_at], right[cut_at]))
        if best[1]:
            f, cut_at, left, right = best[1]
            middle, below = (left + right) / 2, bins[own, f] <= cut_at
            bounds = {1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle)), 0: ((low, high), (low, high))}[directions[f]]
            a = grow(own[below], gradient, hessian, level + 1, *bounds[0])
            b = grow(own[~below], gradient, hessian, level + 1, *bounds[1])
            nodes[at] = [f, edges[f][cut_at], a, b, 0.0]
        else:
            margin[own] += rate * value
        return at

    for _ in range(trees):
        chance = 1.0 / (1.0 + np.exp(-margin))
        roots.append(grow(np.arange(len(rows)), chance - good, chance * (1 - chance), 0, -np.inf, np.inf))
    table_ = np.array(nodes, dtype=float).reshape(-1, 5)
    feature, left, right = (table_[:, i].astype(np.int64) for i in (0, 2, 3))
    return Trees(feature, table_[:, 1], left, right, table_[:, 4], np.array(roots, dtype=np.int64), depth, base)


def document_statistics(text_col: str = "text"):
    """A column with the array of features of each whole text."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t)[1] for t in texts], dtype=object)

    return measured(F.col(text_col))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 20_000, id_col: str = "doc_id", text_col: str = "text") -> Trees:
    """Trees fitted on at most ``sample`` labelled documents (those with the smallest hashed ids)."""
    own = labels.where(F.col("quality").isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("quality").alias("good"))
    chosen = own.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    known = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "_id")
    rows = known.select(document_statistics("text").alias("features"), "good", "_id")
    found = rows.orderBy(F.xxhash64("_id"), "_id", "features").limit(sample).collect()
    data = np.array([r["features"] for r in found], dtype=float).reshape(-1, len(DIRECTIONS))
    return fit_trees(data, np.array([float(r["good"]) for r in found]), list(DIRECTIONS.values()))


def judge(docs: DataFrame, model: Trees, threshold: float = 0.5, text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column (COUNTS, quality, base_failed, kept), and that column's name.

    Texts under 50 words, or with over half their words in repeated three-word
    windows, fail whatever the trees say; so do null and empty texts. An empty
    table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Counts and verdict in one function: two would keep two Python workers a core.
    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", quality double")
    def measured(texts: pd.Series) -> pd.DataFrame:
        found = [statistics(t) for t in texts]
        out = pd.DataFrame([f[0] for f in found], columns=list(COUNTS), dtype="int64")
        out["quality"] = shared.value.probability(np.array([f[1] for f in found])) if found else np.zeros(0)
        return out

    name = fresh_name(docs, "quality_rules")
    part = F.col(name)
    failed = (part["n_words"] < 50) | (100 * part["n_repeat_words"] > 50 * part["n_words"])
    scored = docs.withColumn(name, measured(F.col(text_col)))
    verdict = part.withField("base_failed", failed).withField("kept", ~failed & (part["quality"] >= threshold))
    return scored.withColumn(name, verdict), name


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether the quality rules keep it."""
    docs = table(spark, data_dir, "documents")
    judged, name = judge(docs.select("doc_id", "text"), fit_quality_model(docs, table(spark, data_dir, "labels")))
    return judged.select("doc_id", f"{name}.*")
