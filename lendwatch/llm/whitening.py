"""Whitening of embeddings: centred, rotated to principal components, scaled to unit variance.

The covariance is summed on the executors from whole numbers centred at the
whole part of the mean, so the sums are exact and the same in any order. Only
sums over dimensions and pairs of dimensions reach the driver.

Components come from contour integration (FEAST). Around an interval of the
spectrum lies a circle in the complex plane. Solving the covariance, shifted to
points of that circle, against a set of vectors and adding the solutions up
keeps what belongs to eigenvalues inside and dampens the rest. Rayleigh-Ritz
extracts the eigenpairs. Inertia counts of the shifted covariance say how many
there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm.common import fresh_name, table
from lendwatch.session import cut

SCALE, OFFSET = 1024, 100_000
#: Entries beyond this many steps count as the limit itself.
MOST_STEPS = float(1 << 40)
#: Points on the upper half of the circle; the lower half mirrors them.
POINTS = 8


def positive_eigenvalues(matrix: np.ndarray) -> int:
    """How many eigenvalues of a symmetric matrix are above zero, by the signs of its pivots (Sylvester's law)."""
    rest, count = matrix.copy(), 0
    while len(rest):
        diagonal = np.abs(rest.diagonal())
        beside = np.abs(rest)
        np.fill_diagonal(beside, 0.0)
        r, s = divmod(int(beside.argmax()), len(rest))
        i = int(diagonal.argmax())
        if not max(diagonal[i], beside[r, s]):
            break
        if diagonal[i] >= 0.64 * beside[r, s]:
            pivot, found = [i], int(rest[i, i] > 0)
        else:
            pivot, found = [r, s], 1  # a two-by-two pivot chosen so has one eigenvalue on either side
        count += found
        others = np.delete(np.arange(len(rest)), pivot)
        across = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - across @ np.linalg.solve(rest[np.ix_(pivot, pivot)], across.T)
    return count


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs with eigenvalues in (low, high], largest first."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    vectors = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    angles = np.pi * (np.arange(POINTS) + 0.5) / POINTS
    steps = radius * np.exp(1j * angles)
    last = np.inf
    for _ in range(200):
        inside = sum((step * np.linalg.solve((centre + step) * np.eye(size) - matrix, vectors)).real for step in steps) / POINTS
        basis = np.linalg.qr(inside)[0]
        values, turn = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turn
        chosen = np.flatnonzero((values > low) & (values <= high))[::-1]
        error = np.abs(matrix @ vectors[:, chosen] - vectors[:, chosen] * values[chosen]).max(initial=0.0)
        if len(chosen) == count and error <= 1e-12 * high and error >= last / 2:
            return values[chosen], vectors[:, chosen]
        last = error if len(chosen) == count else np.inf
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but the search settled on {len(chosen)}")


def leading_components(covariance: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues above rounding error, falling, and their unit eigenvectors as columns."""
    size, top = len(covariance), float(np.abs(covariance).sum(axis=1).max(initial=0.0))

    def above(limit: float) -> int:
        return positive_eigenvalues(covariance - limit * np.eye(size))

    low, high = size * 1e-13 * top, top * (1 + 1e-9)
    wanted = min(most, above(low)) if top > 0 else 0
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    lower, upper = low, high
    while above(lower) > wanted and upper - lower > 1e-9 * upper:
        middle = (lower + upper) / 2
        lower, upper = (middle, upper) if above(middle) >= wanted else (lower, middle)
    # A limit amid equal eigenvalues would tear them apart, so it steps down to where none is near.
    edges = [high]
    while edges[-1] > lower:
        edge = max(lower, edges[-1] / 2)
        while edge > low and above(edge * (1 - 1e-7)) != above(edge * (1 + 1e-7)):
            edge *= 1 - 1e-5
        edges.append(edge)
    counts = [above(edge) for edge in edges]
    found = [
        eigenpairs_between(covariance, edges[i + 1], edges[i], counts[i + 1] - counts[i])
        for i in range(len(edges) - 1)
        if counts[i + 1] > counts[i]
    ]
    values, vectors = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
    return values[:wanted], vectors[:, :wanted]


def in_steps(vectors, width: int) -> np.ndarray:
    """Entries as whole steps from the offset; shorter vectors are extended by zeros."""
    rows = np.zeros((len(vectors), width))
    for i, vector in enumerate(vectors):
        rows[i, : len(vector)] = vector
    return np.clip(np.floor(rows * SCALE), -MOST_STEPS, MOST_STEPS).astype(np.int64) + OFFSET


def finite_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """Rows whose vector is not null and holds neither nulls nor non-finite entries."""
    def unusable(entry):
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))

    return rows.where(F.col(vector_col).isNotNull() & ~F.exists(vector_col, unusable))


@dataclass
class Whitening:
    """What turns a vector into its whitened components."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    components: np.ndarray

    def apply(self, vectors) -> pd.DataFrame:
        """Squared distance from the mean, times n squared, and the whitened components of each vector."""
        width = len(self.sums)
        whole, part = (np.array(x, dtype=np.int64) for x in zip(*(divmod(s, self.n) for s in self.sums), strict=True))
        steps = in_steps(vectors, width) - whole
        centred = steps - part / self.n
        # Whole numbers wrap around, so the sum is right whenever the true value fits.
        exact = ((self.n * steps - part) ** 2).sum(axis=1)
        fits = (centred**2).sum(axis=1) * float(self.n) ** 2 < 2.0**63 * (1 - 1e-9)
        whitened = centred @ (self.components / np.sqrt(self.values))
        return pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").where(fits), "whitened": list(whitened)})


def fit_whitening(rows: DataFrame, most: int = 8, vector_col: str = "embedding") -> Whitening | None:
    """Mean, covariance and leading components of all usable vectors; none if there is no usable entry."""
    usable = finite_vectors(rows, vector_col).select(F.col(vector_col).alias("v"))

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                steps = in_steps(batch["v"], max(map(len, batch["v"])))
                # Sums in two halves, so that they stay exact whatever the entries are.
                high, low = steps >> 20, steps & ((1 << 20) - 1)
                yield pd.DataFrame({"n": [len(batch)], "high": [high.sum(axis=0)], "low": [low.sum(axis=0)]})

    # Vectors that end before a dimension hold a zero there, which is the offset.
    partial = usable.mapInPandas(add_up, "n long, high array<long>, low array<long>")
    sums = partial.select("n", F.posexplode(F.arrays_zip("high", "low")).alias("dimension", "s")).groupBy("dimension").agg(
        F.sum("n").alias("n"), F.sum(F.col("s.high").cast("decimal(28,0)")).alias("high"), F.sum("s.low").alias("low")
    )
    found = {r["dimension"]: (r["n"], (int(r["high"]) << 20) + r["low"]) for r in sums.collect()}
    if not found:
        return None
    n, width = usable.count(), len(found)
    totals = [found[i][1] + OFFSET * (n - found[i][0]) for i in range(width)]
    whole = np.array([s // n for s in totals], dtype=np.int64)

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((width, width))
        for batch in batches:
            centred = (in_steps(batch["v"], width) - whole).astype(np.float64)
            products += centred.T @ centred
        yield pd.DataFrame({"i": range(width), "products": [products[i, : i + 1] for i in range(width)]})

    cells = usable.mapInPandas(multiply, "i int, products array<double>").select("i", F.posexplode("products").alias("j", "product"))
    covariance = np.zeros((width, width))
    for i, j, product in cells.groupBy("i", "j").agg(F.sum("product")).collect():
        covariance[i, j] = covariance[j, i] = product / n
    rest = np.array([s % n for s in totals]) / n
    covariance -= np.outer(rest, rest)
    values, components = leading_components(covariance, most)
    return Whitening(n, totals, float(covariance.trace()), values, components)


def whiten(rows: DataFrame, most: int = 8, vector_col: str = "embedding", keep: list[str] | None = None) -> tuple[DataFrame, str, Whitening | None]:
    """``keep`` columns (all by default) of every usable row with a struct (deviation, whitened), its name, and the fit.

    Rows whose vector is null or holds nulls or non-finite entries are left
    out. Shorter vectors are extended by zeros to the longest one's length.
    Repeated rows count each time. There are fewer components than ``most``
    where the vectors span fewer dimensions; equal vectors have none. The
    deviation is null where it exceeds a long. An empty table gives no rows.
    """
    keep = rows.columns if keep is None else keep
    fit = fit_whitening(rows, most, vector_col)
    name = fresh_name(rows, "white")
    kind = "deviation long, whitened array<double>"
    if fit is None:
        return rows.limit(0).select(*keep, F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>").alias(name)), name, None
    shared = rows.sparkSession.sparkContext.broadcast(fit)

    @F.pandas_udf(kind)
    def whitened(vectors: pd.Series) -> pd.DataFrame:
        return shared.value.apply(vectors)

    return finite_vectors(rows, vector_col).select(*keep, whitened(F.col(vector_col)).alias(name)), name, fit


def identity_error(white: DataFrame, column: str, components: int) -> float | None:
    """Largest entry of the whitened components' covariance minus the identity."""
    parts = [F.col(column)["whitened"][i] for i in range(components)]
    errors = [F.abs(F.covar_pop(parts[i], parts[j]) - float(i == j)) for i in range(components) for j in range(i + 1)]
    return white.agg(F.greatest(*errors, F.lit(0.0)).alias("error")).first()["error"] if errors else None


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding in its eight leading whitened components, a row each."""
    white, name, fit = whiten(table(spark, data_dir, "embeddings"), keep=["vec_id"])
    white = cut(white)
    values = [] if fit is None else (fit.values / fit.trace).tolist()
    error = identity_error(white, name, len(values))
    explained = F.array(*map(F.lit, values)).cast("array<double>")
    return white.select("vec_id", F.col(name)["deviation"].alias("deviation"), F.posexplode(F.col(name)["whitened"]).alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
