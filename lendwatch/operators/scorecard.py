"""Logistic scorecards: compile a model version into a Spark expression.

A scorecard version is a handful of rows of ``scorecard_weights`` (an
intercept and at most one term per feature). It is read once on the driver
(its size is checked, so this never grows with the data) and turned into one
arithmetic expression; scoring then runs inside whole-stage code generation
with no join, no shuffle and no Python on the executors.

The probability of default is 1 / (1 + exp(-(w0 + sum weight * (x - centre)))).
A feature with non-zero weight that is null or NaN makes the probability
null; zero-weight terms are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch import schema as S
from lendwatch.functions.columns import clean_number, is_used, norm_name

INTERCEPT = "(intercept)"
# A version has an intercept and at most one term per known feature.
MAX_SCORECARD_ROWS = len(S.FEATURES_MODEL_ORDER) + 1


@dataclass(frozen=True)
class Scorecard:
    version: str
    intercept: float
    terms: tuple[tuple[str, float, float], ...]  # (feature, weight, centre), non-zero weights, model order

    def log_odds(self, prefix: str = "") -> Column:
        z = F.lit(self.intercept)
        for feature, weight, centre in self.terms:
            z = z + F.lit(weight) * (clean_number(F.col(prefix + feature)) - F.lit(centre))
        return z

    def probability(self, prefix: str = "") -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.log_odds(prefix)))

    @property
    def features(self) -> list[str]:
        return [f for f, _, _ in self.terms]

    def sql_expression(self) -> str:
        """The probability as SQL text over parameters named like the features."""
        z = repr(float(self.intercept))
        for feature, weight, centre in self.terms:
            x = f"(CASE WHEN isnan({feature}) THEN NULL ELSE {feature} END)"
            z = f"({z} + {float(weight)!r} * ({x} - {float(centre)!r}))"
        return f"1.0D / (1.0D + exp(-{z}))"


def load_scorecard(weights: DataFrame, version: str) -> Scorecard | None:
    """Read one version's terms; names match ignoring case and white space.

    Returns None when the version has no rows. Raises if the version has more
    rows than a scorecard can hold, so the driver never pulls a large table.
    """
    rows = (
        weights.where(norm_name("model_version") == F.lit(version.strip().lower()))
        .select("model_version", "feature", "weight", "centre")
        .distinct()
        .limit(4 * MAX_SCORECARD_ROWS + 1)
        .collect()
    )
    if not rows:
        return None
    if len(rows) > 4 * MAX_SCORECARD_ROWS:
        raise ValueError(f"scorecard {version!r} has more than {4 * MAX_SCORECARD_ROWS} rows")
    by_feature: dict[str, tuple[float, float]] = {}
    for r in rows:
        by_feature[r["feature"]] = (float(r["weight"]), float(r["centre"]))
    if len(by_feature) > MAX_SCORECARD_ROWS:
        raise ValueError(f"scorecard {version!r} has {len(by_feature)} terms; at most {MAX_SCORECARD_ROWS} allowed")
    unknown = set(by_feature) - set(S.FEATURES_MODEL_ORDER) - {INTERCEPT}
    if unknown:
        raise ValueError(f"scorecard {version!r} names unknown features {sorted(unknown)}")
    intercept = by_feature.get(INTERCEPT, (0.0, 0.0))[0]
    terms = tuple(
        (f, by_feature[f][0], by_feature[f][1])
        for f in S.FEATURES_MODEL_ORDER
        if f in by_feature and by_feature[f][0] != 0.0
    )
    return Scorecard(version=rows[0]["model_version"], intercept=intercept, terms=terms)


SCORE_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("prob_default", T.DoubleType()),
    ]
)


def with_probability(df: DataFrame, card: Scorecard, column: str = "prob_default") -> DataFrame:
    return df.withColumn(column, card.probability())


def score_applicants(apps_current: DataFrame, weights: DataFrame, version: str = "v1") -> DataFrame:
    """applicant_id, model_version, prob_default for each current application.

    A version without scorecard rows gives an empty result.
    """
    card = load_scorecard(weights, version)
    if card is None:
        return apps_current.sparkSession.createDataFrame([], SCORE_SCHEMA)
    return apps_current.select(
        "applicant_id", F.lit(card.version).alias("model_version"), card.probability().alias("prob_default")
    )


def register_sql_scorer(spark: SparkSession, card: Scorecard, name: str) -> str:
    """Register the scorecard as a SQL function of the 17 features in model order.

    It is a SQL-language function, so the optimizer inlines its body into the
    calling query: no Python and no serialisation per row.
    """
    params = ", ".join(f"{f} DOUBLE" for f in S.FEATURES_MODEL_ORDER)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS DOUBLE RETURN {card.sql_expression()}"
    )
    return name


def feature_means(df: DataFrame, features: list[str]) -> dict[str, float | None]:
    """Means of non-null, non-NaN values: one aggregation, one row to the driver."""
    row = df.agg(*[F.avg(clean_number(f)).alias(f) for f in features]).collect()[0]
    return {f: row[f] for f in features}


def scorecard_attributions(apps_current: DataFrame, card: Scorecard) -> DataFrame:
    """Each feature's contribution weight * (x - mean) to the log-odds.

    Contributions of one applicant sum to its log-odds minus the log-odds at
    the portfolio means. Null or NaN inputs give a null contribution.
    """
    feats = card.features
    means = feature_means(apps_current, feats)
    contrib = {}
    for f, w, _ in card.terms:
        m = means[f]
        contrib[f] = F.lit(w) * (clean_number(f) - F.lit(m)) if m is not None else F.lit(None).cast("double")
    wide = apps_current.select("applicant_id", *[contrib[f].alias(f) for f in feats])
    return wide.unpivot(["applicant_id"], feats, "feature", "contribution")

def main_reasons(card: Scorecard, means: dict[str, float | None], n: int) -> Column:
    """Names of the n features that raise a row's log-odds most against the means, largest first, ties by name."""
    parts = [F.struct((F.lit(-w) * (clean_number(f) - F.lit(means[f]))).alias("fall"), F.lit(f).alias("feature"))
             for f, w, _ in card.terms if means[f] is not None]
    if not parts:
        return F.array().cast("array<string>")
    raising = F.filter(F.array(*parts), lambda part: part["fall"] < 0)
    return F.transform(F.slice(F.array_sort(raising), 1, n), lambda part: part["feature"])


def all_features_used(features: list[str]) -> Column:
    """True when every listed feature is non-null and non-NaN."""
    cond = F.lit(True)
    for f in features:
        cond = cond & is_used(f)
    return cond
