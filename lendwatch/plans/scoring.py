"""Scoring reports: probabilities, decisions, tiers, aliases and what-if scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwatch import schema as S
from lendwatch.functions.policy import decision, outcome_text, screen_tier
from lendwatch.operators import applications as A
from lendwatch.operators import scorecard as SC
from lendwatch.operators.decisions import threshold_table
from lendwatch.plans.applicants import applications
from lendwatch.plans.registry import resolve_alias
from lendwatch.plans.sql_parts import CURRENT_APPLICATIONS_CTE, scorecard_cte, scorecard_probability
from lendwatch.sources.tables import read_table


def weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scorecard_weights")


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.current_applications(applications(spark, data_dir))


def score_applicants(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Probability of default of every current application under a scorecard version."""
    return SC.score_applicants(current(spark, data_dir), weights(spark, data_dir), version)


SCORE_APPLICANTS_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}, {scorecard_cte('v1')}
SELECT cur.applicant_id, wv.model_version, {scorecard_probability('wv', 'cur')} AS prob_default
FROM cur CROSS JOIN wv
"""


def score_and_decide(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Score, decide at 0.35 on the unrounded probability, and show the outcome."""
    card = SC.load_scorecard(weights(spark, data_dir), version)
    cur = current(spark, data_dir)
    p = card.probability() if card else F.lit(None).cast("double")
    return cur.select("applicant_id", p.alias("prob_default"), S.LABEL).select(
        "applicant_id",
        "prob_default",
        F.round("prob_default", 2).alias("prob_rounded"),
        decision("prob_default").alias("decision"),
        S.LABEL,
        outcome_text(S.LABEL).alias("actual_outcome"),
    )


SCORE_AND_DECIDE_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}, {scorecard_cte('v1')},
s AS (SELECT cur.applicant_id, {scorecard_probability('wv', 'cur')} AS prob_default, cur.default_18m FROM cur CROSS JOIN wv)
SELECT applicant_id, prob_default, round(prob_default, 2) AS prob_rounded,
       CASE WHEN prob_default > 0.35 THEN 'DECLINE' WHEN prob_default <= 0.35 THEN 'APPROVE' END AS decision,
       default_18m,
       CASE WHEN default_18m = 1 THEN 'Defaulted' WHEN default_18m = 0 THEN 'No Default' END AS actual_outcome
FROM s
"""


#: Decline thresholds to compare: 0.05, 0.10, ... 0.95.
THRESHOLDS = tuple(round(0.05 * k, 2) for k in range(1, 20))


def policy_threshold_table(spark: SparkSession, data_dir: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Approval rate against default rate for each possible decline threshold."""
    return threshold_table(score_and_decide(spark, data_dir), thresholds)


POLICY_THRESHOLD_TABLE_SQL = f"""
WITH s AS ({SCORE_AND_DECIDE_SQL}),
k AS (SELECT prob_default AS p, default_18m AS y FROM s WHERE prob_default IS NOT NULL AND default_18m IS NOT NULL),
t AS (SELECT (k / 100.0)::DOUBLE AS threshold FROM range(5, 100, 5) r(k))
SELECT threshold, count(*) FILTER (WHERE p <= threshold)::BIGINT AS n_approved, count(*) FILTER (WHERE p > threshold)::BIGINT AS n_declined,
       count(*) FILTER (WHERE p <= threshold)::DOUBLE / nullif(count(p), 0) AS approval_rate,
       avg(y) FILTER (WHERE p <= threshold) AS approved_default_rate, avg(y) FILTER (WHERE p > threshold) AS declined_default_rate,
       count(*) FILTER (WHERE p > threshold AND y = 1)::DOUBLE / nullif(count(*) FILTER (WHERE y = 1), 0) AS defaults_avoided
FROM t, k GROUP BY threshold
"""


def review_batch(spark: SparkSession, data_dir: str, n: int = 20, version: str = "v1") -> DataFrame:
    """n current applications (the first n by id, so the batch repeats), scored
    and sorted by probability, highest first.

    The n ids are chosen first, so only their rows are reduced to current
    applications and scored.
    """
    if not 10 <= n <= 100:
        raise ValueError("a review batch holds 10 to 100 applicants")
    card = SC.load_scorecard(weights(spark, data_dir), version)
    apps = applications(spark, data_dir)
    chosen = apps.select(F.col("applicant_id").alias("_id")).distinct().orderBy("_id").limit(n)
    batch = A.current_applications(apps.join(F.broadcast(chosen), F.col("applicant_id").eqNullSafe(F.col("_id")), "left_semi"))
    p = card.probability() if card else F.lit(None).cast("double")
    scored = batch.withColumn("_p", p)
    return scored.select(
        "applicant_id",
        "fico_score",
        F.col("revolving_utilization_pct").alias("util_pct"),
        F.col("num_delinq_30_12m").alias("delinq_30"),
        F.round("_p", 3).alias("prob_default"),
        decision("_p").alias("decision"),
        F.col(S.LABEL).alias("actual_default"),
    ).orderBy(F.col("prob_default").desc_nulls_last(), "applicant_id")


REVIEW_BATCH_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}, {scorecard_cte('v1')},
b AS (SELECT * FROM cur ORDER BY applicant_id LIMIT 20),
s AS (SELECT b.*, {scorecard_probability('wv', 'b')} AS p FROM b CROSS JOIN wv)
SELECT applicant_id, fico_score, revolving_utilization_pct AS util_pct, num_delinq_30_12m AS delinq_30,
       round(p, 3) AS prob_default,
       CASE WHEN p > 0.35 THEN 'DECLINE' WHEN p <= 0.35 THEN 'APPROVE' END AS decision,
       default_18m AS actual_default
FROM s
"""


def scorecard_attributions(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    card = SC.load_scorecard(weights(spark, data_dir), version)
    cur = current(spark, data_dir)
    if card is None:
        schema = T.StructType(
            [T.StructField("applicant_id", T.StringType()), T.StructField("feature", T.StringType()),
             T.StructField("contribution", T.DoubleType())]
        )
        return spark.createDataFrame([], schema)
    return SC.scorecard_attributions(cur, card)


def _attributions_sql() -> str:
    parts = []
    for f in S.FEATURES_MODEL_ORDER:
        x = f"(CASE WHEN isnan(cur.{f}::DOUBLE) THEN NULL ELSE cur.{f}::DOUBLE END)"
        parts.append(
            f"SELECT cur.applicant_id, '{f}' AS feature, wv.w_{f} * ({x} - mn.m_{f}) AS contribution "
            f"FROM cur, wv, mn WHERE coalesce(wv.w_{f}, 0.0) <> 0.0"
        )
    means = ", ".join(
        f"avg(CASE WHEN isnan({f}::DOUBLE) THEN NULL ELSE {f}::DOUBLE END) AS m_{f}" for f in S.FEATURES_MODEL_ORDER
    )
    return f"WITH {CURRENT_APPLICATIONS_CTE}, {scorecard_cte('v1')}, mn AS (SELECT {means} FROM cur)\n" + "\nUNION ALL ".join(parts)


SCORECARD_ATTRIBUTIONS_SQL = _attributions_sql()


def _alias_scorecard_cte(alias: str, name: str) -> str:
    cols = ["max(CASE WHEN feature = '(intercept)' THEN weight END) AS w0"]
    for f in S.FEATURES_MODEL_ORDER:
        cols.append(f"max(CASE WHEN feature = '{f}' THEN weight END) AS w_{f}")
        cols.append(f"max(CASE WHEN feature = '{f}' THEN centre END) AS c_{f}")
    return (
        f"{name} AS (SELECT {', '.join(cols)} FROM (SELECT DISTINCT * FROM scorecard_weights) "
        f"WHERE lower(trim(model_version)) = (SELECT lower(trim(model_version)) FROM model_aliases "
        f"WHERE lower(trim(alias)) = '{alias}' ORDER BY set_at DESC LIMIT 1))"
    )


def _aliased_probability(name: str) -> str:
    """Probability under an aliased version, null when the version has no rows."""
    return f"CASE WHEN {name}.w0 IS NOT NULL THEN {scorecard_probability(name, 'cur')} END"


ALIAS_DECISION_COMPARISON_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE}, {_alias_scorecard_cte('production', 'wa')}, {_alias_scorecard_cte('challenger', 'wb')},
s AS (SELECT cur.applicant_id, {_aliased_probability('wa')} AS prob_a, {_aliased_probability('wb')} AS prob_b
      FROM cur, wa, wb),
d AS (SELECT *, CASE WHEN prob_a > 0.35 THEN 'DECLINE' WHEN prob_a <= 0.35 THEN 'APPROVE' END AS decision_a,
                CASE WHEN prob_b > 0.35 THEN 'DECLINE' WHEN prob_b <= 0.35 THEN 'APPROVE' END AS decision_b FROM s)
SELECT *, coalesce(decision_a IS NOT NULL AND decision_b IS NOT NULL AND decision_a <> decision_b, false) AS changed FROM d
"""


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_aliases")


ALIAS_SCORE_SCHEMA = T.StructType(
    [
        T.StructField("applicant_id", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("prob_default", T.DoubleType()),
    ]
)


def score_by_alias(spark: SparkSession, data_dir: str, alias: str = "production") -> DataFrame:
    """Score with the version the alias points to now (latest assignment wins)."""
    version = resolve_alias(_aliases(spark, data_dir), alias)
    card = SC.load_scorecard(weights(spark, data_dir), version) if version else None
    if card is None:
        return spark.createDataFrame([], ALIAS_SCORE_SCHEMA)
    return current(spark, data_dir).select(
        "applicant_id",
        F.lit(alias.strip().lower()).alias("alias"),
        F.lit(version).alias("model_version"),
        card.probability().alias("prob_default"),
    )


SCORE_BY_ALIAS_SQL = f"""
WITH {CURRENT_APPLICATIONS_CTE},
al AS (SELECT lower(trim(model_version)) AS v FROM model_aliases WHERE lower(trim(alias)) = 'production'
       ORDER BY set_at DESC LIMIT 1),
wv AS (SELECT max(CASE WHEN feature = '(intercept)' THEN weight END) AS w0,
       {', '.join(f"max(CASE WHEN feature = '{f}' THEN weight END) AS w_{f}, max(CASE WHEN feature = '{f}' THEN centre END) AS c_{f}" for f in S.FEATURES_MODEL_ORDER)}
       FROM (SELECT DISTINCT * FROM scorecard_weights) JOIN al ON lower(trim(model_version)) = al.v HAVING count(*) > 0)
SELECT cur.applicant_id, 'production' AS alias, (SELECT v FROM al) AS model_version,
       {scorecard_probability('wv', 'cur')} AS prob_default
FROM cur CROSS JOIN wv
"""


def alias_decision_comparison(
    spark: SparkSession, data_dir: str, alias_a: str = "production", alias_b: str = "challenger"
) -> DataFrame:
    """Decisions of two aliased versions side by side, before re-pointing one."""
    al = _aliases(spark, data_dir)
    w = weights(spark, data_dir)
    cards = []
    for a in (alias_a, alias_b):
        v = resolve_alias(al, a)
        cards.append(SC.load_scorecard(w, v) if v else None)
    pa = cards[0].probability() if cards[0] else F.lit(None).cast("double")
    pb = cards[1].probability() if cards[1] else F.lit(None).cast("double")
    scored = current(spark, data_dir).select("applicant_id", pa.alias("prob_a"), pb.alias("prob_b"))
    out = scored.withColumns({"decision_a": decision("prob_a"), "decision_b": decision("prob_b")})
    changed = F.col("decision_a").isNotNull() & F.col("decision_b").isNotNull() & (F.col("decision_a") != F.col("decision_b"))
    return out.withColumn("changed", changed)


def what_if_scenarios(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Score every arrival row as a scenario: defaults fill gaps, ranges clip values."""
    card = SC.load_scorecard(weights(spark, data_dir), version)
    arrivals = read_table(spark, data_dir, "new_applications", S.application_schema(with_label=False, arrivals=True))
    prepared = A.clip_to_ranges(A.fill_form_defaults(arrivals, count_column=None))
    p = card.probability() if card else F.lit(None).cast("double")
    scored = prepared.select("applicant_id", "batch_id", p.alias("prob_default"))
    return scored.withColumns({"decision": decision("prob_default"), "tier": screen_tier("prob_default")})


def _what_if_sql() -> str:
    prepared = []
    for f in S.FEATURES_TABLE_ORDER:
        lo, hi = S.FEATURE_RANGES[f]
        typ = "DOUBLE" if f in S.DOUBLE_FEATURES else "INTEGER"
        filled = f"(CASE WHEN {f} IS NULL OR isnan({f}::DOUBLE) THEN {S.FORM_DEFAULTS[f]!r}::{typ} ELSE {f} END)"
        prepared.append(f"least(greatest({filled}, {lo!r}::{typ}), {hi!r}::{typ}) AS {f}")
    return f"""
WITH {scorecard_cte('v1')},
x AS (SELECT applicant_id, batch_id, {', '.join(prepared)} FROM new_applications),
s AS (SELECT x.applicant_id, x.batch_id, {scorecard_probability('wv', 'x')} AS prob_default FROM x CROSS JOIN wv)
SELECT applicant_id, batch_id, prob_default,
       CASE WHEN prob_default > 0.35 THEN 'DECLINE' WHEN prob_default <= 0.35 THEN 'APPROVE' END AS decision,
       CASE WHEN prob_default IS NULL THEN NULL WHEN prob_default <= 0.15 THEN 'Very Low'
            WHEN prob_default <= 0.35 THEN 'Low' WHEN prob_default <= 0.50 THEN 'Medium'
            WHEN prob_default <= 0.70 THEN 'High' ELSE 'Very High' END AS tier
FROM s
"""


WHAT_IF_SCENARIOS_SQL = _what_if_sql()

SCORER_FUNCTION = "score_v1"


def sql_scoring_function(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Register the version as a SQL function and call it from SQL on every monitored row."""
    card = SC.load_scorecard(weights(spark, data_dir), version)
    if card is None:
        raise ValueError(f"no scorecard rows for version {version!r}")
    name = SC.register_sql_scorer(spark, card, SCORER_FUNCTION)
    view = "lendwatch_monitor_source"
    read_table(spark, data_dir, "monitor_source").createOrReplaceTempView(view)
    args = ", ".join(S.FEATURES_MODEL_ORDER)
    return spark.sql(f"SELECT applicant_id, scored_at, {name}({args}) AS prob_v1 FROM {view}")


SQL_SCORING_FUNCTION_SQL = f"""
WITH {scorecard_cte('v1')}
SELECT m.applicant_id, m.scored_at, {scorecard_probability('wv', 'm')} AS prob_v1
FROM monitor_source m CROSS JOIN wv
"""


def custom_batch_model(spark: SparkSession, data_dir: str, version: str = "v1") -> DataFrame:
    """Run the multi-step screening model over batches of current applications."""
    from lendwatch.operators.batch_model import ScreeningModel, run_batch_model

    card = SC.load_scorecard(weights(spark, data_dir), version)
    if card is None:
        raise ValueError(f"no scorecard rows for version {version!r}")
    model = ScreeningModel(intercept=card.intercept, terms=card.terms)
    cur = current(spark, data_dir)
    return run_batch_model(cur, model, ["applicant_id", *S.FEATURES_TABLE_ORDER], ScreeningModel.OUTPUT)


DECLINE_NOTICE_SCHEMA = "applicant_id string, batch_id bigint, prob_default double, reasons array<string>"


def decline_notices(spark: SparkSession, data_dir: str, n: int = 4, alias: str = "production") -> DataFrame:
    """Every newly landed application that the production version declines, with its main reasons.

    Reasons are the features that raise the log-odds most against the mean of
    current applications, at most ``n``.
    """
    version = resolve_alias(_aliases(spark, data_dir), alias)
    card = SC.load_scorecard(weights(spark, data_dir), version) if version else None
    if card is None:
        return spark.createDataFrame([], DECLINE_NOTICE_SCHEMA)
    arrivals = read_table(spark, data_dir, "new_applications", S.application_schema(with_label=False, arrivals=True))
    declined = arrivals.withColumn("prob_default", card.probability()).where(decision("prob_default") == "DECLINE")
    reasons = SC.main_reasons(card, SC.feature_means(current(spark, data_dir), card.features), n)
    return declined.select("applicant_id", "batch_id", "prob_default", reasons.alias("reasons"))


def _decline_notices_sql() -> str:
    means = ", ".join(f"avg(CASE WHEN NOT isnan({f}::DOUBLE) THEN {f}::DOUBLE END) AS m_{f}" for f in S.FEATURES_MODEL_ORDER)
    parts = ", ".join(f"{{'c': -wa.w_{f} * (a.{f}::DOUBLE - mn.m_{f}), 'f': '{f}'}}" for f in S.FEATURES_MODEL_ORDER)
    return f"""
WITH {CURRENT_APPLICATIONS_CTE}, {_alias_scorecard_cte('production', 'wa')}, mn AS (SELECT {means} FROM cur),
s AS (SELECT a.applicant_id, a.batch_id, {scorecard_probability('wa', 'a')} AS prob_default, [{parts}] AS parts
      FROM new_applications a, wa, mn WHERE wa.w0 IS NOT NULL)
SELECT applicant_id, batch_id, prob_default,
       list_transform(list_sort(list_filter(parts, lambda x: x.c < 0))[1:4], lambda x: x.f) AS reasons
FROM s WHERE prob_default > 0.35
"""


DECLINE_NOTICES_SQL = _decline_notices_sql()
