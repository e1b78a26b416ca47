"""Reports over the decision log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwatch import schema as S
from lendwatch.operators import decisions as D
from lendwatch.operators.outcomes import latest_outcomes
from lendwatch.operators.replay import replay_decisions
from lendwatch.plans.applicants import applications
from lendwatch.plans.sql_parts import scorecard_probability
from lendwatch.sources.tables import read_table


def decision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "decision_log", S.DECISION_LOG_SCHEMA)


def decision_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decision_policy_audit(decision_log(spark, data_dir))


DECISION_POLICY_AUDIT_SQL = """
WITH e AS (SELECT *, CASE WHEN prob_default IS NULL OR isnan(prob_default) THEN NULL
                          WHEN prob_default > 0.35 THEN 'DECLINE' ELSE 'APPROVE' END AS expected_decision
           FROM decision_log)
SELECT applicant_id, scored_at, prob_default, decision, expected_decision FROM e
WHERE expected_decision IS NULL OR expected_decision IS DISTINCT FROM decision
"""


def risk_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.risk_tiers(decision_log(spark, data_dir))


_REPORT_TIER_SQL = """CASE WHEN prob_default IS NULL OR isnan(prob_default) THEN NULL
            WHEN prob_default < 0.15 THEN '1: Very Low Risk' WHEN prob_default < 0.35 THEN '2: Low Risk'
            WHEN prob_default < 0.50 THEN '3: Medium Risk' WHEN prob_default < 0.70 THEN '4: High Risk'
            ELSE '5: Very High Risk' END"""

RISK_TIERS_SQL = f"""
SELECT applicant_id, scored_at, prob_default, {_REPORT_TIER_SQL} AS risk_tier,
       CASE WHEN prob_default IS NULL OR isnan(prob_default) THEN NULL
            WHEN prob_default <= 0.15 THEN 'Very Low' WHEN prob_default <= 0.35 THEN 'Low'
            WHEN prob_default <= 0.50 THEN 'Medium' WHEN prob_default <= 0.70 THEN 'High'
            ELSE 'Very High' END AS app_tier
FROM decision_log
"""


def risk_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.risk_tier_summary(decision_log(spark, data_dir))


RISK_TIER_SUMMARY_SQL = f"""
SELECT {_REPORT_TIER_SQL} AS risk_tier, count(*)::BIGINT AS n,
       avg(CASE WHEN NOT isnan(prob_default) THEN prob_default END) AS avg_prob
FROM decision_log GROUP BY 1
"""


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.decision_summary(decision_log(spark, data_dir))


DECISION_SUMMARY_SQL = """
SELECT decision, count(*)::BIGINT AS n, avg(CASE WHEN NOT isnan(prob_default) THEN prob_default END) AS avg_prob
FROM decision_log GROUP BY 1
"""


def decision_outcome_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    outcomes = read_table(spark, data_dir, "outcomes")
    return D.decision_outcome_indicators(decision_log(spark, data_dir), latest_outcomes(outcomes))


LATEST_OUTCOMES_CTE = r"""lo AS (
  SELECT upper(regexp_replace(applicant_id, '^\s+|\s+$', '', 'g')) AS id_key,
         arg_max(default_18m, (observed_at, default_18m)) AS outcome,
         max(observed_at) AS observed_at
  FROM outcomes WHERE default_18m IS NOT NULL GROUP BY 1
)"""

DECISION_OUTCOME_INDICATORS_SQL = f"""
WITH {LATEST_OUTCOMES_CTE},
d AS (SELECT upper(regexp_replace(applicant_id, '^\\s+|\\s+$', '', 'g')) AS id_key, decision
      FROM decision_log WHERE applicant_id IS NOT NULL)
SELECT count(*)::BIGINT AS n,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE decision = 'APPROVE')::DOUBLE / count(*) END AS approval_rate,
       count(*) FILTER (WHERE decision = 'DECLINE')::BIGINT AS n_declined,
       count(*) FILTER (WHERE decision = 'DECLINE' AND lo.outcome IS NOT NULL)::BIGINT AS declined_with_outcome,
       avg(CASE WHEN decision = 'DECLINE' AND lo.outcome IS NOT NULL THEN (lo.outcome = 1)::INT::DOUBLE END)
           AS decline_default_rate
FROM d LEFT JOIN lo USING (id_key)
"""


def decision_volume_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly decision volumes: rows, declines, approval rate, mean probability
    and rows whose probability is missing (approved by the legacy rule)."""
    from pyspark.sql import functions as F

    from lendwatch.functions.columns import clean_number

    log = decision_log(spark, data_dir)
    return log.groupBy(F.date_trunc("week", "scored_at").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("decision") == "DECLINE").alias("n_declined"),
        (F.count_if(F.col("decision") == "APPROVE") / F.count(F.lit(1))).alias("approval_rate"),
        F.avg(clean_number("prob_default")).alias("avg_prob"),
        F.count_if(clean_number("prob_default").isNull()).alias("n_missing_prob"),
    )


DECISION_VOLUME_BY_WEEK_SQL = """
SELECT date_trunc('week', scored_at)::DATE AS week_start, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE decision = 'DECLINE')::BIGINT AS n_declined,
       count(*) FILTER (WHERE decision = 'APPROVE') / count(*)::DOUBLE AS approval_rate,
       avg(CASE WHEN NOT isnan(prob_default) THEN prob_default END) AS avg_prob,
       count(*) FILTER (WHERE prob_default IS NULL OR isnan(prob_default))::BIGINT AS n_missing_prob
FROM decision_log GROUP BY 1
"""


def replay_logged_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat every logged decision with the application and production version of its moment."""
    weights, aliases = (read_table(spark, data_dir, name) for name in ("scorecard_weights", "model_aliases"))
    return replay_decisions(decision_log(spark, data_dir), applications(spark, data_dir), weights, aliases)


_TERMS_SQL = ", ".join(
    f"max(CASE WHEN feature = '{f}' THEN weight END) AS w_{f}, max(CASE WHEN feature = '{f}' THEN centre END) AS c_{f}"
    for f in S.FEATURES_MODEL_ORDER
)

REPLAY_LOGGED_DECISIONS_SQL = f"""
WITH al AS (SELECT set_at, max(lower(trim(model_version))) AS v FROM model_aliases WHERE lower(trim(alias)) = 'production' GROUP BY 1),
app AS (SELECT DISTINCT ON (applicant_id, submitted_at) * FROM loan_applications),
wv AS (SELECT lower(trim(model_version)) AS v, max(CASE WHEN feature = '(intercept)' THEN weight END) AS w0, {_TERMS_SQL}
       FROM scorecard_weights GROUP BY 1),
d AS (SELECT d.applicant_id, d.scored_at, d.decision, app.submitted_at, al.v AS model_version,
             CASE WHEN wv.v IS NOT NULL AND app.applicant_id IS NOT NULL THEN {scorecard_probability('wv', 'app')} END AS prob_replayed
      FROM decision_log d ASOF LEFT JOIN app ON d.applicant_id = app.applicant_id AND d.scored_at >= app.submitted_at
      ASOF LEFT JOIN al ON d.scored_at >= al.set_at LEFT JOIN wv ON wv.v = al.v),
r AS (SELECT *, CASE WHEN prob_replayed > 0.35 THEN 'DECLINE' WHEN prob_replayed <= 0.35 THEN 'APPROVE' END AS decision_replayed FROM d)
SELECT *, decision = decision_replayed AS reproduced FROM r
"""
