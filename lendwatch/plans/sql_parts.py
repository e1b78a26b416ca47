"""Reusable pieces of the reference SQL that states what some reports return.

The reports' SQL texts (module constants named ``*_SQL`` beside each report)
are written for an embedded SQL engine over the same tables, registered as
views under their table names. They state each result in plain set-at-a-time
SQL, and the tests compare the Spark plans against them.
"""

from __future__ import annotations

from lendwatch import schema as S

CURRENT_APPLICATIONS_CTE = """cur AS (
  SELECT * FROM loan_applications
  QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY submitted_at DESC) = 1
)"""


def scorecard_cte(version: str, name: str = "wv") -> str:
    """One row of a version's weights and centres, pivoted by feature."""
    cols = ["max(CASE WHEN feature = '(intercept)' THEN weight END) AS w0"]
    for f in S.FEATURES_MODEL_ORDER:
        cols.append(f"max(CASE WHEN feature = '{f}' THEN weight END) AS w_{f}")
        cols.append(f"max(CASE WHEN feature = '{f}' THEN centre END) AS c_{f}")
    return (
        f"{name} AS (SELECT any_value(model_version) AS model_version, "
        + ", ".join(cols)
        + f" FROM (SELECT DISTINCT * FROM scorecard_weights) WHERE lower(trim(model_version)) = '{version.lower()}' "
        + "HAVING count(*) > 0)"
    )


def scorecard_probability(w: str = "wv", t: str | None = None) -> str:
    """Probability expression over a row of table alias t and the weights row w."""
    pre = f"{t}." if t else ""
    z = f"coalesce({w}.w0, 0.0)"
    for f in S.FEATURES_MODEL_ORDER:
        x = f"(CASE WHEN isnan({pre}{f}::DOUBLE) THEN NULL ELSE {pre}{f}::DOUBLE END)"
        term = f"(CASE WHEN coalesce({w}.w_{f}, 0.0) = 0.0 THEN 0.0 ELSE {w}.w_{f} * ({x} - {w}.c_{f}) END)"
        z = f"({z} + {term})"
    return f"(1.0 / (1.0 + exp(-{z})))"


# Monitor rows passing the health rules (with and without the time column).
GOOD_ROW_SQL = """(applicant_id IS NOT NULL AND scored_at IS NOT NULL AND prob_default IS NOT NULL
  AND NOT isnan(prob_default) AND prob_default BETWEEN 0 AND 1 AND predicted_default IN (0, 1)
  AND (actual_default IS NULL OR actual_default IN (0, 1)))"""
GOOD_BASELINE_ROW_SQL = GOOD_ROW_SQL.replace("AND scored_at IS NOT NULL ", "")

NORM_LABEL_SQL = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"


def performance_sql(source: str, key_sql: str, key_name: str = "day", segment: str | None = None) -> str:
    """Classification metrics per key (and segment) over good rows with a known actual."""
    seg_sel = f", {NORM_LABEL_SQL.format(c=segment)} AS {segment}" if segment else ""
    seg = f", {segment}" if segment else ""
    return f"""
WITH g AS (SELECT *, {key_sql} AS {key_name}{seg_sel} FROM {source}
           WHERE coalesce({GOOD_ROW_SQL}, false) AND actual_default IS NOT NULL),
cnt AS (SELECT {key_name}{seg}, prob_default AS p,
               count(*) FILTER (WHERE actual_default = 1) AS pos, count(*) FILTER (WHERE actual_default = 0) AS neg
        FROM g GROUP BY ALL),
cum AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY {key_name}{seg} ORDER BY p DESC
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS above FROM cnt),
auc AS (SELECT {key_name}{seg}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
               THEN sum(neg * (above + pos / 2.0)) / (sum(pos)::DOUBLE * sum(neg)::DOUBLE) END AS v
        FROM cum GROUP BY ALL),
cm AS (SELECT {key_name}{seg},
              count(*) FILTER (WHERE predicted_default = 1 AND actual_default = 1) AS tp,
              count(*) FILTER (WHERE predicted_default = 1 AND actual_default = 0) AS fp,
              count(*) FILTER (WHERE predicted_default = 0 AND actual_default = 1) AS fn,
              count(*) FILTER (WHERE predicted_default = 0 AND actual_default = 0) AS tn,
              count(*)::BIGINT AS n FROM g GROUP BY ALL),
j AS (SELECT * FROM cm JOIN auc USING ({key_name}{seg}))
SELECT {key_name}{seg}, 'ROC_AUC' AS metric, v AS metric_value, n AS count_used FROM j
UNION ALL SELECT {key_name}{seg}, 'PRECISION', CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE END, n FROM j
UNION ALL SELECT {key_name}{seg}, 'RECALL', CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE END, n FROM j
UNION ALL SELECT {key_name}{seg}, 'F1_SCORE', CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn)::DOUBLE END, n FROM j
UNION ALL SELECT {key_name}{seg}, 'CLASSIFICATION_ACCURACY', CASE WHEN n > 0 THEN (tp + tn) / n::DOUBLE END, n FROM j
"""


def monitored_values_sql(source: str, where: str, keys: str, columns) -> str:
    """Unpivot of the monitored columns to (keys, column_name, value), used values only."""
    selects = "\nUNION ALL ".join(
        f"SELECT {keys}, '{c}' AS column_name, {c}::DOUBLE AS value FROM {source} WHERE {where}" for c in columns
    )
    return f"(SELECT * FROM ({selects}) WHERE value IS NOT NULL AND NOT isnan(value))"


def decile_edges_sql(base_values: str, seg: str = "") -> str:
    """CTE body: (seg, column_name, value) for each distinct decile edge."""
    return f"""SELECT DISTINCT {seg} column_name, value FROM (
  SELECT *, sum(c) OVER (PARTITION BY {seg} column_name ORDER BY value) AS cum,
            sum(c) OVER (PARTITION BY {seg} column_name) AS n
  FROM (SELECT {seg} column_name, value, count(*) AS c FROM {base_values} GROUP BY ALL)
) CROSS JOIN range(1, 10) AS k(k) WHERE 10 * (cum - c) < k * n AND k * n <= 10 * cum"""
