"""Monitoring reports over the monitor source and its baseline."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.operators import ranking as R
from lendwatch.operators.calibration import calibrate
from lendwatch.operators.outcomes import attach_latest_outcomes as attach
from lendwatch.plans.sql_parts import (
    GOOD_BASELINE_ROW_SQL,
    GOOD_ROW_SQL,
    NORM_LABEL_SQL,
    decile_edges_sql,
    monitored_values_sql,
    performance_sql,
)
from lendwatch.session import cut, new_run_dir
from lendwatch.sources.tables import read_table


def source(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_source")


def baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_baseline")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ranking_metrics(source(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.roc_curve(source(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.classification_report(source(spark, data_dir), cutoff=S.MODEL_CUTOFF)


def binned_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    used = M.good_rows(source(spark, data_dir)).where(F.col("actual_default").isNotNull())
    daily = R.binned_auc(used.withColumn("day", F.to_date("scored_at")), ["day"])
    return daily.where(F.col("auc").isNotNull()).select("day", "auc", "count_used")


def calibrate_default_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The default rate really observed for each range of scores, and the decision it calls for."""
    return calibrate(M.rows_with_outcome(source(spark, data_dir)))


def audit_scored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.audit(source(spark, data_dir))


AUDIT_SCORED_TABLE_SQL = """
SELECT count(*)::BIGINT AS n,
       count(*) FILTER (WHERE prob_default IS NULL)::BIGINT AS null_prob,
       count(*) FILTER (WHERE isnan(prob_default))::BIGINT AS nan_prob,
       count(*) FILTER (WHERE NOT isnan(prob_default) AND (prob_default < 0 OR prob_default > 1))::BIGINT AS out_of_range,
       count(*) FILTER (WHERE actual_default IS NULL)::BIGINT AS null_actual,
       count(*) FILTER (WHERE scored_at IS NULL)::BIGINT AS null_ts,
       count(DISTINCT scored_at::DATE)::BIGINT AS distinct_days
FROM monitor_source
"""


def monitor_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.column_roles(source(spark, data_dir))


def monitor_health_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status row; the bad rows are written to a quarantine table of this run."""
    src = source(spark, data_dir)
    out = new_run_dir(spark, "monitor_health_check")
    M.quarantine(src).write.mode("overwrite").parquet(f"{out}/quarantine")
    return M.health_status(src)


_GOOD_SQL = """(applicant_id IS NOT NULL AND scored_at IS NOT NULL AND prob_default IS NOT NULL
  AND NOT isnan(prob_default) AND prob_default BETWEEN 0 AND 1 AND predicted_default IN (0, 1)
  AND (actual_default IS NULL OR actual_default IN (0, 1)))"""

_GOOD_BASE_SQL = _GOOD_SQL.replace("AND scored_at IS NOT NULL ", "")

MONITOR_HEALTH_CHECK_N_BAD_SQL = f"SELECT count(*) FILTER (WHERE NOT coalesce({_GOOD_SQL}, false)) AS n_bad FROM monitor_source"


def monitor_baseline_snapshot(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """A repeatable 30% baseline, written with its bin profile to ``out`` (replacing the last one there); read back."""
    out = out or new_run_dir(spark, "monitor_baseline_snapshot")
    snap = M.baseline_sample(source(spark, data_dir))
    snap.write.mode("overwrite").parquet(f"{out}/baseline")
    stored = spark.read.parquet(f"{out}/baseline")
    base = DR.baseline_values(stored)
    DR.bin_profile(base, DR.decile_edges(base)).write.mode("overwrite").parquet(f"{out}/bin_profile")
    return stored


MONITOR_BASELINE_SNAPSHOT_SQL = """
SELECT * EXCLUDE (scored_at) FROM monitor_source
WHERE scored_at IS NOT NULL
  AND (('0x' || substr(md5('baseline:' || applicant_id || '|' || strftime(scored_at, '%Y-%m-%d %H:%M:%S.%f')), 1, 8))::BIGINT::DOUBLE + 0.5)
      / 4294967296.0 < 0.3
"""


def daily_performance_report(spark: SparkSession, data_dir: str, start: date | None = None, end: date | None = None) -> DataFrame:
    return M.daily_performance(source(spark, data_dir), start, end)


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.segment_performance(source(spark, data_dir), "product_type")


def windowed_performance(spark: SparkSession, data_dir: str, days: int = 7, start=None, end=None) -> DataFrame:
    return M.windowed_performance(source(spark, data_dir), days, start, end)


def _window_and_base(spark, data_dir, segments=()):
    return (
        DR.window_values(source(spark, data_dir), segments=segments),
        DR.baseline_values(baseline(spark, data_dir), segments=segments),
    )


def daily_psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir)
    return DR.psi(DR.binned_shares(w, b)).select("day", "column_name", "metric_value", "count_used")


def daily_js_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir)
    return DR.jensen_shannon(DR.binned_shares(w, b)).select("day", "column_name", "metric_value", "count_used")


def daily_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per day of the product and channel mix against the baseline's."""
    shares = DR.category_shares(source(spark, data_dir), baseline(spark, data_dir), ["product_type", "channel"])
    return DR.psi(shares).select("day", "column_name", "metric_value", "count_used")


def string_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both drift metrics per day of the product and channel mix, each label a bin of its own."""
    shares = cut(DR.category_shares(source(spark, data_dir), baseline(spark, data_dir), ["product_type", "channel"]))
    both = [DR.psi(shares).withColumn("metric", F.lit("POPULATION_STABILITY_INDEX")), DR.jensen_shannon(shares).withColumn("metric", F.lit("JENSEN_SHANNON"))]
    return both[0].unionByName(both[1]).select("day", "column_name", "metric", "metric_value", "count_used")


def _string_shares_sql(column: str) -> str:
    label = NORM_LABEL_SQL.format(c=column)
    return f"""
SELECT day, '{column}' AS column_name, n, coalesce(w.c, 0) / n::DOUBLE AS a, coalesce(b.c, 0) / m::DOUBLE AS b
FROM (SELECT scored_at::DATE AS day, count(*) AS n FROM monitor_source WHERE coalesce({GOOD_ROW_SQL}, false) AND {column} IS NOT NULL GROUP BY 1)
CROSS JOIN (SELECT count(*) AS m FROM monitor_baseline WHERE coalesce({GOOD_BASELINE_ROW_SQL}, false) AND {column} IS NOT NULL)
CROSS JOIN (SELECT {label} AS v FROM monitor_source WHERE {column} IS NOT NULL UNION SELECT {label} FROM monitor_baseline WHERE {column} IS NOT NULL)
LEFT JOIN (SELECT scored_at::DATE AS day, {label} AS v, count(*) AS c FROM monitor_source WHERE coalesce({GOOD_ROW_SQL}, false) GROUP BY 1, 2) w USING (day, v)
LEFT JOIN (SELECT {label} AS v, count(*) AS c FROM monitor_baseline WHERE coalesce({GOOD_BASELINE_ROW_SQL}, false) GROUP BY 1) b USING (v)"""


STRING_COLUMN_DRIFT_SQL = f"""
WITH sh AS ({" UNION ALL ".join(_string_shares_sql(c) for c in ("product_type", "channel"))})
SELECT day, column_name, 'POPULATION_STABILITY_INDEX' AS metric,
       sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) FILTER (WHERE a + b > 0) AS metric_value, any_value(n)::BIGINT AS count_used
FROM sh GROUP BY 1, 2
UNION ALL
SELECT day, column_name, 'JENSEN_SHANNON',
       sqrt(greatest(0.5 * sum(CASE WHEN a > 0 THEN a * log2(2 * a / (a + b)) ELSE 0 END) + 0.5 * sum(CASE WHEN b > 0 THEN b * log2(2 * b / (a + b)) ELSE 0 END), 0)), any_value(n)::BIGINT
FROM sh GROUP BY 1, 2
"""


def _category_psi_sql(column: str) -> str:
    label = NORM_LABEL_SQL.format(c=column)
    return f"""
SELECT d.day, '{column}' AS column_name,
       sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) AS metric_value,
       any_value(d.n)::BIGINT AS count_used
FROM (SELECT g.day, g.n, coalesce(w.c, 0) / g.n::DOUBLE AS a, coalesce(b.c, 0) / g.base_n::DOUBLE AS b
      FROM (SELECT t.day, t.n, l.v, (SELECT count(*) FROM monitor_baseline WHERE coalesce({GOOD_BASELINE_ROW_SQL}, false) AND {column} IS NOT NULL) AS base_n
            FROM (SELECT scored_at::DATE AS day, count(*) AS n FROM monitor_source
                  WHERE coalesce({GOOD_ROW_SQL}, false) AND {column} IS NOT NULL GROUP BY 1) t,
                 (SELECT {label} AS v FROM monitor_source WHERE {column} IS NOT NULL
                  UNION SELECT {label} FROM monitor_baseline WHERE {column} IS NOT NULL) l) g
      LEFT JOIN (SELECT scored_at::DATE AS day, {label} AS v, count(*) AS c FROM monitor_source
                 WHERE coalesce({GOOD_ROW_SQL}, false) GROUP BY 1, 2) w ON w.day = g.day AND w.v = g.v
      LEFT JOIN (SELECT {label} AS v, count(*) AS c FROM monitor_baseline
                 WHERE coalesce({GOOD_BASELINE_ROW_SQL}, false) GROUP BY 1) b ON b.v = g.v) d
GROUP BY 1"""


#: Labels found on neither side of a day add nothing to its sum.
DAILY_CATEGORY_DRIFT_SQL = " UNION ALL ".join(_category_psi_sql(c) for c in ("product_type", "channel"))


def segment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir, segments=["channel"])
    return DR.psi(DR.binned_shares(w, b, ["channel"]), ["channel"]).select(
        "day", "channel", "column_name", "metric_value", "count_used"
    )


def daily_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir)
    return DR.mean_shift(w, b)


def daily_wasserstein_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir)
    return DR.wasserstein(DR.value_counts(w, ["day"]), DR.value_counts(b, []))


def approx_daily_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    w, b = _window_and_base(spark, data_dir)
    return DR.wasserstein_to_atoms(DR.value_counts(w, ["day"]), DR.quantile_atoms(b))


def daily_stat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.stat_report(source(spark, data_dir))


def baseline_bin_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    b = DR.baseline_values(baseline(spark, data_dir))
    return DR.bin_profile(b, DR.decile_edges(b))


def approx_drift_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.approx_decile_edges(DR.baseline_values(baseline(spark, data_dir)))


def approval_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return DR.approval_drift(source(spark, data_dir), baseline(spark, data_dir))


APPROVAL_DRIFT_SQL = f"""
WITH b AS (SELECT avg((predicted_default = 0)::INT::DOUBLE) AS r FROM monitor_baseline WHERE {_GOOD_BASE_SQL}),
d AS (SELECT scored_at::DATE AS day, avg((predicted_default = 0)::INT::DOUBLE) AS approval_rate, count(*)::BIGINT AS count_used
      FROM monitor_source WHERE {_GOOD_SQL} GROUP BY 1)
SELECT day, approval_rate, b.r AS baseline_approval_rate,
       (greatest(approval_rate, 1e-4) - greatest(b.r, 1e-4)) * ln(greatest(approval_rate, 1e-4) / greatest(b.r, 1e-4))
     + (greatest(1 - approval_rate, 1e-4) - greatest(1 - b.r, 1e-4)) * ln(greatest(1 - approval_rate, 1e-4) / greatest(1 - b.r, 1e-4)) AS psi,
       count_used
FROM d CROSS JOIN b
"""

DEFAULT_CALIBRATION = (date(2024, 11, 1), date(2024, 11, 22), date(2024, 12, 11))


def drift_alerts(spark: SparkSession, data_dir: str, cal_start=None, cal_end=None, end=None) -> DataFrame:
    cs, ce, e = DEFAULT_CALIBRATION
    cal_start, cal_end, end = cal_start or cs, cal_end or ce, end or e
    # Bounds and alerts both read the reports, so each is computed once.
    psi, performance = cut(daily_psi_drift(spark, data_dir)), cut(daily_performance_report(spark, data_dir))
    return DR.alerts(psi, performance, cal_start, cal_end, end)


def attach_latest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return attach(source(spark, data_dir), read_table(spark, data_dir, "outcomes"))


ATTACH_LATEST_OUTCOMES_SQL = r"""
WITH lo AS (
  SELECT upper(regexp_replace(applicant_id, '^\s+|\s+$', '', 'g')) AS id_key,
         max((observed_at, default_18m)) AS m
  FROM outcomes WHERE default_18m IS NOT NULL GROUP BY 1
)
SELECT s.applicant_id, s.scored_at, s.prob_default,
       CASE WHEN lo.m IS NOT NULL THEN lo.m[2] ELSE s.actual_default END AS actual,
       CASE WHEN lo.m IS NOT NULL THEN 'outcomes' WHEN s.actual_default IS NOT NULL THEN 'source' END AS actual_source,
       lo.m[1] AS observed_at
FROM monitor_source s LEFT JOIN lo ON upper(regexp_replace(s.applicant_id, '^\s+|\s+$', '', 'g')) = lo.id_key
"""


def regression_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from lendwatch.operators.regression import daily_regression_metrics, lineitem_regression_monitor

    return daily_regression_metrics(lineitem_regression_monitor(read_table(spark, data_dir, "lineitem")))


DAILY_PERFORMANCE_REPORT_SQL = performance_sql("monitor_source", "scored_at::DATE")
SEGMENT_PERFORMANCE_SQL = performance_sql("monitor_source", "scored_at::DATE", segment="product_type")
WINDOWED_PERFORMANCE_SQL = performance_sql(
    "monitor_source", "time_bucket(INTERVAL 7 DAY, scored_at, TIMESTAMP '1970-01-01')", key_name="window_start"
)

_USED_SCORE_SQL = "prob_default IS NOT NULL AND NOT isnan(prob_default) AND prob_default BETWEEN 0 AND 1 AND actual_default IS NOT NULL"

_ROC_CTE = f"""cnt AS (SELECT prob_default AS p, count(*) FILTER (WHERE actual_default = 1) AS pos,
                      count(*) FILTER (WHERE actual_default = 0) AS neg
               FROM monitor_source WHERE {_USED_SCORE_SQL} GROUP BY 1),
tot AS (SELECT sum(pos)::DOUBLE AS tp_all, sum(neg)::DOUBLE AS tn_all FROM cnt),
cum AS (SELECT *, sum(pos) OVER (ORDER BY p DESC) AS cp, sum(neg) OVER (ORDER BY p DESC) AS cn FROM cnt)"""

RANKING_METRICS_SQL = f"""
WITH {_ROC_CTE}
SELECT CASE WHEN tp_all > 0 AND tn_all > 0 THEN sum(neg * (cp - pos + pos / 2.0)) / (tp_all * tn_all) END AS auc,
       CASE WHEN tp_all > 0 AND tn_all > 0 THEN greatest(max(cp / tp_all - cn / tn_all), 0) END AS ks,
       CASE WHEN tp_all > 0 AND tn_all > 0 THEN 2 * sum(neg * (cp - pos + pos / 2.0)) / (tp_all * tn_all) - 1 END AS gini,
       (SELECT count(*) FROM monitor_source WHERE {_USED_SCORE_SQL})::BIGINT AS count_used,
       tp_all::BIGINT AS positives
FROM cum CROSS JOIN tot GROUP BY tp_all, tn_all
"""

ROC_CURVE_SQL = f"""
WITH {_ROC_CTE}
SELECT p AS threshold, cp / tp_all AS tpr, cn / tn_all AS fpr FROM cum CROSS JOIN tot WHERE tp_all > 0 AND tn_all > 0
UNION ALL SELECT NULL, 0.0, 0.0 FROM tot WHERE tp_all > 0 AND tn_all > 0
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH u AS (SELECT (prob_default > 0.5)::INT AS pred, actual_default AS a FROM monitor_source WHERE {_USED_SCORE_SQL}),
c AS (SELECT count(*) FILTER (WHERE pred = 1 AND a = 1)::DOUBLE AS tp, count(*) FILTER (WHERE pred = 1 AND a = 0)::DOUBLE AS fp,
             count(*) FILTER (WHERE pred = 0 AND a = 1)::DOUBLE AS fn, count(*) FILTER (WHERE pred = 0 AND a = 0)::DOUBLE AS tn,
             count(*)::DOUBLE AS n FROM u),
m AS (SELECT *, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS r0,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS r1,
             tn + fp AS s0, tp + fn AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 <> 0 THEN 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 <> 0 THEN 2 * p1 * r1 / (p1 + r1) END AS f1,
                CASE WHEN n > 0 THEN (tp + tn) / n END AS acc FROM m)
SELECT '0' AS label, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f
"""

_STAT_UNION = "\nUNION ALL ".join(
    f"SELECT scored_at::DATE AS day, '{c}' AS column_name, {c}::DOUBLE AS v FROM monitor_source WHERE scored_at IS NOT NULL"
    for c in S.MONITORED_COLUMNS
)

DAILY_STAT_REPORT_SQL = f"""
WITH v AS ({_STAT_UNION}),
a AS (SELECT day, column_name, count(v)::DOUBLE AS c, count(*) FILTER (WHERE v IS NULL)::DOUBLE AS cn,
             min(v) FILTER (WHERE NOT isnan(v)) AS mn, max(v) FILTER (WHERE NOT isnan(v)) AS mx,
             avg(v) FILTER (WHERE NOT isnan(v)) AS av, sum(v) FILTER (WHERE NOT isnan(v)) AS sm, count(*)::BIGINT AS n
      FROM v GROUP BY 1, 2)
SELECT day, column_name, 'COUNT' AS metric, c AS metric_value, n AS count_used FROM a
UNION ALL SELECT day, column_name, 'COUNT_NULL', cn, n FROM a
UNION ALL SELECT day, column_name, 'MIN', mn, n FROM a
UNION ALL SELECT day, column_name, 'MAX', mx, n FROM a
UNION ALL SELECT day, column_name, 'AVG', av, n FROM a
UNION ALL SELECT day, column_name, 'SUM', sm, n FROM a
"""

_WINDOW_VALUES_SQL = monitored_values_sql(
    "monitor_source", f"coalesce({GOOD_ROW_SQL}, false)", "scored_at::DATE AS day", S.MONITORED_COLUMNS
)
_BASE_VALUES_SQL = monitored_values_sql(
    "monitor_baseline", f"coalesce({GOOD_BASELINE_ROW_SQL}, false)", "1 AS one", S.MONITORED_COLUMNS
)

DAILY_MEAN_SHIFT_SQL = f"""
WITH w AS {_WINDOW_VALUES_SQL}, b AS {_BASE_VALUES_SQL},
bm AS (SELECT column_name, avg(value) AS m FROM b GROUP BY 1)
SELECT day, column_name, avg(value) - any_value(bm.m) AS metric_value, count(*)::BIGINT AS count_used
FROM w JOIN bm USING (column_name) GROUP BY 1, 2
"""

def _shares_sql(segment: str | None = None) -> str:
    """CTEs ending in sh(day, [segment,] column_name, n, a, b): window and baseline bin shares."""
    if segment:
        seg_w = f"scored_at::DATE AS day, {NORM_LABEL_SQL.format(c=segment)} AS {segment}"
        seg_b = f"{NORM_LABEL_SQL.format(c=segment)} AS {segment}"
        w = monitored_values_sql("monitor_source", f"coalesce({GOOD_ROW_SQL}, false)", seg_w, S.MONITORED_COLUMNS)
        b = monitored_values_sql("monitor_baseline", f"coalesce({GOOD_BASELINE_ROW_SQL}, false)", seg_b, S.MONITORED_COLUMNS)
        sg, on = f"{segment}, ", f"e.{segment} = x.{segment} AND "
    else:
        w, b, sg, on = _WINDOW_VALUES_SQL, _BASE_VALUES_SQL, "", ""
    return f"""
w AS {w}, b AS {b},
e AS ({decile_edges_sql('b', sg)}),
ne AS (SELECT {sg}column_name, count(*) AS k FROM e GROUP BY ALL),
bb AS (SELECT {sg}x.column_name, (SELECT count(*) FROM e WHERE {on}e.column_name = x.column_name AND e.value < x.value) AS bin FROM b AS x),
bs AS (SELECT {sg}column_name, bin, c / sum(c) OVER (PARTITION BY {sg}column_name) AS s
       FROM (SELECT {sg}column_name, bin, count(*) AS c FROM bb GROUP BY ALL)),
wb AS (SELECT x.day, {sg}x.column_name, (SELECT count(*) FROM e WHERE {on}e.column_name = x.column_name AND e.value < x.value) AS bin FROM w AS x),
wt AS (SELECT day, {sg}column_name, count(*) AS n FROM w GROUP BY ALL),
wc AS (SELECT day, {sg}column_name, bin, count(*) AS c FROM wb GROUP BY ALL),
grid AS (SELECT wt.*, g.bin FROM wt JOIN ne USING ({sg}column_name), range(0, ne.k + 1) AS g(bin)),
sh AS (SELECT grid.day, {''.join('grid.' + x + ', ' for x in ([segment] if segment else []))}grid.column_name, grid.n,
              coalesce(wc.c, 0) / grid.n::DOUBLE AS a, coalesce(bs.s, 0) AS b
       FROM grid LEFT JOIN wc USING (day, {sg}column_name, bin) JOIN bs USING ({sg}column_name, bin))"""


_SHARES_SQL = _shares_sql()

DAILY_PSI_DRIFT_SQL = f"""
WITH {_SHARES_SQL}
SELECT day, column_name, sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) AS metric_value,
       any_value(n)::BIGINT AS count_used
FROM sh GROUP BY 1, 2
"""

DAILY_JS_DRIFT_SQL = f"""
WITH {_SHARES_SQL}
SELECT day, column_name,
       sqrt(greatest(0.5 * sum(CASE WHEN a > 0 THEN a * log2(a / ((a + b) / 2)) ELSE 0 END)
                   + 0.5 * sum(CASE WHEN b > 0 THEN b * log2(b / ((a + b) / 2)) ELSE 0 END), 0)) AS metric_value,
       any_value(n)::BIGINT AS count_used
FROM sh GROUP BY 1, 2
"""

DAILY_WASSERSTEIN_DRIFT_SQL = f"""
WITH w AS {_WINDOW_VALUES_SQL}, b AS {_BASE_VALUES_SQL},
wt AS (SELECT day, column_name, count(*) AS n FROM w GROUP BY 1, 2),
bt AS (SELECT column_name, count(*) AS n FROM b GROUP BY 1),
tagged AS (SELECT day, column_name, value, 1 AS iw, 0 AS ib FROM w
           UNION ALL SELECT wt.day, b.column_name, b.value, 0, 1 FROM b JOIN wt USING (column_name)),
agg AS (SELECT day, column_name, value, sum(iw) AS cw, sum(ib) AS cb FROM tagged GROUP BY ALL),
f AS (SELECT *, sum(cw) OVER (PARTITION BY day, column_name ORDER BY value) AS fw,
               sum(cb) OVER (PARTITION BY day, column_name ORDER BY value) AS fb,
               lead(value) OVER (PARTITION BY day, column_name ORDER BY value) AS nxt FROM agg)
SELECT f.day, f.column_name,
       sum(CASE WHEN nxt IS NULL THEN 0 ELSE abs(fw / wt.n::DOUBLE - fb / bt.n::DOUBLE) * (nxt - value) END) AS metric_value,
       any_value(wt.n)::BIGINT AS count_used
FROM f JOIN wt USING (day, column_name) JOIN bt USING (column_name) GROUP BY 1, 2
"""

BASELINE_BIN_PROFILE_SQL = f"""
WITH b AS {_BASE_VALUES_SQL},
e AS ({decile_edges_sql('b')}),
el AS (SELECT column_name, list(value ORDER BY value) AS edges FROM e GROUP BY 1),
bt AS (SELECT column_name, count(*) AS n FROM b GROUP BY 1),
bb AS (SELECT b.column_name, (SELECT count(*) FROM e WHERE e.column_name = b.column_name AND e.value < b.value) AS bin FROM b),
bc AS (SELECT column_name, bin, count(*) AS c FROM bb GROUP BY 1, 2),
grid AS (SELECT el.column_name, el.edges, g.bin FROM el, range(0, len(el.edges) + 1) AS g(bin))
SELECT grid.column_name, grid.bin::INTEGER AS bin,
       CASE WHEN grid.bin > 0 THEN grid.edges[grid.bin] END AS lower,
       CASE WHEN grid.bin < len(grid.edges) THEN grid.edges[grid.bin + 1] END AS upper,
       coalesce(bc.c, 0) / bt.n::DOUBLE AS share, bt.n::BIGINT AS n_used
FROM grid JOIN bt USING (column_name) LEFT JOIN bc USING (column_name, bin)
"""

MERGE_LATE_OUTCOMES_SQL = r"""
WITH lo AS (
  SELECT upper(regexp_replace(applicant_id, '^\s+|\s+$', '', 'g')) AS id_key, max((observed_at, default_18m)) AS m
  FROM outcomes WHERE default_18m IS NOT NULL GROUP BY 1
)
SELECT s.* REPLACE (coalesce(lo.m[2], s.actual_default)::INTEGER AS actual_default)
FROM monitor_source s LEFT JOIN lo ON upper(regexp_replace(s.applicant_id, '^\s+|\s+$', '', 'g')) = lo.id_key
"""

LATE_LABEL_PERFORMANCE_REFRESH_SQL = f"WITH merged AS ({MERGE_LATE_OUTCOMES_SQL})" + performance_sql(
    "merged", "scored_at::DATE"
).replace("WITH g AS", ", g AS", 1)


_PSI_SELECT = """sum((greatest(a, 1e-4) - greatest(b, 1e-4)) * ln(greatest(a, 1e-4) / greatest(b, 1e-4))) AS metric_value,
       any_value(n)::BIGINT AS count_used"""

SEGMENT_DRIFT_SQL = f"""
WITH {_shares_sql('channel')}
SELECT day, channel, column_name, {_PSI_SELECT}
FROM sh GROUP BY 1, 2, 3
"""

DRIFT_ALERTS_SQL = f"""
WITH {_SHARES_SQL},
psi AS (SELECT day, column_name, {_PSI_SELECT} FROM sh GROUP BY 1, 2),
perf AS ({DAILY_PERFORMANCE_REPORT_SQL}),
pb AS (SELECT column_name, max(metric_value) AS bound FROM psi
       WHERE day >= DATE '2024-11-01' AND day < DATE '2024-11-22' GROUP BY 1),
ab AS (SELECT min(metric_value) AS bound FROM perf WHERE metric = 'ROC_AUC' AND metric_value IS NOT NULL
       AND day >= DATE '2024-11-01' AND day < DATE '2024-11-22')
SELECT psi.day, 'POPULATION_STABILITY_INDEX' AS metric, psi.column_name, psi.metric_value, pb.bound
FROM psi JOIN pb USING (column_name)
WHERE psi.day >= DATE '2024-11-22' AND psi.day < DATE '2024-12-11' AND psi.metric_value > pb.bound
UNION ALL
SELECT perf.day, 'ROC_AUC', NULL, perf.metric_value, ab.bound FROM perf, ab
WHERE perf.metric = 'ROC_AUC' AND perf.metric_value IS NOT NULL AND perf.day >= DATE '2024-11-22'
  AND perf.day < DATE '2024-12-11' AND perf.metric_value < ab.bound
"""
