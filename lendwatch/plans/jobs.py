"""Scheduled jobs: build the monitor source, refresh, append, merge, monitor daily.

Jobs write Parquet tables under paths they are given (or a fresh run folder
of the shared folder). Each one is safe to rerun:

- full refreshes overwrite their output in one write;
- the weekly append scores only ids absent from the log, so a rerun (or a
  restart after a stop) appends each new row exactly once;
- merges and daily reports replace whole day partitions (dynamic partition
  overwrite) after materialising the new rows, never overwriting a path that
  the same plan still reads.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.policy import decision, predicted_class
from lendwatch.operators import applications as A
from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.operators import scorecard as SC
from lendwatch.operators.outcomes import latest_outcomes, merge_outcomes, with_latest_outcome
from lendwatch.session import cut, is_complete, new_run_dir
from lendwatch.sources.tables import read_table

DAY = "score_day"


def _now() -> datetime:
    return datetime.now().replace(microsecond=0)


def _card(spark: SparkSession, data_dir: str, version: str) -> SC.Scorecard:
    card = SC.load_scorecard(read_table(spark, data_dir, "scorecard_weights"), version)
    if card is None:
        raise ValueError(f"no scorecard rows for version {version!r}")
    return card


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications", S.application_schema())


# ------------------------------------------------------------ monitor source


def monitor_rows(current: DataFrame, card: SC.Scorecard, as_of: datetime) -> DataFrame:
    """Scored current applications in the monitor layout; unscorable rows dropped."""
    scored = current.withColumn("prob_default", card.probability()).where(F.col("prob_default").isNotNull())
    return A.normalise_labels(scored).select(
        "applicant_id",
        *S.FEATURES_MODEL_ORDER,
        "prob_default",
        F.col(S.LABEL).alias("actual_default"),
        F.lit(as_of).cast("timestamp_ntz").alias("scored_at"),
        predicted_class("prob_default").alias("predicted_default"),
        "product_type",
        "channel",
    )


def write_by_day(df: DataFrame, path: str, mode: str = "overwrite", only_present_days: bool = False) -> None:
    """Write a scored table laid out by scoring day; with only_present_days an
    overwrite replaces just the day partitions that the rows fall in."""
    writer = df.withColumn(DAY, F.to_date("scored_at")).write.mode(mode).partitionBy(DAY)
    if only_present_days:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def read_by_day(spark: SparkSession, path: str, days: list[date | None] | None = None) -> DataFrame:
    """The stored table, or only the partitions of ``days`` (None: rows without a time)."""
    rows = spark.read.parquet(path)
    if days is not None:
        wanted = F.col(DAY).isin([d for d in days if d is not None])
        rows = rows.where(wanted | F.col(DAY).isNull() if None in days else wanted)
    return rows.select(*S.MONITOR_COLUMNS)


def build_monitor_source(
    spark: SparkSession, data_dir: str, version: str = "v1", as_of: datetime | None = None, out: str | None = None
) -> DataFrame:
    """Replace the monitor source table with freshly scored current applications."""
    out = out or f"{new_run_dir(spark, 'monitor_source')}/monitor_source"
    rows = monitor_rows(A.current_applications(_apps(spark, data_dir)), _card(spark, data_dir, version), as_of or _now())
    write_by_day(rows, out)
    return read_by_day(spark, out)


# ------------------------------------------------------------ monthly refresh


def monthly_full_refresh(spark: SparkSession, data_dir: str, version: str = "V1", out_dir: str | None = None) -> DataFrame:
    """Clean, then score, then replace the scored table in one overwrite.

    The clean step writes its own table, so the score step can be retried
    alone; both steps overwrite, so running twice gives the same table.
    """
    out_dir = out_dir or new_run_dir(spark, "monthly_full_refresh")
    card = _card(spark, data_dir, version)
    clean = A.current_applications(_apps(spark, data_dir)).where(SC.all_features_used(S.FEATURES_TABLE_ORDER))
    clean.select("applicant_id", *S.FEATURES_MODEL_ORDER).write.mode("overwrite").parquet(f"{out_dir}/clean")
    stored = spark.read.parquet(f"{out_dir}/clean")
    stored.withColumn("prob_default", card.probability()).write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")


def _monthly_sql() -> str:
    from lendwatch.plans.sql_parts import CURRENT_APPLICATIONS_CTE, scorecard_cte, scorecard_probability

    used = " AND ".join(f"{f} IS NOT NULL AND NOT isnan({f}::DOUBLE)" for f in S.FEATURES_TABLE_ORDER)
    return (
        f"WITH {CURRENT_APPLICATIONS_CTE}, {scorecard_cte('v1')}\n"
        f"SELECT cur.applicant_id, {', '.join('cur.' + f for f in S.FEATURES_MODEL_ORDER)}, "
        f"{scorecard_probability('wv', 'cur')} AS prob_default FROM cur, wv WHERE {used}"
    )


MONTHLY_FULL_REFRESH_SQL = _monthly_sql()


# ------------------------------------------------------------ weekly append


def ensure_decision_log(spark: SparkSession, log_path: str) -> None:
    """Create an empty decision log if none exists (ignore mode keeps an existing one)."""
    spark.createDataFrame([], S.DECISION_LOG_SCHEMA).write.mode("ignore").parquet(log_path)


def weekly_incremental_scoring(
    spark: SparkSession,
    apps: DataFrame,
    weights: DataFrame,
    log_path: str,
    version: str = "v1",
    as_of: datetime | None = None,
) -> DataFrame:
    """Score applications whose id is not in the log, append their decisions, and return what was appended.

    The batch is stored beside the log before it is appended. A run that finds a
    stored batch first appends whatever of it is missing from the log (all or
    some copies, if the last run stopped midway), so each new row gets there
    exactly once and a rerun appends and returns nothing.
    """
    ensure_decision_log(spark, log_path)
    card = SC.load_scorecard(weights, version)
    if card is None:
        raise ValueError(f"no scorecard rows for version {version!r}")
    as_of = as_of or _now()
    pending = f"{log_path.rstrip('/')}_pending"

    def log() -> DataFrame:
        return spark.read.schema(S.DECISION_LOG_SCHEMA).parquet(log_path)

    left_over = spark.createDataFrame([], S.DECISION_LOG_SCHEMA)
    if is_complete(spark, pending):
        batch = spark.read.schema(S.DECISION_LOG_SCHEMA).parquet(pending)
        last = batch.agg(F.max("scored_at")).first()[0]
        left_over = cut(batch.exceptAll(log().where(F.col("scored_at") == F.lit(last).cast("timestamp_ntz"))))
        left_over.write.mode("append").parquet(log_path)
    scored = A.without_decision(apps, log()).select("applicant_id", card.probability().alias("prob_default"))
    rows = cut(scored.select("applicant_id", "prob_default", decision("prob_default").alias("decision"), F.lit(as_of).cast("timestamp_ntz").alias("scored_at")))
    rows.write.mode("overwrite").parquet(pending)
    rows.write.mode("append").parquet(log_path)
    return left_over.unionByName(rows)


# ------------------------------------------------------------ outcome merge


def days_to_merge(spark: SparkSession, monitor_path: str, outcomes: DataFrame) -> list[date | None]:
    """Scoring days with a row whose actual the outcomes change (None: rows without a time).

    Reads only id, time and actual of the stored table.
    """
    current = read_by_day(spark, monitor_path).select("applicant_id", "scored_at", "actual_default")
    narrow = with_latest_outcome(current, cut(latest_outcomes(outcomes)))
    changed = narrow.where(F.col("outcome").isNotNull() & ~F.col("outcome").eqNullSafe(F.col("actual_default")))
    return [r[DAY] for r in changed.select(F.to_date("scored_at").alias(DAY)).distinct().collect()]  # one row per day


def merge_outcomes_into(
    spark: SparkSession, monitor_path: str, outcomes: DataFrame, days: list[date | None] | None = None
) -> list[date | None]:
    """Upsert the latest outcomes into a day-partitioned monitor table in place.

    Only the partitions of ``days`` (those with changes, if not given) are read
    in full, merged, materialised and written back (dynamic partition
    overwrite). Returns the days rewritten; applying the same outcomes again
    rewrites nothing.
    """
    days = days_to_merge(spark, monitor_path, outcomes) if days is None else days
    if days:
        replacement = cut(merge_outcomes(read_by_day(spark, monitor_path, days), outcomes))
        write_by_day(replacement, monitor_path, mode="overwrite", only_present_days=True)
    return days


def merge_late_outcomes(spark: SparkSession, monitor_path: str, outcomes: DataFrame) -> DataFrame:
    """Merge outcomes into the stored monitor table and return the whole table."""
    merge_outcomes_into(spark, monitor_path, outcomes)
    return read_by_day(spark, monitor_path)


# ------------------------------------------------------------ daily monitoring


def daily_monitoring_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Audit and quarantine, then the day before run_date's performance, PSI
    and statistics, stacked; each report table's day partition is replaced."""
    source = read_table(spark, data_dir, "monitor_source")
    baseline = read_table(spark, data_dir, "monitor_baseline")
    out_dir = out_dir or new_run_dir(spark, "daily_monitoring")
    if run_date is None:
        last = source.agg(F.max(F.to_date("scored_at")).alias("d")).collect()[0]["d"]
        run_date = (last or date.today()) + timedelta(days=1)
    day = run_date - timedelta(days=1)

    M.audit(source).write.mode("overwrite").parquet(f"{out_dir}/audit/run_date={run_date}")
    M.quarantine(source).write.mode("overwrite").parquet(f"{out_dir}/quarantine/run_date={run_date}")
    M.health_status(source).write.mode("overwrite").parquet(f"{out_dir}/health/run_date={run_date}")

    lo = datetime.combine(day, datetime.min.time())
    todays = source.where((F.col("scored_at") >= F.lit(lo)) & (F.col("scored_at") < F.lit(lo + timedelta(days=1))))
    perf = M.daily_performance(todays).select(
        "day", F.lit("performance").alias("family"), F.lit(None).cast("string").alias("column_name"), "metric", "metric_value", "count_used"
    )
    psi = DR.psi(DR.binned_shares(DR.window_values(todays), DR.baseline_values(baseline))).select(
        "day", F.lit("drift").alias("family"), "column_name", F.lit("POPULATION_STABILITY_INDEX").alias("metric"), "metric_value", "count_used"
    )
    stats = DR.stat_report(todays).select("day", F.lit("stat").alias("family"), "column_name", "metric", "metric_value", "count_used")
    stacked = cut(perf.unionByName(psi).unionByName(stats))
    for family in ("performance", "drift", "stat"):
        # The day's own folder is replaced even when the day has become empty.
        stacked.where(F.col("family") == family).drop("day").write.mode("overwrite").parquet(f"{out_dir}/{family}/day={day}")

    from lendwatch.plans.monitoring import DEFAULT_CALIBRATION, daily_performance_report, daily_psi_drift

    cs, ce, _ = DEFAULT_CALIBRATION
    alerts = DR.alerts(
        daily_psi_drift(spark, data_dir), daily_performance_report(spark, data_dir), cs, ce, day + timedelta(days=1)
    ).where(F.col("day") == F.lit(day))
    alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/run_date={run_date}")
    return stacked


def _daily_run_sql() -> str:
    from lendwatch.plans.monitoring import DAILY_PERFORMANCE_REPORT_SQL, DAILY_STAT_REPORT_SQL, _PSI_SELECT, _SHARES_SQL

    last = "(SELECT max(scored_at::DATE) FROM monitor_source)"
    return f"""
WITH {_SHARES_SQL},
psi AS (SELECT day, column_name, {_PSI_SELECT} FROM sh GROUP BY 1, 2),
perf AS ({DAILY_PERFORMANCE_REPORT_SQL}),
st AS ({DAILY_STAT_REPORT_SQL})
SELECT day, 'performance' AS family, NULL AS column_name, metric, metric_value, count_used FROM perf WHERE day = {last}
UNION ALL SELECT day, 'drift', column_name, 'POPULATION_STABILITY_INDEX', metric_value, count_used FROM psi WHERE day = {last}
UNION ALL SELECT day, 'stat', column_name, metric, metric_value, count_used FROM st WHERE day = {last}
"""


DAILY_MONITORING_RUN_SQL = _daily_run_sql()
