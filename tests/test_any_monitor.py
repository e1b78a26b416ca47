"""The monitor on any table equals the monitor's own reports."""

import pytest
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.plans import monitoring
from lendwatch.plans.any_monitor import monitor_report

ROLES = {"applicant_id": "id", "scored_at": "timestamp", "risk": "score", "predicted_default": "class", "bad": "actual"}
NAMES = {"prob_default": "risk", "actual_default": "bad"}


@pytest.fixture
def tables(spark, sf001):
    return monitoring.source(spark, sf001), monitoring.baseline(spark, sf001)


def found(rows, *keys):
    return {tuple(r[k] for k in keys): (r["metric_value"] and round(r["metric_value"], 9), r["count_used"]) for r in rows.collect()}


def test_one_day_windows_give_the_daily_reports(tables):
    source, baseline = tables
    report = monitor_report(source.withColumnsRenamed(NAMES), baseline.withColumnsRenamed(NAMES), ROLES)
    report = report.withColumn("day", F.to_date("window_start")).replace({v: k for k, v in NAMES.items()}, subset="column_name").cache()
    assert found(report.where("family = 'performance'"), "day", "metric") == found(M.daily_performance(source), "day", "metric")
    numbers = F.col("column_name").isin(S.MONITORED_COLUMNS)
    daily = DR.psi(DR.binned_shares(DR.window_values(source), DR.baseline_values(baseline)))
    assert found(report.where((F.col("family") == "drift") & numbers), "day", "column_name") == found(daily, "day", "column_name")
    stats = report.where(F.col("family") == "stat")
    assert found(stats.where(numbers), "day", "column_name", "metric") == found(DR.stat_report(source), "day", "column_name", "metric")
    labels = DR.psi(DR.category_shares(source, baseline, ["channel", "product_type"]))
    assert found(report.where((F.col("family") == "drift") & ~numbers), "day", "column_name") == found(labels, "day", "column_name")
    assert {r["metric"] for r in stats.where(~numbers).collect()} == {"COUNT", "COUNT_NULL"}


def test_windows_start_at_multiples_of_their_length(tables):
    source, baseline = tables
    report = monitor_report(source.withColumnsRenamed(NAMES), baseline.withColumnsRenamed(NAMES), ROLES, days=30)
    starts = report.select(F.datediff(F.to_date("window_start"), F.lit("1970-01-01").cast("date")).alias("n")).distinct().collect()
    assert starts and all(r["n"] % 30 == 0 for r in starts)


@pytest.mark.parametrize("roles, text", [
    ({**ROLES, "bad": "segment", "outcome": "actual"}, "outcome"),
    ({"applicant_id": "id", "scored_at": "timestamp", "channel": "score", "predicted_default": "class"}, "channel"),
])
def test_missing_and_wrong_columns_fail_clearly(tables, roles, text):
    source, baseline = tables
    with pytest.raises(ValueError, match=text):
        monitor_report(source.withColumnsRenamed(NAMES), baseline.withColumnsRenamed(NAMES), roles)
