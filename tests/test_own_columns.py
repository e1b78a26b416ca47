"""Monitoring tables with other column names, and drift of string columns."""

import pytest
from pyspark.sql import functions as F

from lendwatch.operators import drift, monitor
from lendwatch.plans import monitoring

from .helpers import assert_same_rows, duck

ROLES = {"customer": "id", "seen": "timestamp", "risk": "score", "flag": "class", "bad": "actual"}
NAMES = {"applicant_id": "customer", "scored_at": "seen", "prob_default": "risk", "predicted_default": "flag", "actual_default": "bad", "fico_score": "points"}


def test_metrics_of_another_models_table(spark, sf001):
    source, baseline = monitoring.source(spark, sf001), monitoring.baseline(spark, sf001)
    own = monitor.monitored_table(source.withColumnsRenamed(NAMES), ROLES)
    own_base = monitor.monitored_table(baseline.withColumnsRenamed(NAMES), {k: v for k, v in ROLES.items() if v != "timestamp"})
    assert sorted(monitor.daily_performance(own).collect()) == sorted(monitor.daily_performance(source).collect())

    def psi(s, b, column):
        shares = drift.binned_shares(drift.window_values(s, [column]), drift.baseline_values(b, [column]))
        return sorted((r["day"], round(r["metric_value"], 9)) for r in drift.psi(shares).collect())

    assert psi(own, own_base, "points") == psi(source, baseline, "fico_score")


def test_roles_are_checked(spark, sf001):
    source = monitoring.source(spark, sf001)
    with pytest.raises(ValueError):
        monitor.monitored_table(source, {"applicant_id": "id", "prob_default": "score"})
    with pytest.raises(ValueError):
        monitor.monitored_table(source.withColumn("risk", F.lit(0.5)), {"applicant_id": "id", "risk": "score", "predicted_default": "class"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_category_drift(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(monitoring.daily_category_drift(spark, data_dir), duck(data_dir), monitoring.DAILY_CATEGORY_DRIFT_SQL)
