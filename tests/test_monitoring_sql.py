"""Monitoring reports compared with their reference SQL."""

import pytest

from lendwatch.plans import monitoring as PM

from .helpers import assert_same_rows, duck

CASES = [
    (PM.daily_performance_report, PM.DAILY_PERFORMANCE_REPORT_SQL),
    (PM.segment_performance, PM.SEGMENT_PERFORMANCE_SQL),
    (PM.windowed_performance, PM.WINDOWED_PERFORMANCE_SQL),
    (PM.ranking_metrics, PM.RANKING_METRICS_SQL),
    (PM.roc_curve, PM.ROC_CURVE_SQL),
    (PM.classification_report, PM.CLASSIFICATION_REPORT_SQL),
    (PM.daily_stat_report, PM.DAILY_STAT_REPORT_SQL),
    (PM.daily_mean_shift, PM.DAILY_MEAN_SHIFT_SQL),
    (PM.daily_psi_drift, PM.DAILY_PSI_DRIFT_SQL),
    (PM.daily_js_drift, PM.DAILY_JS_DRIFT_SQL),
    (PM.daily_wasserstein_drift, PM.DAILY_WASSERSTEIN_DRIFT_SQL),
    (PM.baseline_bin_profile, PM.BASELINE_BIN_PROFILE_SQL),
    (PM.segment_drift, PM.SEGMENT_DRIFT_SQL),
    (PM.drift_alerts, PM.DRIFT_ALERTS_SQL),
    (__import__("lendwatch.plans.jobs", fromlist=["x"]).daily_monitoring_run,
     __import__("lendwatch.plans.jobs", fromlist=["x"]).DAILY_MONITORING_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, fn, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(fn(spark, data_dir), duck(data_dir), sql, rel=1e-7, abs_=1e-9)
