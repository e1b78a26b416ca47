"""Monitoring metrics against brute-force NumPy versions over the whole tables."""

import math

import numpy as np
import pandas as pd
import pytest

from lendwatch.plans import monitoring as PM

from . import brute as B
from .helpers import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    src = pd.read_parquet(f"{folder}/monitor_source.parquet")
    base = pd.read_parquet(f"{folder}/monitor_baseline.parquet")
    return src, base


def _by_key(df, keys):
    return {tuple(r[k] for k in keys): r for r in df.collect()}


def _day(ts):
    return pd.Timestamp(ts).date()


def test_daily_auc_and_class_metrics(spark, folder, tables):
    src, _ = tables
    g = B.good(src)
    g = g[g["actual_default"].notna()].copy()
    g["day"] = g["scored_at"].dt.date
    got = _by_key(PM.daily_performance_report(spark, folder), ["day", "metric"])
    n_days = 0
    for day, part in g.groupby("day"):
        s = part["prob_default"].to_numpy(float)
        y = part["actual_default"].to_numpy(int)
        pred = part["predicted_default"].to_numpy(int)
        tp = int(((pred == 1) & (y == 1)).sum())
        fp = int(((pred == 1) & (y == 0)).sum())
        fn = int(((pred == 0) & (y == 1)).sum())
        want = {
            "ROC_AUC": B.auc_pairs(s, y),
            "PRECISION": tp / (tp + fp) if tp + fp else None,
            "RECALL": tp / (tp + fn) if tp + fn else None,
        }
        for metric, value in want.items():
            row = got[(day, metric)]
            assert row["count_used"] == len(part)
            if value is None:
                assert row["metric_value"] is None
            else:
                assert math.isclose(row["metric_value"], value, rel_tol=1e-9, abs_tol=1e-12), (day, metric)
        n_days += 1
    assert len(got) == 5 * n_days


def test_overall_ranking(spark, folder, tables):
    src, _ = tables
    p = src["prob_default"].astype(float)
    u = src[p.notna() & ~np.isnan(p) & (p >= 0) & (p <= 1) & src["actual_default"].notna()]
    s, y = u["prob_default"].to_numpy(float), u["actual_default"].to_numpy(int)
    row = PM.ranking_metrics(spark, folder).collect()[0]
    assert math.isclose(row["auc"], B.auc_pairs(s, y), rel_tol=1e-9)
    assert math.isclose(row["ks"], B.ks(s, y), rel_tol=1e-9, abs_tol=1e-12)
    assert row["count_used"] == len(u)
    curve = PM.roc_curve(spark, folder).collect()
    assert len(curve) == len(np.unique(s)) + 1
    lowest = min((r for r in curve if r["threshold"] is not None), key=lambda r: r["threshold"])
    assert lowest["tpr"] == 1.0 and lowest["fpr"] == 1.0


def test_binned_auc_within_error(spark, folder):
    exact = _by_key(PM.daily_performance_report(spark, folder), ["day", "metric"])
    for r in PM.binned_auc(spark, folder).collect():
        assert abs(r["auc"] - exact[(r["day"], "ROC_AUC")]["metric_value"]) <= 0.002


def _window_and_base(src, base):
    g = B.good(src).copy()
    g["day"] = g["scored_at"].dt.date
    return g, B.good(base, has_ts=False)


def test_psi_js_wasserstein_mean(spark, folder, tables):
    src, base = tables
    g, b = _window_and_base(src, base)
    psi = _by_key(PM.daily_psi_drift(spark, folder), ["day", "column_name"])
    jsd = _by_key(PM.daily_js_drift(spark, folder), ["day", "column_name"])
    wd = _by_key(PM.daily_wasserstein_drift(spark, folder), ["day", "column_name"])
    aw = _by_key(PM.approx_daily_wasserstein(spark, folder), ["day", "column_name"])
    ms = _by_key(PM.daily_mean_shift(spark, folder), ["day", "column_name"])
    n = 0
    for col in B.MONITORED:
        bv = B.used_values(b, col)
        edges = B.deciles(bv)
        sb = B.shares(bv, edges)
        for day, part in g.groupby("day"):
            wv = B.used_values(part, col)
            if len(wv) == 0:
                assert (day, col) not in psi
                continue
            sa = B.shares(wv, edges)
            key = (day, col)
            assert psi[key]["count_used"] == len(wv)
            assert math.isclose(psi[key]["metric_value"], B.psi(sa, sb), rel_tol=1e-7, abs_tol=1e-9), key
            assert math.isclose(jsd[key]["metric_value"], B.js(sa, sb), rel_tol=1e-7, abs_tol=1e-9), key
            exact = B.wasserstein(wv, bv)
            assert math.isclose(wd[key]["metric_value"], exact, rel_tol=1e-6, abs_tol=1e-6 * (1 + abs(exact))), key
            assert abs(aw[key]["metric_value"] - exact) <= (bv.max() - bv.min()) / 500 + 1e-9, key
            assert math.isclose(ms[key]["metric_value"], wv.mean() - bv.mean(), rel_tol=1e-7, abs_tol=1e-7), key
            n += 1
    assert len(psi) == n


def test_bin_profile_and_edges(spark, folder, tables):
    _, base = tables
    b = B.good(base, has_ts=False)
    prof = PM.baseline_bin_profile(spark, folder).collect()
    approx = PM.approx_drift_bin_edges(spark, folder).collect()
    for col in B.MONITORED:
        bv = B.used_values(b, col)
        edges = B.deciles(bv)
        rows = sorted((r for r in prof if r["column_name"] == col), key=lambda r: r["bin"])
        assert [r["bin"] for r in rows] == list(range(len(edges) + 1))
        assert math.isclose(sum(r["share"] for r in rows), 1.0)
        assert [r["upper"] for r in rows[:-1]] == list(edges)
        srt = np.sort(bv)
        for r in (r for r in approx if r["column_name"] == col):
            le = np.searchsorted(srt, r["edge"], side="right") / len(srt)
            lt = np.searchsorted(srt, r["edge"], side="left") / len(srt)
            assert abs(le - r["k"] / 10) <= 0.01 or (lt <= r["k"] / 10 <= le)
            assert lt <= r["k"] / 10 + 0.01


def test_small_vectors(spark):
    from lendwatch.operators import drift as DR

    rows = [("x", 1.0), ("x", 2.0), ("x", 3.0), ("x", 4.0)]
    base = spark.createDataFrame(rows, "column_name string, value double")
    import datetime as dt

    d = dt.date(2024, 1, 1)
    win = spark.createDataFrame([(d, "x", v) for v in (0.0, 2.0, 3.0, 7.0)], "day date, column_name string, value double")
    w = DR.wasserstein(DR.value_counts(win, ["day"]), DR.value_counts(base, [])).collect()[0]
    assert math.isclose(w["metric_value"], 1.0)
    assert math.isclose(B.js(np.array([0.25, 0.75]), np.array([0.5, 0.5])), 0.220896, rel_tol=1e-5)
    assert math.isclose(B.psi(np.array([0.25, 0.75]), np.array([0.5, 0.5])), 0.274653, rel_tol=1e-5)


def test_stat_report(spark, folder, tables):
    import pyarrow.parquet as pq

    # Nulls and NaN differ here, so read with Arrow's null masks.
    t = pq.read_table(f"{folder}/monitor_source.parquet").to_pandas(types_mapper=pd.ArrowDtype)
    rows = t[t["scored_at"].notna()].copy()
    rows["day"] = rows["scored_at"].dt.date
    got = _by_key(PM.daily_stat_report(spark, folder), ["day", "column_name", "metric"])
    for day, part in rows.groupby("day"):
        for col in ("fico_score", "prob_default", "revolving_utilization_pct"):
            v = part[col]
            nulls = int(v.isna().sum())
            fin = v.dropna().astype(float)
            fin = fin[~np.isnan(fin)]
            assert got[(day, col, "COUNT")]["metric_value"] == float(len(v) - nulls)
            assert got[(day, col, "COUNT_NULL")]["metric_value"] == float(nulls)
            assert got[(day, col, "COUNT")]["count_used"] == len(part)
            if len(fin):
                assert math.isclose(got[(day, col, "SUM")]["metric_value"], fin.sum(), rel_tol=1e-9)
                assert got[(day, col, "MAX")]["metric_value"] == fin.max()


@pytest.mark.parametrize(
    "fn,sql",
    [
        (PM.audit_scored_table, PM.AUDIT_SCORED_TABLE_SQL),
        (PM.monitor_baseline_snapshot, PM.MONITOR_BASELINE_SNAPSHOT_SQL),
        (PM.approval_drift, PM.APPROVAL_DRIFT_SQL),
        (PM.attach_latest_outcomes, PM.ATTACH_LATEST_OUTCOMES_SQL),
        (PM.regression_error_metrics, __import__("lendwatch.operators.regression", fromlist=["x"]).DAILY_REGRESSION_METRICS_SQL),
    ],
    ids=["audit", "baseline_snapshot", "approval_drift", "attach_outcomes", "regression"],
)
def test_vs_sql(spark, folder, fn, sql):
    assert_same_rows(fn(spark, folder), duck(folder), sql)


def test_health(spark, folder):
    row = PM.monitor_health_check(spark, folder).collect()[0]
    n_bad = duck(folder).execute(PM.MONITOR_HEALTH_CHECK_N_BAD_SQL).fetchone()[0]
    assert row["n_bad"] == n_bad
    assert row["n_features"] == 17
    assert (row["status"] == "OK") == (n_bad == 0)
    roles = PM.monitor_column_roles(spark, folder).collect()
    assert sum(r["role"] == "feature" for r in roles) == 17 and all(r["valid"] for r in roles)
