"""Physical-plan properties the operators are built to have."""

from lendwatch.plans import monitoring as PM
from lendwatch.plans import scoring as PS


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scorecard_scoring_stays_in_the_jvm(spark, sf01):
    p = plan(PS.score_and_decide(spark, sf01))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p
    assert "Join" not in p  # the weights are compiled into the projection
    assert p.count("Exchange") == 1  # only the latest-submission aggregation shuffles


def test_sql_scorer_is_inlined(spark, sf01):
    p = plan(PS.sql_scoring_function(spark, sf01))
    assert "Exchange" not in p and "Python" not in p
    assert "EXP(" in p.upper()


def test_filters_and_columns_reach_the_scan(spark, sf01):
    p = plan(PM.windowed_performance(spark, sf01, 7, "2024-11-05", "2024-12-01"))
    assert "PushedFilters: [IsNotNull(scored_at), GreaterThanOrEqual(scored_at" in p
    scans = [line for line in p.split("\n") if "FileScan parquet" in line]
    assert scans and all("fico_score" not in line for line in scans)


def test_drift_bins_against_broadcast_edges(spark, sf01):
    w = PM.DR.window_values(PM.source(spark, sf01))
    b = PM.DR.baseline_values(PM.baseline(spark, sf01))
    edges = PM.DR.decile_edges(b)
    p = plan(PM.DR.bin_counts(w, edges, ["day"], []))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p


def test_no_nested_loop_joins_in_reports(spark, sf01):
    for df in (PM.daily_performance_report(spark, sf01), PM.attach_latest_outcomes(spark, sf01), PS.alias_decision_comparison(spark, sf01)):
        p = plan(df)
        assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
