"""Hand-computed vectors, boundary rules and laws of the operators, on rows built here."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.policy import decision, four_band, report_tier, screen_tier, six_band
from lendwatch.operators import drift as DR
from lendwatch.operators import ranking as R
from lendwatch.operators import regression as RG
from lendwatch.operators import scorecard as SC
from lendwatch.operators.monitor import performance

SCORES = [0.1, 0.35, 0.35, 0.4, 0.8, 0.8, 0.9, 0.2]
LABELS = [0, 0, 1, 0, 1, 0, 1, 0]


@pytest.fixture(scope="module")
def ties(spark):
    rows = [(f"A{i}", s, y) for i, (s, y) in enumerate(zip(SCORES, LABELS))]
    return spark.createDataFrame(rows, "applicant_id string, prob_default double, actual_default int")


def test_ranking_with_ties(ties):
    r = R.ranking_metrics(ties).collect()[0]
    assert math.isclose(r["auc"], 0.8)
    assert math.isclose(r["gini"], 0.6)
    assert math.isclose(r["ks"], 7 / 15)
    assert r["count_used"] == 8 and r["positives"] == 3


def test_ranking_survives_repartitioning(ties):
    a = R.ranking_metrics(ties).collect()[0]
    b = R.ranking_metrics(ties.repartition(5)).collect()[0]
    assert a == b


def test_class_metrics(spark, ties):
    day = dt.datetime(2024, 1, 1, 12)
    df = ties.withColumns(
        {"scored_at": F.lit(day), "predicted_default": (F.col("prob_default") > 0.35).cast("int")}
    )
    got = {r["metric"]: r["metric_value"] for r in performance(df, F.to_date("scored_at")).collect()}
    assert math.isclose(got["PRECISION"], 1 / 2)
    assert math.isclose(got["RECALL"], 2 / 3)
    assert math.isclose(got["F1_SCORE"], 4 / 7)
    assert math.isclose(got["CLASSIFICATION_ACCURACY"], 5 / 8)
    assert math.isclose(got["ROC_AUC"], 0.8)


def test_classification_report_rows(ties):
    rows = {r["label"]: r for r in R.classification_report(ties, cutoff=0.5).collect()}
    # predicted 1 for 0.8, 0.8, 0.9: TP 2, FP 1, FN 1, TN 4
    assert math.isclose(rows["1"]["precision"], 2 / 3)
    assert math.isclose(rows["1"]["recall"], 2 / 3)
    assert math.isclose(rows["0"]["precision"], 4 / 5)
    assert rows["accuracy"]["support"] == 8
    assert math.isclose(rows["accuracy"]["precision"], 6 / 8)
    assert math.isclose(rows["macro avg"]["recall"], (2 / 3 + 4 / 5) / 2)


def test_degenerate_cases(spark):
    one_class = spark.createDataFrame([(0.2, 1), (0.7, 1)], "prob_default double, actual_default int")
    assert R.ranking_metrics(one_class).collect()[0]["auc"] is None
    day = dt.datetime(2024, 1, 1)
    none_pred = spark.createDataFrame(
        [("a", 0.1, 1, day, 0), ("b", 0.2, 0, day, 0)],
        "applicant_id string, prob_default double, actual_default int, scored_at timestamp_ntz, predicted_default int",
    )
    got = {r["metric"]: r["metric_value"] for r in performance(none_pred, F.to_date("scored_at")).collect()}
    assert got["PRECISION"] is None
    nulls = spark.createDataFrame([(None,), (float("nan"),)], "p double")
    out = nulls.select(decision("p").alias("d"), report_tier("p").alias("t"), screen_tier("p").alias("s")).collect()
    assert all(r["d"] is None and r["t"] is None and r["s"] is None for r in out)


def test_threshold_and_rounding(spark):
    df = spark.createDataFrame([(0.35,), (0.3504,), (0.15,), (0.7,)], "p double")
    rows = df.select(
        "p", decision("p").alias("d"), report_tier("p").alias("t"), screen_tier("p").alias("s"), F.round("p", 2).alias("r")
    ).collect()
    by = {r["p"]: r for r in rows}
    assert by[0.35]["d"] == "APPROVE" and by[0.35]["t"] == "3: Medium Risk" and by[0.35]["s"] == "Low"
    assert by[0.3504]["d"] == "DECLINE" and by[0.3504]["r"] == 0.35
    assert by[0.15]["t"] == "2: Low Risk" and by[0.15]["s"] == "Very Low"
    assert by[0.7]["t"] == "5: Very High Risk" and by[0.7]["s"] == "High"


def test_band_edges(spark):
    df = spark.createDataFrame([(579,), (580,), (799,), (800,), (0,), (9999,), (None,)], "fico_score int")
    got = [r["b"] for r in df.select(six_band("fico_score").alias("b")).collect()]
    assert [g[:1] if g else None for g in got] == ["1", "2", "5", "6", "1", "6", None]
    four = [r["b"] for r in df.select(four_band("fico_score").alias("b")).collect()]
    assert four[:4] == ["1: <580", "2: 580-669", "4: 740+", "4: 740+"]


def test_regression_vector(spark):
    rows = [(dt.date(2024, 1, 1), a, p) for a, p in [(10.0, 12.0), (20.0, 18.0), (0.0, 1.0), (40.0, 36.0)]]
    df = spark.createDataFrame(rows, "day date, actual double, prediction double")
    got = {r["metric"]: r for r in RG.daily_regression_metrics(df).collect()}
    assert math.isclose(got["MSE"]["metric_value"], 6.25)
    assert math.isclose(got["RMSE"]["metric_value"], 2.5)
    assert math.isclose(got["MAE"]["metric_value"], 2.25)
    assert math.isclose(got["MAPE"]["metric_value"], 2 / 15)
    assert got["MAPE"]["count_used"] == 3


def test_binned_drift_vector(spark):
    base = spark.createDataFrame([("x", 0.0), ("x", 1.0)], "column_name string, value double")
    d = dt.date(2024, 1, 1)
    win = spark.createDataFrame([(d, "x", 0.0), (d, "x", 1.0), (d, "x", 1.0), (d, "x", 1.0)], "day date, column_name string, value double")
    shares = DR.binned_shares(win, base)
    psi = DR.psi(shares).collect()[0]["metric_value"]
    js = DR.jensen_shannon(shares).collect()[0]["metric_value"]
    assert math.isclose(psi, 0.274653, rel_tol=1e-5)
    assert math.isclose(js, 0.220896, rel_tol=1e-5)


def test_drift_against_self_is_zero(spark):
    vals = [("x", float(v)) for v in (1, 2, 2, 3, 5, 8, 13, 13, 21)]
    base = spark.createDataFrame(vals, "column_name string, value double")
    d = dt.date(2024, 1, 1)
    win = base.select(F.lit(d).alias("day"), "column_name", "value")
    assert abs(DR.psi(DR.binned_shares(win, base)).collect()[0]["metric_value"]) < 1e-12
    w = DR.wasserstein(DR.value_counts(win, ["day"]), DR.value_counts(base, [])).collect()[0]["metric_value"]
    assert abs(w) < 1e-12
    shifted = win.withColumn("value", F.col("value") + 2.5)
    w2 = DR.wasserstein(DR.value_counts(shifted, ["day"]), DR.value_counts(base, [])).collect()[0]["metric_value"]
    assert math.isclose(w2, 2.5, rel_tol=1e-9)


@pytest.fixture(scope="module")
def card():
    return SC.Scorecard(
        version="vt",
        intercept=-0.5,
        terms=(("fico_score", -0.004, 680.0), ("revolving_utilization_pct", 0.008, 0.0), ("vendor_bankruptcy_score", -0.0005, 500.0)),
    )


def test_sql_function_equals_expression(spark, card):
    rows = [(700, 30.0, 400), (None, 30.0, 400), (600, float("nan"), 900), (9999, 150.0, 1)]
    cols = {f: None for f in S.FEATURES_MODEL_ORDER}
    data = []
    for fico, util, vb in rows:
        r = dict(cols, fico_score=fico, revolving_utilization_pct=util, vendor_bankruptcy_score=vb)
        data.append(tuple(r[f] for f in S.FEATURES_MODEL_ORDER))
    schema = ", ".join(f"{f} {'double' if f in S.DOUBLE_FEATURES else 'int'}" for f in S.FEATURES_MODEL_ORDER)
    df = spark.createDataFrame(data, schema)
    name = SC.register_sql_scorer(spark, card, "score_vt")
    df.createOrReplaceTempView("vt_rows")
    via_sql = [r[0] for r in spark.sql(f"SELECT {name}({', '.join(S.FEATURES_MODEL_ORDER)}) FROM vt_rows").collect()]
    via_expr = [r[0] for r in df.select(card.probability()).collect()]
    assert via_sql == via_expr
    assert via_expr[1] is None and via_expr[2] is None


def test_attributions_sum_to_log_odds_gap(spark, card):
    rows = [("a", 700, 30.0, 400), ("b", 650, 60.0, 800), ("c", 720, 10.0, 300)]
    df = spark.createDataFrame(rows, "applicant_id string, fico_score int, revolving_utilization_pct double, vendor_bankruptcy_score int")
    attr = SC.scorecard_attributions(df, card)
    sums = {r["applicant_id"]: r["s"] for r in attr.groupBy("applicant_id").agg(F.sum("contribution").alias("s")).collect()}
    means = {"fico_score": 690.0, "revolving_utilization_pct": 100 / 3, "vendor_bankruptcy_score": 500.0}
    at_mean = card.intercept + sum(w * (means[f] - c) for f, w, c in card.terms)
    for aid, fico, util, vb in rows:
        x = {"fico_score": fico, "revolving_utilization_pct": util, "vendor_bankruptcy_score": vb}
        z = card.intercept + sum(w * (x[f] - c) for f, w, c in card.terms)
        assert math.isclose(sums[aid], z - at_mean, abs_tol=1e-12)


def test_standardize_law(spark):
    from lendwatch.operators.features import standardize

    rows = [(f"a{i}", float(i * i), 5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "applicant_id string, x double, flat double")
    z = standardize(df, ["x", "flat"])
    stats = z.groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_samp("z").alias("s"), F.count("z").alias("n"))
    got = {r["feature"]: r for r in stats.collect()}
    assert abs(got["x"]["m"]) < 1e-12 and math.isclose(got["x"]["s"], 1.0)
    assert got["flat"]["n"] == 0


def test_synthetic_generator_shape(spark):
    from lendwatch.operators.profile import default_rate_by_four_bands, feature_correlations
    from lendwatch.sources.synthetic import synthetic_applicants

    apps = synthetic_applicants(spark.range(20000).withColumnRenamed("id", "key"), "key").cache()
    rate = apps.agg(F.avg("default_18m")).collect()[0][0]
    assert 0.35 < rate < 0.5
    bands = sorted((r["fico_band"], r["default_rate"]) for r in default_rate_by_four_bands(apps).collect())
    rates = [r for _, r in bands]
    assert rates == sorted(rates, reverse=True)
    c = feature_correlations(apps).collect()[0]
    assert c["fico_vantage"] > 0.9 and c["fico_util"] < 0 and c["fico_delinq"] < 0
    again = synthetic_applicants(spark.range(20000).repartition(3).withColumnRenamed("id", "key"), "key")
    assert again.exceptAll(apps).count() == 0


def test_json_and_struct_fields(spark):
    from lendwatch.functions.columns import json_field, struct_field

    # Made-up prediction objects for the test.
    rows = [('{"output_feature_0": 0.7, "output_feature_1": 0.3}',), ('{"output_feature_0": 1.0}',), ("not json",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(json_field("t", "output_feature_1")).collect()]
    assert got == [0.3, None, None, None]
    s = spark.createDataFrame([((0.6, 0.4),)], "p struct<output_feature_0: double, output_feature_1: double>")
    assert s.select(struct_field("p", "output_feature_1")).collect()[0][0] == 0.4


def test_parameterised_sql_report(spark):
    from lendwatch.plans.sql import sql_report

    log = spark.createDataFrame([("a", 0.2), ("b", 0.5), ("c", 0.9)], "applicant_id string, prob_default double")
    out = sql_report(spark, "SELECT applicant_id FROM log_view WHERE prob_default > :cut ORDER BY applicant_id", {"log_view": log}, cut=0.35)
    assert [r[0] for r in out.collect()] == ["b", "c"]


def test_salted_join_keeps_every_row(spark):
    from lendwatch.operators.joins import hot_keys, salted_lookup_join

    # Made-up scores: one id holds a third of the rows.
    rows = [("HOT", i) for i in range(300)] + [(f"k{i}", i) for i in range(600)] + [(None, 1)]
    big = spark.createDataFrame(rows, "k string, v int")
    lookup = spark.createDataFrame([("HOT", "x"), ("k1", "y")], "k string, label string")
    assert hot_keys(big, "k") == ["HOT"]
    got = salted_lookup_join(big, lookup, "k", salts=8)
    want = big.join(lookup, "k", "left")
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_segments_must_be_few_strings(spark, ties):
    from lendwatch.operators.monitor import check_segments

    df = ties.withColumn("seg", F.lit("CARD"))
    check_segments(df, ["seg"])
    with pytest.raises(ValueError):
        check_segments(df, ["prob_default"])
    with pytest.raises(ValueError):
        check_segments(df, ["seg"] * 6)


def test_hot_keys_are_not_looked_for_key_by_key(spark, monkeypatch):
    """Without a large group of keys, only the groups are counted; with one, the other keys in it are told apart."""
    from lendwatch.operators.joins import hot_keys

    table = type(spark.range(1))
    counted, group_by = [], table.groupBy
    monkeypatch.setattr(table, "groupBy", lambda df, *by: counted.append(by) or group_by(df, *by))
    assert hot_keys(spark.range(20_000).selectExpr("concat('k', id) AS k"), "k") == []
    assert len(counted) == 1 and not isinstance(counted[0][0], str)
    monkeypatch.setattr("lendwatch.operators.joins.HASH_GROUPS", 2)
    mixed = spark.range(1000).selectExpr("CASE WHEN id < 100 THEN 'HOT' WHEN id < 300 THEN NULL ELSE concat('k', id) END AS k")
    assert hot_keys(mixed, "k") == ["HOT"]
