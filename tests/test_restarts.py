"""Jobs that keep state end the same when they are stopped, restarted or rerun."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import drift as DR
from lendwatch.operators.monitor import daily_performance
from lendwatch.operators.outcomes import merge_outcomes
from lendwatch.operators.scorecard import load_scorecard
from lendwatch.plans import jobs as J
from lendwatch.streaming import labels as LB


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_label_refresh_survives_a_stop_after_the_merge(spark, sf001, monkeypatch):
    root = fresh()
    source, outcomes = spark.read.parquet(f"{sf001}/monitor_source.parquet"), spark.read.parquet(f"{sf001}/outcomes.parquet")
    J.write_by_day(source, f"{root}/monitor")
    outcomes.write.parquet(f"{root}/landing")
    write, calls = LB._replace_days, []

    def stop(df, path, mode="overwrite"):
        calls.append(path)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        write(df, path, mode)

    def run():
        LB.refresh_on_labels(spark, f"{root}/landing", f"{root}/monitor", f"{root}/state", f"{root}/ckpt")

    monkeypatch.setattr(LB, "_replace_days", stop)
    with pytest.raises(Exception, match="stopped"):
        run()
    run()
    assert rows(LB.read_performance(spark, f"{root}/state")) == rows(daily_performance(merge_outcomes(source, outcomes)))


def test_weekly_job_reruns_and_restarts(spark, sf001):
    root, as_of = fresh(), dt.datetime(2024, 12, 16, 6)
    log = f"{root}/log"
    apps = spark.read.schema(S.application_schema()).parquet(f"{sf001}/loan_applications.parquet")
    weights = spark.read.parquet(f"{sf001}/scorecard_weights.parquet")
    first = J.weekly_incremental_scoring(spark, apps, weights, log, as_of=as_of)
    whole = rows(first.na.fill(-1.0).na.fill(""))
    assert len(whole) == apps.where("applicant_id is not null").count()
    assert J.weekly_incremental_scoring(spark, apps, weights, log, as_of=as_of).count() == 0
    # As if the append had stopped midway: the stored batch is whole, the log holds part of it.
    half = f"{root}/half"
    first.where(F.xxhash64("applicant_id") % 2 == 0).write.parquet(half)
    first.write.parquet(f"{half}_pending")
    J.weekly_incremental_scoring(spark, apps, weights, half, as_of=as_of + dt.timedelta(days=7))
    assert rows(spark.read.parquet(half).na.fill(-1.0).na.fill("")) == whole


def test_only_wanted_days_are_read(spark, sf001):
    path = f"{fresh()}/monitor"
    J.write_by_day(spark.read.parquet(f"{sf001}/monitor_source.parquet"), path)
    day = dt.date(2024, 11, 20)
    plan = J.read_by_day(spark, path, [day])._jdf.queryExecution().executedPlan().toString()
    assert "score_day" in plan.split("PartitionFilters:")[1].split("]")[0]
    got = J.read_by_day(spark, path, [day, None])
    assert {r[0] for r in got.select(F.to_date("scored_at")).distinct().collect()} == {day, None}


def test_more_than_nine_edges_keep_every_bin(spark):
    base = spark.range(1000).select(F.lit("x").alias("column_name"), F.col("id").cast("double").alias("value"))
    edges = DR.decile_edges(base, parts=20)
    counts = [r["cnt"] for r in DR.bin_counts(base, edges, [], []).collect()]
    assert len(counts) == 20 and max(counts) <= 51


def test_too_many_scorecard_rows_fail(spark):
    """Version spellings made up for the test: each is one more row of the same version."""
    rows_ = [("v1" + " " * i, "fico_score", 0.1, 0.0) for i in range(200)]
    with pytest.raises(ValueError):
        load_scorecard(spark.createDataFrame(rows_, "model_version string, feature string, weight double, centre double"), "v1")
