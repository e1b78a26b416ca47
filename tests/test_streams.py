"""Streaming jobs equal their batch reports after phased landing and restarts."""

import tempfile

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendwatch.operators import drift as DR
from lendwatch.operators.monitor import daily_performance
from lendwatch.plans import jobs as J
from lendwatch.streaming import labels as LB
from lendwatch.streaming import metrics as MT


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


def test_metrics_stream_matches_batch_with_late_rows(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(f"{sf001}/monitor_source.parquet")
    baseline = spark.read.parquet(f"{sf001}/monitor_baseline.parquet")
    # Land later days first and the earliest days last, so the last phase is all late rows.
    day = F.to_date("scored_at")
    cut = source.agg(F.percentile_approx(day.cast("timestamp").cast("long"), 0.5).alias("m")).collect()[0]["m"]
    late = day.cast("timestamp").cast("long") <= cut
    for part in (source.where(~late | F.col("scored_at").isNull()), source.where(late)):
        part.write.mode("append").parquet(f"{root}/landing")
        MT.refresh_daily_metrics(spark, f"{root}/landing", source.schema, baseline, f"{root}/state", f"{root}/ckpt")
    MT.refresh_daily_metrics(spark, f"{root}/landing", source.schema, baseline, f"{root}/state", f"{root}/ckpt")
    assert _rows(MT.read_performance(spark, f"{root}/state")) == _rows(daily_performance(source))
    psi = DR.psi(DR.binned_shares(DR.window_values(source), DR.baseline_values(baseline)))
    assert _rows(MT.read_psi(spark, f"{root}/state")) == _rows(psi.select("day", "column_name", "metric_value", "count_used"))


def test_label_stream_matches_batch_merge(spark, sf001):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(f"{sf001}/monitor_source.parquet")
    outcomes = spark.read.parquet(f"{sf001}/outcomes.parquet")
    monitor = f"{root}/monitor"
    J.write_by_day(source, monitor)
    halves = outcomes.withColumn("_h", F.pmod(F.xxhash64("applicant_id", "observed_at"), F.lit(2)))
    for h in (0, 1):
        halves.where(F.col("_h") == h).drop("_h").write.mode("append").parquet(f"{root}/landing")
        LB.refresh_on_labels(spark, f"{root}/landing", monitor, f"{root}/state", f"{root}/ckpt")
    from lendwatch.operators.outcomes import merge_outcomes

    want = daily_performance(merge_outcomes(source, outcomes))
    assert _rows(LB.read_performance(spark, f"{root}/state")) == _rows(want)


def test_a_replayed_batch_is_counted_once(spark, sf001, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    source = spark.read.parquet(f"{sf001}/monitor_source.parquet")
    baseline = spark.read.parquet(f"{sf001}/monitor_baseline.parquet")

    def run():
        MT.refresh_daily_metrics(spark, f"{root}/landing", source.schema, baseline, f"{root}/state", f"{root}/ckpt")

    source.write.parquet(f"{root}/landing")
    monkeypatch.setattr(MT, "_replace_days", lambda *_: 1 / 0)  # stops after the batch's counts are stored
    with pytest.raises(StreamingQueryException):
        run()
    monkeypatch.undo()
    run()
    assert _rows(MT.read_performance(spark, f"{root}/state")) == _rows(daily_performance(source))
