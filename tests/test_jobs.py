"""Registry, training and streaming jobs on small rows built here."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators.scorecard import Scorecard
from lendwatch.plans import registry as REG
from lendwatch.streaming import arrivals as AR


def fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_alias_repoint_and_rollback(spark):
    aliases = f"{fresh()}/aliases"
    hist = [("production", "v1", dt.datetime(2024, 1, 1), "a"), ("Production", "V2", dt.datetime(2024, 2, 1), "b")]
    spark.createDataFrame(hist, REG.ALIAS_SCHEMA).write.parquet(aliases)
    weights = spark.createDataFrame([("v1", "(intercept)", 0.1, 0.0), ("v2", "(intercept)", 0.2, 0.0)], "model_version string, feature string, weight double, centre double")
    assert REG.resolve_alias(spark.read.parquet(aliases), " PRODUCTION ") == "v2"
    with pytest.raises(ValueError):
        REG.repoint_alias(spark, aliases, weights, "production", "v9", dt.datetime(2024, 3, 1), "c")
    assert spark.read.parquet(aliases).count() == 2
    now = REG.repoint_alias(spark, aliases, weights, "production", "V1", dt.datetime(2024, 3, 1), "c").collect()
    assert [(r["alias"], r["model_version"]) for r in now] == [("production", "v1")]
    assert spark.read.parquet(aliases).count() == 3


def test_arrival_stream_skip_run_skip_restart(spark):
    root = fresh()
    landing, log, ckpt = f"{root}/landing", f"{root}/log", f"{root}/ckpt"
    card = Scorecard("v1", -0.5, (("fico_score", -0.004, 680.0),))
    schema = S.application_schema(with_label=False, arrivals=True)
    spark.createDataFrame([], schema).write.parquet(landing)

    def land(batch_id, n):
        # Made-up arrivals for the test.
        rows = []
        for i in range(n):
            r = {f.name: None for f in schema.fields}
            r.update(applicant_id=f"APP_{batch_id}_{i}", fico_score=600 + i, batch_id=batch_id,
                     submitted_at=dt.datetime(2024, 12, 12), arrived_at=dt.datetime(2024, 12, 12, 6))
            rows.append(tuple(r[f.name] for f in schema.fields))
        spark.createDataFrame(rows, schema).write.mode("append").parquet(landing)

    AR.score_on_arrival(spark, landing, card, log, ckpt)  # nothing landed: nothing written
    land(1, 50)
    AR.score_on_arrival(spark, landing, card, log, ckpt)
    assert AR.read_log(spark, log).count() == 50
    AR.score_on_arrival(spark, landing, card, log, ckpt)  # nothing new: nothing added
    land(2, 7)
    AR.score_on_arrival(spark, landing, card, log, ckpt)  # restart from the checkpoint
    out = AR.read_log(spark, log)
    assert out.count() == 57 and out.select("applicant_id").distinct().count() == 57
    assert out.where(F.col("decision").isNull()).count() == 0


def test_daily_run_rerun_replaces_its_day(spark, sf001):
    from lendwatch.plans import jobs as J

    out = fresh()
    first = J.daily_monitoring_run(spark, sf001, out_dir=out).count()
    again = J.daily_monitoring_run(spark, sf001, out_dir=out).count()
    assert first == again > 0
    stored = sum(spark.read.parquet(f"{out}/{family}").count() for family in ("performance", "drift", "stat"))
    assert stored == first


def test_approx_edges_do_not_decrease(spark, sf001):
    from lendwatch.plans import monitoring as PM

    rows = PM.approx_drift_bin_edges(spark, sf001).collect()
    by_col = {}
    for r in rows:
        by_col.setdefault(r["column_name"], []).append((r["k"], r["edge"]))
    for col, pairs in by_col.items():
        edges = [e for _, e in sorted(pairs)]
        assert edges == sorted(edges), col
        assert len(edges) == 9
