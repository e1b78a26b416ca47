"""Retraining on alerts, with small models."""

import datetime as dt
import tempfile

import pytest
from lendwatch.plans import registry as REG
from lendwatch.plans.retraining import ModelStores, retrain_on_alerts
from lendwatch.session import is_complete


@pytest.fixture
def stores(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    REG.append_assignment(spark, f"{root}/aliases", "Production", "V1", dt.datetime(2024, 1, 1), "a")
    return ModelStores(f"{root}/aliases", f"{root}/registry", f"{root}/runs")


def production(spark, stores):
    return REG.resolve_alias(spark.read.parquet(stores.aliases), "production")


def test_without_alerts_nothing_is_written(spark, sf001, stores):
    row = retrain_on_alerts(spark, sf001, stores, alerts=spark.range(0)).first()
    assert tuple(row) == (0, False, None, None, False)
    assert not is_complete(spark, stores.runs) and not is_complete(spark, f"{stores.registry}/versions")
    assert production(spark, stores) == "v1" and spark.read.parquet(stores.aliases).count() == 1
