"""Alerts retrain the default model, which replaces production only if it ranks better.

The promotion gate scores the current and the new model on the same rows: the
applicants of the test split for whom the current model gives a probability.
Production may be a scorecard or a model that was trained here before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import training as TR
from lendwatch.operators.ranking import ranking_metrics
from lendwatch.operators.scorecard import load_scorecard, with_probability
from lendwatch.plans import models as MD
from lendwatch.plans import registry as REG
from lendwatch.plans.monitoring import drift_alerts
from lendwatch.session import cut
from lendwatch.sources.tables import read_table

RESULT = "n_alerts bigint, retrained boolean, auc_current double, auc_new double, promoted boolean"


@dataclass(frozen=True)
class ModelStores:
    """Where a deployment keeps its alias history, its trained versions and its training runs."""

    aliases: str
    registry: str
    runs: str


def aliased_scorer(spark: SparkSession, weights: DataFrame, stores: ModelStores, alias: str) -> Callable[[DataFrame], DataFrame] | None:
    """Adds ``prob_default`` by the version that the alias means now; None if that version has neither scorecard nor trained model."""
    version = REG.resolve_alias(spark.read.schema(REG.ALIAS_SCHEMA).parquet(stores.aliases), alias)
    if version is None:
        return None
    if card := load_scorecard(weights, version):
        return lambda rows: with_probability(rows, card)
    try:
        model = PipelineModel.load(REG.version_path(spark, stores.registry, MD.MODEL_NAME, version))
    except KeyError:
        return None
    return lambda rows: TR.predict(model, rows).drop("predicted")


def compare_on_same_rows(test: DataFrame, current: Callable[[DataFrame], DataFrame] | None, new: PipelineModel) -> tuple[float | None, float | None]:
    """AUC of the current and of the new model over the test rows that the current one can score."""
    if current is None:
        return None, None
    scored = current(test).where(F.col("prob_default").isNotNull()).withColumnRenamed("prob_default", "prob_current")
    scored = cut(TR.predict(new, scored).select("prob_current", "prob_default", F.col(S.LABEL).alias("actual_default")))
    by_new = ranking_metrics(scored.drop("prob_current")).first()["auc"]
    by_current = ranking_metrics(scored.drop("prob_default").withColumnRenamed("prob_current", "prob_default")).first()["auc"]
    return by_current, by_new


def retrain_on_alerts(
    spark: SparkSession,
    data_dir: str,
    stores: ModelStores,
    alias: str = "production",
    params: TR.TreeParams = TR.TreeParams(),
    alerts: DataFrame | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """One row on what the alerts led to; ``alerts`` defaults to those of drift and performance.

    With alerts, the model is trained, logged as a run and saved as a version
    before the gate decides; the alias is appended to its history last, so a run
    that stops midway leaves production as it was. Without alerts nothing is
    written.
    """
    n_alerts = (drift_alerts(spark, data_dir) if alerts is None else alerts).count()
    if not n_alerts:
        return spark.createDataFrame([(0, False, None, None, False)], RESULT)
    result = MD.train(spark, data_dir, params)
    model, version = PipelineModel.load(result.model_path), f"retrained_{uuid.uuid4().hex[:12]}"
    MD.log_run(spark, stores.runs, MD.EXPERIMENT, version, result)
    quality = {"auc": result.auc, "ks": result.ks, "gini": result.gini}
    REG.register_version(spark, stores.registry, model, MD.MODEL_NAME, quality, f"retrained on {n_alerts} alerts", "loan_applications", version_name=version)

    test = MD.labelled_split(spark, data_dir).where(F.col("split") == "test")
    current = aliased_scorer(spark, read_table(spark, data_dir, "scorecard_weights"), stores, alias)
    auc_current, auc_new = compare_on_same_rows(test, current, model)
    promoted = auc_current is not None and auc_new is not None and auc_new > auc_current
    if promoted:
        REG.append_assignment(spark, stores.aliases, alias, version, now or datetime.now().replace(microsecond=0), "retraining")
    return spark.createDataFrame([(n_alerts, True, auc_current, auc_new, promoted)], RESULT)
