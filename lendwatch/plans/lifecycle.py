"""The default model's whole life in one job: past applications train it, later ones are scored and monitored by month.

The later applications whose outcome is known serve as the test set of the
training run, so its quality is that of the months to come.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.operators import applications as A
from lendwatch.operators import drift as DR
from lendwatch.operators import monitor as M
from lendwatch.operators import training as TR
from lendwatch.operators.outcomes import merge_outcomes
from lendwatch.plans import models as MD
from lendwatch.plans import registry as REG
from lendwatch.plans.applicants import applications
from lendwatch.session import cut, new_run_dir
from lendwatch.sources.tables import read_table

PRODUCTION = "production"


def monthly_report(source: DataFrame, baseline: DataFrame) -> DataFrame:
    """(month, metric, column_name, metric_value, count_used): performance, and drift of every monitored column."""
    month = F.trunc(F.to_date("scored_at"), "month")
    performance = M.performance(source, month, key_name="month").withColumn("column_name", F.lit(None).cast("string"))
    drift = DR.psi(DR.binned_shares(DR.window_values(source, time_key=month), cut(DR.baseline_values(baseline))))
    drift = drift.withColumnRenamed("day", "month").withColumn("metric", F.lit("POPULATION_STABILITY_INDEX"))
    columns = ["month", "metric", "column_name", "metric_value", "count_used"]
    return performance.select(columns).unionByName(drift.select(columns))


def train_before(spark: SparkSession, apps: DataFrame, cutoff: date, store: str, params: TR.TreeParams) -> None:
    """Fit on the labelled applications before the cutoff, save model and run, and put the version into production."""
    early = F.col("scored_at") < F.lit(cutoff)
    labelled = apps.where(F.col("actual_default").isNotNull()).withColumnRenamed("actual_default", S.LABEL)
    n_train, n_test, d_train, d_test = labelled.agg(
        *[F.count(F.when(part, 1)) for part in (early, ~early)], *[F.coalesce(F.sum(F.when(part, F.col(S.LABEL))), F.lit(0)) for part in (early, ~early)]
    ).first()
    if not n_train:
        raise ValueError(f"no labelled applications before {cutoff}")
    model = TR.fit(labelled.where(early), params, n_rows=n_train)
    quality = TR.holdout_quality(model, labelled.where(~early)) if n_test else {"auc": None, "ks": None, "gini": None}
    version = f"before_{cutoff:%Y_%m_%d}"
    known = {name: value for name, value in quality.items() if value is not None}
    REG.register_version(spark, f"{store}/registry", model, MD.MODEL_NAME, known, f"applications before {cutoff}", "loan_applications", version_name=version)
    result = MD.TrainingResult(
        model_path=REG.version_path(spark, f"{store}/registry", MD.MODEL_NAME, version), params=params, n_train=n_train, n_test=n_test,
        test_default_rate=d_test / n_test if n_test else None, default_rate=(d_train + d_test) / (n_train + n_test), **quality,
    )
    MD.log_run(spark, f"{store}/runs", MD.EXPERIMENT, version, result)
    REG.point_model_alias(spark, f"{store}/registry", MD.MODEL_NAME, PRODUCTION, version, datetime.now().replace(microsecond=0), "release")


def run_lifecycle(
    spark: SparkSession, apps: DataFrame, outcomes: DataFrame, store: str, cutoff: date, params: TR.TreeParams = TR.TreeParams()
) -> DataFrame:
    """Train, release, score and monitor; ``store`` keeps the registry, the runs, and both scored tables.

    An applicant's late outcome replaces the label of the application. Without
    labelled applications before the cutoff there is nothing to learn, and the
    job fails before it writes anything.
    """
    # Stored, since joining the outcomes reads the current applications more than once.
    current = cut(A.current_applications(apps).withColumnsRenamed({S.LABEL: "actual_default", "submitted_at": "scored_at"}))
    known = cut(merge_outcomes(current, outcomes))
    train_before(spark, known, cutoff, store, params)
    model = REG.load_aliased_model(spark, f"{store}/registry", MD.MODEL_NAME, PRODUCTION)
    early = F.col("scored_at") < F.lit(cutoff)
    # Each part is picked before it is scored, so that no row is scored twice.
    parts = {"monitor_source": known.where(~early), "monitor_baseline": known.where(early & F.col("actual_default").isNotNull()).drop("scored_at")}
    for name, rows in parts.items():
        scored = TR.predict(model, rows, S.DECISION_THRESHOLD).withColumnRenamed("predicted", "predicted_default")
        scored.write.parquet(f"{store}/{name}")
    return monthly_report(spark.read.parquet(f"{store}/monitor_source"), spark.read.parquet(f"{store}/monitor_baseline"))


def model_lifecycle_run(spark: SparkSession, data_dir: str, cutoff: date = date(2024, 1, 1)) -> DataFrame:
    """Monthly performance and drift of a model trained on the applications before the cutoff."""
    outcomes = read_table(spark, data_dir, "outcomes")
    return run_lifecycle(spark, applications(spark, data_dir), outcomes, new_run_dir(spark, "lifecycle"), cutoff)
