"""Re-score applicants when new bureau extract files bring fresh values.

A ledger names the files already used. A run takes the files that are not in it,
stores their good records, and re-scores the applicants they cover on each one's
newest record, which may come from an earlier file. Files enter the ledger last:
a run that stops midway is repeated by the next one, which overwrites its folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch import schema as S
from lendwatch.functions.policy import decision
from lendwatch.operators.applications import current_applications
from lendwatch.operators.scorecard import Scorecard, load_scorecard
from lendwatch.plans.applicants import applications
from lendwatch.plans.ingest import bureau_lines
from lendwatch.session import cut, is_complete, new_run_dir
from lendwatch.sources import bureau as BU
from lendwatch.sources.tables import read_table

LEDGER = "file_name string, run int"
RESULT = (
    "applicant_id string, file_name string, line_no int, prob_before double, prob_after double, "
    "decision_before string, decision_after string, changed boolean"
)


def newest_records(records: DataFrame) -> DataFrame:
    """Each applicant's record with the greatest file name, then the greatest line number."""
    place = F.struct("file_name", "line_no")
    return records.groupBy("applicant_id").agg(F.max_by(F.struct("file_name", "line_no", *S.FEATURES_MODEL_ORDER), place).alias("record"))


def compare_on_fresh_values(current: DataFrame, newest: DataFrame, card: Scorecard | None) -> DataFrame:
    """Probability and decision of each covered application on its stored and on its refreshed features."""
    fresh = {f"fresh_{f}": F.coalesce(F.col("record")[f], F.col(f)) for f in S.FEATURES_MODEL_ORDER}
    rows = current.join(newest, "applicant_id").withColumns(fresh)
    nothing = F.lit(None).cast("double")
    scored = rows.select(
        "applicant_id",
        "record.file_name",
        "record.line_no",
        (card.probability() if card else nothing).alias("prob_before"),
        (card.probability("fresh_") if card else nothing).alias("prob_after"),
    )
    before, after = decision("prob_before"), decision("prob_after")
    return scored.withColumns({"decision_before": before, "decision_after": after, "changed": F.coalesce(before != after, F.lit(False))})


def rescore_on_new_files(spark: SparkSession, lines: DataFrame, current: DataFrame, card: Scorecard | None, state_dir: str) -> DataFrame:
    """Use the files of ``lines`` that the ledger under ``state_dir`` does not name; no row without such files."""
    ledger = f"{state_dir}/consumed"
    used = spark.read.schema(LEDGER).parquet(ledger) if is_complete(spark, ledger) else spark.createDataFrame([], LEDGER)
    # The list is fixed first: files that land from here on are left to the next run.
    files = cut(lines.select("file_name").distinct().join(used, "file_name", "left_anti"))
    if files.isEmpty():
        return spark.createDataFrame([], RESULT)
    run = (used.agg(F.max("run")).first()[0] or 0) + 1
    records = BU.good_rows(BU.parse_lines(lines.join(files, "file_name", "left_semi"))).where(F.col("applicant_id").isNotNull())
    records.write.mode("overwrite").parquet(f"{state_dir}/records/run={run}")
    covered = spark.read.parquet(f"{state_dir}/records/run={run}").select("applicant_id").distinct()
    newest = newest_records(spark.read.parquet(f"{state_dir}/records").join(covered, "applicant_id", "left_semi"))
    out = f"{state_dir}/rescored/run={run}"
    compare_on_fresh_values(current, newest, card).write.mode("overwrite").parquet(out)
    files.withColumn("run", F.lit(run)).write.mode("append").parquet(ledger)
    return spark.read.parquet(out)


def rescore_on_bureau_refresh(spark: SparkSession, data_dir: str, version: str = "v1", state_dir: str | None = None) -> DataFrame:
    """Whose decision changes on the bureau files that have landed since the last run."""
    card = load_scorecard(read_table(spark, data_dir, "scorecard_weights"), version)
    current = current_applications(applications(spark, data_dir))
    return rescore_on_new_files(spark, bureau_lines(spark, data_dir), current, card, state_dir or new_run_dir(spark, "bureau_refresh"))

