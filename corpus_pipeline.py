"""From raw documents to packed training sequences.

Each stage takes the session, the documents the stage before it kept, and the
folder of the corpus tables. Its result is stored before the next stage reads
it, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwatch.llm import language, mixing, packing, quality, simhash
from lendwatch.llm.common import table
from lendwatch.session import cut


#: Size of the batches in which texts go to Python workers; a batch takes several times as much memory on either side.
BATCH_SIZE = "2m"


def small_batches(spark: SparkSession) -> None:
    """Bound the batches of the stages that read texts, for the rest of the session."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_SIZE)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    small_batches(spark)
    judged, verdict = quality.judge(docs, quality.fit_quality_model(docs, table(spark, sf_dir, "labels")))
    return judged.where(F.col(verdict)["kept"]).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which one of the corpus's languages is recognised."""
    small_batches(spark)
    found, name = language.identify(docs, language.fit_language_model(docs, language.default_pieces()))
    return found.where(F.col(name)["lang"] != language.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    small_batches(spark)
    grouped, _, _, representative = simhash.near_duplicates(docs)
    return grouped.where(F.col(representative)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares; a document taken more than once is in as many rows."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens in sequences of 2,048, as pieces that carry their ids."""
    small_batches(spark)
    return packing.pack_documents(docs, packing.default_ranks())


STAGES = [
    ("quality rules", keep_good_documents),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
