import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_all_stages_on_odd_documents(spark, odd_docs, odd_rows):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    odd_docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 3 > 0), 0) for i in range(40)] + [(i, 1, 0) for i in range(100, 120)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = [docs.count()]
    for i, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, folder).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
        assert docs.columns == odd_docs.columns, name
        sizes.append(docs.count())
    assert sizes[0] == len(odd_rows) >= sizes[1] >= sizes[2] > sizes[3] > 0
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r["doc_id"] for r in pieces} == {r["doc_id"] for r in docs.collect()}
    assert corpus_pipeline.run(spark, folder).count() == len(pieces)


def test_no_documents(spark, no_docs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    no_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
