"""The corpus pipeline over the smallest documents: every stage keeps its promise on what it was given."""

import os

from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from starledger.llm.tables import written


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = spark.read.parquet(f"{folder}/documents.parquet")
    docs, kept = raw, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "test-stage")
        assert docs.columns == raw.columns
        kept[name] = docs
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    lettered = {r.doc_id for r in raw.where(F.col("text").rlike(r"\p{L}")).select("doc_id").collect()}
    assert ids["language_id"] <= lettered and len(ids["language_id"]) > 0.99 * len(lettered)
    assert ids["near_duplicates"] < ids["language_id"]
    assert ids["benchmark_passages"] < ids["repeated_passages"] <= ids["near_duplicates"]
    packed = pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids["benchmark_passages"]


def test_other_languages_go(spark, monkeypatch):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", F.lit(1).alias("score"))
    # Made-up texts in no language that the documents have.
    others = [(-1, "zxqv wkjh pqrt xzzk vbnm qwrt plkj hgfd", None, 1), (-2, "Привет мир это русский текст", None, 1)]
    docs = docs.unionByName(spark.createDataFrame(others, docs.schema))
    kept = pipeline.recognised(spark, docs, folder)
    assert kept.columns == docs.columns and kept.where("doc_id < 0").count() == 0 and kept.count() > 0.99 * docs.count()
    monkeypatch.setattr(pipeline, "LANGUAGES", ("de",))
    german = pipeline.recognised(spark, docs, folder)
    assert german.where("lang <> 'de'").count() <= 2 and german.count() > 0.9 * docs.where("lang = 'de'").count()


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words"), (2, "слова"), (3, "12 !?"), (4, ""), (5, None)]
    docs = spark.createDataFrame([(*r, None) for r in rows], "doc_id long, text string, lang string")
    kept = pipeline.recognised(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}
