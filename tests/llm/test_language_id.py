"""Language identification: accuracy on held-out documents and odd rows."""

import os

from pyspark.sql import functions as F

from starledger.llm.language_id import document_languages, learn, predict


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_rows(spark):
    rows = [(1, "der die das und", "de", 7), (2, "the and of it", "en", 7), (3, None, "en", 7), (4, "12 !?", None, 7), (5, "", "de", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    model = learn(docs)
    got = {r.doc_id: (r.lang_pred, r.score) for r in predict(docs, model).collect()}
    assert got[1][0] == "de" and got[2][0] == "en" and got[3] == got[4] == got[5] == ("und", 0.0)
    assert learn(docs.limit(0)) is None
    assert {r.lang_pred for r in predict(docs, None).collect()} == {"und"}


def test_languages_of_few_texts_in_many_copies(spark):
    texts = [("aa ab ba", "a"), ("cc cd dc", "c"), ("ee ef fe", "e"), ("gg gh hg", "g"), ("gg hh gh", "g")]
    docs = spark.createDataFrame(texts * 400, "text string, lang string").repartition(3)
    model = learn(docs, sample_rows=8)
    assert model.languages == ["a", "c", "e", "g"]
    assert predict(docs, model).where("lang != lang_pred").count() == 0
