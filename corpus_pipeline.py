"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``: the documents that the stage
before it kept, and the folder of the other tables. All but the last return
documents with the columns they came with. Between stages the documents are
written to the shared folder and read back, so a lost executor never costs
more than work of the stage at hand.

1. ``language_id`` drops documents that are in none of ``LANGUAGES``, or in no
   language that is known; without labels to learn from, those without letters.
2. ``near_duplicates`` keeps one document of each group of near-copies.
3. ``repeated_passages`` takes passages out that an earlier document has.
4. ``benchmark_passages`` drops documents that hold benchmark text.
5. ``packing`` lays the tokens of the rest into sequences.

Null, empty and repeated documents are treated as the operators say. ``n_chars``
follows the text when a stage changes it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm import decontamination, language_id, packing, sentence_dedup, simhash
from starledger.llm.tables import read_table, written


# The languages to keep; None for all that are learned from the labels.
LANGUAGES: tuple[str, ...] | None = None
# Below this score, the classifier of even the likeliest language says no.
LEAST_SCORE = 0.5


def recognised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages wanted; if none is labelled to learn from, all that have letters."""
    model = language_id.learn(docs)
    if model is None:
        return docs.where(language_id.has_letters())
    found = language_id.predict(docs.withColumn("__row", F.struct(*docs.columns)), model, keep=["__row"])
    wanted = F.col("lang_pred").isin(*(LANGUAGES or model.languages)) & (F.col("score") >= LEAST_SCORE)
    return found.where(wanted).select("__row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has; those left without text go."""
    kept = sentence_dedup.drop_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.where(F.length(F.trim("text")) > 0).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no window of a benchmark item."""
    return decontamination.decontaminate(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", recognised),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("benchmark_passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), f"stage-{name}")
    return STAGES[-1][1](spark, docs, folder)
