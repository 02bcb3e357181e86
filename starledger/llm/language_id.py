"""Language identification with a blended-spectrum string kernel.

The kernel of two texts counts the character n-grams (1 to ``ORDERS``) that
both contain, however often, over the sizes of their gram sets. A bounded
sample of labelled texts trains a one-versus-rest kernel ridge regression on
Nyström features: some of the sampled texts are landmarks, and a text is
described by its kernel values with them. Since the kernel is an inner product
of gram sets, landmarks and regression fold into one matrix of weights by gram
and language, and texts are scored by the product of a matrix of gram sets
with it.

Grams are hashed into ``BUCKETS`` buckets. Letters count in lower case;
everything else separates words.

Edge cases: a null text and a text without letters are ``und`` with score 0,
and so is every text if nothing is labelled; texts of one language only are
all given that language; ties go to the language that sorts first; repeated
rows are each predicted; rows without an id may be learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.batches import slices
from starledger.llm.tables import read_table

UNKNOWN = "und"
ORDERS = 3
BUCKETS = 1 << 14
# Labelled texts to learn from, over all languages, and how many of them are landmarks.
SAMPLE_ROWS = 1200
LANDMARKS = 300
RIDGE = 1e-3
TEXT_BYTES = 2 << 20
BATCH_ROWS = 256


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_sets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A row of 0 and 1 by gram bucket for each text, and which texts have letters."""
    sets = np.zeros((len(texts), BUCKETS), dtype=np.float32)
    lettered = np.zeros(len(texts), dtype=bool)
    for k, (row, text) in enumerate(zip(sets, texts)):
        if not text:
            continue
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        is_letter = _letters()[points]
        lettered[k] = is_letter.any()
        points = np.where(is_letter, points, np.uint32(0))
        points = np.concatenate([[np.uint32(0)], points, [np.uint32(0)]]).astype(np.uint32)
        code = points
        for order in range(1, ORDERS + 1):
            if order > 1:
                code = code[:-1] * np.uint32(0x9E3779B1) + points[order - 1 :]
            mixed = (code + np.uint32(order)) * np.uint32(0x85EBCA6B)
            row[(mixed >> np.uint32(18)) & np.uint32(BUCKETS - 1)] = 1
    return sets, lettered


class Model:
    """Languages and their weights by gram."""

    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    @classmethod
    def fit(cls, sets: np.ndarray, labels: list[str]) -> Model:
        languages = sorted(set(labels))
        # Scaled so that the kernel of a text with itself is 1.
        texts = sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))
        spaced = np.unique(np.linspace(0, len(texts) - 1, min(LANDMARKS, len(texts))).astype(int))
        landmarks = texts[spaced]
        # Nyström: K(texts, landmarks) K(landmarks, landmarks)^-1/2.
        values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
        use = values > 1e-6 * values.max()
        root = vectors[:, use] / np.sqrt(values[use])
        features = (texts @ landmarks.T).astype(np.float64) @ root
        of = np.array([languages.index(x) for x in labels])
        wanted = np.where(of[:, None] == np.arange(len(languages)), 1.0, -1.0)
        share = 1 / np.bincount(of)[of]  # languages count alike, however many texts they have
        gram = features.T @ (features * share[:, None]) + RIDGE * np.eye(features.shape[1])
        solution = np.linalg.solve(gram, features.T @ (wanted * share[:, None]))
        return cls(languages, (landmarks.T @ (root @ solution)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and how sure that is, from 0 to 1."""
        sets, lettered = gram_sets(texts)
        scores = sets @ self.weights / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))
        best = scores.argmax(axis=1)
        sure = np.clip((scores.max(axis=1).astype(np.float64) + 1) / 2, 0, 1)
        names = [self.languages[b] if ok else UNKNOWN for b, ok in zip(best, lettered)]
        return names, np.where(lettered, sure, 0.0)


def has_letters(text_col: str = "text") -> Column:
    """Whether a text has any letter."""
    return F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))


def learn(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = SAMPLE_ROWS) -> Model | None:
    """A model from about ``sample_rows`` different labelled texts of ``docs``, shared equally by the languages.

    The texts are chosen by their hash, at least one of every language, and
    count once however many copies they have. Only their gram sets, of a fixed
    size, come to the driver. None if no text with letters is labelled.
    """
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    labelled = labelled.where(has_letters("text")).withColumn("key", F.xxhash64("text"))
    place = F.pmod("key", F.lit(1 << 30)) / F.lit(float(1 << 30))
    different = labelled.select("lang", "key").distinct()
    found = different.groupBy("lang").agg(F.count("*").alias("n"), F.min(place).alias("least")).collect()
    if not found:
        return None
    each = max(1, sample_rows // len(found))
    upto = F.lit(-1.0)
    for r in sorted(found):
        upto = F.when(F.col("lang") == r["lang"], max(r["least"], each / r["n"])).otherwise(upto)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[str, int]] = set()
        for batch in slices(batches, "text", TEXT_BYTES):
            new = []
            for pair in zip(batch.column("lang").to_pylist(), batch.column("key").to_pylist()):
                new.append(pair not in seen)
                seen.add(pair)
            batch = batch.filter(pa.array(new, pa.bool_()))
            for start in range(0, batch.num_rows, BATCH_ROWS):
                part = batch.slice(start, BATCH_ROWS)
                sets, _ = gram_sets(part.column("text").to_pylist())
                packed = [row.tobytes() for row in np.packbits(sets.astype(bool), axis=1)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), part.column("key"), pa.array(packed, pa.binary())], names=["lang", "key", "grams"]
                )

    chosen = labelled.where(place <= upto).mapInArrow(describe, "lang string, key long, grams binary")
    rows = chosen.dropDuplicates(["lang", "key"]).collect()
    rows.sort(key=lambda r: (bytes(r["grams"]), r["lang"]))
    sets = np.unpackbits(np.frombuffer(b"".join(bytes(r["grams"]) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return Model.fit(sets.astype(np.float32), [r["lang"] for r in rows])


def predict(docs: DataFrame, model: Model | None, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``lang_pred`` and ``score`` for every row, beside the columns ``keep`` (all by default).

    Columns of ``docs`` that already have one of these names are replaced.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in slices(batches, text_col, TEXT_BYTES):
            for start in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(start, BATCH_ROWS)
                texts = batch.column(text_col).to_pylist()
                names, scores = sent.value.predict(texts) if sent.value else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), pa.array(names), pa.array(scores)],
                    names=[*keep, "lang_pred", "score"],
                )

    read = docs.select(*dict.fromkeys([*keep, text_col]))
    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return read.mapInArrow(run, schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to measure accuracy: a quarter of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", held_out())
    model = learn(docs.where(~F.col("held_out")))
    return predict(docs, model, keep=["doc_id", "held_out"])
