"""Importance resampling: draws the documents most like a target collection.

Texts are described by hashed runs of words. How much more common a bucket is
in the target than in the corpus is its gain; a document's weight is the mean
gain of its runs. Noise from a hash of the id is added (Gumbel noise, so that
taking the highest scores draws without replacement by weight), and the highest
scores are drawn.

The lowest score that is still drawn is found by weighted median-of-medians
selection. In every round each chunk of the remaining keys reports its median,
the median of those, weighted by the sizes of the chunks, becomes the pivot,
and at least a quarter of the keys is discarded. Only what is drawn is sorted.

Words are the runs of digits, letters and non-ASCII characters of a text with
A-Z in lower case. All integers are rounded down.

Edge cases: a null or wordless text has no runs, weight 0 and is not drawn; so
is a document without an id, whose score is null; equal scores go to the
smaller id; repeated rows are documents of their own; with an empty target or
corpus all works as described, with counts of 0; other columns are ignored.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.batches import slices, texts_utf8
from starledger.llm.decontamination import words_of
from starledger.llm.tables import read_table, written

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024
TEXT_BYTES = 4 << 20
# Different runs whose buckets a task remembers.
REMEMBERED = 1 << 20
# Keys that give one median, and keys that are few enough to be sorted at once.
CHUNK_KEYS = 1 << 20
SORTED_KEYS = 1 << 16


class _Buckets(dict):
    """The bucket of a run, worked out when first asked for."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[run] = found = zlib.crc32(run) % self.buckets
        return found

    def of(self, words: list[bytes], longest: int) -> np.ndarray:
        """The buckets of all runs of 1 to ``longest`` words."""
        runs = [np.fromiter(map(self.__getitem__, words), np.int64, len(words))]
        for size in range(2, longest + 1):
            joined = map(b" ".join, zip(*(words[k:] for k in range(size))))
            runs.append(np.fromiter(map(self.__getitem__, joined), np.int64))
        return np.concatenate(runs)


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS, longest: int = LONGEST_RUN) -> np.ndarray:
    """How many runs of all ``texts`` fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, bucket = np.zeros(buckets, np.int64), _Buckets(buckets)
        for batch in slices(batches, text_col, TEXT_BYTES):
            for text in texts_utf8(batch, text_col):
                own += np.bincount(bucket.of(words_of(text), longest), minlength=buckets)
        full = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(own[full])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    parts = texts.select(text_col).mapInArrow(count, "bucket long, n long")
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(x)) for x in ratios], np.int64)


def _noise(seed: int) -> Column:
    """Gumbel noise in thousandths, from a hash of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    number = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((number + 0.5) / float(1 << 32))))


def weighted(docs: DataFrame, gains: np.ndarray, id_col: str, text_col: str, longest: int, seed: int) -> DataFrame:
    """``(id, n_words, n_features, weight, score)`` for every document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Buckets(len(gains))
        for batch in slices(batches, "text", TEXT_BYTES):
            rows = np.zeros((3, batch.num_rows), np.int64)
            for k, text in enumerate(texts_utf8(batch, "text")):
                words = words_of(text)
                runs = bucket.of(words, longest)
                rows[:, k] = len(words), len(runs), gains[runs].sum() // max(1, len(runs))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *map(pa.array, rows)], names=["id", "n_words", "n_features", "weight"]
            )

    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = read.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    return found.withColumn("score", F.col("weight") + _noise(seed))


def _before(key: tuple[int, int]) -> Column:
    """Whether a row comes before ``key`` in the order of drawing."""
    return (F.col("score") > key[0]) | ((F.col("score") == key[0]) & (F.col("id") < key[1]))


def _at(key: tuple[int, int]) -> Column:
    return (F.col("score") == key[0]) & (F.col("id") == key[1])


def _medians(keys: DataFrame) -> list[tuple[int, int, int]]:
    """``(score, id, keys)``: the middle key of each chunk, and how many keys the chunk has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def median() -> pa.RecordBatch:
            score, ids = (np.concatenate([b.column(c).to_numpy() for b in held]) for c in ("score", "id"))
            middle = np.lexsort((ids, -score))[len(ids) // 2]
            held.clear()
            return pa.RecordBatch.from_pylist([{"score": score[middle], "id": ids[middle], "n": len(ids)}])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
            if sum(b.num_rows for b in held) >= CHUNK_KEYS:
                yield median()
        if held:
            yield median()

    return [tuple(r) for r in keys.select("score", "id").mapInArrow(run, "score long, id long, n long").collect()]


def last_drawn(keys: DataFrame, wanted: int, sorted_keys: int = SORTED_KEYS) -> tuple[int, int] | None:
    """The ``(score, id)`` at place ``wanted`` of ``keys``, highest score first; None if nothing is wanted.

    ``keys`` is read once or twice in every round, so it should be stored.
    """
    left = keys.count()
    if not 0 < wanted <= left:
        return None
    while left > sorted_keys:
        medians = sorted(_medians(keys), key=lambda m: (-m[0], m[1]))
        weights = np.cumsum([m[2] for m in medians])
        pivot = medians[int(np.searchsorted(weights, weights[-1] / 2))][:2]
        ahead, same = keys.agg(
            F.count_if(_before(pivot)).alias("ahead"), F.count_if(_at(pivot)).alias("same")
        ).first()
        if ahead < wanted <= ahead + same:
            return pivot
        if wanted <= ahead:
            keys, left = keys.where(_before(pivot)), ahead
        else:
            keys, left, wanted = keys.where(~_before(pivot) & ~_at(pivot)), left - ahead - same, wanted - ahead - same
    rest = sorted((-r["score"], r["id"]) for r in keys.select("score", "id").collect())
    return -rest[wanted - 1][0], rest[wanted - 1][1]


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
    buckets: int = BUCKETS,
    longest: int = LONGEST_RUN,
    seed: int = SEED,
) -> DataFrame:
    """``(id_col, n_features, weight, score, rank)`` for every document.

    ``rank`` counts the drawn ones from 1, best first, and is null for the
    rest. ``percent`` of the documents with ``least_words`` words are drawn.
    """
    gains = bucket_gains(
        bucket_counts(docs, text_col, buckets, longest), bucket_counts(target, target_text_col, buckets, longest)
    )
    scored = written(weighted(docs, gains, id_col, text_col, longest, seed), "resampling")
    able = F.col("score").isNotNull() & (F.col("n_words") >= least_words)
    eligible = scored.where(able)
    wanted = eligible.count() * percent // 100
    last = last_drawn(eligible, wanted)
    drawn = able & (_before(last) | _at(last)) if last else F.lit(False)
    winners = scored.where(drawn)
    # Scores are small integers, so the documents ahead of each score make a short table.
    ahead, before = [], 0
    for row in winners.groupBy("score").count().orderBy(F.desc("score")).collect():
        ahead.append((row["score"], before))
        before += row["count"]
    starts = docs.sparkSession.createDataFrame(ahead, "score long, ahead long")
    place = F.row_number().over(Window.partitionBy("score").orderBy("id", "n_features", "weight"))
    ranked = winners.join(F.broadcast(starts), "score").withColumn("rank", F.col("ahead") + place)
    # Of repeated rows at the last place, only as many as wanted are drawn.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    everything = ranked.drop("ahead").unionByName(scored.where(~drawn).withColumn("rank", F.lit(None).cast("long")))
    return everything.select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
