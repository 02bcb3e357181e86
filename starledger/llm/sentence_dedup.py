"""Removal of repeated passages by hashed runs of consecutive sentences.

For every sentence of every document, the shortest run of sentences that
starts with it and the shortest that ends with it, of ``min_words`` words or
more, are hashed. All runs are compared over the whole corpus: of equal runs
the first (by document id, then position) stays, and the sentences covered by
any other are removed. A passage of at least twice ``min_words`` words that
repeats in whole sentences is thereby removed entirely wherever it is not the
first.

A sentence ends with one of ``.!?`` after a letter or digit, or with its line.
Of any ``NEAR_WORDS`` consecutive words without such an end, the text is also
cut after the one with the smallest hash. A cut thus depends on no words
further away, and lies at the same place in every copy. So every copied passage
of more than 50 words holds an equal run, wherever in a sentence it begins; up to
``NEAR_WORDS`` words at either end of it can stay. Runs are equal if their words
are; white space doesn't matter.

Edge cases: null and empty texts stay as they are and have no sentences;
rows that share an id are told apart by a checksum of their text, and none of
them counts as earlier than another; rows without an id are left alone; texts shorter than ``min_words`` words are never touched; further
columns are carried through :func:`drop_repeats`.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from starledger.llm.batches import slices
from starledger.llm.tables import read_table, written

MIN_WORDS = 20
# With 3 * NEAR_WORDS + 18 words or more, a passage holds a run of MIN_WORDS between cuts of its own.
NEAR_WORDS = 11
TEXT_BYTES = 2 << 20

_END = re.compile(r"[.!?\n](?:(?<=\w[.!?])\s+|(?<=\n)\s*)")
_WORD = re.compile(r"\S+\s*")


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def sentences(text: str) -> list[str]:
    """The sentences of a text or their parts, each with the white space after it; joined they are the text."""
    lengths = [len(w) for w in _WORD.findall(text)]
    if not lengths:
        return [text] if text else []
    ends = np.cumsum(lengths) + (len(text) - sum(lengths))
    rank = np.array([crc32(w.encode("utf-8", "surrogatepass")) + 1 for w in text.split()], dtype=np.int64)
    found = [m.end() for m in _END.finditer(text)]
    places = np.searchsorted(ends, found)
    rank[places[ends[places] == found]] = 0
    cut = rank == 0
    if len(rank) >= NEAR_WORDS:
        # Smallest of some NEAR_WORDS neighbours: the largest of the minima around a word is its own rank.
        around = np.zeros(len(rank) + NEAR_WORDS - 1, dtype=np.int64)
        around[NEAR_WORDS - 1 : len(rank)] = -_least(rank, NEAR_WORDS)
        around[: NEAR_WORDS - 1] = around[len(rank) :] = 1
        cut = -_least(around, NEAR_WORDS) == rank
    cut[-1] = True
    cuts = ends[cut].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], cuts)]


def runs(words: list[int], min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of each run to compare, for sentences of so many words."""
    upto = np.concatenate([[0], np.cumsum(words, dtype=np.int64)])
    n = len(words)
    starts = np.arange(n)
    ends = np.searchsorted(upto, upto[:-1] + min_words, "left") - 1  # shortest run from each start
    begins = np.searchsorted(upto, upto[1:] - min_words, "right") - 1  # shortest run to each end
    first = np.concatenate([starts[ends < n], begins[begins >= 0]])
    last = np.concatenate([ends[ends < n], starts[begins >= 0]])
    both = np.unique(first * (n + 1) + last)
    return both // (n + 1), both % (n + 1)


def _span(first: np.ndarray, last: np.ndarray, text: str) -> np.ndarray:
    """Runs as numbers: 32 bits for the first sentence, 15 for how many follow, 16 for a checksum of the text."""
    check = crc32(text.encode("utf-8", "surrogatepass")) & 0xFFFF
    return (first.astype(np.int64) << 31) | (np.minimum(last - first, 0x7FFF) << 16) | check


def hashed_runs(docs: DataFrame, id_col: str, text_col: str, min_words: int) -> DataFrame:
    """``(id, span, again, high, low)`` for every run of every document.

    ``span`` holds the run's first sentence, how many follow, and a checksum of
    the text, see :func:`_span`.
    ``high`` and ``low`` are 80 bits of the run's hash: among 10^10 runs, the
    chance that any two others are confused is below one in ten thousand.
    ``again`` says that the document has an equal run before it.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["id", "span", "again", "high", "low"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            rows, spans, again, digests = [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                words = [s.split() for s in sentences(text)]
                first, last = runs([len(w) for w in words], min_words)
                if not len(first):
                    continue
                plain = [" ".join(w).encode("utf-8", "surrogatepass") for w in words]
                whole = b" ".join(plain)
                ends = np.cumsum([len(p) + 1 for p in plain])
                begins = np.concatenate([[0], ends[:-1]])
                own = [xxh3_128_digest(whole[a:b]) for a, b in zip(begins[first].tolist(), (ends[last] - 1).tolist())]
                seen: set[bytes] = set()
                for value in own:
                    again.append(value in seen)
                    seen.add(value)
                rows.append(np.full(len(own), k))
                spans.append(_span(first, last, text))
                digests += own
            if rows:
                halves = np.frombuffer(b"".join(digests), dtype=">u8").reshape(-1, 2).astype(np.uint64)
                columns = [
                    batch.column("id").take(pa.array(np.concatenate(rows))),
                    pa.array(np.concatenate(spans)),
                    pa.array(again, pa.bool_()),
                    pa.array(halves[:, 0].astype(np.uint16).view(np.int16)),
                    pa.array(halves[:, 1].copy().view(np.int64)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    return read.mapInArrow(run, f"id {id_type}, span long, again boolean, high short, low long")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """``(id, runs)``: for ids whose documents repeat an earlier run, the ``span`` of each such run."""
    spans = written(hashed_runs(docs, id_col, text_col, min_words), "sentence-runs")
    places = spans.where("not again").groupBy("high", "low").agg(F.count("*").alias("n"), F.min("id").alias("kept"))
    repeated = written(places.where("n > 1").drop("n"), "repeated-runs")
    elsewhere = spans.where("not again").join(repeated, ["high", "low"]).where("id > kept")
    later = elsewhere.select("id", "span").unionByName(spans.where("again").select("id", "span"))
    return later.groupBy("id").agg(F.collect_set("span").alias("runs"))


def drop_repeats(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = MIN_WORDS,
    count_col: str | None = None,
) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``.

    ``count_col`` names a further column for the number of removed sentences.
    """
    marks = repeated_runs(docs, id_col, text_col, min_words).select(F.col("id").alias("__id"), F.col("runs").alias("__runs"))
    joined = docs.join(marks, docs[id_col] == marks["__id"], "left").drop("__id")
    schema = (docs.withColumn(count_col, F.lit(0)) if count_col else docs).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, TEXT_BYTES):
            texts, removed = batch.column(text_col).to_pylist(), [0] * batch.num_rows
            for k, own_runs in enumerate(batch.column("__runs").to_pylist()):
                if own_runs and texts[k]:
                    own = sentences(texts[k])
                    runs_here, none = np.array(own_runs), np.zeros(1, np.int64)
                    runs_here = runs_here[runs_here & 0xFFFF == _span(none, none, texts[k])]
                    first, more = runs_here >> 31, runs_here >> 16 & 0x7FFF
                    covered = np.zeros(len(own) + 1, dtype=np.int64)
                    np.add.at(covered, first, 1)
                    np.add.at(covered, first + more + 1, -1)
                    stays = np.cumsum(covered)[:-1] == 0
                    texts[k] = "".join(s for s, ok in zip(own, stays) if ok)
                    removed[k] = int(len(own) - stays.sum())
            values = {c: batch.column(c) for c in names if c != count_col}
            values[text_col] = pa.array(texts, pa.string())
            if count_col:
                values[count_col] = pa.array(removed, pa.int32())
            yield pa.RecordBatch.from_arrays([values[c] for c in names], names=names)

    return joined.mapInArrow(run, schema)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or place has already."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeats(docs, count_col="n_removed")
