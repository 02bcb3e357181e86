"""Importance resampling: equals a plain computation, and the cutoff that of a full sort."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from starledger.llm import resampling as rs


def plain(docs, target, longest=1, percent=10, least_words=20):
    def runs(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        joined = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in joined]

    corpus = [(k, *runs(text)) for k, text in docs]
    s, t = Counter(b for _, _, x in corpus for b in x), Counter(b for text in target for b in runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    out = {}
    for k, words, buckets in corpus:
        gains = [math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in buckets]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[k] = [len(buckets), weight, score, None, words]
    able = sorted((k for k in out if out[k][4] >= least_words), key=lambda k: (-out[k][2], k))
    for place, k in enumerate(able[: len(able) * percent // 100], 1):
        out[k][3] = place
    return {k: tuple(v[:4]) for k, v in out.items()}


def result(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    target = [r["text"] for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert result(rs.documents_like_benchmark(spark, folder)) == plain(docs, target)


def test_longer_runs(spark):
    docs = [(k, f"one two{k % 3} three four{k % 5} FIVE") for k in range(30)]
    target = ["one two1 three", None, "five"]
    got = rs.resample(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(x,) for x in target], "text string"),
        percent=50, least_words=1, longest=3,
    )
    assert result(got) == plain(docs, target, longest=3, percent=50, least_words=1)


def test_selection(spark, monkeypatch):
    """The cutoff is exact, with many equal scores, whatever the place asked for."""
    monkeypatch.setattr(rs, "CHUNK_KEYS", 40)
    made = random.Random(3)
    keys = [(made.choice([5, 7, made.randrange(1000)]), k) for k in range(3000)]
    table = spark.createDataFrame(keys, "score long, id long").repartition(7).cache()
    order = sorted(keys, key=lambda x: (-x[0], x[1]))
    for wanted in (1, 2, 1500, 2999, 3000):
        assert rs.last_drawn(table, wanted, sorted_keys=10) == order[wanted - 1]
    assert rs.last_drawn(table, 0) is None


def test_odd_rows(spark):
    text = " ".join(["word"] * 20)
    docs = [(1, text, 0), (2, None, 0), (3, "", 0), (4, "... --", 0), (None, text, 0), (1, text, 0), (5, text, 0), (6, "few", 0)]
    docs = spark.createDataFrame(docs, "doc_id long, text string, rank int")
    target = spark.createDataFrame([(None,), ("word",)], "text string")
    rows = rs.resample(docs, target, percent=70).collect()
    assert len(rows) == 8
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]  # of three with an id and enough words
    assert all(r["score"] is None and r["rank"] is None for r in rows if r["doc_id"] is None)
    assert {(r["doc_id"], r["n_features"], r["weight"]) for r in rows if r["doc_id"] in (2, 3, 4)} == {(k, 0, 0) for k in (2, 3, 4)}
    assert rs.resample(docs.limit(0), target).count() == 0
    assert rs.resample(docs, target.limit(0)).count() == 8
