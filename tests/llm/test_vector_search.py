"""Vector search: scores are exact, and at least nine of ten true neighbours are found."""

import os
from functools import reduce
from operator import add, mul

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import vector_search
from starledger.llm.vector_search import embedding_neighbours, nearest


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recall(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()
    sound = {r.vec_id: np.array(r.embedding, float) for r in rows if r.embedding and None not in r.embedding}
    sound = {k: v for k, v in sound.items() if np.isfinite(v).all() and v.any()}
    ids, matrix = np.array(sorted(sound)), np.array([sound[k] for k in sorted(sound)])
    found = {}
    for r in embedding_neighbours(spark, folder).collect():
        assert abs(r.score - sound[r.query_id] @ sound[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    assert set(found) == {k for k in sound if k % 20 == 0}
    hits = total = 0
    for q, own in found.items():
        own.sort()
        assert [x[0] for x in own] == list(range(1, 21)) and [x[1:] for x in own] == sorted(x[1:] for x in own)
        scores = np.where(ids == q, -np.inf, matrix @ sound[q])
        hits += len({x[2] for x in own} & set(ids[np.argsort(-scores)[:20]].tolist()))
        total += 20
    assert hits >= 0.9 * total


def brute_force(rows, queries, k):
    """The exact answer, scores added up component by component."""
    out = {}
    for q in queries:
        scores = sorted((-reduce(add, map(mul, rows[q], v)), i) for i, v in rows.items() if i != q and len(v) == len(rows[q]))
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def result(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    return out


def test_many_copies_tie(spark, monkeypatch):
    """Copies, in many buckets that are split into blocks, have equal scores, and the smallest ids win."""
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 20)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    different = np.random.default_rng(6).normal(size=(60, 48)) * 1e3
    rows = {7 * k % 3001: different[k % 60].tolist() for k in range(3000)}
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    got = result(nearest(table, F.col("vec_id") % 50 == 0, k=20, aim=1.0))
    assert got == brute_force(rows, [q for q in rows if q % 50 == 0], 20)


def test_few_pairs_are_compared_in_clusters(spark, monkeypatch):
    """Where neighbours are near, recall is high although most rows are never compared."""
    monkeypatch.setattr(vector_search, "BUCKET_ROWS", 40)
    rng = np.random.default_rng(8)
    points = np.repeat(rng.normal(size=(300, 32)), 30, axis=0) + 0.1 * rng.normal(size=(9000, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = dict(enumerate(points.tolist()))
    table = spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<double>")
    compared = spark.sparkContext.accumulator(0)
    plain = vector_search.best_of

    def counted(queries, query_ids, rows, *rest):
        compared.add(len(queries) * len(rows))
        return plain(queries, query_ids, rows, *rest)

    monkeypatch.setattr(vector_search, "best_of", counted)
    got = result(nearest(table, F.col("vec_id") % 20 == 0, k=20))
    scores = points[::20] @ points.T
    scores[np.arange(450), np.arange(0, 9000, 20)] = -9
    true = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([len({i for i, _ in got[20 * k]} & set(true[k].tolist())) for k in range(450)]) >= 18
    trial = vector_search.TRIED * 9000
    assert compared.value - trial < 0.35 * 450 * 9000


def test_odd_vectors(spark):
    nan, big = float("nan"), [3.0, 4.0]
    rows = [
        (0, [1.0, 0.0]), (1, big), (2, big), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [1.0, None]), (7, []), (8, [-1.0, 0.0]), (2, big),
        *((k, [float(k), 1.0, 0.0]) for k in range(100, 140, 10)),
    ]
    table = spark.createDataFrame([(*r, 0.0) for r in rows], "vec_id long, embedding array<float>, score double")
    got = result(nearest(table, F.col("vec_id") % 100 == 0, k=20))
    # Queries of either length get their answer.
    assert got == {0: [(1, 3.0), (2, 3.0), (8, -1.0)], 100: [(130, 13001.0), (120, 12001.0), (110, 11001.0)]}
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
