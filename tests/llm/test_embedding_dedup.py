"""Near-duplicate embeddings: links equal those of comparing all pairs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starledger.llm import embedding_dedup as ed


def brute_force(rows, threshold=0.9):
    """Links and smallest reachable id of each id, from all pairs; ids of unusable vectors stand alone."""
    sound = {k: np.array(v, float) for k, v in rows if v and None not in v and np.isfinite(v).all() and np.any(v)}
    near = {k: set() for k, _ in rows}
    for size in {len(v) for v in sound.values()}:
        ids = [k for k, v in sound.items() if len(v) == size]
        units = np.array([sound[k] / np.linalg.norm(sound[k]) for k in ids])
        for a, b in zip(*np.nonzero(units @ units.T >= threshold)):
            if a != b:
                near[ids[a]].add(ids[b])
    component = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in component:
                component[node] = start
                todo += near[node]
    return {k: (len(near[k]), component[k], component[k] == k) for k in near}


def result(df):
    return {r[0]: tuple(r[1:]) for r in df.collect()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert result(ed.embedding_groups(spark, folder)) == brute_force(rows)


def test_many_buckets_and_blocks(spark):
    """Groups of copies, near copies and chains, in small buckets that are split into blocks."""
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 32))
    many = np.repeat(centres, rng.integers(1, 60, 40), axis=0)
    many += rng.normal(size=many.shape) * rng.choice([0, 0.05, 0.2], size=(len(many), 1))
    rows = [(k, v.tolist()) for k, v in enumerate(many * rng.uniform(0.1, 9, size=(len(many), 1)))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = result(ed.near_duplicates(table, recall=0.99999, bucket_rows=200, block_rows=30))
    assert got == brute_force(rows)


def test_bound_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(2)
    a = rng.normal(size=(2000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    side = rng.normal(size=a.shape)
    side -= (side * a).sum(axis=1, keepdims=True) * a
    b = 0.9 * a + np.sqrt(1 - 0.81) * side / np.linalg.norm(side, axis=1, keepdims=True)
    code, factor, _ = ed.encode(a, 0, 1)
    found = {(i, j) for x, y in ed.candidate_pairs((code, factor), b, 0.9) for i, j in zip(x, y)}
    assert all((k, k) in found for k in range(len(a)))
    assert len(found) < 2000 + 0.001 * 2000**2  # few others need an exact cosine


def test_odd_vectors(spark):
    nan = float("nan")
    rows = [
        (5, [1.0, 0.0]), (3, [2.0, 0.1]), (9, [1.0, 0.0]), (1, None), (2, []), (4, [0.0, 0.0]), (6, [nan, 1.0]),
        (7, [1.0, None]), (8, [1.0]), (10, [-1.0, 0.0]), (11, [1e200, 1e199]), (12, [3.0]),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, n_links int")
    alone = {k: (0, k, True) for k in (1, 2, 4, 6, 7, 10)}
    assert result(ed.near_duplicates(table)) == alone | {
        3: (3, 3, True), 5: (3, 3, False), 9: (3, 3, False), 11: (3, 3, False), 8: (1, 8, True), 12: (1, 8, False)
    }
    no_id = table.select(F.lit(None).cast("long").alias("vec_id"), "embedding").limit(2)
    assert [tuple(r) for r in ed.near_duplicates(no_id).collect()] == [(None, 0, None, True)] * 2
    assert ed.near_duplicates(table.limit(0)).count() == 0
