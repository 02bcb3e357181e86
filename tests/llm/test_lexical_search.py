"""Lexical search equals its SQL statement; products of tiles are exact."""

import os

import duckdb
import numpy as np
import pytest

from starledger.llm import lexical_search as ls


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_tables(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    wanted = con.execute(ls.BEST_DOCUMENTS_SQL).fetchall()
    assert wanted
    assert sorted(tuple(r) for r in ls.benchmark_matches(spark, folder).collect()) == sorted(wanted)


def test_exact_product():
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 1 << 40, size=(3, 5000)) * (rng.random((3, 5000)) < 0.5)
    weights[0] >>= 15
    impacts = rng.integers(0, 1_000_000, size=(5000, 4))
    wanted = [[sum(int(a) * int(b) for a, b in zip(row, column)) % (1 << 64) for column in impacts.T] for row in weights]
    got = ls.exact_product(weights, impacts.astype(float))
    assert [[int(x) % (1 << 64) for x in row] for row in got] == wanted


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(ls, "DOCUMENT_TILE", 3)
    docs = [(k, "Rain in Spain", 1) for k in range(40, 0, -1)] + [(50, None, 1), (51, "", 1), (52, "--", 1), (None, "rain", 1), (60, "snow RAIN rain", 1), (60, "snow RAIN rain", 1)]
    items = [("a", "rain"), ("b", None), ("c", "snow snow"), ("c", "plain"), (None, "rain"), ("d", "unheard")]
    docs = spark.createDataFrame(docs, "doc_id long, text string, score int")
    items = spark.createDataFrame(items, "item_id string, text string")
    found = {}
    # Small blocks: every item is searched for by itself.
    for r in ls.best_matches(docs, items, k=5, block_bytes=1).orderBy("item_id", "rank").collect():
        found.setdefault(r["item_id"], []).append((r["rank"], r["doc_id"]))
    assert found == {"a": [(1, 60), (2, 60), (3, 1), (4, 2), (5, 3)], "c": [(1, 60), (2, 60)]}
    assert ls.best_matches(docs.limit(0), items).count() == 0
    assert ls.best_matches(docs, items.limit(0)).count() == 0
