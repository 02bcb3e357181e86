"""Benchmark decontamination against a word-by-word search. All texts are made up for the tests."""

import random
import re

import pytest

from starledger.llm.decontamination import decontaminate, find_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return WORD.findall(lower)


def expected(text, items, window):
    doc = words(text)
    hit, found, longest = set(), set(), 0
    for item, item_text in items:
        item_words = words(item_text)
        if item is None or not item_words:
            continue
        size = min(window, len(item_words))
        for j in range(len(item_words) - size + 1):
            for i in range(len(doc) - size + 1):
                if doc[i : i + size] == item_words[j : j + size]:
                    hit.update(range(i, i + size))
                    found.add(str(item))
                    n = size
                    while doc[i + n : i + n + 1] == item_words[j + n : j + n + 1] != []:
                        n += 1
                    longest = max(longest, n)
    return len(doc), len(hit), sorted(found), longest


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_matches_brute_force(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["a", "B", "é", "d7", "Ünd", "x"]
    text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, k=n))
    items = [(k, text(rng.choice([2, 4, 7, 12]))) for k in range(12)] + [(3, text(5)), (None, "a a a"), (50, None), (51, "!")]
    items.append((52, items[0][1]))
    docs = [(k, text(rng.choice([0, 1, 3, 20, 60])), k) for k in range(80)]
    docs += [(k, f"{text(4)} {rng.choice(items[:12])[1]} {text(3)}", 0) for k in range(80, 120)]
    docs += [(None, None, None), (200, "", 1), (7, docs[7][1], 1)]
    left = spark.createDataFrame(docs, "doc_id long, text string, n_words int")
    right = spark.createDataFrame(items, "item_id long, text string")
    found = find_contamination(left, right, window=5, block_bytes=block_bytes)
    got = sorted(
        ((r.doc_id, r.n_words, sum(s.length for s in r.spans), sorted(r["items"]), r.longest_match) for r in found.collect()),
        key=str,
    )
    want = sorted(((d, *expected(t, items, 5)) for d, t, _ in docs), key=str)
    assert got == want
    kept = decontaminate(left, right, window=5, block_bytes=block_bytes)
    assert kept.columns == left.columns
    clean = [(d, t, n) for d, t, n in docs if not expected(t, items, 5)[1]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(clean, key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r)[:4] for r in find_contamination(docs, items).collect()] == [(1, 3, [], [])]
    assert decontaminate(docs, items).count() == 1
    assert find_contamination(docs.limit(0), items).count() == 0
