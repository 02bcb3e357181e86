"""Removal of repeated bytes against a comparison of all windows. Texts are made up for the tests."""

import random

import numpy as np

from starledger.llm import byte_dedup
from starledger.llm.byte_dedup import remove_repeats


def expected(docs):
    owner = {}
    for d, t in docs:
        b = (t or "").encode()
        for i in range(len(b) - 49):
            if d is not None:
                owner[b[i : i + 50]] = min(d, owner.get(b[i : i + 50], d))
    out = []
    for d, t in docs:
        b = (t or "").encode()
        gone = set()
        for i in range(len(b) - 49):
            if d is not None and owner[b[i : i + 50]] < d:
                gone.update(range(i, i + 50))
        spans = sum(1 for i in gone if i - 1 not in gone)
        out.append((str(d), len(b), len(gone), spans, bytes(x for i, x in enumerate(b) if i not in gone)))
    return sorted(out)


def test_matches_brute_force(spark):
    rng = random.Random(9)
    made_up = lambda n, letters="abcdefghé ": "".join(rng.choices(letters, k=n))
    shared = [made_up(n) for n in (30, 49, 50, 51, 90, 400)]
    docs = [(k, "".join(rng.choice([made_up(rng.randint(0, 60)), rng.choice(shared)]) for _ in range(rng.randint(0, 9)))) for k in range(120)]
    docs += [(200, docs[5][1]), (5, docs[5][1]), (201, None), (None, docs[6][1]), (202, "ab" * 200), (203, "ba" * 150), (-4, shared[4])]
    rng.shuffle(docs)
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_bytes int").repartition(3)
    got = sorted((str(r.doc_id), *r[1:4], bytes(r.kept)) for r in remove_repeats(table).collect())
    assert got == expected(docs)
    assert remove_repeats(table.limit(0)).count() == 0


def test_frequent_anchors_and_runs(spark, monkeypatch):
    """Long runs of one letter and a passage in every document, with groups so small that anchors are spread."""
    monkeypatch.setattr(byte_dedup, "GROUP_BYTES", 500)
    rng = random.Random(4)
    passage = "".join(rng.choices("abcdef ", k=130))
    docs = [(k, "".join(rng.choices("ab", k=rng.randint(0, 80))) + passage + "the end of it " * rng.randint(0, 6)) for k in range(90)]
    docs += [(95, "a" * 3000), (91, "b" * 60 + "a" * 2000), (92, passage * 3), (93, "a" * 49), (-1, "ab" * 90)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    total, frequent = byte_dedup._frequent_anchors(table.withColumnRenamed("doc_id", "id"))
    assert total == sum(len(t) for _, t in docs) and len(frequent)
    got = sorted((str(r.doc_id), *r[1:4], bytes(r.kept)) for r in remove_repeats(table).collect())
    assert got == expected(docs)


def sent(texts, frequent=()):
    """Bytes of text that each group gets from a batch."""
    found = byte_dedup.segments(texts, np.arange(len(texts)), np.array(frequent, dtype=np.uint64))
    new = ~found["repeats"] & (found["lead"] == np.arange(len(found["lead"])))
    groups = {}
    for h, n in zip(found["hash"][new], found["count"][new]):
        groups[h] = groups.get(h, 0) + int(n) + 49
    return groups


def test_size_of_groups():
    assert sum(sent([b"a" * 200_000]).values()) == 50
    passage = bytes(random.Random(5).choices(b"abcdefgh ", k=400))
    assert sum(sent([passage] * 500).values()) == sum(sent([passage]).values())
    # One anchor in many different surroundings.
    rng = random.Random(6)
    texts = [bytes(rng.choices(b"abcdefgh ", k=30)) + b" of the " + bytes(rng.choices(b"abcdefgh ", k=30)) for _ in range(3000)]
    before = sent(texts)
    after = sent(texts, sorted(h for h, n in before.items() if n > 1000))
    assert max(before.values()) > 20_000 and max(after.values()) <= 1000
