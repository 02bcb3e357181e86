"""Removal of repeated passages. Texts are made up for the tests."""

import random

from starledger.llm.sentence_dedup import drop_repeats, sentences


def made_up(rng, n):
    out = []
    while n > 0:
        k = min(n, rng.randint(1, 15))
        out.append(" ".join(f"w{rng.randrange(10**6)}" for _ in range(k)).capitalize() + rng.choice([". ", ".\n", "! "]))
        n -= k
    return "".join(out)


def test_sentences_join_to_the_text():
    rng = random.Random(1)
    text = " " + made_up(rng, 200) + "A!! B!! c... " + "x " * 300 + "\n\n end"
    assert "".join(sentences(text)) == text
    long = [f"w{k}" for k in range(500)]
    assert set(sentences(" ".join(long[100:]))[2:]) <= set(sentences(" ".join(long)))


def test_repeated_passages_go(spark):
    rng = random.Random(7)
    passage = made_up(rng, 55)
    own = [made_up(rng, 80) for _ in range(12)]
    docs = [(k, own[k] + passage + own[k + 4] if k < 4 else made_up(rng, 90), "en") for k in range(8)]
    docs += [(20, docs[5][1], "en"), (21, None, None), (22, "", "x"), (None, docs[5][1], "y"), (23, "Short one. " * 3, "")]
    again = made_up(rng, 50)
    docs += [(24, again + own[11] + again, "z")]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_removed string")
    got = {r.doc_id: r.text for r in drop_repeats(table).collect()}
    want = {d: t for d, t, _ in docs}
    for k in range(1, 4):
        want[k] = None  # these lose the passage and the copies of own[k + 4] stay elsewhere
        assert passage.split(". ")[1] not in got[k] and own[k].strip()[:40] in got[k]
    assert got[0] == docs[0][1]
    assert got[20] == "" and got[24] == again + own[11]
    for d in (4, 5, 6, 7, 21, 22, 23, None):
        assert got[d] == want[d]
    assert drop_repeats(table.limit(0), count_col="n").columns == [*table.columns, "n"]


def test_passages_copied_from_mid_sentence(spark):
    rng = random.Random(3)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    docs, passages = [], []
    for k in range(200):
        passage = words(51 + k % 10)
        if k % 2:  # half of them with a sentence end somewhere
            passage[rng.randrange(len(passage))] += "."
        passages.append(passage)
        docs += [(2 * k + i, " ".join(words(rng.randint(0, 70)) + passage + words(rng.randint(0, 70)))) for i in (0, 1)]
    got = {r.doc_id: r.text.split() for r in drop_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    for k, passage in enumerate(passages):
        assert got[2 * k] == docs[2 * k][1].split()
        left = set(got[2 * k + 1])
        assert set(docs[2 * k + 1][1].split()) - left <= set(passage)
        assert len(left & set(passage)) <= len(passage) - 20


def test_rows_that_share_an_id(spark):
    rng = random.Random(5)
    long, short, other = made_up(rng, 400), made_up(rng, 30), made_up(rng, 60)
    docs = [(1, other), (2, short), (2, long + other), (2, None), (2, long + other), (3, long)]
    got = sorted(((r.doc_id, r.text) for r in drop_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()), key=repr)
    assert got == sorted([(1, other), (2, short), (2, long), (2, None), (2, long), (3, "")], key=repr)
