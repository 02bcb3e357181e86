"""Packing: every token lands in exactly one place, and little is left empty. Texts are made up for the tests."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from starledger.llm.packing import WordwiseEncoder, fill_windows, pack

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_once(spark):
    rng = random.Random(3)
    words = ["the", "Größe", "don't", "x́y", "42nd", "\n", " é", "<|endoftext|>", "ﬁ", "a b", "…", "", "\t"]
    docs = [(k, " ".join(rng.choices(words, k=rng.choice([0, 1, 30, 700])))) for k in range(90)]
    docs += [(None, None), (3, docs[3][1]), (500, "")]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    rows = pack(table.repartition(2), PATH, capacity=256).collect()
    tokenizer = Tokenizer.from_file(PATH)
    wanted = sorted((str(d), (*tokenizer.encode(t or "", add_special_tokens=False).ids, 2)) for d, t in docs)
    got, sequences, ids = {}, {}, {}
    for r in rows:
        values = np.frombuffer(r["ids"], "<u4")
        assert len(values) == r["length"] > 0
        ids.setdefault((str(r.doc_id), r.doc_tokens), []).append((r.start, tuple(values.tolist())))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r["length"]))
    assert sum(len(v) for _, v in wanted) == sum(r["length"] for r in rows)
    for doc, values in wanted:
        for start, part in ids[doc, len(values)]:
            assert values[start : start + len(part)] == part
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    assert sum(r["length"] for r in rows) > 0.9 * 256 * len(sequences)
    assert pack(table.limit(0), PATH).count() == 0


def test_word_by_word_ids_are_those_of_the_whole_text():
    rng = random.Random(5)
    pieces = [*"ab sZ'9.,&*$!?-_()/:;@#=+ßİ÷é́Σ²٣中 <|>   ", "'s ", "'ll", "<|endoftext|>", "x. ", "it's. ", "\n"]
    encoder = WordwiseEncoder(PATH)
    encoder.REMEMBERED = 2000  # so that parts are forgotten on the way
    for _ in range(40):
        texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(200)]
        for text, ids in zip(texts, encoder.encode(texts)):
            wanted = encoder.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == wanted, text


def test_windows_are_nearly_equal():
    rng = random.Random(1)
    sizes = [rng.randint(1, 1024) for _ in range(1500)]
    where = fill_windows(sizes, 4096)
    sums = np.bincount(where, weights=sizes)
    assert sums.max() <= 4096 and sums.min() > 0.97 * sums.max()
    assert len(sums) <= 1.02 * sum(sizes) / 4096 + 1
