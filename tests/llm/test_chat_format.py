"""Chat formatting: what is written reads back unchanged. All turns are made up for the tests."""

import hashlib
import random

import pytest

from starledger.llm.chat_format import canonical_turns, format_turns, formatted_conversations


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark):
    rng = random.Random(6)
    parts = ["<", "[", "\\", "|", "s>", "/s>", "INST]", "/INST]", "<|end|>", "<|role|>", "</s>", "[INST]", "é\n", " ", "ok", "$1"]
    rows = [
        (c, t, rng.choice(["user", "assistant", "assistant", None, "<|text|>"]), "".join(rng.choices(parts, k=rng.randint(0, 12))))
        for c in range(40)
        for t in range(rng.randint(1, 6))
    ]
    rows += [(None, 0, "user", None), (50, 1, "assistant", "b"), (50, 0, "assistant", "a"), (50, 1, "assistant", "b")]
    table = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, n_turns int")
    wanted = {}
    for c in {r[0] for r in rows}:
        own = sorted(((t, r or "", x or "") for d, t, r, x in rows if d == c))
        loss = "".join(x for _, r, x in own if r == "assistant")
        wanted[c] = (len(own), digest("".join(f"{r}\n{x}\n" for _, r, x in own)), len(loss), digest(loss))
    got = formatted_conversations(table).collect()
    assert {r.conv_id: tuple(r)[1:5] for r in got} == wanted and len(got) == len(wanted)
    lengths = {r.conv_id: r.formatted_chars for r in got}
    texts = format_turns(canonical_turns(table)).collect()
    assert lengths[50] == sum(len(r.formatted) for r in texts if r.conv_id == 50)
    assert formatted_conversations(table.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("value", "schema"),
    [
        ((1, [("human", "hi"), ("gpt", "yo")]), "conv_id int, conversations array<struct<from: string, value: string>>"),
        ((1, [("user", "hi"), ("assistant", "yo")]), "conv_id int, messages array<struct<role: string, content: string>>"),
        ((1, "hi", "yo", "made up"), "conv_id int, prompt string, response string, license string"),
        ((1, "hi", None, "yo"), "conv_id int, instruction string, input string, output string"),
    ],
)
def test_layouts(spark, value, schema):
    turns = canonical_turns(spark.createDataFrame([value], schema))
    assert sorted(map(tuple, turns.collect())) == [(1, 0, "user", "hi"), (1, 1, "assistant", "yo")]


def test_rows_keep_their_roles(spark):
    rows = [(1, 0, "human", "hi", "x"), (1, 1, "model", "yo", "x")]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, system string")
    assert sorted(map(tuple, canonical_turns(table).collect())) == [r[:4] for r in rows]
    assert {r.loss_length for r in format_turns(canonical_turns(table)).collect()} == {0}


def test_unknown_layout(spark):
    with pytest.raises(ValueError, match="no mapping"):
        canonical_turns(spark.createDataFrame([(1, "x")], "conv_id int, prompt string"))
