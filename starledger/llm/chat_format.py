"""Chat records of many layouts as training text with a loss mask, and back.

Datasets keep conversations in different shapes: a row per turn, a list of
messages, a prompt with its response, an instruction with its input. The
nested field paths of a table, hashed, are its fingerprint, and the
fingerprint selects a declarative mapping to canonical turns: conversation,
turn, role and text. Fields that belong to no layout whose fields are all there
don't count. Layouts with role names of their own say how these are renamed; in
others, roles stay as they are.

A turn is written as ``<|role|>`` role ``<|text|>`` text ``<|end|>``. Control
strings inside a role or text (those of this template and of other common
ones) get a backslash after their first character, one more than they may have
there already, so that reading back removes exactly what was added. A
conversation's text is its turns' texts, joined in order; each turn stays a row
of its own, so no conversation is too long.

Edge cases: a null text or role is an empty one; turns with equal numbers are
ordered by role and text; turns of a null conversation form one conversation;
repeated rows are repeated turns; fields that no layout knows are ignored; an
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """How a table's fields become turns.

    ``rows`` names the columns (turn, role, text) of a table with a row per
    turn, ``messages`` the fields (list, role, text) of one with a list per
    conversation. ``fixed`` gives the turns of one with a column for each: a
    role and the columns whose texts make it up. ``roles`` renames a layout's roles.
    """

    rows: tuple[str, str, str] | None = None
    messages: tuple[str, str, str] | None = None
    fixed: tuple[tuple[str, tuple[str, ...]], ...] = ()
    roles: tuple[tuple[str, str], ...] = ()

    def paths(self) -> set[str]:
        if self.rows:
            return set(self.rows)
        if self.messages:
            name, role, text = self.messages
            return {f"{name}[].{role}", f"{name}[].{text}"}
        return {c for _, columns in self.fixed for c in columns}


# Names that some datasets use for the canonical roles.
ROLE_NAMES = (("human", "user"), ("gpt", "assistant"), ("bot", "assistant"), ("model", "assistant"))

LAYOUTS = [
    Layout(rows=("turn", "role", "text")),
    Layout(messages=("messages", "role", "content")),
    Layout(messages=("conversations", "from", "value"), roles=ROLE_NAMES),
    Layout(fixed=(("user", ("prompt",)), ("assistant", ("response",)))),
    Layout(fixed=(("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout(fixed=(("user", ("instruction",)), ("assistant", ("output",)))),
    Layout(fixed=(("user", ("instruction", "input")), ("assistant", ("output",)))),
    Layout(fixed=(("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",)))),
]


def field_paths(kind: T.DataType, at: str = "") -> set[str]:
    """The paths of all leaf fields, ``[]`` for a list's elements."""
    if isinstance(kind, T.StructType):
        return set().union(*(field_paths(f.dataType, f"{at}.{f.name}" if at else f.name) for f in kind.fields))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    return {at}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


MAPPINGS = {fingerprint(layout.paths()): layout for layout in LAYOUTS}


def canonical_turns(records: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(conv_id, turn, role, text)`` of a table in any known layout."""
    fields = field_paths(records.schema) - {id_col}
    whole = [layout.paths() for layout in LAYOUTS if layout.paths() <= fields]
    layout = MAPPINGS.get(fingerprint(set().union(*whole)))
    if layout is None:
        raise ValueError(f"no mapping for records with the fields {sorted(fields)}")
    conversation = F.col(id_col).alias("conv_id")
    if layout.rows:
        turn, role, text = map(F.col, layout.rows)
        turns = records.select(conversation, turn.cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    else:
        if layout.messages:
            name, role, text = layout.messages
            messages = F.transform(name, lambda m: F.struct(m[role].alias("role"), m[text].alias("text")))
        else:
            messages = F.array(
                *(F.struct(F.lit(r).alias("role"), F.concat_ws("\n\n", *c).alias("text")) for r, c in layout.fixed)
            )
        turns = records.select(conversation, F.posexplode(messages).alias("turn", "message")).select(
            "conv_id", F.col("turn").cast("long").alias("turn"), "message.role", "message.text"
        )
    renamed = F.col("role")
    for name, canonical in layout.roles:
        renamed = F.when(F.col("role") == name, canonical).otherwise(renamed)
    return turns.withColumn("role", renamed)


# Control strings: an opening character and the rest. None contains another's opening character.
_CONTROL = {"<": r"\||/?s>", r"\[": r"/?INST\]"}


def escaped(text: Column) -> Column:
    """The text with a further backslash inside every control string."""
    text = F.coalesce(text, F.lit(""))
    for first, rest in _CONTROL.items():
        text = F.regexp_replace(text, rf"({first}\\*)(?={rest})", r"$1\\")
    return text


def unescape(text: str) -> str:
    """Undo :func:`escaped`."""
    for first, rest in _CONTROL.items():
        text = re.sub(rf"({first}\\*)\\(?={rest})", r"\1", text)
    return text


def format_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, formatted, loss_start, loss_length)``: each turn as training text.

    The loss counts on ``loss_length`` characters from ``loss_start``: the
    texts of the assistant.
    """
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    head = F.concat(F.lit("<|role|>"), role, F.lit("<|text|>"))
    trained = F.coalesce(F.col("role") == TRAINED_ROLE, F.lit(False))
    return turns.select(
        "conv_id",
        "turn",
        F.concat(head, text, F.lit("<|end|>")).alias("formatted"),
        F.when(trained, F.length(head)).otherwise(0).alias("loss_start"),
        F.when(trained, F.length(text)).otherwise(0).alias("loss_length"),
    )


_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def read_back(formatted: DataFrame) -> DataFrame:
    """What each formatted conversation says, as counts and digests.

    Columns: ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, newline,
    text, newline for each turn), ``loss_chars`` and ``loss_sha256`` (of all
    text under the loss mask) and ``formatted_chars``. A conversation's turns
    stream through its task in order and are never held together.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    id_type = formatted.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds, current, done = None, None, []

        def close() -> None:
            key, turns, all_turns, chars, loss, total = current
            done.append((key, turns, all_turns.hexdigest(), chars, loss.hexdigest(), total))

        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(zip(*done), kinds)], names=names)

        for batch in batches:
            id_kind = batch.schema.field("conv_id").type
            kinds = [id_kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = (batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_length"))
            for key, text, start, length in zip(*columns):
                if current is None or current[0] != key:
                    if current:
                        close()
                    current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, said in _TURN.findall(text):
                    current[1] += 1
                    current[2].update(f"{unescape(role)}\n{unescape(said)}\n".encode())
                under_loss = unescape(text[start : start + length])
                current[3] += len(under_loss)
                current[4].update(under_loss.encode())
                current[5] += len(text)
            if done:
                yield out()
                done = []
        if current:
            close()
            yield out()

    order = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    schema = (
        f"conv_id {id_type}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
    return order.mapInArrow(run, schema)


def formatted_conversations(records: DataFrame) -> DataFrame:
    """Format every conversation of ``records``, then read the output back into counts and digests."""
    return read_back(format_turns(canonical_turns(records)))
