"""Exact removal of byte strings that an earlier document has already.

Every window of ``WINDOW`` bytes that also starts in a document with a smaller
id is removed, overlaps included. To compare all windows without bringing all
texts together, each is assigned to the ``ANCHOR`` bytes in it whose hash is
smallest: equal windows have equal anchors. Neighbouring windows with the same
anchor travel together as one segment of text, to the group of segments that
the anchor's hash selects. There all windows are sorted by hash, and of equal
ones those of the smallest document stay.

Before that, equal segments within a batch of documents are reduced to one of
the smallest document, so a passage that very many documents share, or one
document very often, reaches its group only once for each batch. Where the
others lie travels with the segments, without text.

The number of groups follows the size of the corpus. Anchors that would fill
several groups by themselves are found first, by anchoring one block of text in
``SAMPLED`` of every batch. Their windows are grouped by ``CONTEXT`` more bytes
that lie beside the anchor and still in the window, so equal windows meet all
the same. Which anchors count as frequent has no influence on the result.

Windows count as equal if their 64-bit hashes are; for a corpus of 10^11
bytes, the chance that any two others are confused is below one percent.

Edge cases: null and empty texts and those shorter than a window lose nothing;
matches never run from one document into the next; rows with the same id never
match each other; documents without an id lose nothing and don't count as
earlier ones; an empty table gives no rows; further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest
from zstandard import ZstdCompressor, ZstdDecompressor

from starledger.llm.batches import slices, texts_utf8
from starledger.llm.tables import read_table

WINDOW = 50
# A shorter anchor makes longer segments, which overlap less.
ANCHOR = 8
BATCH_BYTES = 2 << 20
# Bytes of documents whose windows make up a group, on average.
GROUP_BYTES = 1 << 20
# Groups that one anchor may fill before its windows are spread by their context.
ANCHOR_GROUPS = 4
CONTEXT = 16
SAMPLED = 16
# Frequent anchors at most, since every task gets their list.
MOST_ANCHORS = 1 << 16
# How hard zstd tries on what is shuffled.
LEVEL = 6

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# Positions that are hashed at once, so that intermediate arrays stay in the processor's cache.
BLOCK = 1 << 15
# Low bits of a hash that give way to a position within a block, its windows included.
_PLACE = np.uint64((BLOCK << 1) - 1)


@lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """``size`` powers of the base, and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        values = np.full(size, base, dtype=np.uint64)
        values[0] = 1
        out.append(np.multiply.accumulate(values))
    return out[0], out[1]


class _Hashes:
    """Hashes of any substrings of ``data``, from one pass over it."""

    def __init__(self, data: np.ndarray):
        up, self.down = _powers(max(1 << len(data).bit_length(), 2 * BLOCK))
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        for a in range(0, len(data), BLOCK):
            part = _CODES[data[a : a + BLOCK]]
            np.multiply(part, up[a : a + len(part)], out=self.sums[a + 1 : a + 1 + len(part)])
        np.cumsum(self.sums, out=self.sums)

    def all(self, length: int) -> np.ndarray:
        n = len(self.sums) - length
        return self._mixed((self.sums[length:] - self.sums[:n]) * self.down[:n])

    def some(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[ends] - self.sums[starts]) * self.down[starts])

    @staticmethod
    def _mixed(values: np.ndarray) -> np.ndarray:
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return values ^ (values >> np.uint64(32))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _anchors(data: np.ndarray) -> np.ndarray:
    """For each window of ``data`` where its anchor starts; of equal anchors the first."""
    out = np.empty(len(data) - WINDOW + 1, dtype=np.int32)
    for a in range(0, len(out), BLOCK):
        grams = _Hashes(data[a : a + BLOCK + WINDOW - 1]).all(ANCHOR)
        placed = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        out[a : a + BLOCK] = (_least(placed, WINDOW - ANCHOR + 1) & _PLACE).astype(np.int32) + a
    return out


def _window_hashes(text: np.ndarray, at: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hashes of the ``counts`` windows of each segment that starts in ``text`` at ``at``."""
    out, done = np.empty(counts.sum(), dtype=np.uint64), 0
    cuts = [*np.searchsorted(at, np.arange(0, len(text), BLOCK)), len(at)]
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            starts = _spans(at[a:b] - at[a], counts[a:b])
            hashes = _Hashes(text[at[a] : at[b - 1] + counts[b - 1] + WINDOW - 1])
            out[done : done + len(starts)] = hashes.some(starts, starts + WINDOW)
            done += len(starts)
    return out


def _spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the spans, one span after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _sampled_anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the anchors in ``data`` and about how many windows each has, from one block in ``SAMPLED``."""
    found, windows = [], 0
    for a in range(0, len(data) - WINDOW + 1, SAMPLED * BLOCK):
        part = data[a : a + BLOCK + WINDOW - 1]
        anchor = _anchors(part)
        found.append(_Hashes(part).some(anchor, anchor + ANCHOR))
        windows += len(anchor)
    if not windows:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    values, counts = np.unique(np.concatenate(found), return_counts=True)
    return values, counts * len(data) // windows


def _spread(first: np.ndarray, count: np.ndarray, anchor: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Segments cut where the context after a frequent anchor comes into the window.

    Returns first window, number of windows, and start and end of the bytes that
    choose the group: the anchor, with the context before or after it if it is frequent.
    """
    before = np.where(frequent, np.clip(anchor + ANCHOR + CONTEXT - WINDOW - first, 0, count), 0)
    parts = (
        np.concatenate([first, first + before]),
        np.concatenate([before, count - before]),
        np.concatenate([anchor - CONTEXT, anchor]),
        np.concatenate([anchor, anchor + CONTEXT * frequent]) + ANCHOR,
    )
    kept = np.flatnonzero(parts[1])
    kept = kept[np.argsort(parts[0][kept], kind="stable")]
    return tuple(x[kept] for x in parts)


def segments(texts: list[bytes], ids: np.ndarray, frequent: np.ndarray) -> dict[str, np.ndarray]:
    """The texts' segments: document, start in it, number of windows, group hash, and whether another has it.

    ``repeats`` says that a document with a smaller id among ``texts`` has an
    equal segment; ``lead`` is the first of the smallest document's equal
    segments. ``data`` is all text, ``at`` where a segment starts in it.
    ``frequent`` holds the hashes of frequent anchors, sorted.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    if len(data) < WINDOW:
        none = np.zeros(0, dtype=np.int64)
        return {"data": data, "doc": none, "at": none, "start": none, "count": none, "hash": none.astype(np.uint64), "repeats": none > 0, "lead": none}
    hashes = _Hashes(data)
    anchor = _anchors(data)
    doc = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(ends, prepend=0))
    whole = doc[: len(anchor)] == doc[WINDOW - 1 :]
    label = np.where(whole, anchor, np.int32(-1))
    first = np.concatenate([[0], np.flatnonzero(np.diff(label)) + 1])
    count = np.diff(np.append(first, len(label)))
    first, count = first[label[first] >= 0], count[label[first] >= 0]
    often = np.isin(hashes.some(anchor[first], anchor[first] + ANCHOR), frequent)
    first, count, key_start, key_end = _spread(first, count, anchor[first].astype(np.int64), often)
    own = doc[first]
    full = hashes.some(first, first + count + WINDOW - 1)
    order = np.lexsort((ids[own], full))
    new = np.ones(len(order), dtype=bool)
    new[1:] = full[order][1:] != full[order][:-1]
    lead = np.empty(len(order), dtype=np.int64)
    lead[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    begins = ends - np.diff(ends, prepend=0)
    return {
        "data": data, "doc": own, "at": first, "start": first - begins[own], "count": count,
        "hash": hashes.some(key_start, key_end), "repeats": ids[own] > ids[own[lead]], "lead": lead,
    }


# What travels of each segment beside its text. ``AGAIN`` is added to the
# count of one whose text is that of the segment before it and is left out.
AGAIN = 128
_FIELDS = {"ids": np.dtype(np.int64), "start": np.dtype(np.int32), "check": np.dtype(np.uint16), "count": np.dtype(np.uint8)}


def _packed(fields: dict[str, np.ndarray], text: np.ndarray, press: ZstdCompressor) -> bytes:
    """Segments of one group: their text and their fields, each compressed on its own.

    The ids mostly grow, so their steps are kept. Of each field the first
    bytes of all numbers come first, then the second ones, and so on.
    """
    columns = {**fields, "ids": np.diff(fields["ids"], prepend=0)}
    planes = [columns[f].astype(k).view(np.uint8).reshape(-1, k.itemsize).T.tobytes() for f, k in _FIELDS.items()]
    letters = press.compress(text.tobytes())
    return len(letters).to_bytes(8, "little") + letters + press.compress(b"".join(planes))


def _unpacked(values: list[bytes]) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """The fields and texts of all ``values``, joined."""
    parts: dict[str, list] = {f: [] for f in _FIELDS}
    texts, opened = [], ZstdDecompressor()
    for value in values:
        end = 8 + int.from_bytes(value[:8], "little")
        texts.append(np.frombuffer(opened.decompress(value[8:end]), np.uint8))
        raw, at = opened.decompress(value[end:]), 0
        n = len(raw) // sum(k.itemsize for k in _FIELDS.values())
        for f, k in _FIELDS.items():
            planes = np.frombuffer(raw, np.uint8, n * k.itemsize, at).reshape(k.itemsize, n)
            parts[f].append(np.ascontiguousarray(planes.T).view(k).ravel())
            at += n * k.itemsize
    parts["ids"] = [np.cumsum(x) for x in parts["ids"]]
    return {f: np.concatenate(x) for f, x in parts.items()}, np.concatenate(texts)


def _checks(texts: list[bytes]) -> np.ndarray:
    """A short checksum of each text, to tell rows apart that share an id."""
    return np.array([xxh64_intdigest(t, 42) & 0xFFFF for t in texts], dtype=np.int64)


def _frequent_anchors(read: DataFrame) -> tuple[int, np.ndarray]:
    """Bytes of all texts, and the sorted hashes of anchors with more windows than ``ANCHOR_GROUPS`` groups."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            data = np.frombuffer(b"".join(texts_utf8(batch, "text")), dtype=np.uint8)
            anchors, windows = _sampled_anchors(data)
            hashes = pa.array([None, *anchors.view(np.int64).tolist()], pa.int64())
            yield pa.RecordBatch.from_arrays([hashes, pa.array([len(data), *windows.tolist()], pa.int64())], names=["anchor", "n"])

    counted = read.mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    # The row without an anchor holds the size of the corpus.
    rows = counted.where(F.col("anchor").isNull() | (F.col("n") > ANCHOR_GROUPS * GROUP_BYTES))
    top = rows.orderBy(F.col("anchor").isNotNull(), F.desc("n")).limit(MOST_ANCHORS + 1).collect()
    total = top[0]["n"] if top else 0
    return total, np.sort(np.array([r["anchor"] for r in top[1:]], dtype=np.int64).view(np.uint64))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_check, start, count)``: runs of windows, by first byte, that an earlier document has."""
    read = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna()
    total, frequent = _frequent_anchors(read)
    groups = total // GROUP_BYTES + 1

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            texts, ids = texts_utf8(batch, "text"), batch.column("id").to_numpy()
            found, check = segments(texts, ids, frequent), _checks(texts)
            group = (found["hash"] % np.uint64(groups)).astype(np.int64)
            fields = {"ids": ids[found["doc"]], "start": found["start"], "check": check[found["doc"]], "count": found["count"]}
            press, rows = ZstdCompressor(level=LEVEL), []
            if found["repeats"].any():
                known = _packed({f: v[found["repeats"]] for f, v in fields.items()}, found["data"][:0], press)
                rows.append((int(ids[0]) % groups, None, known))
            order = np.flatnonzero(~found["repeats"])
            order = order[np.lexsort((found["lead"][order], group[order]))]
            group, at, again = group[order], found["at"][order], found["lead"][order] != order
            fields = {f: v[order] for f, v in fields.items()}
            lengths = np.where(again, 0, fields["count"] + WINDOW - 1)
            fields["count"] = fields["count"] + AGAIN * again
            cuts = np.flatnonzero(np.diff(group, prepend=-1, append=-1))
            for a, b in zip(cuts, cuts[1:]):
                text = found["data"][_spans(at[a:b], lengths[a:b])]
                rows.append((int(group[a]), _packed({f: v[a:b] for f, v in fields.items()}, text, press), None))
            if rows:
                columns = [pa.array(v, k) for v, k in zip(zip(*rows), (pa.int64(), pa.binary(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(columns, names=["group", "segments", "repeats"])

    def compare(table: pa.Table) -> pa.Table:
        found = []
        if known := table.column("repeats").drop_null().to_pylist():
            fields, _ = _unpacked(known)
            found.append(_runs(fields["ids"], fields["check"], fields["start"], fields["count"]))
        if sent := table.column("segments").drop_null().to_pylist():
            found.append(later_windows(*_unpacked(sent)))
        return pa.Table.from_batches(found)

    def later_windows(fields: dict[str, np.ndarray], text: np.ndarray) -> pa.RecordBatch:
        ids, counts = fields["ids"], fields["count"].astype(np.int64) % AGAIN
        told = np.flatnonzero(fields["count"] < AGAIN)
        lengths = counts[told] + WINDOW - 1
        windows = _window_hashes(text, np.cumsum(lengths) - lengths, counts[told])
        if len(told) < len(ids):
            starts = np.cumsum(counts[told]) - counts[told]
            windows = windows[_spans(starts[np.cumsum(fields["count"] < AGAIN) - 1], counts)]
        of = np.repeat(np.arange(len(ids)), counts)
        order = np.argsort(windows)
        first = np.concatenate([[0], np.flatnonzero(np.diff(windows[order])) + 1])
        smallest = np.minimum.reduceat(ids[of[order]], first)
        later = np.zeros(len(of), dtype=bool)
        later[order] = ids[of[order]] > np.repeat(smallest, np.diff(np.append(first, len(order))))
        # Runs of removed windows within a segment.
        place = np.flatnonzero(later)
        new = np.ones(len(place), dtype=bool)
        new[1:] = (np.diff(place) > 1) | (np.diff(of[place]) > 0)
        head = np.flatnonzero(new)
        run, segment = np.diff(np.append(head, len(place))), of[place[head]]
        inside = place[head] - (np.cumsum(counts) - counts)[segment]
        return _runs(ids[segment], fields["check"][segment], fields["start"][segment] + inside, run)

    schema = "id long, text_check int, start int, count int"
    sent = read.mapInArrow(send, "group long, segments binary, repeats binary")
    return sent.groupBy("group").applyInArrow(compare, schema)


def _runs(ids: np.ndarray, checks: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    rest = [pa.array(x.astype(np.int32)) for x in (checks, starts, counts)]
    return pa.RecordBatch.from_arrays([pa.array(ids), *rest], names=["id", "text_check", "start", "count"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_bytes, n_removed, n_spans, kept)`` for every row.

    ``kept`` holds the bytes that are left; a cut may fall inside a character.
    """
    marks = repeated_windows(docs, id_col, text_col).groupBy("id", "text_check").agg(
        F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts")
    )

    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BATCH_BYTES):
            packed = ZstdCompressor(level=LEVEL)
            texts = texts_utf8(batch, "text")
            columns = [pa.array(_checks(texts), pa.int32()), pa.array([packed.compress(t) for t in texts], pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("own_id"), *columns], names=["own_id", "own_check", "pressed"])

    # Texts travel compressed to their marks.
    id_type = docs.schema[id_col].dataType.simpleString()
    read = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("text"))
    read = read.mapInArrow(press, f"own_id {id_type}, own_check int, pressed binary")
    joined = read.join(marks, (F.col("own_id") == F.col("id")) & (F.col("own_check") == F.col("text_check")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = ZstdDecompressor()
        for batch in slices(batches, "pressed", BATCH_BYTES // 2):
            rows = []
            texts = map(opened.decompress, batch.column("pressed").to_pylist())
            columns = texts, batch.column("starts").to_pylist(), batch.column("counts").to_pylist()
            for text, starts, counts in zip(*columns):
                n, removed, spans = len(text), 0, 0
                if starts:
                    starts = np.array(starts)
                    cover = np.zeros(len(text) + 1, dtype=np.int32)
                    np.add.at(cover, starts, 1)
                    np.add.at(cover, starts + np.array(counts) + WINDOW - 1, -1)
                    gone = np.cumsum(cover)[:-1] > 0
                    removed, spans = int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum())
                    text = np.frombuffer(text, np.uint8)[~gone].tobytes()
                rows.append((n, removed, spans, text))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            arrays = [pa.array(v, k) for v, k in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("own_id"), *arrays], names=names)

    names = ["own_id", "n_bytes", "n_removed", "n_spans", "kept"]
    schema = f"own_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"
    return joined.select("own_id", "pressed", "starts", "counts").mapInArrow(cut, schema).withColumnRenamed("own_id", id_col)


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it an earlier document has, and a digest of what is left."""
    found = remove_repeats(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
