"""Benchmark decontamination by suffix arrays over the training texts.

Every task sorts the suffixes of a shard of training documents (the word
positions at which a benchmark text can start) and finds each benchmark
suffix in that order by binary search. The range it falls into holds all
verbatim occurrences, from which follow the matched words of each document,
the benchmark items they come from and the longest match.

Words are the runs of digits, letters and non-ASCII characters of a text with
A-Z in lower case. A window is ``window`` consecutive words of a benchmark
item; an item of fewer words is one window.

Edge cases: a null or wordless document has no words and is clean; benchmark
rows with a null id or without words take no part; rows that share an item id
are one item; repeated documents are each reported; an empty benchmark leaves
every document clean; further columns of the documents are carried through
:func:`decontaminate` and ignored by :func:`find_contamination`.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.batches import slices, texts_utf8
from starledger.llm.tables import read_table, written

WINDOW = 10
# Bytes of document text that one suffix array covers.
SHARD_BYTES = 4 << 20
# Bytes of benchmark text that are sent to the tasks at once; a larger
# benchmark is searched block after block.
BLOCK_BYTES = 4 << 20

_NO_WORD = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)
_FOUND = (
    "struct<n_words: bigint, spans: array<struct<start: int, length: int>>, items: array<string>, "
    "longest_match: bigint, longest_item: string>"
)
_FOUND_ARROW = [
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32())]))),
    ("items", pa.list_(pa.string())),
    ("longest_match", pa.int64()),
    ("longest_item", pa.string()),
]


def words_of(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text."""
    return text.translate(_NO_WORD).split()


def _expand(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The ranges ``starts[i] .. starts[i] + counts[i]``, one after the other."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class BenchmarkBlock:
    """The suffixes of a block of benchmark items, ready to be searched."""

    def __init__(self, rows: list[tuple[str, bytes]], window: int):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.item_ids = sorted({item for item, _ in rows})
        number = {item: k for k, item in enumerate(self.item_ids)}
        texts: dict[tuple[int, ...], set[int]] = {}
        for item, text in rows:
            words = tuple(self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text))
            if words:
                texts.setdefault(words, set()).add(number[item])
        suffixes, where, owner = [], [], []
        at = 0
        for k, words in enumerate(texts):
            padded = np.zeros(len(words) + window, dtype=np.int32)
            padded[: len(words)] = words
            count = max(1, len(words) - window + 1)
            suffixes.append(np.lib.stride_tricks.sliding_window_view(padded, window)[:count])
            where.append(np.arange(at, at + count))
            owner.append(np.full(count, k))
            at += len(words) + 1  # texts don't touch, so a match never runs from one into the next
        rows_of_suffixes = np.concatenate(suffixes) if suffixes else np.zeros((0, window))
        where = np.concatenate(where) if where else np.zeros(0, dtype=np.int64)
        owner = np.concatenate(owner) if owner else np.zeros(0, dtype=np.int64)
        # Distinct windows in sorted order; each with the places where it stands in the benchmark.
        self.windows, inverse = np.unique(_as_keys(rows_of_suffixes), return_inverse=True)
        order = np.argsort(inverse, kind="stable")
        self.places, self.place_text = where[order], owner[order]
        self.first_place = np.searchsorted(inverse[order], np.arange(len(self.windows) + 1))
        self.text_items = [np.array(sorted(x)) for x in texts.values()]
        back = np.frombuffer(self.windows.astype(f"S{4 * window}").tobytes(), dtype=">i4").reshape(-1, window)
        self.lengths = (back > 0).sum(axis=1)
        self.upper = _as_keys(np.where(back > 0, back, 0x7FFFFFFF))
        # Marks which first words can start a match, so that only those suffixes are sorted.
        self.seed = int(min(4, self.lengths.min())) if len(back) else 1
        self.starts = np.zeros(1 << 20, dtype=bool)
        if len(back):
            self.starts[self._mix(back[:, : self.seed].T.astype(np.int64))] = True

    @staticmethod
    def _mix(words) -> np.ndarray:
        mixed = np.zeros(len(words[0]), dtype=np.int64)
        for w in words:
            mixed = (mixed * 1000003 + w) & 0x7FFFFFFFFFF
        return (mixed ^ (mixed >> 20)) & 0xFFFFF

    def search(self, texts: list[bytes]) -> list[dict]:
        """What each text shares with the benchmark."""
        window = self.window
        ids, starts, at = [], np.zeros(len(texts) + 1, dtype=np.int64), 0
        gap = np.zeros(window, dtype=np.int32)
        counts = np.zeros(len(texts), dtype=np.int64)
        for k, text in enumerate(texts):
            words = words_of(text)
            ids += [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int32, len(words)), gap]
            counts[k] = len(words)
            starts[k] = at
            at += len(words) + window
        starts[-1] = at
        found = [
            {"n_words": int(n), "spans": [], "items": [], "longest_match": 0, "longest_item": None} for n in counts
        ]
        if not len(self.windows) or not at:
            return found
        ids = np.concatenate(ids)
        head = len(ids) - window
        known = self.starts[self._mix([ids[k : head + k].astype(np.int64) for k in range(self.seed)])]
        suffixes = np.flatnonzero(known & (ids[:head] > 0))
        if not len(suffixes):
            return found
        # The suffix array: positions in the order of the words that follow.
        keys = _as_keys(np.lib.stride_tricks.sliding_window_view(ids, window)[suffixes])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low = np.searchsorted(keys, self.windows, "left")
        high = np.searchsorted(keys, self.upper, "right")
        hit = np.flatnonzero(high > low)
        if not len(hit):
            return found
        located = suffixes[_expand(low[hit], (high - low)[hit])]
        of_window = np.repeat(hit, (high - low)[hit])
        order = np.argsort(located, kind="stable")
        located, of_window = located[order], of_window[order]
        doc = np.searchsorted(starts, located, "right") - 1
        cover = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(cover, located, 1)
        np.add.at(cover, located + self.lengths[of_window], -1)
        edges = np.diff((np.cumsum(cover) > 0).astype(np.int8), prepend=0)
        begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        for k, b, e in zip(np.searchsorted(starts, begin, "right") - 1, begin, end):
            found[k]["spans"].append({"start": int(b - starts[k]), "length": int(e - b)})
        cuts = np.flatnonzero(np.diff(doc)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(doc)]):
            self._items_and_longest(found[doc[a]], located[a:b], of_window[a:b])
        return found

    def _items_and_longest(self, out: dict, located: np.ndarray, of_window: np.ndarray) -> None:
        """Fill in one document's items and its longest verbatim match."""
        distinct = np.unique(of_window)
        places = _expand(self.first_place[distinct], self.first_place[distinct + 1] - self.first_place[distinct])
        shared = np.unique(self.place_text[places])
        out["items"] = [self.item_ids[k] for k in sorted(set(np.concatenate([self.text_items[t] for t in shared])))]
        # Occurrences that go on word by word in the same benchmark text lie on one diagonal.
        number = self.first_place[of_window + 1] - self.first_place[of_window]
        places = _expand(self.first_place[of_window], number)
        here = np.repeat(located, number)
        diagonal = here - self.places[places]
        order = np.lexsort((here, diagonal))
        apart = (np.diff(diagonal[order]) != 0) | (np.diff(here[order]) != 1)
        first = np.concatenate([[0], np.flatnonzero(apart) + 1])
        run = np.diff(np.append(first, len(order))) - 1 + np.repeat(self.lengths[of_window], number)[order][first]
        best = int(np.argmax(run))
        text = self.place_text[places[order[first[best]]]]
        out["longest_match"] = int(run[best])
        out["longest_item"] = self.item_ids[self.text_items[text][0]]


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as big-endian byte strings, which compare word by word."""
    rows = np.ascontiguousarray(rows, dtype=">i4")
    return rows.view(f"S{4 * rows.shape[1]}").ravel()


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, window: int, limit: int) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of at most ``limit`` bytes of text (or one item); at least one block."""
    rows, size, any_block = [], 0, False
    usable = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).dropna()
    for item, text in usable.toLocalIterator():
        text = text.encode()
        if rows and size + len(text) > limit:
            yield BenchmarkBlock(rows, window)
            rows, size, any_block = [], 0, True
        rows.append((item, text))
        size += len(text)
    if rows or not any_block:
        yield BenchmarkBlock(rows, window)


def _merged(old: dict | None, new: dict) -> dict:
    """Two findings about one document, from different blocks."""
    if not old:
        return new
    spans: list[dict] = []
    for s in sorted([*old["spans"], *new["spans"]], key=lambda s: s["start"]):
        if spans and s["start"] <= spans[-1]["start"] + spans[-1]["length"]:
            end = max(spans[-1]["start"] + spans[-1]["length"], s["start"] + s["length"])
            spans[-1] = {"start": spans[-1]["start"], "length": end - spans[-1]["start"]}
        else:
            spans.append(dict(s))
    best = max(old, new, key=lambda x: x["longest_match"])
    return {
        "n_words": new["n_words"],
        "spans": spans,
        "items": sorted({*old["items"], *new["items"]}),
        "longest_match": best["longest_match"],
        "longest_item": best["longest_item"],
    }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """One row per document with what it shares with the benchmark.

    Columns: ``id_col``, ``n_words``, ``spans`` (matched word ranges, as
    start and length, apart from each other), ``items`` (ids of the items
    with a window in the document), ``longest_match`` (words of the longest
    verbatim match) and ``longest_item`` (an item that has it).

    The benchmark is read in blocks of ``block_bytes``; with more than one,
    the findings so far are written to the shared folder between blocks.
    """
    seen = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(None).cast(_FOUND).alias("found")
    )
    blocks = _blocks(benchmark, item_col, item_text_col, window, block_bytes)
    block = next(blocks)
    while after := next(blocks, None):
        seen = written(_search_block(seen, block, seen.columns), "contamination")
        block = after
    return _search_block(seen, block, ["id", "found"]).select(F.col("id").alias(id_col), "found.*")


def _search_block(seen: DataFrame, block: BenchmarkBlock, columns: list[str]) -> DataFrame:
    sent = seen.sparkSession.sparkContext.broadcast(block)
    kind = pa.struct(_FOUND_ARROW)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            before = batch.column("found").to_pylist()
            found = [_merged(old, new) for old, new in zip(before, sent.value.search(texts_utf8(batch, "text")))]
            out = {"id": batch.column("id"), "text": batch.column("text"), "found": pa.array(found, type=kind)}
            yield pa.RecordBatch.from_arrays([out[c] for c in columns], names=columns)

    return seen.mapInArrow(search, seen.select(*columns).schema)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``docs``, all columns, without the rows that hold a benchmark window."""
    clean, first = docs, True
    for block in _blocks(benchmark, item_col, item_text_col, window, block_bytes):
        if not first:
            clean = written(clean, "decontaminated")
        clean = _keep_clean(clean, text_col, block)
        first = False
    return clean


def _keep_clean(docs: DataFrame, text_col: str, block: BenchmarkBlock) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(block)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col, SHARD_BYTES):
            found = sent.value.search(texts_utf8(batch, text_col))
            yield batch.filter(pa.array([not x["spans"] for x in found]))

    return docs.mapInArrow(keep, docs.schema)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those inside benchmark windows, and a digest of the items they come from."""
    found = find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["length"])
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest_match",
        "longest_item",
    )
