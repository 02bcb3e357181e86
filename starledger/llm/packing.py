"""Packing tokenised documents into training sequences of near-equal length.

Every task packs its own documents in groups of bounded size. Whole sequences
are cut off long documents first; the rests are spread over windows by
multiway differencing: each rest starts as a partial partition of its own, and
the two partitions with the largest imbalance are merged again and again, the
fullest windows of one with the emptiest of the other. If a window exceeds the
capacity, the group is divided anew among more windows.

Edge cases: a null or empty text is packed as its end token alone; repeated
rows are packed each; a null id is carried through; an empty table gives no
rows; further columns of the documents are ignored.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starledger.llm.batches import slices
from starledger.llm.tables import read_table

SEQUENCE_TOKENS = 4096
END_TOKEN = 2
# Rests of documents are cut to this length, so that windows fill evenly.
PIECE_TOKENS = 1024
# Pieces that are spread over windows together.
GROUP_PIECES = 2048
TEXT_BYTES = 4 << 20


# Punctuation between a Latin letter or digit and a space. Special tokens are spelt with <, | and >;
# the dotted capital I ends in a combining mark once it is lower-cased, and marks stay with punctuation.
_WORD_MARK = re.compile(
    r"""([!"#$%&'()*+,\-./:;=?@])(?<=[0-9a-z\u00df-\u00f6\u00f8-\u012f\u0131-\u024f].)([!"#$%&'()*+,\-./:;=?@]*)(?= )"""
)


class WordwiseEncoder:
    """Token ids of texts by a tokenizer that folds case and never joins text across spaces.

    Such a tokenizer gives a text the ids of its space-separated parts, one
    after the other, so the ids of parts are remembered. Punctuation between a
    word and a space is a part of its own. When too many parts are remembered,
    those that came only once are forgotten.
    """

    REMEMBERED = 500_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        self.recurring: set[str] = set()
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True

    @staticmethod
    def parts(text: str) -> list[str]:
        text = text.replace("\n", " ")
        # Special tokens are spelt exactly, and a capital sigma has two small forms.
        if "<|" not in text and "\u03a3" not in text:
            text = text.lower()
        return _WORD_MARK.sub(r" \1\2", text).split(" ")

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        parts = [self.parts(t) for t in texts]
        if len(self.known) > self.REMEMBERED:
            kept = self.recurring if len(self.recurring) <= self.REMEMBERED // 2 else ()
            self.known, self.recurring = {p: self.known[p] for p in kept}, set()
        used = set().union(*parts)
        new = used.difference(self.known)
        self.recurring |= used - new
        self._learn_words([p for p in new if p.isalpha()])
        self._learn([p for p in new if p not in self.known])
        return [b"".join(map(self.known.__getitem__, own)) for own in parts]

    def _learn(self, new: list[str]) -> None:
        for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[p] = np.array(e.ids, dtype="<u4").tobytes()

    def _learn_words(self, words: list[str]) -> None:
        """Many words at once, told apart by the tokens that end a word."""
        many = [words[k : k + 256] for k in range(0, len(words), 256)]
        for own, e in zip(many, self.tokenizer.encode_batch_fast([" ".join(w) for w in many], add_special_tokens=False)):
            ids = np.array(e.ids, dtype="<u4")
            ends = (4 * (np.flatnonzero(self.ends_word[ids]) + 1)).tolist()
            if len(ends) == len(own):  # else a word falls into several; those are left to _learn
                raw = ids.tobytes()
                self.known.update((w, raw[a:b]) for w, a, b in zip(own, [0, *ends], ends))


@cache
def _encoder(path: str) -> WordwiseEncoder:
    """One encoder for all tasks of a worker process."""
    return WordwiseEncoder(path)


def spread(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each piece, by multiway differencing."""
    # A partial partition: its windows' sums in falling order, and how it came to be.
    heap, made = [], []
    for k, size in enumerate(sizes):
        sums = np.zeros(windows, dtype=np.int64)
        sums[0] = size
        heap.append((-size, k, sums))
        made.append(None)
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, first = heapq.heappop(heap)
        _, b, second = heapq.heappop(heap)
        merged = first + second[::-1]
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        merged -= merged[-1]
        made.append((a, b, order))
        heapq.heappush(heap, (-int(merged[0]), len(made) - 1, merged))
    out = np.zeros(len(sizes), dtype=np.int64)
    places = {len(made) - 1: np.arange(windows)}
    for k in range(len(made) - 1, -1, -1):
        place = places.pop(k)
        if made[k] is None:
            out[k] = place[0]
        else:
            a, b, order = made[k]
            of_merged = np.empty(windows, dtype=np.int64)
            of_merged[order] = place
            places[a], places[b] = of_merged, of_merged[::-1]
    return out


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each piece such that no window exceeds ``capacity``."""
    total = np.asarray(sizes, dtype=np.int64)
    windows = max(1, -(-int(total.sum()) // capacity))
    while True:
        where = spread(sizes, windows)
        fullest = int(np.bincount(where, weights=total, minlength=windows).max())
        if fullest <= capacity:
            return where
        windows += -(-windows * (fullest - capacity) // capacity)


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    Columns: ``id_col``; ``start``, the piece's place in its document's
    tokens; ``length``; ``ids``, its token ids as little-endian unsigned
    32-bit numbers; ``doc_tokens``, the document's tokens with the end token;
    ``sequence_id`` and ``offset``, the piece's place in its sequence. The
    pieces of a sequence fill it from 0 without gaps.

    ``tokenizer_path`` names the tokenizer's file, which every executor must
    be able to open.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    columns = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([end_token], dtype="<u4").tobytes()
    piece = min(PIECE_TOKENS, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        first_id = TaskContext.get().partitionId() << 36
        used = 0
        rows: list[tuple] = []
        rests: list[tuple] = []
        id_kind = None

        def out(ready: list[tuple]) -> pa.RecordBatch:
            kinds = [id_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(v, type=t) for v, t in zip(zip(*ready), kinds)], names=columns)

        def place_rests() -> None:
            nonlocal used, rests
            where = fill_windows([r[2] for r in rests], capacity)
            filled = np.zeros(int(where.max()) + 1, dtype=np.int64)
            number = np.cumsum(np.bincount(where, minlength=len(filled)) > 0) - 1
            for r, w in zip(rests, where):
                rows.append((*r, first_id + used + int(number[w]), int(filled[w])))
                filled[w] += r[2]
            used += int(number[-1]) + 1
            rests = []

        for batch in slices(batches, "text", TEXT_BYTES):
            id_kind = batch.schema.field("id").type
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("id").to_pylist(), encoder.encode(texts)):
                ids += end
                total, at = len(ids) // 4, 0
                while total - at >= capacity:
                    cut = ids[4 * at : 4 * (at + capacity)]
                    rows.append((doc, at, capacity, cut, total, first_id + used, 0))
                    used += 1
                    at += capacity
                while at < total:
                    n = min(piece, total - at)
                    rests.append((doc, at, n, ids[4 * at : 4 * (at + n)], total))
                    at += n
                if len(rests) >= GROUP_PIECES:
                    place_rests()
            if rows:
                yield out(rows)
                rows = []
        if rests:
            place_rests()
            yield out(rows)

    schema = (
        f"id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    )
    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed sequences, with a checksum of its tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack(read_table(spark, folder, "documents"), path)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
