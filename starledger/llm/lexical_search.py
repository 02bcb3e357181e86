"""Ranked lexical search: the documents that best match each item's words.

A term's weight grows with its rarity; its impact in a document grows with how
often it stands there, less so in long documents. A document's score is the
sum of weight times impact over the item's terms. All of it is integer
arithmetic, so scores are exact and ties are real.

Items are read in blocks. For each block the documents are reduced once to the
terms they share with it, which are stored. Then tiles of items times terms are
multiplied with tiles of terms times documents as dense float64 matrices. A
tile's weights stay below 2^22 and its terms below 2^11, impacts below 10^6, so
every partial sum stays below 2^53 and is exact; sums over tiles are 64-bit
integers. Every task keeps the best documents of each item, equal scores
included until ids have decided, so memory is bounded by items, not documents.

Terms are the runs of digits, letters and non-ASCII characters of a text with
A-Z in lower case.

Edge cases: null and wordless texts have no terms and count nowhere; rows that
share an item id are one item with the terms of all; items without an id take
no part; repeated documents are each ranked; documents without an id count in
the statistics and are not returned; further columns are ignored; an empty
table on either side gives no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.batches import slices, texts_utf8
from starledger.llm.decontamination import words_of
from starledger.llm.tables import read_table, written

BEST = 10
# Text of the items that are searched for in one pass over the documents.
BLOCK_BYTES = 4 << 20
TEXT_BYTES = 4 << 20
ITEM_TILE = 256
TERM_TILE = 1 << 11
DOCUMENT_TILE = 512
WEIGHT_BITS = 22

BEST_DOCUMENTS_SQL = r"""
WITH document_terms AS (
    SELECT doc_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM documents
), item_terms AS (
    SELECT item_id, translate(unnest(regexp_extract_all(text, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM document_terms GROUP BY doc_id),
totals AS (SELECT count(*) AS all_docs, sum(n)::BIGINT AS all_terms FROM sizes),
postings AS (SELECT doc_id, term, count(*) AS tf FROM document_terms GROUP BY doc_id, term),
weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(all_docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, totals GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
        sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 75 + (75 * n * all_docs) // all_terms))))::BIGINT AS score
    FROM item_terms JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
), ranked AS (
    SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
    FROM scores WHERE score > 0
)
SELECT item_id, rank, doc_id, score FROM ranked WHERE rank <= 10
"""


class ItemBlock:
    """Items, their terms, and how often each has each."""

    def __init__(self, rows: list[tuple[str, bytes]]):
        self.item_ids = [item for item, _ in rows]
        self.vocabulary: dict[bytes, int] = {}
        item, term, often = [], [], []
        for k, (_, text) in enumerate(rows):
            for word, n in Counter(words_of(text)).items():
                item.append(k)
                term.append(self.vocabulary.setdefault(word, len(self.vocabulary)))
                often.append(n)
        self.item, self.term, self.often = (np.array(x, np.int64) for x in (item, term, often))


def _blocks(items: DataFrame, id_col: str, text_col: str, limit: int) -> Iterator[ItemBlock]:
    """The items in blocks of at most ``limit`` bytes of text (or one item)."""
    texts = items.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).alias("text")).dropna()
    whole = texts.groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text"))
    rows, size = [], 0
    for row in whole.toLocalIterator():
        text = row["text"].encode()
        if rows and size + len(text) > limit:
            yield ItemBlock(rows)
            rows, size = [], 0
        rows.append((row["item"], text))
        size += len(text)
    if rows:
        yield ItemBlock(rows)


def _shared_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc, n, terms, counts)`` for every document with words: its length and the terms of the vocabulary it has."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, size = sent.value.get, len(sent.value)
        for batch in slices(batches, "text", TEXT_BYTES):
            lengths, keys = np.zeros(batch.num_rows, np.int64), []
            for k, text in enumerate(texts_utf8(batch, "text")):
                words = words_of(text)
                lengths[k] = len(words)
                found = np.fromiter(map(get, words, repeat(-1)), np.int64, len(words))
                keys.append(found[found >= 0] + k * size)
            distinct, counts = np.unique(np.concatenate(keys), return_counts=True)
            starts = np.searchsorted(distinct, np.arange(batch.num_rows + 1) * size)
            terms, often = (
                pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32()))
                for x in (distinct % max(size, 1), counts)
            )
            found = pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(lengths), terms, often], names=["doc", "n", "terms", "counts"]
            )
            yield found.filter(pa.array(lengths > 0))

    return docs.mapInArrow(run, "doc long, n long, terms array<int>, counts array<int>")


def _statistics(shared: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """How many documents there are, how many terms in all, and how many documents hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(size + 2, np.int64)
        for batch in batches:
            own[:size] += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
            own[size:] += batch.num_rows, batch.column("n").to_numpy().sum()
        full = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(own[full])], names=["what", "n"])

    counts = np.zeros(size + 2, np.int64)
    parts = shared.select("n", "terms").mapInArrow(run, "what long, n long")
    for row in parts.groupBy("what").agg(F.sum("n").alias("n")).collect():
        counts[row["what"]] = row["n"]
    return int(counts[size]), int(counts[size + 1]), counts[:size]


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The product of two matrices of non-negative integers, ``impacts`` up to 10^6, as 64-bit integers."""
    total = np.zeros((len(weights), impacts.shape[1]), np.int64)
    for start in range(0, len(impacts), TERM_TILE):
        tile, terms, shift = weights[:, start : start + TERM_TILE], impacts[start : start + TERM_TILE], 0
        while tile.any():
            low = (tile & ((1 << WEIGHT_BITS) - 1)).astype(np.float64)
            total += (low @ terms).astype(np.int64) << shift
            tile, shift = tile >> WEIGHT_BITS, shift + WEIGHT_BITS
    return total


class _Best:
    """The best ``k`` documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)  # a lower score is out
        self.item, self.doc, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, first: int, docs: np.ndarray, scores: np.ndarray) -> None:
        """Take in a tile of ``scores``: items from ``first`` on by documents."""
        least = self.least[first : first + len(scores)]
        if len(docs) > self.k:
            least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k])
        item, doc = np.nonzero(scores >= least[:, None])
        if not len(item):
            return
        item, doc, score = (
            np.concatenate(x)
            for x in ((self.item, item + first), (self.doc, docs[doc]), (self.score, scores[item, doc]))
        )
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item, "left")
        full = item[place == self.k - 1]
        self.least[full] = score[place == self.k - 1]
        self.item, self.doc, self.score = (x[place < self.k] for x in (item, doc, score))


def _search(shared: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    """Every task's ``k`` best ``(item, doc, score)`` for each item of a block."""
    n_docs, n_terms, holding = _statistics(shared, len(block.vocabulary))
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * h + 1))) for h in holding.tolist()], np.int64)
    size = len(block.vocabulary)
    sent = shared.sparkSession.sparkContext.broadcast(
        (block.item_ids, block.item, block.term, block.often * weight[block.term])
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, item, term, weights = sent.value
        best = _Best(len(item_ids), k)
        for whole in batches:
            for start in range(0, whole.num_rows, DOCUMENT_TILE):
                batch = whole.slice(start, DOCUMENT_TILE)
                docs, n = batch.column("doc").to_numpy(), batch.column("n").to_numpy()
                terms, often = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                lengths = batch.column("terms").value_lengths().to_numpy()
                of = np.repeat(np.arange(len(docs)), lengths)
                spread = 100 - 75 + 75 * n * n_docs // n_terms
                impact = 1_000_000_000 * often // (1000 * often + 8 * spread[of])
                column = np.full(size, -1)
                for first in range(0, len(item_ids), ITEM_TILE):
                    # Only terms that both an item and a document of the tiles have.
                    part = slice(*np.searchsorted(item, [first, first + ITEM_TILE]))
                    column[:] = -1
                    column[term[part]] = 0
                    used = np.unique(terms[column[terms] == 0])
                    column[:] = -1
                    column[used] = np.arange(len(used))
                    rows = min(ITEM_TILE, len(item_ids) - first)
                    left, right = np.zeros((rows, len(used)), np.int64), np.zeros((len(used), len(docs)))
                    mine, theirs = column[term[part]] >= 0, column[terms] >= 0
                    left[item[part][mine] - first, column[term[part][mine]]] = weights[part][mine]
                    right[column[terms[theirs]], of[theirs]] = impact[theirs]
                    best.add(first, docs, exact_product(left, right))
        names = pa.array(item_ids, pa.string()).take(pa.array(best.item))
        yield pa.RecordBatch.from_arrays([names, pa.array(best.doc), pa.array(best.score)], names=["item", "doc", "score"])

    return shared.where("doc IS NOT NULL").mapInArrow(run, "item string, doc long, score long")


def best_matches(
    docs: DataFrame,
    items: DataFrame,
    k: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``(item_col, rank, id_col, score)``: the ``k`` documents with the highest scores above 0 for each item."""
    read = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    found = [docs.sparkSession.createDataFrame([], "item string, doc long, score long")]
    for block in _blocks(items, item_col, item_text_col, block_bytes):
        if block.vocabulary:
            shared = written(_shared_terms(read, block.vocabulary), "shared-terms")
            found.append(_search(shared, block, k))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    item = F.col("item").cast(items.schema[item_col].dataType).alias(item_col)
    return ranked.select(item, "rank", F.col("doc").alias(id_col), "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return best_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
