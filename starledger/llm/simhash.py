"""SimHash near-duplicates, found by deletion variants of fingerprint segments.

A fingerprint has 64 bits; documents link when theirs differ in at most two.
Cut into two segments of 32 bits, two such fingerprints have a segment that
differs in at most one bit. Each segment is therefore indexed under all its
variants with one bit masked: segments that differ in at most one bit share a
variant. An equality join on the variants gives the candidates, and the number
of differing bits decides.

Only distinct fingerprints are indexed, so exact copies cost nothing. A
variant shared by very many fingerprints is not joined with itself: its
fingerprints are linked through the values one bit away from them. Two
fingerprints have such a value in common exactly when they differ in at most
two bits, so each value's fingerprints link to their smallest, and no link
between groups is lost.

Edge cases: a text without words (null, empty, white space) has fingerprint
zero and links like any other; fewer words than a shingle make one shingle;
repeated rows are each reported; a null id never names a group, and a group of
null ids alone has a null component; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starledger.llm.batches import slices, texts_utf8
from starledger.llm.tables import connected_components, read_table, written

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
SEGMENT_BITS = 32
# Variants shared by more fingerprints than this are linked through common neighbours.
CROWDED = 64
TEXT_BYTES = 2 << 20


def fingerprint_batch(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprints of UTF-8 texts as signed 64-bit numbers."""
    hashes, counts = [], np.zeros(len(texts), dtype=np.int64)
    for k, text in enumerate(texts):
        words = text.lower().split()
        if len(words) < shingle_words:
            shingles = [b" ".join(words)] if words else []
        else:
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        counts[k] = max(len(words) - shingle_words + 1, min(len(words), 1))
        hashes.append(np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64, counts[k]))
    full = np.flatnonzero(counts)
    out = np.zeros(len(texts), dtype=np.uint64)
    if not len(full):
        return out.view(np.int64)
    hashes = np.concatenate(hashes)
    # Eight counters of a byte each add up in one word; 255 rows at most fit.
    parts = -(-counts[full] // 255)
    first = np.cumsum(parts) - parts
    step = np.arange(parts.sum()) - np.repeat(first, parts)
    begins = np.repeat(np.cumsum(counts[full]) - counts[full], parts) + 255 * step
    majority = np.zeros(len(full), dtype=np.uint64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        sums = np.add.reduceat(lanes, begins).view(np.uint8).reshape(-1, 8).astype(np.int64)
        set_bits = np.add.reduceat(sums, first, axis=0) * 2 > counts[full][:, None]
        for lane in range(8):
            majority |= set_bits[:, lane].astype(np.uint64) << np.uint64(8 * lane + bit)
    out[full] = majority
    return out.view(np.int64)


def fingerprints(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``(id, fingerprint)`` for every row of ``docs``."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", TEXT_BYTES):
            values = fingerprint_batch(texts_utf8(batch, "text"), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], names=["id", "fingerprint"])

    read = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return read.mapInArrow(run, f"id {id_type}, fingerprint long")


def similar_fingerprints(distinct: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links ``(a, b)`` between the distinct values of column ``fingerprint``.

    Every link is between fingerprints at most two bits apart, and two such
    fingerprints are always connected, directly or through others.
    """
    bit = F.col("bit")
    # The variant: which bit is masked, and what is left of its segment.
    segment = F.when(bit < SEGMENT_BITS, F.lit(0xFFFFFFFF)).otherwise(F.lit(~0xFFFFFFFF))
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    left = F.col("fingerprint").bitwiseAND(segment).bitwiseAND(F.bitwise_not(mask))
    index = written(
        distinct.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("bit"))
        .select(F.xxhash64(left, bit).alias("variant"), bit.cast("byte").alias("bit"), "fingerprint"),
        "simhash-index",
    )
    counts = index.groupBy("variant").agg(F.count("*").alias("n")).where("n > 1")
    # A shuffle join at every size: the shared variants grow with the corpus.
    shared = written(index.join(counts.hint("merge"), "variant"), "simhash-shared")

    few = shared.where(F.col("n") <= crowded)
    left, right = few.alias("l"), few.alias("r")
    differ = F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))
    # Equal segments share all their variants; the first is enough.
    own_segment = F.when(F.col("l.bit") < SEGMENT_BITS, F.lit(0xFFFFFFFF)).otherwise(F.lit(~0xFFFFFFFF))
    once = (F.col("l.bit") % SEGMENT_BITS == 0) | (differ.bitwiseAND(own_segment) != 0)
    pairs = (
        left.join(right, (F.col("l.variant") == F.col("r.variant")) & (F.col("l.fingerprint") < F.col("r.fingerprint")))
        .where((F.bit_count(differ) <= MAX_BITS) & once)
        .select(F.col("l.fingerprint").alias("a"), F.col("r.fingerprint").alias("b"))
    )

    many = shared.where(F.col("n") > crowded).select("fingerprint").distinct()
    flips = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda i: F.col("fingerprint").bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), i)),
    )
    near = many.select("fingerprint", F.explode(F.concat(F.array("fingerprint"), flips)).alias("value"))
    least = near.groupBy("value").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = near.join(least, "value").where("fingerprint <> b").select(F.col("fingerprint").alias("a"), "b")
    return pairs.unionByName(stars).distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``id_col``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id among the documents reachable through
    links, the document itself included.
    """
    own = written(fingerprints(docs, id_col, text_col, shingle_words), "simhash-fingerprints")
    distinct = written(own.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    groups = connected_components(similar_fingerprints(distinct), "simhash-components")
    grouped = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    names = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = written(grouped.join(names, "component").select("fingerprint", "component_id"), "simhash-names")
    return own.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs``, all columns, with one document of each group of near-duplicates: that with the smallest id.

    A row is told from others by its id and a hash of its text, so rows that
    share an id but not a group all stay. Of repeated rows one stays, that whose
    other columns have the smallest hash. Rows without an id can't be told
    apart and stay as they are.
    """
    row = F.struct(F.col(id_col).alias("__own_id"), F.xxhash64(text_col).alias("__own_text"))
    rows = docs.where(F.col(id_col).isNotNull())
    found = near_duplicates(rows.select(row.alias("row"), F.col(text_col).alias("text")), "row", "text", shingle_words)
    kept = found.where(F.col("row") == F.col("component_id")).groupBy("row.__own_id", "row.__own_text").agg(F.count("*").alias("__copies"))
    same = (F.col(id_col) == F.col("__own_id")) & (F.xxhash64(text_col) == F.col("__own_text"))
    stay = rows.join(kept, same)
    place = F.row_number().over(Window.partitionBy("__own_id", "__own_text").orderBy(F.xxhash64(*docs.columns)))
    # Only rows that really repeat are put in order.
    once = stay.where(F.col("__copies") > 1).withColumn("__place", place).where(F.col("__place") == 1)
    named = stay.where(F.col("__copies") == 1).select(rows.columns).unionByName(once.select(rows.columns))
    return named.unionByName(docs.where(F.col(id_col).isNull())).select(docs.columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash in hexadecimal digits and the group of near-duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", text.alias("fingerprint"), "component_id")
