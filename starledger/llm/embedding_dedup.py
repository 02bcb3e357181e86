"""Near-duplicate embeddings by randomised-rotation binary codes.

A random rotation spreads every vector evenly over its coordinates; the signs
of the rotated coordinates are its code. With the code is stored how well it
fits (the inner product of code and vector). From the code of one vector, that
factor and the other vector follows an estimate of their cosine that is right
on average, and a bound on its error. Only pairs whose bound reaches the
threshold are computed exactly, in double precision, and only exact cosines
link.

Vectors are compared within buckets, which are some bits of the code. Several
tables with other bits each make sure that a pair at the threshold shares a
bucket with probability ``RECALL``; closer pairs do so more often. The number
of bits grows with the logarithm of the number of vectors, so a bucket keeps
its size, and the number of tables follows from the bits. A pair that several
tables bring together counts in the first. Crowded buckets are split into
blocks, and pairs of blocks are compared in tasks of their own. Of the links
found there, each vector returns their number and one link toward the smallest
id it is connected with, never all pairs.

Equal vectors are compared as one.

Edge cases: vectors that are null, empty, zero or hold null or non-finite
components link with nothing, nor does a row without an id, whose component is
null; vectors of different lengths don't link; rows that repeat an id count each
and share their links; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import connected_components, read_table, written

THRESHOLD = 0.9
RECALL = 0.999
BUCKET_ROWS = 4096
# Vectors that one side of a comparison holds at most, about.
BLOCK_ROWS = 8192
# Standard deviations of the estimate's error that the bound allows for.
DEVIATIONS = 5.0
# Rows whose estimates are held at once, and components of pairs computed at once.
STRIP_ROWS = 512
PAIR_COMPONENTS = 1 << 22


def table_plan(vectors: int, threshold: float, recall: float, bucket_rows: int) -> tuple[int, int]:
    """How many bits make a bucket, and how many tables are needed."""
    bits = max(0, math.ceil(math.log2(max(1, vectors) / bucket_rows)))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, 1 if together == 1 else math.ceil(math.log(1 - recall) / math.log(1 - together))


@cache
def _rotation(dimension: int, number: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng([dimension, number]).normal(size=(dimension, dimension)))[0]


def _units(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows of length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows**2).sum(axis=1, keepdims=True))


def encode(units: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The code, its factor and the bucket in each table, for every row."""
    dimension = units.shape[1]
    rotated = units @ _rotation(dimension, 0)
    signs = [rotated > 0]
    for number in range(1, -(-bits * tables // dimension)):
        signs.append(units @ _rotation(dimension, number) > 0)
    parts = np.concatenate(signs, axis=1)[:, : bits * tables].reshape(len(units), tables, bits)
    factor = np.abs(rotated).sum(axis=1) / math.sqrt(dimension)
    return np.packbits(signs[0], axis=1), factor, parts @ (1 << np.arange(bits, dtype=np.int64))


def _encoded(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    """``vectors(id, copies, vector)`` with ``code``, ``factor`` and ``buckets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("vector").value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.filter(pa.array(lengths == length))
                code, factor, buckets = encode(_units(part.column("vector")), bits, tables)
                each = pa.array(np.arange(0, buckets.size + 1, tables), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        *part.columns,
                        pa.array([c.tobytes() for c in code], pa.binary()),
                        pa.array(factor),
                        pa.ListArray.from_arrays(each, pa.array(buckets.ravel())),
                    ],
                    names=[*part.schema.names, "code", "factor", "buckets"],
                )

    extra = vectors.select("*", F.lit(b"").alias("code"), F.lit(0.0).alias("factor"), F.array(F.lit(0).cast("long")).alias("buckets"))
    return vectors.mapInArrow(run, extra.schema)


def candidate_pairs(
    left: tuple[np.ndarray, np.ndarray], units: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``left``, row of ``units``) whose cosine may reach ``threshold``, by codes and factors of ``left``."""
    code, factor = left
    dimension = units.shape[1]
    signs = np.unpackbits(code, axis=1, count=dimension).astype(np.float32) * 2 - 1
    decoded = signs @ _rotation(dimension, 0).T.astype(np.float32) / np.float32(math.sqrt(dimension))
    # What the code misses of its vector is spread over the other directions at random.
    spread = min(1.0, DEVIATIONS / math.sqrt(max(1, dimension - 1))) * math.sqrt(max(0.0, 1 - threshold**2))
    least = (factor * threshold - spread * np.sqrt(np.maximum(0, 1 - factor**2)) - 1e-5).astype(np.float32)
    others = units.T.astype(np.float32)
    for start in range(0, len(decoded), STRIP_ROWS):
        a, b = np.nonzero(decoded[start : start + STRIP_ROWS] @ others >= least[start : start + STRIP_ROWS, None])
        yield a + start, b


def _roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest one reachable by the links ``a``-``b``."""
    root = np.arange(size)
    while True:
        before = root.copy()
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, a, least)
        np.minimum.at(root, b, least)
        root = root[root]
        if (root == before).all():
            return root


def _compare(threshold: float):
    """The links within one bucket, or between two blocks of it, of one table."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by("id")
        ids, copies, factor, block = (group.column(c).to_numpy() for c in ("id", "copies", "factor", "block"))
        code = np.frombuffer(b"".join(group.column("code").to_pylist()), np.uint8).reshape(len(ids), -1)
        buckets = group.column("buckets").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = _units(group.column("vector").combine_chunks())
        table, low, high = (group.column(c)[0].as_py() for c in ("tab", "low", "high"))
        left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
        at_once = max(1, PAIR_COMPONENTS // units.shape[1])
        links, ends = np.zeros(len(ids), np.int64), [np.zeros((2, 0), np.int64)]
        for a, b in candidate_pairs((code[left], factor[left]), units[right], threshold):
            a, b = left[a], right[b]
            if low == high:
                a, b = a[a < b], b[a < b]
            for start in range(0, len(a), at_once):
                i, j = a[start : start + at_once], b[start : start + at_once]
                new = (buckets[i, :table] != buckets[j, :table]).all(axis=1)
                i, j = i[new], j[new]
                near = np.einsum("ij,ij->i", units[i], units[j]) >= threshold
                i, j = i[near], j[near]
                if not len(i):
                    continue
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                # One link for each vector and component is enough to go on with.
                known = _roots(len(ids), *np.concatenate([*ends, [i, j]], axis=1))
                ends = [np.array([np.arange(len(ids)), known])]
        linked = np.flatnonzero(links)
        root = ends[0][1][linked] if len(linked) else linked
        return pa.table({"id": ids[linked], "links": links[linked], "root": ids[root]})

    return run


def near_duplicates(
    vectors: DataFrame,
    threshold: float = THRESHOLD,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    recall: float = RECALL,
    bucket_rows: int = BUCKET_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``(id_col, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors with a cosine of at least
    ``threshold``; ``component_id`` is the smallest id reachable by such
    links, and the row that has it is ``kept``.
    """
    vector = F.col("vector")
    read = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    # Two hashes tell different vectors apart. Rows that take no part get keys that spread and match nothing.
    keyed = read.withColumn("sound", sound).select(
        "id",
        "sound",
        "vector",
        F.when(F.col("sound"), F.xxhash64(vector)).otherwise(F.xxhash64("id")).alias("h1"),
        F.when(F.col("sound"), F.xxhash64(F.lit("second"), vector)).alias("h2"),
    )
    different = keyed.where("sound").groupBy("h1", "h2")
    different = written(
        different.agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors"
    )
    bits, tables = table_plan(different.count(), threshold, recall, bucket_rows)
    encoded = written(_encoded(different.select("id", "copies", "vector"), bits, tables), "vector-codes")
    spread = encoded.select("*", F.size("vector").alias("len"), F.posexplode("buckets").alias("tab", "bucket"))
    bucket = ["len", "tab", "bucket"]
    blocks = F.ceil(F.col("n") / block_rows).cast("int")
    crowded = spread.groupBy(*bucket).agg(F.count("*").alias("n")).where(F.col("n") > block_rows)
    crowded = written(crowded.select(*bucket, blocks.alias("blocks")), "crowded-buckets")
    placed = spread.join(crowded, bucket, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    found = placed.groupBy(*bucket, "low", "high").applyInArrow(_compare(threshold), "id long, links long, root long")
    links = written(found, "vector-links")
    number = links.groupBy("id").agg(F.sum("links").alias("links"))
    members = connected_components(links.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = different.select("h1", "h2", "id", "copies").join(number, "id", "left")
    groups = groups.join(members.withColumnRenamed("node", "id"), "id", "left").select(
        "h1",
        "h2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component"),
    )
    all_rows = keyed.select("id", "h1", "h2").join(groups, ["h1", "h2"], "left")
    component = F.coalesce("component", "id")
    return all_rows.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with the group of near-duplicates that it belongs to."""
    return near_duplicates(read_table(spark, folder, "embeddings"))
