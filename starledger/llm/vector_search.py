"""Approximate search for the largest inner products by multiprobe p-stable hashing.

Vectors are scaled and extended by one coordinate to unit length, which makes
the largest inner product the smallest distance. A table hashes a vector by
Gaussian projections, each cut into cells of a fixed width; the cells together
are its bucket. For a query, buckets are visited in the order of how likely a
near neighbour falls into them, per row they hold.

How many are visited is measured, not set: for a few queries the true
neighbours are found by a full scan, and buckets are visited until they hold
the share of rows that would have found ``AIM`` of those. This holds at every
size, and for vectors in clusters as for evenly spread ones.

Queries and index meet in one group per bucket, first in each query's likeliest
bucket of every table. The ``k``-th best score there is the least that counts in
the others, so these return few rows, however many buckets are visited. Crowded
buckets are split into blocks on both sides, so no task holds more than two
blocks. A group ranks by a product of matrices, and then computes the scores of
its best, and of all that rounding could confuse with them, one by one in a fixed
order. So the score of a pair is the same wherever it is found, and equal vectors
tie.

Of equal vectors only the ``k + 1`` with the smallest ids can be among the
``k`` nearest of a query, so only those are indexed.

Edge cases: vectors that are null, empty, zero or hold null or non-finite
components take no part; vectors of different lengths are not compared; of
repeated rows with the same id and vector one counts, and an id with several
vectors is listed once, by its best; ties go to the smaller id; with too few
candidates all are returned; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import erf, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starledger.llm.tables import read_table, written

TABLES = 4
# Projections are cut at these places, in standard deviations.
EDGES = np.array([-0.5, 0.5])
CELLS = len(EDGES) + 1
# Rows that a bucket holds on average, as long as that takes no more than so many projections.
BUCKET_ROWS = 1024
MOST_HASHES = 6
# How similar the neighbours sought are to their query, to estimate where they fall.
NEAR = 0.4
# Queries whose true neighbours are found first, and how many of these the buckets visited should hold.
TRIED = 128
AIM = 0.95
# Rows of the index, and queries, in a group at most, about.
BLOCK_ROWS = 8192
STRIP_QUERIES = 256


class Hashing:
    """Projections for vectors of ``dimension`` components, none longer than ``longest``."""

    def __init__(self, rows: int, dimension: int, longest: float, seed: int = 7):
        hashes = min(MOST_HASHES, max(0, round(log(max(1, rows) / BUCKET_ROWS, CELLS))))
        self.longest = longest
        self.axes = np.random.default_rng(seed).normal(size=(TABLES, dimension + 1, hashes))
        self.base = CELLS ** np.arange(hashes)
        self.buckets = CELLS**hashes
        self.held = np.zeros((TABLES, self.buckets), np.int64)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table; tables count on from one another."""
        scaled = vectors / self.longest
        rest = np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))
        unit = np.column_stack([scaled, rest])
        found = np.stack([np.digitize(unit @ axes, EDGES) @ self.base for axes in self.axes], axis=1)
        return (found + np.arange(TABLES) * self.buckets).astype(np.int64)

    def before(self, queries: np.ndarray) -> np.ndarray:
        """How many rows each query has seen in a table before it comes to a bucket: queries by buckets of all tables."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        bounds = np.concatenate([[-np.inf], EDGES, [np.inf]])
        normal = np.vectorize(lambda z: 0.5 * (1 + erf(z / 2**0.5)), otypes=[float])
        cells = np.arange(self.buckets)[:, None] // self.base % CELLS
        seen = np.zeros((len(queries), TABLES, self.buckets), np.int64)
        for table, axes in enumerate(self.axes):
            near = (bounds - NEAR * (unit @ axes[:-1])[:, :, None]) / np.sqrt(1 - NEAR**2)
            chance = np.log(np.maximum(np.diff(normal(near), axis=2), 1e-12)) - np.log(np.diff(normal(bounds)))
            success = sum((chance[:, k, :][:, cells[:, k]] for k in range(len(self.base))), np.zeros((len(queries), self.buckets)))
            order = np.argsort(-success, axis=1, kind="stable")
            held = self.held[table][order]
            np.put_along_axis(seen[:, table], order, np.cumsum(held, axis=1) - held, axis=1)
        return seen.reshape(len(queries), -1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The inner product of each row of ``a`` with that of ``b``, added up in the order of the components."""
    total = np.zeros(len(a))
    for x, y in zip(a.T, b.T):
        total += x * y
    return total


def best_of(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """``(query, row, score)``: at least the ``k`` best rows of each query, other than itself, that reach its ``floor``."""
    floor = np.full(len(queries), np.finfo(float).min) if floor is None else floor
    slack = 8 * rows.shape[1] * np.finfo(float).eps * np.linalg.norm(rows, axis=1).max()
    found = []
    for start in range(0, len(queries), STRIP_QUERIES):
        part = queries[start : start + STRIP_QUERIES]
        about = part @ rows.T
        about[query_ids[start : start + STRIP_QUERIES, None] == ids] = -np.inf
        least = floor[start : start + STRIP_QUERIES]
        if len(ids) > k:
            least = np.maximum(least, np.partition(about, -k, axis=1)[:, -k])
        least = np.maximum(least - slack * np.linalg.norm(part, axis=1), np.finfo(float).min)
        q, r = np.nonzero(about >= least[:, None])
        found.append((q + start, r, exact_scores(part[q], rows[r])))
    return tuple(np.concatenate(x) for x in zip(*found))


def _sound(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(id, vector)`` of the rows that can take part."""
    read = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return read.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).distinct()


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", aim: float = AIM
) -> DataFrame:
    """``(query_id, rank, id_col, score)``: for the rows where ``is_query`` holds, their ``k`` nearest others."""
    spark = vectors.sparkSession
    queries = written(_sound(vectors.where(is_query), id_col, vector_col), "queries")
    copies = Window.partitionBy("h1", "h2").orderBy("id")
    index = _sound(vectors, id_col, vector_col).withColumns(
        {"h1": F.xxhash64("vector"), "h2": F.xxhash64(F.lit("second"), "vector"), "length": F.size("vector")}
    )
    index = index.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    index = written(index.select("id", "vector", "length"), "index")
    found = [spark.createDataFrame([], "query long, id long, score double")]
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    sizes = index.groupBy("length").agg(F.count("*").alias("rows"), F.max(norm).alias("longest")).collect()
    for size in sizes:
        of_length = index.where(F.col("length") == size["length"]).select("id", "vector")
        asking = queries.where(F.size("vector") == size["length"])
        found.append(_search(of_length, asking, Hashing(size["rows"], size["length"], size["longest"]), k, aim))
    ranked = _ranked(reduce(DataFrame.unionByName, found)).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score")


def _ranked(pairs: DataFrame) -> DataFrame:
    """Pairs with their ``rank``. One that several tables found has the same score in each and counts once."""
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return pairs.groupBy("query", "id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order))


def _count_codes(rows: DataFrame, column: str, codes: int) -> np.ndarray:
    """How often each bucket occurs in lists of buckets; their number is fixed."""
    counts = np.zeros(codes, np.int64)
    for row in rows.select(F.explode(column).alias("code")).groupBy("code").count().collect():
        counts[row["code"]] = row["count"]
    return counts


def _share(hashed: DataFrame, queries: DataFrame, hashing: Hashing, k: int, aim: float) -> int:
    """How many rows of a table must be seen to find ``aim`` of the true neighbours of some queries."""
    tried = queries.orderBy(F.xxhash64("id"), "id").limit(TRIED).collect()
    if not tried:
        return 0
    ids, vectors = np.array([r["id"] for r in tried]), np.array([r["vector"] for r in tried], np.float64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                query, row, score = best_of(vectors, ids, _matrix(batch.column("vector")), batch.column("id").to_numpy(), k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query), batch.column("codes").take(pa.array(row)), pa.array(score)], names=["query", "codes", "score"]
                )

    near = hashed.mapInArrow(scan, "query long, codes array<long>, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
    near = near.withColumn("place", place).where(F.col("place") <= k).select("query", "codes").collect()
    before = hashing.before(vectors)
    needed = sorted(int(before[r["query"], r["codes"]].min()) for r in near)
    return needed[int(aim * (len(needed) - 1))] if needed else 0


def _search(index: DataFrame, queries: DataFrame, hashing: Hashing, k: int, aim: float) -> DataFrame:
    """``(query, id, score)`` of the best rows in the buckets that a query visits, for vectors of one length."""

    def hash_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes = hashing.codes(_matrix(batch.column("vector")))
                starts = pa.array(np.arange(0, codes.size + 1, TABLES), pa.int32())
                lists = pa.ListArray.from_arrays(starts, pa.array(codes.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=["id", "vector", "codes"])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, STRIP_QUERIES):
                batch = whole.slice(start, STRIP_QUERIES)
                before, full, lists = hashing.before(_matrix(batch.column("vector"))), hashing.held.ravel() > 0, []
                for visited in (before == 0, (before > 0) & (before <= enough)):
                    starts = pa.array(np.concatenate([[0], np.cumsum((visited & full).sum(axis=1))]), pa.int32())
                    lists.append(pa.ListArray.from_arrays(starts, pa.array(np.nonzero(visited & full)[1])))
                yield pa.RecordBatch.from_arrays([*batch.columns, *lists], names=["id", "vector", "first", "codes"])

    schema = index.select("*", F.array(F.lit(0).cast("long")).alias("codes")).schema
    hashed = written(index.mapInArrow(hash_rows, schema), "hashed")
    codes = TABLES * hashing.buckets
    hashing.held = _count_codes(hashed, "codes", codes).reshape(TABLES, -1)
    # Buckets are visited at least until they hold k rows beside the query's own.
    enough = max(_share(hashed, queries, hashing, k, aim), k)
    both = hashed.select("id", "vector", F.col("codes").alias("first"), "codes").schema
    probes = written(queries.mapInArrow(visit, both), "probes")
    lowest = F.lit(float(np.finfo(float).min))
    first = probes.select("id", "vector", F.col("first").alias("codes"), lowest.alias("floor"))
    likeliest = written(_meet(hashed, hashing, first, k), "likeliest")
    floors = _ranked(likeliest).where(F.col("rank") == k).select(F.col("query").alias("id"), F.col("score").alias("floor"))
    others = probes.drop("first").join(floors, "id", "left").withColumn("floor", F.coalesce("floor", lowest))
    return likeliest.unionByName(_meet(hashed, hashing, others, k))


def _meet(hashed: DataFrame, hashing: Hashing, probes: DataFrame, k: int) -> DataFrame:
    """``(query, id, score)`` of the best rows of each bucket in ``codes``, for ``probes(id, vector, codes, floor)``."""

    def blocks(counts: np.ndarray) -> Column:
        split = np.ceil(counts / BLOCK_ROWS).astype(int)
        crowded = [x for code in np.flatnonzero(split > 1) for x in (F.lit(int(code)), F.lit(int(split[code])))]
        return F.coalesce(F.create_map(*crowded)[F.col("code")], F.lit(1)) if crowded else F.lit(1)

    def placed(rows: DataFrame, asks: bool) -> DataFrame:
        """Each row in its own block of a bucket, against every block of the other side."""
        own, other = (asking, holding) if asks else (holding, asking)
        floor = F.col("floor") if asks else F.lit(0.0).alias("floor")
        rows = rows.select("id", "vector", floor, F.explode("codes").alias("code"))
        rows = rows.select("*", F.pmod(F.xxhash64("id"), own).alias("own"), F.explode(F.sequence(F.lit(0), other - 1)).alias("other"))
        mine, theirs = F.col("own").cast("int"), F.col("other").cast("int")
        sides = (mine, theirs) if asks else (theirs, mine)
        return rows.select("id", "vector", "floor", F.lit(asks).alias("asks"), "code", sides[0].alias("q"), sides[1].alias("r"))

    holding, asking = blocks(hashing.held.ravel()), blocks(_count_codes(probes, "codes", hashing.held.size))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        asks = group.column("asks").to_numpy()
        ids, vectors = group.column("id").to_numpy(), _matrix(group.column("vector").combine_chunks())
        if asks.all() or not asks.any():
            return pa.table({"query": ids[:0], "id": ids[:0], "score": np.zeros(0)})
        floor = group.column("floor").to_numpy()[asks]
        query, row, score = best_of(vectors[asks], ids[asks], vectors[~asks], ids[~asks], k, floor)
        return pa.table({"query": ids[asks][query], "id": ids[~asks][row], "score": score})

    meeting = placed(hashed, False).unionByName(placed(probes, True))
    return meeting.groupBy("code", "q", "r").applyInArrow(compare, "query long, id long, score double")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
