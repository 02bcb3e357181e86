"""Helpers shared by the corpus operators: reading tables, row keys, written
intermediate results and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of ``folder``, a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shared_path(spark: SparkSession, purpose: str) -> str:
    """A new folder below the checkpoint folder that all executors share."""
    return f"{checkpoint_root(spark)}/corpus/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Cuts the lineage: a lost executor costs only the tasks it was running, and
    the plan above the result starts from files instead of from the source.
    """
    spark = df.sparkSession
    path = shared_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame, purpose: str = "components") -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, longs.

    ``component`` is the smallest node reachable. Each round links every node
    and its larger neighbours to its smallest neighbour, then every node's
    smaller neighbours to the smallest of them; the number of rounds grows
    with the logarithm of the longest path. A node's neighbours are only ever
    reduced to their minimum and joined back, so a node with very many links
    needs no task that holds them all. Each round is written to the shared
    folder, so lineage stays short.
    """
    links = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        purpose,
    )
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        stars = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = stars.groupBy("a").agg(F.min("b").alias("m"))
        small = stars.join(root, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.unionByName(root.select("a", F.col("m").alias("b"))).distinct(), purpose)
        # Finished when every node has one link, and none leads to a node that has a link itself.
        degree = links.groupBy("a").agg(F.count("*").alias("n"))
        chained = links.join(degree.select(F.col("a").alias("b")), "b", "left_semi").select("b")
        if not degree.where("n > 1").select("a").union(chained).take(1):
            break
    members = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("node"), "component").distinct())
