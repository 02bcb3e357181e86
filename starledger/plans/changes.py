"""What a table, or every table of the star, gained and lost between two snapshots.

Full extracts replace each other daily, so a correction at the source shows
only as a difference between them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.operators.skew import expand_copies
from starledger.plans.star import STAR_TABLES, SnapshotIncomplete, snapshot_folder, snapshot_state
from starledger.session import scratch_dir
from starledger.sources.sinks import read_partitioned, save_table


def row_changes(before: DataFrame, after: DataFrame, work_path: str | None = None) -> DataFrame:
    """The rows of both tables that don't pair up, with ``change`` 'added' or 'removed'.

    Whole rows are compared, by column name, and nulls are equal. A row that
    ``before`` holds three times and ``after`` once was removed twice. Both
    directions come from one aggregation, which counts copies before the shuffle.

    Rows with few and with many copies are taken from its result separately. With
    ``work_path``, a new folder that all executors share, the changed rows are
    stored there, once each, so that both tables are compared only once.
    """
    columns = before.columns
    steps = before.withColumn("_step", F.lit(-1)).unionByName(after.withColumn("_step", F.lit(1)))
    net = steps.groupBy(*columns).agg(F.sum("_step").alias("_net")).where("_net <> 0")
    change = F.when(F.col("_net") > 0, "added").otherwise("removed").alias("change")
    changed = net.select(*columns, change, F.abs("_net").alias("_copies"))
    if work_path:
        changed = changed.sparkSession.read.schema(changed.schema).parquet(save_table(changed, work_path))
    return expand_copies(changed).drop("_occurrence")


def _stored_table(spark: SparkSession, output_root: str, logical_date: str | dt.date, name: str) -> DataFrame:
    return spark.read.parquet(f"{snapshot_folder(output_root, logical_date)}/{name}")


def star_changes(
    spark: SparkSession, output_root: str, earlier: str | dt.date, later: str | dt.date, changes_root: str
) -> DataFrame:
    """Compare two stored snapshots (Parquet) of the star.

    Writes the rows of each table that came and went to
    ``<changes_root>/<table>/change=added`` and ``change=removed``, and returns
    one row per table with its row counts before and after and the number of
    rows written. Fails if either snapshot is not complete.
    """
    for day in (earlier, later):
        if snapshot_state(spark, output_root, day) != "complete":
            raise SnapshotIncomplete(f"snapshot of {day} under {output_root} is not complete")

    work = scratch_dir(spark, "star_changes")

    def compare(name: str) -> DataFrame:
        before, after = (_stored_table(spark, output_root, day, name) for day in (earlier, later))
        changes = row_changes(before, after, f"{work}/{name}")
        path = f"{changes_root}/{name}"
        # One write for both folders would have to sort the rows by folder first.
        for change in ("added", "removed"):
            save_table(changes.where(F.col("change") == change).drop("change"), f"{path}/change={change}")
        written = read_partitioned(spark, path, T.StructType([T.StructField("change", T.StringType())]))
        rows = [before.select(F.lit("before").alias("part")), after.select(F.lit("after")), written.select("change")]
        count = lambda part: F.count_if(F.col("part") == part)
        return reduce(DataFrame.union, rows).agg(
            F.lit(name).alias("table_name"),
            count("before").alias("rows_before"),
            count("added").alias("rows_added"),
            count("removed").alias("rows_removed"),
            count("after").alias("rows_after"),
        )

    with ThreadPoolExecutor(max_workers=4) as pool:
        return reduce(DataFrame.unionByName, pool.map(compare, STAR_TABLES))
