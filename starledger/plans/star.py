"""The daily star-schema ETL: read the drop, build every table, save them.

A snapshot lives under ``<output>/<year>/<month>/<day>/`` (unpadded) and
holds one folder per table plus a ``_STATUS`` marker. The marker is set to
``building`` before any table is written and to ``complete`` after all of
them, so a stopped run leaves a snapshot that readers reject, and a rerun
replaces it whole. Snapshots of other dates are never touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starledger.functions.calendar import as_date, dated_segment
from starledger.operators.dimensions import (
    dim_currencies,
    dim_date,
    dim_jurisdictions,
    dim_products,
    dim_user_levels,
    dim_users,
    product_jurisdiction,
)
from starledger.operators.facts import fact_deposits, fact_user_activity, fact_withdrawals
from starledger.sources.readers import (
    Catalogues,
    Feeds,
    input_folder,
    load_catalogues,
    load_feeds,
)
from starledger.sources.sinks import check_format, read_partitioned, read_saved, save_table

# The ten tables of a snapshot, in build order.
STAR_TABLES = (
    "DimDate",
    "DimUsers",
    "DimUserLevels",
    "DimProducts",
    "DimJurisdictions",
    "DimCurrencies",
    "ProductJurisdiction",
    "FactDeposits",
    "FactWithdrawals",
    "FactUserActivity",
)

STATUS_MARKER = "_STATUS"

# Facts are stored sorted by their day within files, so a day filter over a
# saved snapshot skips every row group outside that day by its min/max
# statistics; ``partition_facts`` stores them in one folder per day instead
# (directory pruning, at the price of a file per day per writing task).
FACT_PARTITIONS = {
    "FactDeposits": "deposit_date",
    "FactWithdrawals": "withdrawal_date",
    "FactUserActivity": "activity_date",
}


class SnapshotIncomplete(RuntimeError):
    """A snapshot was read before all of its tables were written."""


def build_tables(
    spark: SparkSession, feeds: Feeds, catalogues: Catalogues, sort_facts: bool = False
) -> dict[str, DataFrame]:
    """Every dimension, bridge and fact of the star as lazy DataFrames.

    With ``sort_facts``, each partition of a fact is in order of time. The feeds
    are sorted for that, since their rows are narrower than those of the facts
    and more of them fit into a task's memory.
    """
    events = [feeds.deposits, feeds.withdrawals, feeds.login_events]
    if sort_facts:
        events = [feed.sortWithinPartitions("event_timestamp") for feed in events]
    deposits, withdrawals, _ = events
    return {
        "DimDate": dim_date(spark),
        "DimUsers": dim_users(feeds.users),
        "DimUserLevels": dim_user_levels(feeds.user_levels),
        "DimProducts": dim_products(catalogues.products),
        "DimJurisdictions": dim_jurisdictions(catalogues.jurisdictions),
        "DimCurrencies": dim_currencies(feeds.deposits, feeds.withdrawals),
        "ProductJurisdiction": product_jurisdiction(catalogues.products, catalogues.jurisdictions),
        "FactDeposits": fact_deposits(deposits),
        "FactWithdrawals": fact_withdrawals(withdrawals),
        "FactUserActivity": fact_user_activity(*events),
    }


def snapshot_folder(output_root: str, logical_date: str | dt.date) -> str:
    return f"{output_root.rstrip('/')}/{dated_segment(logical_date)}"


def set_status(spark: SparkSession, folder: str, logical_date: dt.date, state: str, run_id: str | None = None) -> None:
    """Mark a snapshot; readers accept only ``complete`` ones."""
    marker = spark.createDataFrame(
        [(logical_date.isoformat(), state, run_id)], "logical_date string, state string, run_id string"
    )
    marker.coalesce(1).write.mode("overwrite").json(f"{folder}/{STATUS_MARKER}")


def snapshot_state(spark: SparkSession, output_root: str, logical_date: str | dt.date) -> str | None:
    """``complete``, ``building`` or None when no snapshot of that date exists."""
    folder = snapshot_folder(output_root, logical_date)
    try:
        rows = spark.read.schema("logical_date string, state string, run_id string").json(
            f"{folder}/{STATUS_MARKER}"
        ).collect()
    except AnalysisException:
        return None
    return rows[0]["state"] if rows else None


def save_star_table(
    df: DataFrame, folder: str, name: str, fmt: str = "parquet", partition_facts: bool = False, facts_sorted: bool = False
) -> str:
    """Write one table of the snapshot in ``folder``, facts sorted by time or partitioned by their day.

    ``facts_sorted`` says that the partitions of a fact are in order of time already.
    CSV files are compressed: the activity fact repeats both money feeds, and
    days, currency keys and tags make most of its text.
    """
    by_day = [FACT_PARTITIONS[name]] if name in FACT_PARTITIONS else []
    if partition_facts:
        layout = {"partition_by": by_day}
    else:
        layout = {"sort_by": [*by_day, "event_timestamp"] if by_day and not facts_sorted else []}
    return save_table(df, f"{folder}/{name}", fmt, gzip=True, **layout)


def write_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    output_root: str,
    logical_date: str | dt.date,
    fmt: str = "parquet",
    parallel_writes: int = 4,
    partition_facts: bool = False,
    facts_sorted: bool = False,
) -> str:
    """Write all tables of one logical date, marker last; returns the folder.

    The ten writes are independent jobs, submitted together so that small
    dimensions do not wait behind the large facts; the scheduler shares the
    executors among them. Any failed write fails the snapshot, which then
    stays marked ``building``.
    """
    check_format(fmt)
    day = as_date(logical_date)
    folder = snapshot_folder(output_root, day)
    run_id = uuid.uuid4().hex
    set_status(spark, folder, day, "building", run_id)
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        futures = [
            pool.submit(save_star_table, tables[name], folder, name, fmt, partition_facts, facts_sorted)
            for name in STAR_TABLES
        ]
        for future in futures:
            future.result()
    set_status(spark, folder, day, "complete", run_id)
    return folder


def _partitions(name: str, partition_facts: bool) -> list[str]:
    return [FACT_PARTITIONS[name]] if partition_facts and name in FACT_PARTITIONS else []


def read_snapshot(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    output_root: str,
    logical_date: str | dt.date,
    fmt: str = "parquet",
    partition_facts: bool = False,
) -> dict[str, DataFrame]:
    """Read a complete snapshot back with the built tables' schemas."""
    if snapshot_state(spark, output_root, logical_date) != "complete":
        raise SnapshotIncomplete(f"snapshot of {logical_date} under {output_root} is not complete")
    folder = snapshot_folder(output_root, logical_date)
    saved = {}
    for name in STAR_TABLES:
        path, schema = f"{folder}/{name}", tables[name].schema
        if _partitions(name, partition_facts):
            saved[name] = read_partitioned(spark, path, schema, fmt)
        else:
            saved[name] = read_saved(spark, path, schema, fmt)
    return saved


def register_views(tables: dict[str, DataFrame]) -> None:
    """Expose the tables to ``spark.sql`` under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def _row_counts(saved: dict[str, DataFrame]) -> DataFrame:
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in saved.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def build_star(
    spark: SparkSession,
    input_dir: str,
    output_root: str,
    logical_date: str | dt.date,
    fmt: str = "parquet",
    input_format: str = "parquet",
    partition_facts: bool = False,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Build and save the star of one logical date from the drop in ``input_dir``.

    Feeds are read by column name with declared schemas, so a missing feed
    or column fails before anything is written. The saved tables are
    registered as temp views; the result has one row per table with the
    number of rows read back from storage. ``paths`` names the files of inputs
    that aren't called ``<name>.<input_format>``.
    """
    feeds = load_feeds(spark, input_dir, input_format, paths)
    catalogues = load_catalogues(spark, input_dir, input_format, paths)
    in_order = not partition_facts
    tables = build_tables(spark, feeds, catalogues, sort_facts=in_order)
    write_snapshot(
        spark, tables, output_root, logical_date, fmt, partition_facts=partition_facts, facts_sorted=in_order
    )
    saved = read_snapshot(spark, tables, output_root, logical_date, fmt, partition_facts)
    register_views(saved)
    return _row_counts(saved)


def run_daily_etl(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    logical_date: str | dt.date,
    tier: str = "full",
    fmt: str = "parquet",
    input_format: str = "parquet",
    partition_facts: bool = False,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """The daily job: read ``<input_root>/<tier>/<y>/<m>/<d>/`` and save the
    star under ``<output_root>/<y>/<m>/<d>/``."""
    return build_star(
        spark,
        input_folder(input_root, tier, logical_date),
        output_root,
        logical_date,
        fmt,
        input_format,
        partition_facts,
        paths,
    )


def daily_refresh(
    spark: SparkSession,
    input_root: str,
    output_root: str,
    logical_dates: Iterable[str | dt.date],
    tier: str = "full",
    fmt: str = "parquet",
    input_format: str = "parquet",
    partition_facts: bool = False,
    paths: dict[str, str] | None = None,
) -> DataFrame:
    """Rebuild the snapshots of the given dates (each from its own drop),
    leaving other dates untouched. A date listed twice is built once;
    rerunning after a stop replaces the partial snapshot whole."""
    dates = sorted({as_date(d) for d in logical_dates})
    if not dates:
        raise ValueError("daily_refresh needs at least one logical date")
    parts = []
    for day in dates:
        counts = run_daily_etl(spark, input_root, output_root, day, tier, fmt, input_format, partition_facts, paths)
        parts.append(counts.select(F.lit(day).alias("logical_date"), "table_name", "row_count"))
    return reduce(DataFrame.unionByName, parts)
