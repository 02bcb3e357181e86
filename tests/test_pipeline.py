"""The daily star ETL, the daily refresh and the merge-maintained level table."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edge_data import edge_feeds, write_edge_tables
from helpers import bag_difference, data_dir
from starledger.operators import history
from starledger.plans import level_history, star

EXPECTED_COUNTS = {
    "DimDate": 1999,
    "DimUsers": 5,
    "DimUserLevels": 8,
    "DimProducts": 4,
    "DimJurisdictions": 2,
    "DimCurrencies": 4,
    "ProductJurisdiction": 4,
    "FactDeposits": 8,
    "FactWithdrawals": 2,
    "FactUserActivity": 19,
}


@pytest.fixture()
def drop(spark, workdir):
    folder = f"{workdir}/in"
    write_edge_tables(spark, folder)
    return folder


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_build_star_writes_and_registers_ten_tables(spark, drop, workdir, fmt):
    out = f"{workdir}/out"
    counts = {r.table_name: r.row_count for r in star.build_star(spark, drop, out, "2024-01-31", fmt).collect()}
    assert counts == EXPECTED_COUNTS
    assert star.snapshot_state(spark, out, "2024-01-31") == "complete"
    assert os.path.isdir(f"{out}/2024/1/31/FactDeposits")
    assert spark.sql("SELECT COUNT(*) AS n FROM FactUserActivity").first().n == 19
    # Keys agree between the currency dimension and the facts.
    orphans = spark.sql(
        "SELECT COUNT(*) AS n FROM FactDeposits f LEFT ANTI JOIN DimCurrencies c "
        "ON f.currency_id = c.currency_id WHERE f.currency_id IS NOT NULL"
    ).first().n
    assert orphans == 0
    again = {r.table_name: r.row_count for r in star.build_star(spark, drop, out, "2024-01-31", fmt).collect()}
    assert again == EXPECTED_COUNTS


def test_missing_feed_fails_before_writing(spark, workdir):
    out = f"{workdir}/out"
    with pytest.raises(Exception):
        star.build_star(spark, f"{workdir}/nothing", out, "2024-01-31")
    assert not os.path.exists(out)


def test_incomplete_snapshot_is_rejected(spark, drop, workdir):
    out = f"{workdir}/out"
    star.build_star(spark, drop, out, "2024-01-31")
    # A run stopped after marking the snapshot as building.
    star.set_status(spark, star.snapshot_folder(out, "2024-01-31"), dt.date(2024, 1, 31), "building", "x")
    tables = star.build_tables(spark, edge_feeds(spark), star.load_catalogues(spark, drop))
    with pytest.raises(star.SnapshotIncomplete):
        star.read_snapshot(spark, tables, out, "2024-01-31")


def test_daily_refresh_touches_only_listed_dates(spark, workdir):
    root = f"{workdir}/in"
    for day in ("2024-01-10", "2024-01-31"):
        write_edge_tables(spark, f"{root}/full/2024/1/{int(day[-2:])}")
    out = f"{workdir}/out"
    star.daily_refresh(spark, root, out, ["2024-01-10"]).collect()
    before = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(f"{out}/2024/1/10") for f in fs}
    result = star.daily_refresh(spark, root, out, ["2024-01-31", "2024-01-31"]).collect()
    assert len(result) == 10 and {r.logical_date for r in result} == {dt.date(2024, 1, 31)}
    after = {f: os.path.getmtime(os.path.join(dp, f)) for dp, _, fs in os.walk(f"{out}/2024/1/10") for f in fs}
    assert before == after
    assert star.snapshot_state(spark, out, "2024-01-31") == "complete"


def test_level_merge_in_any_order_equals_batch_intervals(spark, workdir):
    levels = edge_feeds(spark).user_levels
    rows = levels.collect()
    random.Random(3).shuffle(rows)
    batches = [spark.createDataFrame(rows[i::4], levels.schema) for i in range(4)]
    path = f"{workdir}/levels"
    expected = history.user_level_intervals(levels).collect()
    assert bag_difference(level_history.merge_level_batches(spark, path, batches).collect(), expected) is None
    assert bag_difference(level_history.merge_level_batches(spark, path, batches[1:2]).collect(), expected) is None


def test_interval_law_on_dirty_levels(spark):
    levels = spark.read.parquet(f"{data_dir('odd')}/user_levels.parquet")
    iv = history.user_level_intervals(levels)
    w = F.lead("valid_from").over(Window.partitionBy("user_id", "jurisdiction").orderBy("valid_from"))
    broken = iv.withColumn("_next", w).where(
        (F.col("_next").isNotNull() & (F.col("valid_to") != F.col("_next")))
        | (F.col("_next").isNull() & F.col("valid_to").isNotNull())
        | (F.col("valid_to") <= F.col("valid_from"))
    )
    assert broken.count() == 0


def test_facts_are_sorted_by_day_or_partitioned(spark, drop, workdir):
    import glob

    out = f"{workdir}/out"
    star.build_star(spark, drop, out, "2024-01-31").collect()
    for f in glob.glob(f"{out}/2024/1/31/FactDeposits/*.parquet"):
        days = [r.deposit_date for r in spark.read.parquet(f).collect()]
        assert days == sorted(days, key=lambda d: (d is not None, d))
    for f in glob.glob(f"{out}/2024/1/31/FactUserActivity/*.parquet"):
        times = [r.event_timestamp for r in spark.read.parquet(f).collect()]
        assert times == sorted(times, key=lambda t: (t is not None, t))
    parted = f"{workdir}/parted"
    counts = star.build_star(spark, drop, parted, "2024-01-31", partition_facts=True).collect()
    assert {r.table_name: r.row_count for r in counts} == EXPECTED_COUNTS
    assert glob.glob(f"{parted}/2024/1/31/FactDeposits/deposit_date=2024-01-01")


def test_facts_are_sorted_before_their_columns_are_computed(spark, drop):
    feeds, catalogues = star.load_feeds(spark, drop), star.load_catalogues(spark, drop)
    plain, tables = (star.build_tables(spark, feeds, catalogues, sort_facts=x) for x in (False, True))
    for name in star.FACT_PARTITIONS:
        assert bag_difference(tables[name].collect(), plain[name].collect()) is None
    # The currency key is computed above the sort, which holds the feed's own columns.
    above, _, below = tables["FactDeposits"]._jdf.queryExecution().optimizedPlan().toString().partition("Sort [")
    assert "md5" in above and below and "md5" not in below
