"""Very long histories, very busy accounts and very many copies give the same
rows as small ones. The rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edge_data import edge_feeds
from helpers import bag_difference, data_dir
from starledger import schemas
from starledger.operators import facts, history, skew
from starledger.plans import analytics as qa


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_long_history_links_every_event(spark, reuse):
    # 20,000 changes of one account over 200 days, with gaps of whole days.
    minutes = F.col("id") * 13 + F.floor(F.col("id") / 100) * 1440
    long = spark.range(20_000).select(
        F.lit("busy").alias("user_id"),
        F.lit("MX").alias("jurisdiction"),
        (F.col("id") % 3).cast("int").alias("level"),
        (F.lit(dt.datetime(2023, 1, 1)).cast("timestamp") + F.make_dt_interval(mins=minutes.cast("int"))).cast("timestamp_ntz").alias("event_timestamp"),
    )
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        got = history.user_level_intervals(long).select("valid_from", "valid_to").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    times = sorted(r.event_timestamp for r in long.select("event_timestamp").collect())
    assert sorted(got, key=lambda r: r.valid_from) == list(zip(times, [*times[1:], None]))


def test_intervals_equal_a_plain_window(spark):
    events = history.level_events(spark.read.parquet(f"{data_dir('odd')}/user_levels.parquet"))
    order = Window.partitionBy("user_id", "jurisdiction").orderBy("event_timestamp", "level")
    plain = events.select(
        "user_id", "jurisdiction", "level", F.col("event_timestamp").alias("valid_from"), F.lead("event_timestamp").over(order).alias("valid_to")
    ).where("valid_to is null or valid_to <> valid_from")
    assert bag_difference(history.user_level_intervals(events).collect(), plain.collect()) is None


def test_long_histories_are_linked_like_short_ones(spark):
    events = edge_feeds(spark).user_levels
    expected = history.user_level_intervals(events).collect()
    for rows in (0, 2):
        assert bag_difference(history.user_level_intervals(events, history_rows=rows).collect(), expected) is None


def test_asof_join_keeps_a_large_group_of_copies(spark):
    folder = data_dir("odd")
    deposits = facts.fact_deposits(spark.read.parquet(f"{folder}/deposits.parquet"))
    intervals = history.user_level_intervals(spark.read.parquet(f"{folder}/user_levels.parquet"))
    account = intervals.where("valid_to IS NULL").first()
    held = intervals.where((F.col("user_id") == account.user_id) & F.col("valid_to").isNull()).count()
    copy = (account.user_id, dt.datetime(2030, 1, 1), Decimal("1.5"), "USD", "complete")
    extra = facts.fact_deposits(spark.createDataFrame([copy] * 4000, schemas.TRANSACTIONS))
    before = qa.deposit_level_asof(deposits, intervals).count()
    assert qa.deposit_level_asof(deposits.unionByName(extra), intervals).count() == before + 4000 * held


def test_expand_copies_leaves_single_rows_in_their_tasks(spark):
    rows = spark.range(0, 90, 1, 7).select("id", F.spark_partition_id().alias("task"), F.lit(1).cast("long").alias("_copies"))
    out = skew.expand_copies(rows).select("id", "_occurrence", "task", F.spark_partition_id().alias("now")).collect()
    assert sorted(r.id for r in out) == list(range(90))
    assert all(r.task == r.now and r._occurrence == 1 for r in out)


def test_expand_copies_spreads_a_large_group(spark):
    rows = spark.createDataFrame([("x", 10_000), ("y", 3), ("z", 1)], "k string, _copies long")
    out = skew.expand_copies(rows, per_task=700)
    got = out.groupBy("k").agg(F.count("*").alias("n"), F.min("_occurrence").alias("lo"), F.max("_occurrence").alias("hi"))
    assert {(r.k, r.n, r.lo, r.hi) for r in got.collect()} == {("x", 10_000, 1, 10_000), ("y", 3, 1, 3), ("z", 1, 1, 1)}
    assert out.where("k = 'x'").select("_occurrence").distinct().count() == 10_000
    assert out.where("k = 'x'").select(F.spark_partition_id()).distinct().count() > 1


def test_shared_country_code_counts_a_deposit_once(spark):
    deposit = [("a", dt.datetime(2024, 1, 5), Decimal("2"), "USD", "complete")] * 2
    deposits = facts.fact_deposits(spark.createDataFrame(deposit, schemas.TRANSACTIONS))
    levels = spark.createDataFrame([("a", "US", 1, dt.datetime(2024, 1, 1))], schemas.USER_LEVELS)
    codes = spark.createDataFrame([(1, "US", "One", "USD", ""), (2, "US", "Two", "USD", "")], schemas.JURISDICTIONS)
    rows = qa.local_currency_deposits(deposits, history.user_level_intervals(levels), codes).collect()
    assert [(r.deposit_count, r.total_amount) for r in rows] == [(2, Decimal("4"))]
