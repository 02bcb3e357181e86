"""Distinct active accounts in any range of days, from small daily summaries.

A summary is a sketch of a day's accounts that can be merged with others, so an
account active on several days counts once. Summaries lie in one folder per
day. Merging the same rows in again changes nothing, so late rows and repeated
runs are harmless.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starledger.functions.calendar import as_date, event_date
from starledger.sources.missing import is_missing_path
from starledger.sources.sinks import save_table

# A sketch has 2^14 registers: a standard error of 0.8 % and at most 16 KB a day.
SKETCH_BITS = 14
SUMMARY_SCHEMA = "accounts binary, activity_date date"


def rolling_ranges(first_day: str | dt.date, last_day: str | dt.date, lengths: Iterable[int]) -> list[tuple[dt.date, dt.date]]:
    """For each day from ``first_day`` to ``last_day`` the ranges of the given lengths that end on it."""
    first, last = as_date(first_day), as_date(last_day)
    ends = [first + dt.timedelta(days=k) for k in range((last - first).days + 1)]
    return [(end - dt.timedelta(days=n - 1), end) for n in lengths for end in ends]


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The stored summaries, one row per day; none if nothing is stored yet."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], SUMMARY_SCHEMA)
        raise


def add_to_summaries(spark: SparkSession, feeds: Iterable[DataFrame], path: str) -> None:
    """Merge the rows of ``feeds`` into the summaries at ``path``.

    Only summaries of days that have rows in ``feeds`` are read and replaced.
    """
    parts = []
    for feed in feeds:
        rows = feed.select("user_id", event_date("event_timestamp").alias("activity_date")).dropna()
        parts.append(rows.groupBy("activity_date").agg(F.hll_sketch_agg("user_id", SKETCH_BITS).alias("accounts")))
    new = parts[0]
    for part in parts[1:]:
        new = new.unionByName(part)
    # One small row per day and feed; stored, so that the feeds are read once.
    staged = f"{path}_new"
    save_table(new, staged)
    new = read_summaries(spark, staged)
    days = [r[0] for r in new.select("activity_date").distinct().collect()]
    if not days:
        return
    old = read_summaries(spark, path).where(F.col("activity_date").isin(days))
    merged = old.unionByName(new).groupBy("activity_date").agg(F.hll_union_agg("accounts").alias("accounts"))
    save_table(merged, path, partition_by=["activity_date"], replace="partitions")


def active_users_in_range(spark: SparkSession, path: str, ranges: Iterable[tuple[str | dt.date, str | dt.date]]) -> DataFrame:
    """Estimated distinct active accounts for each range of days, both ends included.

    Only the summaries of days inside a range are read.
    """
    distinct = sorted({(as_date(first), as_date(last)) for first, last in ranges})
    asked = spark.createDataFrame(distinct, "first_day date, last_day date")
    summaries = read_summaries(spark, path)
    if distinct:
        summaries = summaries.where(F.col("activity_date").between(min(r[0] for r in distinct), max(r[1] for r in distinct)))
    within = F.col("activity_date").between(F.col("first_day"), F.col("last_day"))
    merged = asked.join(summaries, within, "left").groupBy("first_day", "last_day").agg(F.hll_union_agg("accounts").alias("all"))
    # A sketch that grew row by row remembers in which order. Merged with itself, it is
    # estimated from its registers alone, so stored parts and one go give the same.
    estimate = F.hll_sketch_estimate(F.hll_union("all", "all"))
    return merged.select("first_day", "last_day", F.coalesce(estimate, F.lit(0)).cast("long").alias("active_users"))
