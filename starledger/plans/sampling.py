"""A small tier of the feeds to try the ETL on.

Accounts are sampled, not rows: all feeds keep every row of the same accounts,
so joins on the account lose nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.sources import readers
from starledger.sources.readers import Catalogues, Feeds
from starledger.sources.sinks import read_saved, save_table

DEFAULT_SHARE = 0.01
_HASH_BITS = 53


def in_sample(share: float, account: str = "user_id") -> Column:
    """Whether an account belongs to a sample of ``share`` of all accounts.

    Depends on the account and the share alone, and a larger share keeps the
    accounts of a smaller one. Null counts as an account.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    place = F.shiftrightunsigned(F.xxhash64(F.col(account).isNull(), account), 64 - _HASH_BITS)
    return place < F.lit(round(share * 2**_HASH_BITS))


def rows_per_account(feeds: Feeds) -> DataFrame:
    """One row per account of any feed, with its number of rows in each."""
    counts = [df.groupBy("user_id").agg(F.count("*").alias("n")).withColumn("feed", F.lit(name)) for name, df in feeds.items()]
    of = lambda name: F.coalesce(F.sum(F.when(F.col("feed") == name, F.col("n"))), F.lit(0)).alias(f"{name}_rows")
    return reduce(DataFrame.unionByName, counts).groupBy("user_id").agg(*map(of, schemas.FEEDS))


def estimated_totals(accounts: DataFrame, share: float) -> DataFrame:
    """Rows of each full feed as estimated from a sample, with the standard error.

    ``accounts`` is what :func:`rows_per_account` gives for the sample. The
    error is that of a sample of accounts, so a feed in which few accounts hold
    most rows has a large one.
    """
    per_feed = accounts.select(F.explode(F.create_map(*[x for f in schemas.FEEDS for x in (F.lit(f), F.col(f"{f}_rows"))])).alias("feed", "n"))
    squares = F.sum(F.col("n").cast("double") * F.col("n"))
    return per_feed.groupBy("feed").agg(
        F.sum("n").alias("sampled_rows"),
        (F.sum("n") / share).alias("estimated_rows"),
        (F.sqrt((1 - share) * squares) / share).alias("standard_error"),
    )


def write_sample_tier(
    spark: SparkSession,
    feeds: Feeds,
    catalogues: Catalogues,
    input_root: str,
    logical_date: str | dt.date,
    share: float = DEFAULT_SHARE,
) -> DataFrame:
    """Write the sample tier of one drop as headered CSV, laid out like the full tier.

    The catalogues are copied whole, so the daily ETL runs on the tier as it
    is. Beside the tier, ``<input_root>/sample_report/<date>`` gets the rows
    per account (``accounts``) and the estimated size of each full feed
    (``totals``). Returns the rows per account.
    """
    folder = readers.input_folder(input_root, "sample", logical_date)
    for name, feed in feeds.items():
        save_table(feed.where(in_sample(share)), readers.table_path(folder, name, "csv"), "csv")
    for name in schemas.CATALOGUES:
        save_table(getattr(catalogues, name), readers.table_path(folder, name, "csv"), "csv")
    counted = rows_per_account(readers.load_feeds(spark, folder, "csv"))
    report = readers.input_folder(f"{input_root.rstrip('/')}/sample_report", None, logical_date)
    accounts = read_saved(spark, save_table(counted, f"{report}/accounts"), counted.schema)
    save_table(estimated_totals(accounts, share), f"{report}/totals")
    return accounts
