"""Load and data-quality reports over the raw feeds.

Reports count; they never change or remove rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators import dimensions as dims
from starledger.operators import facts
from starledger.sources.readers import Feeds

QUALITY_FEEDS = ("user_levels", "deposits", "withdrawals", "login_events")


def load_report(feeds: Feeds) -> DataFrame:
    """Rows loaded per feed, as one lazy union of five counts (one job)."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("feed_name"), "row_count")
        for name, df in feeds.items()
    ]
    return reduce(DataFrame.unionByName, counts)


LOAD_FEEDS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feed_name, COUNT(*) AS row_count FROM {name}"
    for name in ("users", "user_levels", "deposits", "withdrawals", "login_events")
)


def _feed_quality(name: str, feed: DataFrame, known: DataFrame) -> DataFrame:
    """Quality counts of one feed in one scan.

    Identical rows are collapsed with their multiplicity, then folded to one
    row per account (both partial aggregations, so repeats and a hot account
    shrink map-side). Only then is each account looked up among the known
    ids, with a left join that Catalyst keeps above the aggregations; a final
    global aggregate sums the per-account counts.
    """
    grouped = feed.groupBy(*feed.columns).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_account = grouped.groupBy("user_id").agg(
        F.sum(n).alias("_rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.sum(F.when(F.col("event_timestamp").isNull(), n).otherwise(0)).alias("_null_time"),
    )
    flagged = per_account.join(known.withColumn("_known", F.lit(True)), "user_id", "left")
    rows = F.col("_rows")
    unknown = F.col("user_id").isNotNull() & F.col("_known").isNull()
    return flagged.agg(
        F.sum(rows).alias("row_count"),
        F.sum(F.when(F.col("user_id").isNull(), rows).otherwise(0)).alias("null_user_rows"),
        F.sum("_null_time").alias("null_time_rows"),
        (F.sum(rows) - F.sum("_distinct")).alias("repeated_rows"),
        F.sum(F.when(unknown, rows).otherwise(0)).alias("unknown_user_rows"),
    ).select(
        F.lit(name).alias("feed_name"),
        *[
            F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m)
            for m in ("row_count", "null_user_rows", "null_time_rows", "repeated_rows", "unknown_user_rows")
        ],
    )


def feed_quality_report(feeds: Feeds) -> DataFrame:
    """Per feed: rows, rows without account or time, exact repeats (rows
    minus distinct rows, nulls equal) and rows naming accounts absent from
    the users extract (exact text)."""
    known = feeds.users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    parts = [_feed_quality(name, getattr(feeds, name), known) for name in QUALITY_FEEDS]
    return reduce(DataFrame.unionByName, parts)


FEED_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feed_name,
       COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_user_rows,
       COUNT(*) FILTER (WHERE event_timestamp IS NULL) AS null_time_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name}) d) AS repeated_rows,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN
         (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS unknown_user_rows
FROM {name}"""
    for name in QUALITY_FEEDS
)


# Foreign keys of the star: the column, and the dimension column it refers to.
FOREIGN_KEYS = {
    ("FactDeposits", "user_id"): ("DimUsers", "user_id"),
    ("FactDeposits", "deposit_date"): ("DimDate", "calendar_date"),
    ("FactDeposits", "currency_id"): ("DimCurrencies", "currency_id"),
    ("FactWithdrawals", "user_id"): ("DimUsers", "user_id"),
    ("FactWithdrawals", "withdrawal_date"): ("DimDate", "calendar_date"),
    ("FactWithdrawals", "currency_id"): ("DimCurrencies", "currency_id"),
    ("FactUserActivity", "user_id"): ("DimUsers", "user_id"),
    ("FactUserActivity", "activity_date"): ("DimDate", "calendar_date"),
    ("FactUserActivity", "currency_id"): ("DimCurrencies", "currency_id"),
    ("DimUserLevels", "user_id"): ("DimUsers", "user_id"),
    ("DimUserLevels", "effective_date"): ("DimDate", "calendar_date"),
    ("ProductJurisdiction", "product_id"): ("DimProducts", "product_id"),
    ("ProductJurisdiction", "jurisdiction_id"): ("DimJurisdictions", "jurisdiction_id"),
}


def star_integrity_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per foreign key of the star: rows, rows without the key, and rows (and
    distinct values) that the dimension lacks.

    Rows are counted per key value before the lookup, so an account with very
    many of them costs no more than any other.
    """
    reports = []
    for (table, column), (dimension, key) in FOREIGN_KEYS.items():
        known = tables[dimension].select(F.col(key).alias("_key")).dropna().distinct().withColumn("_known", F.lit(True))
        values = tables[table].groupBy(F.col(column).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
        orphan = F.col("_key").isNotNull() & F.col("_known").isNull()
        rows = F.col("_rows")
        counts = {
            "row_count": F.sum(rows),
            "null_rows": F.sum(F.when(F.col("_key").isNull(), rows)),
            "orphan_rows": F.sum(F.when(orphan, rows)),
            "orphan_keys": F.count_if(orphan),
        }
        report = values.join(known, "_key", "left").agg(*[F.coalesce(c, F.lit(0)).alias(n) for n, c in counts.items()])
        reports.append(report.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *counts))
    return reduce(DataFrame.unionByName, reports)


_STAR_SQL = {
    "DimUsers": dims.DIM_USERS_SQL,
    "DimUserLevels": dims.DIM_USER_LEVELS_SQL,
    "DimProducts": dims.DIM_PRODUCTS_SQL,
    "DimJurisdictions": dims.DIM_JURISDICTIONS_SQL,
    "DimCurrencies": dims.DIM_CURRENCIES_SQL,
    "ProductJurisdiction": dims.PRODUCT_JURISDICTION_SQL,
    "FactDeposits": facts.FACT_DEPOSITS_SQL,
    "FactWithdrawals": facts.FACT_WITHDRAWALS_SQL,
    "FactUserActivity": facts.FACT_USER_ACTIVITY_SQL,
    "DimDate": f"""SELECT CAST(x AS DATE) AS calendar_date
FROM range(TIMESTAMP '{dims.CALENDAR_START}', TIMESTAMP '{dims.CALENDAR_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) r(x)""",
}

STAR_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE t.{column} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE t.{column} IS NOT NULL AND k.{key} IS NULL) AS orphan_rows,
       COUNT(DISTINCT t.{column}) FILTER (WHERE k.{key} IS NULL) AS orphan_keys
FROM ({_STAR_SQL[table]}) t LEFT JOIN (SELECT DISTINCT {key} FROM ({_STAR_SQL[dimension]}) d) k ON k.{key} = t.{column}"""
    for (table, column), (dimension, key) in FOREIGN_KEYS.items()
)


def table_profiles(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct rows (nulls compare equal) and null cells."""
    profiles = []
    for name, df in tables.items():
        nulls = sum((F.col(c).isNull().cast("bigint") for c in df.columns), F.lit(0).cast("bigint"))
        repeats = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))
        profile = repeats.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.coalesce(F.sum(F.col("_rows") * nulls), F.lit(0)).alias("null_values"),
        )
        profiles.append(profile.select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)
