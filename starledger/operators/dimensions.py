"""Dimension and bridge builders of the star schema.

Each builder is a pure function from DataFrames to a lazy DataFrame; none
runs an action. Derived dimensions are distinct projections of a feed, which
Spark computes as a partial (map-side) aggregation followed by one shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.calendar import as_date, event_date
from starledger.functions.keys import currency_key

# Default calendar: 1,999 days from 2019-01-02 to 2024-06-22. date_id counts
# days since the anchor 2019-01-01, which itself is not in the calendar.
CALENDAR_ANCHOR = dt.date(2019, 1, 1)
CALENDAR_START = dt.date(2019, 1, 2)
CALENDAR_END = dt.date(2024, 6, 22)


def dim_date(
    spark: SparkSession,
    start: str | dt.date = CALENDAR_START,
    end: str | dt.date = CALENDAR_END,
    anchor: str | dt.date = CALENDAR_ANCHOR,
) -> DataFrame:
    """Calendar dimension, one row per day from ``start`` to ``end`` inclusive.

    ``date_id`` is the number of days since ``anchor``, so ids stay stable
    when the range changes. ``weekday`` runs Sunday = 1 to Saturday = 7.
    The row count is fixed by the parameters, never by data.
    """
    start, end, anchor = as_date(start), as_date(end), as_date(anchor)
    first, last = (start - anchor).days, (end - anchor).days
    day = F.date_add(F.lit(anchor), F.col("id").cast("int"))
    return spark.range(first, last + 1, numPartitions=1).select(
        F.col("id").cast("int").alias("date_id"),
        day.alias("calendar_date"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.dayofweek(day).alias("weekday"),
    )


def dim_users(users: DataFrame) -> DataFrame:
    """Distinct account ids, exact text; a null id survives as one row."""
    return users.select("user_id").distinct()


def dim_user_levels(user_levels: DataFrame) -> DataFrame:
    """Distinct level events with their effective date; nulls compare equal
    and no row is dropped for them."""
    return (
        user_levels.select("user_id", "jurisdiction", "level", "event_timestamp")
        .distinct()
        .withColumn("effective_date", event_date("event_timestamp"))
    )


def dim_products(products: DataFrame) -> DataFrame:
    """Product catalogue with ``launch_date`` parsed from ISO text."""
    return products.select(
        "product_id",
        "product_name",
        "product_type",
        "availability",
        F.to_date("launch_date").alias("launch_date"),
    )


def dim_jurisdictions(jurisdictions: DataFrame) -> DataFrame:
    """Catalogue of regulated entities, copied unchanged."""
    return jurisdictions.select("jurisdiction_id", "country_code", "jurisdiction_name", "currency", "regulatory_info")


def dim_currencies(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Every non-null currency code of either money feed, any status, with
    its stable key. Codes are exact text: 'USD', 'usd' and '' all count."""
    codes = (
        deposits.select(F.col("currency").alias("currency_code"))
        .unionByName(withdrawals.select(F.col("currency").alias("currency_code")))
        .where(F.col("currency_code").isNotNull())
        .distinct()
    )
    return codes.select(currency_key("currency_code").alias("currency_id"), "currency_code")


def product_jurisdiction(products: DataFrame, jurisdictions: DataFrame) -> DataFrame:
    """Product-to-jurisdiction bridge from each product's availability list.

    Items are split on commas, trimmed and upper-cased; empty items, codes
    with no jurisdiction and repeated codes fall away. The bridge is dated
    by the product's launch.
    """
    items = (
        products.select(
            "product_id",
            F.to_date("launch_date").alias("availability_date"),
            F.explode(F.split(F.col("availability"), ",")).alias("item"),
        )
        .select("product_id", "availability_date", F.upper(F.trim("item")).alias("country_code"))
        .where(F.col("country_code") != "")
    )
    codes = jurisdictions.select("jurisdiction_id", "country_code")
    return (
        items.join(codes, "country_code")
        .select("product_id", "jurisdiction_id", "availability_date")
        .distinct()
    )


# Expected answers in SQL over the raw feeds (DuckDB dialect), used by tests.

# The currency key in SQL: first 15 hex digits of md5(code) as a number.
CURRENCY_KEY_SQL = "CAST(('0x' || substr(md5({code}), 1, 15)) AS BIGINT)"

DIM_USERS_SQL = "SELECT DISTINCT user_id FROM users"

DIM_USER_LEVELS_SQL = """
SELECT DISTINCT user_id, jurisdiction, level, event_timestamp,
       CAST(event_timestamp AS DATE) AS effective_date
FROM user_levels
"""

DIM_PRODUCTS_SQL = """
SELECT product_id, product_name, product_type, availability, CAST(launch_date AS DATE) AS launch_date
FROM products
"""

DIM_JURISDICTIONS_SQL = """
SELECT jurisdiction_id, country_code, jurisdiction_name, currency, regulatory_info FROM jurisdictions
"""

DIM_CURRENCIES_SQL = f"""
SELECT {CURRENCY_KEY_SQL.format(code="currency_code")} AS currency_id, currency_code
FROM (SELECT currency AS currency_code FROM deposits
      UNION SELECT currency FROM withdrawals) c
WHERE currency_code IS NOT NULL
"""

PRODUCT_JURISDICTION_SQL = """
WITH items AS (
  SELECT product_id, CAST(launch_date AS DATE) AS availability_date, upper(trim(item)) AS code
  FROM (SELECT product_id, launch_date, unnest(string_split(availability, ',')) AS item FROM products) p
)
SELECT DISTINCT i.product_id, j.jurisdiction_id, i.availability_date
FROM items i JOIN jurisdictions j ON j.country_code = i.code
WHERE i.code <> ''
"""
