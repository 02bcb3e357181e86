"""Declared schemas of the raw feeds, the catalogues and the star tables.

Feeds are read with these schemas and bound by column name, never by
position and never through a type-inference pass over the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Money amounts arrive with up to 8 decimals (crypto) and values near 1e9.
AMOUNT_TYPE = T.DecimalType(20, 8)

USERS = T.StructType([T.StructField("user_id", T.StringType())])

USER_LEVELS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("jurisdiction", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("amount", AMOUNT_TYPE),
        T.StructField("currency", T.StringType()),
        T.StructField("tx_status", T.StringType()),
    ]
)

LOGIN_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("product_type", T.StringType()),
        T.StructField("availability", T.StringType()),
        T.StructField("launch_date", T.StringType()),
    ]
)

JURISDICTIONS = T.StructType(
    [
        T.StructField("jurisdiction_id", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("jurisdiction_name", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("regulatory_info", T.StringType()),
    ]
)

EXCHANGE_RATES = T.StructType(
    [
        T.StructField("rate_id", T.LongType()),
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("usd_rate", T.DecimalType(18, 10)),
    ]
)

PRODUCT_AVAILABILITY = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("change_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

# The five raw feeds in load order.
FEEDS: dict[str, T.StructType] = {
    "users": USERS,
    "user_levels": USER_LEVELS,
    "deposits": TRANSACTIONS,
    "withdrawals": TRANSACTIONS,
    "login_events": LOGIN_EVENTS,
}

# The two catalogues, which never grow with the feeds.
CATALOGUES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "jurisdictions": JURISDICTIONS,
}

ALL_INPUTS: dict[str, T.StructType] = {
    **FEEDS,
    **CATALOGUES,
    "exchange_rates": EXCHANGE_RATES,
    "product_availability": PRODUCT_AVAILABILITY,
}


def ddl(schema: T.StructType) -> str:
    """Render a schema as a DDL string, e.g. for ``applyInPandas`` outputs."""
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
