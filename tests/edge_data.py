"""A small hand-made ledger with known answers: repeats, nulls, a tie, a
downgrade, a second jurisdiction, wrong-case codes and statuses, an account
missing from users and one with withdrawals only. The rows are made up for
the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starledger import schemas
from starledger.sources.readers import Feeds


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


USERS = [("u1",), ("u1",), ("u2",), ("u3",), ("u4",), (None,)]

DEPOSITS = [
    ("u1", ts("2024-01-01 09:00:00"), Decimal("10"), "USD", "complete"),
    ("u1", ts("2024-01-01 09:00:00"), Decimal("10"), "USD", "complete"),
    ("u1", ts("2024-01-01 18:00:00"), Decimal("30"), "MXN", "complete"),
    ("u1", ts("2024-01-10 00:00:00"), Decimal("40"), "USD", "complete"),
    ("u1", ts("2024-01-20 12:00:00"), Decimal("50"), "usd", "complete"),
    ("u1", ts("2024-01-31 23:59:59.999999"), None, None, "complete"),
    ("u2", ts("2024-01-01 10:00:00"), Decimal("100"), "USD", "complete"),
    ("u2", ts("2024-01-02 10:00:00"), Decimal("5"), "USD", "pending"),
    ("u3", ts("2024-01-02 11:00:00"), Decimal("7"), "MXN", "failed"),
    ("u3", ts("2024-01-02 12:00:00"), Decimal("8"), "MXN", "Complete"),
    ("u9", ts("2024-01-10 08:00:00"), Decimal("900"), "MXN", "complete"),
]

WITHDRAWALS = [
    ("u2", ts("2024-01-01 11:00:00"), Decimal("20"), "USD", "complete"),
    ("u4", ts("2024-01-01 12:00:00"), Decimal("0.00000001"), "BTC", "complete"),
    ("u4", ts("2024-01-03 12:00:00"), Decimal("2"), "BTC", "failed"),
]

USER_LEVELS = [
    ("u1", "MX", 2, ts("2023-12-01 00:00:00")),
    ("u1", "MX", 2, ts("2023-12-01 00:00:00")),
    ("u1", "MX", 3, ts("2024-01-10 00:00:00")),
    ("u1", "MX", 2, ts("2024-01-15 00:00:00")),
    ("u2", "MX", 2, ts("2024-01-05 00:00:00")),
    ("u2", "US", 1, ts("2023-12-01 00:00:00")),
    ("u3", "US", 1, ts("2024-01-01 00:00:00")),
    ("u3", "US", 2, ts("2024-01-01 00:00:00")),
    ("u9", "MX", 2, ts("2023-12-01 00:00:00")),
]

LOGIN_EVENTS = [
    ("u1", ts("2023-12-31 23:59:59"), "login"),
    ("u1", ts("2024-01-01 00:00:00"), "login"),
    ("u1", ts("2024-01-31 15:00:00"), "login"),
    ("u2", ts("2024-01-15 08:00:00"), "error"),
    ("u2", ts("2024-02-01 00:00:00"), "login"),
]

PRODUCTS = [
    (1, "Night vault", "Service", "MX,US", "2023-02-14"),
    (2, "Round-up jar", "Payments", "mx, ES,", "2022-09-09"),
    (3, "Tea points", "Reward", "US,US", "2025-11-30"),
    (4, "Unlisted", "Trading", "", "2020-07-07"),
]

JURISDICTIONS = [
    (1, "MX", "Mexico", "MXN", "Made-up text, first"),
    (2, "US", "United States", "USD", "Made-up text, second"),
]


def edge_feeds(spark) -> Feeds:
    return Feeds(
        users=spark.createDataFrame(USERS, schemas.USERS),
        user_levels=spark.createDataFrame(USER_LEVELS, schemas.USER_LEVELS),
        deposits=spark.createDataFrame(DEPOSITS, schemas.TRANSACTIONS),
        withdrawals=spark.createDataFrame(WITHDRAWALS, schemas.TRANSACTIONS),
        login_events=spark.createDataFrame(LOGIN_EVENTS, schemas.LOGIN_EVENTS),
    )


def edge_catalogues(spark):
    return (
        spark.createDataFrame(PRODUCTS, schemas.PRODUCTS),
        spark.createDataFrame(JURISDICTIONS, schemas.JURISDICTIONS),
    )


def write_edge_tables(spark, folder: str) -> None:
    """Write the edge tables as ``<folder>/<name>.parquet``."""
    feeds = edge_feeds(spark)
    for name, df in feeds.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    products, jurisdictions = edge_catalogues(spark)
    products.coalesce(1).write.mode("overwrite").parquet(f"{folder}/products.parquet")
    jurisdictions.coalesce(1).write.mode("overwrite").parquet(f"{folder}/jurisdictions.parquet")
