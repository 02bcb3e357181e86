"""Money movements cleaned for analysis, with the rows that can't be used set apart.

``CLEAN_TRANSACTIONS_SQL`` asks for the clean rows in DuckDB's SQL over the raw
tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.sources.sinks import read_saved, save_table

TRANSACTION_COLUMNS = ["kind", "user_id", "event_timestamp", "amount", "currency", "tx_status"]


def _text(column: str) -> Column:
    """Text without spaces around it; null if nothing is left."""
    return F.nullif(F.trim(column), F.lit(""))


def unified_transactions(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Distinct rows of both money feeds with unified codes and statuses.

    Spaces around text are removed, currencies are in upper case and statuses
    in lower case. A transaction delivered more than once is one row.
    """
    feeds = {"deposit": deposits, "withdrawal": withdrawals}
    unified = [
        feed.select(
            F.lit(kind).alias("kind"),
            _text("user_id").alias("user_id"),
            "event_timestamp",
            "amount",
            F.upper(_text("currency")).alias("currency"),
            F.lower(_text("tx_status")).alias("tx_status"),
        )
        for kind, feed in feeds.items()
    ]
    return reduce(DataFrame.unionByName, unified).distinct()


def judged_transactions(users: DataFrame, deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Unified transactions with the ``reason`` to quarantine them, null for clean ones.

    A row lacks a value or names an account that isn't registered. Amounts are
    not judged.
    """
    registered = users.select(_text("user_id").alias("user_id")).dropna().distinct().withColumn("_known", F.lit(True))
    required = TRANSACTION_COLUMNS[1:]
    missing = [F.when(F.col(c).isNull(), F.lit(f"no {c}")) for c in required]
    unknown = F.when(F.col("user_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown account"))
    judged = unified_transactions(deposits, withdrawals).join(registered, "user_id", "left")
    return judged.select(*TRANSACTION_COLUMNS, F.nullif(F.concat_ws(", ", *missing, unknown), F.lit("")).alias("reason"))


def clean_transactions(
    spark: SparkSession, users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, output: str
) -> DataFrame:
    """Save clean rows to ``<output>/transactions`` and the others, each with its
    reason, to ``<output>/quarantine``; returns the clean rows as saved."""
    judged = judged_transactions(users, deposits, withdrawals)
    clean = judged.where(F.col("reason").isNull()).drop("reason")
    save_table(judged.where(F.col("reason").isNotNull()), f"{output}/quarantine")
    return read_saved(spark, save_table(clean, f"{output}/transactions"), clean.schema)


CLEAN_TRANSACTIONS_SQL = """
WITH t AS (
  SELECT 'deposit' AS kind, * FROM deposits
  UNION ALL
  SELECT 'withdrawal', * FROM withdrawals
),
c AS (
  SELECT DISTINCT kind, trim(user_id) AS user_id, event_timestamp, amount,
         upper(trim(currency)) AS currency, lower(trim(tx_status)) AS tx_status
  FROM t
)
SELECT * FROM c
WHERE user_id <> '' AND event_timestamp IS NOT NULL AND amount IS NOT NULL AND currency <> '' AND tx_status <> ''
  AND user_id IN (SELECT trim(user_id) FROM users WHERE user_id IS NOT NULL)
"""
