"""Accounts that may split a large deposit so that no part of it has to be reported.

``STRUCTURED_DEPOSITS_SQL`` asks the same question in DuckDB's SQL over the raw
tables, with the default parameters.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import epoch_micros, event_date
from starledger.plans.cleaning import CLEAN_TRANSACTIONS_SQL, judged_transactions

# Values are whole numbers of this part of a dollar: amounts have 8 decimals
# and rates 10, so no product is ever rounded.
_UNITS_PER_USD = 10**18


def _daily_rates(exchange_rates: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """``(currency, day, rate)`` for every day from a currency's first rate to the last date of the table, and that date.

    The rate is in whole units of 10^-10 dollars.
    """
    known = exchange_rates.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
    last = known.agg(F.max("rate_date")).first()[0]
    by_date = known.groupBy("currency", "rate_date").agg(
        (F.max("usd_rate") * F.lit(Decimal(10**10))).cast("decimal(18,0)").alias("rate")
    )
    following = F.lead("rate_date").over(Window.partitionBy("currency").orderBy("rate_date"))
    holds = by_date.withColumn("_until", F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date")))
    return holds.select("currency", F.explode(F.sequence("rate_date", "_until")).alias("day"), "rate"), last


def structured_deposits(
    users: DataFrame,
    deposits: DataFrame,
    exchange_rates: DataFrame,
    limit: int | Decimal = 1000,
    window: dt.timedelta = dt.timedelta(hours=24),
) -> DataFrame:
    """Moments at which an account's deposits of the last ``window`` reach ``limit`` dollars together, each below it alone.

    Counts cleaned, completed deposits at the rate of their day. One row per
    account and time of such a deposit, with the number and value of the
    deposits in the window that ends there, both ends included.

    An account's deposits are cut into stretches as long as the window, so an
    account with very many deposits is spread over tasks. A window reaches back
    into the stretch before at most. Its sum is what that stretch held plus
    what came since, less what the window has left behind: running sums, which
    cost the same however many deposits a window holds.
    """
    # Only deposits are asked for; no withdrawals are read.
    clean = judged_transactions(users, deposits, deposits.where(F.lit(False))).where(
        F.col("reason").isNull() & (F.col("tx_status") == "complete")
    )
    rates, last = _daily_rates(exchange_rates)
    dated = clean.withColumn("day", F.least(event_date("event_timestamp"), F.lit(last).cast("date")))
    amount = (F.col("amount") * F.lit(Decimal(10**8))).cast("decimal(20,0)")
    top = F.lit(Decimal(limit) * _UNITS_PER_USD).cast("decimal(38,0)")
    counting = dated.join(rates, ["currency", "day"]).withColumn("value", amount * F.col("rate")).where(
        (F.col("value") > 0) & (F.col("value") < top)
    )
    moments = counting.groupBy("user_id", "event_timestamp").agg(F.count("*").alias("n"), F.sum("value").alias("value"))
    span = window // dt.timedelta(microseconds=1)
    length = max(span, 1)
    # A deposit comes to its own stretch when it is made, and leaves the next one when the window has passed it.
    stretch = F.expr(f"(_at - pmod(_at, {length}L)) div {length}L")
    arrives = F.struct(stretch.alias("_stretch"), F.col("_at").alias("_when"), F.lit(True).alias("_own"))
    leaves = F.struct((stretch + 1).alias("_stretch"), (F.col("_at") + span + 1).alias("_when"), F.lit(False).alias("_own"))
    placed = moments.withColumn("_at", epoch_micros()).select(
        "user_id", "event_timestamp", "n", "value", F.inline(F.array(arrives, leaves))
    )
    whole = Window.partitionBy("user_id", "_stretch")
    so_far = whole.orderBy("_when")

    def in_window(column: str) -> Column:
        signed = F.when(F.col("_own"), F.col(column)).otherwise(-F.col(column))
        return F.sum(F.when(~F.col("_own"), F.col(column)).otherwise(0)).over(whole) + F.sum(signed).over(so_far)

    summed = placed.select(
        "user_id", "event_timestamp", "_own", in_window("n").alias("deposit_count"), in_window("value").cast("decimal(38,0)").alias("_total")
    )
    return summed.where(F.col("_own") & (F.col("_total") >= top)).select(
        "user_id", "event_timestamp", "deposit_count", (F.col("_total").cast("double") / float(_UNITS_PER_USD)).alias("usd_total")
    )


STRUCTURED_DEPOSITS_SQL = f"""
WITH clean AS ({CLEAN_TRANSACTIONS_SQL}),
rates AS (
  SELECT currency, rate_date, MAX(usd_rate) AS usd_rate,
         LEAD(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS until
  FROM exchange_rates GROUP BY currency, rate_date
),
v AS (
  SELECT c.user_id, c.event_timestamp, c.amount * r.usd_rate AS usd
  FROM clean c
  JOIN rates r ON r.currency = c.currency AND r.rate_date <= CAST(c.event_timestamp AS DATE)
       AND (r.until IS NULL OR CAST(c.event_timestamp AS DATE) < r.until)
  WHERE c.kind = 'deposit' AND c.tx_status = 'complete'
),
s AS (
  SELECT user_id, event_timestamp, COUNT(*) OVER w AS deposit_count, SUM(usd) OVER w AS usd_total
  FROM v WHERE usd > 0 AND usd < 1000
  WINDOW w AS (PARTITION BY user_id ORDER BY event_timestamp RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW)
)
SELECT DISTINCT user_id, event_timestamp, deposit_count, CAST(usd_total AS DOUBLE) AS usd_total
FROM s WHERE usd_total >= 1000
"""
