"""What customer money is worth: balances and deposits valued in US dollars.

Beside each query is ``<NAME>_SQL``, the same question in DuckDB's SQL over the
raw tables, with the default parameters.

Facts shrink to one row per day and currency (and jurisdiction) before they
meet the daily rates, so that lookup costs the same however large the feeds are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import date_lit, event_date
from starledger.plans.analytics import INTERVALS_CTE, deposit_level_asof


def with_usd_rate(rows: DataFrame, exchange_rates: DataFrame, day: str = "day") -> DataFrame:
    """``rows`` with ``usd_rate``: the latest rate of their currency on or before ``day``.

    The rate is null if there is none. Of several rates on one date the highest
    counts.
    """
    by_date = (
        exchange_rates.where(F.col("currency").isNotNull() & F.col("rate_date").isNotNull())
        .groupBy(F.col("currency").alias("_currency"), "rate_date")
        .agg(F.max("usd_rate").cast("double").alias("usd_rate"))
    )
    following = F.lead("rate_date").over(Window.partitionBy("_currency").orderBy("rate_date"))
    rates = by_date.withColumn("_until", following)
    holds = (F.col("rate_date") <= F.col(day)) & (F.col("_until").isNull() | (F.col(day) < F.col("_until")))
    joined = rows.join(rates, (F.col("currency") == F.col("_currency")) & holds, "left")
    return joined.select(*rows.columns, "usd_rate")


# The rates with the date from which each is replaced, shared by the statements below.
_RATES_CTE = """
rates AS (
  SELECT currency, rate_date, CAST(MAX(usd_rate) AS DOUBLE) AS usd_rate,
         LEAD(rate_date) OVER (PARTITION BY currency ORDER BY rate_date) AS until
  FROM exchange_rates GROUP BY currency, rate_date
)
"""


def currency_mix_by_jurisdiction(
    deposits_fact: DataFrame, intervals: DataFrame, exchange_rates: DataFrame
) -> DataFrame:
    """Share of each currency in the value deposited, per month and jurisdiction.

    A deposit counts in every jurisdiction where its account held a level at
    that instant. One without amount or rate is counted but has no value.
    """
    daily = (
        deposit_level_asof(deposits_fact, intervals)
        .groupBy(event_date("event_timestamp").alias("day"), "jurisdiction", "currency")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").cast("double").alias("_amount"))
    )
    monthly = (
        with_usd_rate(daily, exchange_rates)
        .groupBy(F.trunc("day", "month").alias("deposit_month"), "jurisdiction", "currency")
        .agg(F.sum("_n").alias("deposit_count"), F.sum(F.col("_amount") * F.col("usd_rate")).alias("usd_volume"))
    )
    total = F.sum("usd_volume").over(Window.partitionBy("deposit_month", "jurisdiction"))
    return monthly.withColumn("usd_share", F.try_divide("usd_volume", total))


CURRENCY_MIX_BY_JURISDICTION_SQL = f"""
WITH {INTERVALS_CTE}, {_RATES_CTE},
m AS (
  SELECT CAST(date_trunc('month', d.event_timestamp) AS DATE) AS deposit_month, iv.jurisdiction, d.currency,
         COUNT(*) AS deposit_count, SUM(CAST(d.amount AS DOUBLE) * r.usd_rate) AS usd_volume
  FROM deposits d
  JOIN iv ON iv.user_id = d.user_id AND iv.valid_from <= d.event_timestamp
         AND (iv.valid_to IS NULL OR d.event_timestamp < iv.valid_to)
  LEFT JOIN rates r ON r.currency = d.currency AND r.rate_date <= CAST(d.event_timestamp AS DATE)
         AND (r.until IS NULL OR CAST(d.event_timestamp AS DATE) < r.until)
  WHERE d.tx_status = 'complete'
  GROUP BY 1, 2, 3
)
SELECT *, usd_volume / NULLIF(SUM(usd_volume) OVER (PARTITION BY deposit_month, jurisdiction), 0) AS usd_share
FROM m
"""


def daily_custody_value(
    deposits_fact: DataFrame,
    withdrawals_fact: DataFrame,
    exchange_rates: DataFrame,
    first_day: str | dt.date = "2023-07-01",
    last_day: str | dt.date = "2024-06-30",
) -> DataFrame:
    """What the platform holds of each currency at the end of every day, and its value.

    A currency appears from its first movement on, on quiet days too. Movements
    before ``first_day`` are part of the balance. A balance may be negative.
    """
    flows = deposits_fact.select("event_timestamp", "currency", "amount").unionByName(
        withdrawals_fact.select("event_timestamp", "currency", (-F.col("amount")).alias("amount"))
    )
    net = (
        flows.dropna()
        .groupBy("currency", event_date("event_timestamp").alias("_day"))
        .agg(F.sum("amount").alias("_net"))
    )
    in_order = Window.partitionBy("currency").orderBy("_day")
    held = net.select(
        "currency",
        F.sum("_net").over(in_order).cast("decimal(31,8)").alias("balance"),
        F.greatest("_day", date_lit(first_day)).alias("_from"),
        F.least(F.date_sub(F.lead("_day").over(in_order), 1), date_lit(last_day)).alias("_to"),
    ).where(F.col("_from") <= F.col("_to"))
    days = held.select(F.explode(F.sequence("_from", "_to")).alias("day"), "currency", "balance")
    valued = with_usd_rate(days, exchange_rates)
    return valued.select("day", "currency", "balance", (F.col("balance").cast("double") * F.col("usd_rate")).alias("usd_value"))


DAILY_CUSTODY_VALUE_SQL = f"""
WITH {_RATES_CTE},
f AS (
  SELECT CAST(event_timestamp AS DATE) AS d, currency, amount FROM deposits WHERE tx_status = 'complete'
  UNION ALL
  SELECT CAST(event_timestamp AS DATE), currency, -amount FROM withdrawals WHERE tx_status = 'complete'
),
net AS (
  SELECT d, currency, SUM(amount) AS amount FROM f
  WHERE d IS NOT NULL AND currency IS NOT NULL AND amount IS NOT NULL GROUP BY 1, 2
),
days AS (
  SELECT CAST(x AS DATE) AS day FROM range(TIMESTAMP '2023-07-01', TIMESTAMP '2024-07-01', INTERVAL 1 DAY) r(x)
),
b AS (
  SELECT days.day, net.currency, SUM(net.amount) AS balance
  FROM days JOIN net ON net.d <= days.day GROUP BY 1, 2
)
SELECT b.day, b.currency, b.balance, CAST(b.balance AS DOUBLE) * r.usd_rate AS usd_value
FROM b LEFT JOIN rates r
  ON r.currency = b.currency AND r.rate_date <= b.day AND (r.until IS NULL OR b.day < r.until)
"""


def _joined_spans(intervals: DataFrame) -> DataFrame:
    """Per account the spans of time between its level changes, each with the jurisdiction of the change before it."""
    changes = intervals.groupBy("user_id", "valid_from").agg(F.min("jurisdiction").alias("jurisdiction"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return changes.select(F.col("user_id").alias("_user"), "jurisdiction", "valid_from", following.alias("_until"))


def funding_cube(deposits_fact: DataFrame, intervals: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Completed deposits by month, jurisdiction and currency, with all subtotals.

    A deposit belongs to the jurisdiction of its account's latest level change.
    The flags ``all_...`` tell a subtotal from a missing value. Deposits shrink
    to a row per account, month, jurisdiction and currency before they are
    summed up in all eight ways.
    """
    spans = _joined_spans(intervals)
    at = F.col("event_timestamp")
    held = (F.col("user_id") == F.col("_user")) & (F.col("valid_from") <= at) & (F.col("_until").isNull() | (at < F.col("_until")))
    placed = deposits_fact.join(spans, held, "left").select(
        "user_id", event_date("event_timestamp").alias("day"), "jurisdiction", "currency", "amount"
    )
    # Grouping needs memory for each row, so many tasks share it, the more so as each row counts in eight groups.
    tasks = 8 * int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = placed.repartition(tasks, "user_id", "day").groupBy("user_id", "day", "jurisdiction", "currency")
    daily = placed.agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").cast("double").alias("_amount"))
    months = (
        with_usd_rate(daily, exchange_rates)
        .groupBy("user_id", F.trunc("day", "month").alias("deposit_month"), "jurisdiction", "currency")
        .agg(F.sum("_n").alias("_n"), F.sum(F.col("_amount") * F.col("usd_rate")).alias("_usd"))
    )
    by = ["deposit_month", "jurisdiction", "currency"]
    flags = ["all_months", "all_jurisdictions", "all_currencies"]
    return (
        months.repartition(tasks, "user_id")
        .cube(*by)
        .agg(
            *[(F.grouping(column) == 1).alias(flag) for column, flag in zip(by, flags)],
            F.sum("_n").alias("deposit_count"),
            F.count_distinct("user_id").alias("depositors"),
            F.sum("_usd").alias("usd_volume"),
        )
        .select(*by, *flags, "deposit_count", "depositors", "usd_volume")
    )


FUNDING_CUBE_SQL = f"""
WITH {INTERVALS_CTE}, {_RATES_CTE},
d AS (SELECT row_number() OVER () AS id, * FROM deposits WHERE tx_status = 'complete'),
j AS (
  SELECT d.id, iv.jurisdiction,
         ROW_NUMBER() OVER (PARTITION BY d.id ORDER BY iv.valid_from DESC, iv.jurisdiction) AS rn
  FROM d JOIN iv ON iv.user_id = d.user_id AND iv.valid_from <= d.event_timestamp
),
v AS (
  SELECT CAST(date_trunc('month', d.event_timestamp) AS DATE) AS deposit_month, j.jurisdiction, d.currency, d.user_id,
         CAST(d.amount AS DOUBLE) * r.usd_rate AS usd
  FROM d LEFT JOIN j ON j.id = d.id AND j.rn = 1
  LEFT JOIN rates r ON r.currency = d.currency AND r.rate_date <= CAST(d.event_timestamp AS DATE)
         AND (r.until IS NULL OR CAST(d.event_timestamp AS DATE) < r.until)
)
SELECT deposit_month, jurisdiction, currency, GROUPING(deposit_month) = 1 AS all_months,
       GROUPING(jurisdiction) = 1 AS all_jurisdictions, GROUPING(currency) = 1 AS all_currencies,
       COUNT(*) AS deposit_count, COUNT(DISTINCT user_id) AS depositors, SUM(usd) AS usd_volume
FROM v GROUP BY CUBE (deposit_month, jurisdiction, currency)
"""


def rate_correlation(exchange_rates: DataFrame) -> DataFrame:
    """How closely the rates of each two currencies move together.

    Compared are the relative changes between dates on which both have a rate,
    so gaps make longer steps. The correlation is null for fewer than two
    changes and where one currency's changes are all equal.
    """
    rates = (
        exchange_rates.where(F.col("usd_rate") > 0)
        .dropna(subset=["currency", "rate_date"])
        .groupBy("currency", "rate_date")
        .agg(F.max("usd_rate").cast("double").alias("rate"))
    )
    others = rates.select(F.col("currency").alias("other_currency"), "rate_date", F.col("rate").alias("other_rate"))
    pair = ["currency", "other_currency"]
    steps = Window.partitionBy(*pair).orderBy("rate_date")
    both = rates.join(others, "rate_date").where(F.col("currency") < F.col("other_currency"))
    changes = both.select(
        *pair, *[(F.col(c) / F.lag(c).over(steps) - 1).alias(name) for c, name in (("rate", "x"), ("other_rate", "y"))]
    ).where(F.col("x").isNotNull())
    moves = (F.min("x") != F.max("x")) & (F.min("y") != F.max("y"))
    alike = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    closeness = F.when(moves, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), alike)))
    found = changes.groupBy(*pair).agg(F.count(F.lit(1)).alias("n"), closeness.alias("correlation"))
    names = rates.select("currency").distinct()
    pairs = names.join(names.withColumnRenamed("currency", "other_currency"), F.col("currency") < F.col("other_currency"))
    return pairs.join(found, pair, "left").select(*pair, F.coalesce("n", F.lit(0)).alias("change_count"), "correlation")


RATE_CORRELATION_SQL = """
WITH r AS (
  SELECT currency, rate_date, CAST(MAX(usd_rate) AS DOUBLE) AS rate FROM exchange_rates
  WHERE usd_rate > 0 AND currency IS NOT NULL AND rate_date IS NOT NULL GROUP BY 1, 2
),
c AS (
  SELECT a.currency, b.currency AS other_currency, a.rate / LAG(a.rate) OVER w - 1 AS x, b.rate / LAG(b.rate) OVER w - 1 AS y
  FROM r a JOIN r b ON a.rate_date = b.rate_date AND a.currency < b.currency
  WINDOW w AS (PARTITION BY a.currency, b.currency ORDER BY a.rate_date)
),
f AS (
  SELECT currency, other_currency, COUNT(x) AS n,
         CASE WHEN MIN(x) <> MAX(x) AND MIN(y) <> MAX(y) THEN corr(x, y) END AS correlation
  FROM c WHERE x IS NOT NULL GROUP BY 1, 2
),
n AS (SELECT DISTINCT currency FROM r)
SELECT a.currency, b.currency AS other_currency, COALESCE(f.n, 0) AS change_count, f.correlation
FROM n a JOIN n b ON a.currency < b.currency
LEFT JOIN f ON f.currency = a.currency AND f.other_currency = b.currency
"""
