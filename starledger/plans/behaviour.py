"""How accounts behave over time: visits, onboarding, dormancy, and withdrawals
that follow a password reset.

Beside each query is ``<NAME>_SQL``, the same question in DuckDB's SQL over the
raw tables, with the default parameters.

A very active account is spread over tasks by day wherever its rows have to be
put in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import date_lit, epoch_micros, event_date, month_start
from starledger.operators.history import LEVEL_KEYS, latest_user_level, level_events
from starledger.plans.analytics import dormant_users


def _breaks(start: str, before: Column, gap: dt.timedelta) -> Column:
    """1 where a row comes more than ``gap`` after the one before it, or is the first."""
    return F.when(F.col(start) <= before + F.lit(gap), 0).otherwise(1)


def activity_sessions(activity: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each account's logins, deposits and withdrawals in sessions.

    A session ends where the next row comes more than ``gap`` later. Rows are
    joined to pieces of sessions within each day, and the few pieces of an
    account are then joined across midnight.
    """
    kind = F.col("activity_type")
    rows = activity.select("user_id", "event_timestamp", "activity_type").where(
        F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()
    )
    # Rows of one instant are one, so that equal times have no order.
    instants = rows.groupBy("user_id", "event_timestamp").agg(
        *[F.count_if(kind == name).alias(f"{name}_count") for name in ("login", "deposit", "withdrawal")]
    )
    counts = [F.sum(f"{name}_count").alias(f"{name}_count") for name in ("login", "deposit", "withdrawal")]

    day = ["user_id", "_day"]
    within = Window.partitionBy(*day).orderBy("event_timestamp")
    pieces = (
        instants.withColumn("_day", event_date("event_timestamp"))
        .withColumn("_new", _breaks("event_timestamp", F.lag("event_timestamp").over(within), gap))
        .withColumn("_piece", F.sum("_new").over(within))
        .groupBy(*day, "_piece")
        .agg(F.min("event_timestamp").alias("session_start"), F.max("event_timestamp").alias("session_end"), *counts)
    )
    across = Window.partitionBy("user_id").orderBy("session_start")
    return (
        pieces.withColumn("_new", _breaks("session_start", F.lag("session_end").over(across), gap))
        .withColumn("_session", F.sum("_new").over(across))
        .groupBy("user_id", "_session")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *counts)
        .drop("_session")
    )


ACTIVITY_SESSIONS_SQL = """
WITH a AS (
  SELECT user_id, event_timestamp AS t, 'deposit' AS kind FROM deposits
  UNION ALL SELECT user_id, event_timestamp, 'withdrawal' FROM withdrawals
  UNION ALL SELECT user_id, event_timestamp, 'login' FROM login_events
),
n AS (
  SELECT *, CASE WHEN t <= LAG(t) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
  FROM a WHERE user_id IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY t)
),
s AS (SELECT *, SUM(fresh) OVER (PARTITION BY user_id ORDER BY t) AS session FROM n)
SELECT user_id, MIN(t) AS session_start, MAX(t) AS session_end,
       COUNT(*) FILTER (WHERE kind = 'login') AS login_count,
       COUNT(*) FILTER (WHERE kind = 'deposit') AS deposit_count,
       COUNT(*) FILTER (WHERE kind = 'withdrawal') AS withdrawal_count
FROM s GROUP BY user_id, session
"""


def _first_after(steps: DataFrame, feed: DataFrame, after: str, name: str) -> DataFrame:
    """``steps`` with ``name``: the account's first row of ``feed`` at or after ``after``."""
    rows = feed.select("user_id", "event_timestamp").dropna()
    firsts = (
        rows.join(steps.where(F.col(after).isNotNull()).select(*LEVEL_KEYS, after), "user_id")
        .where(F.col("event_timestamp") >= F.col(after))
        .groupBy(*LEVEL_KEYS)
        .agg(F.min("event_timestamp").alias(name))
    )
    return steps.join(firsts, LEVEL_KEYS, "left")


def onboarding_funnel(
    user_levels: DataFrame, login_events: DataFrame, deposits_fact: DataFrame, withdrawals_fact: DataFrame
) -> DataFrame:
    """How many accounts that joined a jurisdiction went on to log in, deposit and withdraw.

    Each step counts from the one before it; one that isn't reached ends the
    funnel. An account joins with its first level in the jurisdiction.
    """
    steps = level_events(user_levels).groupBy(*LEVEL_KEYS).agg(F.min("event_timestamp").alias("_joined"))
    steps = _first_after(steps, login_events, "_joined", "_login")
    steps = _first_after(steps, deposits_fact, "_login", "_deposit")
    steps = _first_after(steps, withdrawals_fact, "_deposit", "_withdrawal")
    return steps.groupBy("jurisdiction", month_start("_joined").alias("joined_month")).agg(
        F.count(F.lit(1)).alias("joined"),
        F.count("_login").alias("logged_in"),
        F.count("_deposit").alias("deposited"),
        F.count("_withdrawal").alias("withdrew"),
    )


ONBOARDING_FUNNEL_SQL = """
WITH j AS (
  SELECT user_id, jurisdiction, MIN(event_timestamp) AS t FROM user_levels
  WHERE user_id IS NOT NULL AND jurisdiction IS NOT NULL AND level IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY 1, 2
),
l AS (
  SELECT j.*, (SELECT MIN(e.event_timestamp) FROM login_events e
               WHERE e.user_id = j.user_id AND e.event_timestamp >= j.t) AS login_at FROM j
),
d AS (
  SELECT l.*, (SELECT MIN(e.event_timestamp) FROM deposits e
               WHERE e.tx_status = 'complete' AND e.user_id = l.user_id AND e.event_timestamp >= l.login_at) AS deposit_at
  FROM l
),
w AS (
  SELECT d.*, (SELECT MIN(e.event_timestamp) FROM withdrawals e
               WHERE e.tx_status = 'complete' AND e.user_id = d.user_id AND e.event_timestamp >= d.deposit_at) AS withdrew_at
  FROM d
)
SELECT jurisdiction, CAST(date_trunc('month', t) AS DATE) AS joined_month, COUNT(*) AS joined,
       COUNT(login_at) AS logged_in, COUNT(deposit_at) AS deposited, COUNT(withdrew_at) AS withdrew
FROM w GROUP BY 1, 2
"""


def dormant_users_by_level(
    users_dim: DataFrame,
    user_levels: DataFrame,
    login_events: DataFrame,
    as_of: str | dt.date = "2024-06-30",
    days: int = 90,
) -> DataFrame:
    """Dormant registered accounts per jurisdiction and level held at ``as_of``, with their share.

    An account without any level counts once, under a null jurisdiction.
    """
    levels = latest_user_level(user_levels.where(event_date("event_timestamp") <= date_lit(as_of)))
    dormant = dormant_users(users_dim, login_events, as_of, days).select("user_id", F.lit(1).alias("_dormant"))
    accounts = users_dim.where(F.col("user_id").isNotNull()).join(dormant, "user_id", "left").join(levels, "user_id", "left")
    counts = accounts.groupBy("jurisdiction", "latest_level").agg(
        F.count(F.lit(1)).alias("user_count"), F.count("_dormant").alias("dormant_count")
    )
    return counts.withColumn("dormant_share", F.col("dormant_count") / F.col("user_count"))


DORMANT_USERS_BY_LEVEL_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
active AS (
  SELECT DISTINCT user_id FROM login_events
  WHERE CAST(event_timestamp AS DATE) BETWEEN DATE '2024-04-01' AND DATE '2024-06-30'
),
ranked AS (
  SELECT user_id, jurisdiction, level, ROW_NUMBER() OVER (
           PARTITION BY user_id, jurisdiction ORDER BY event_timestamp DESC, level DESC) AS rn
  FROM user_levels
  WHERE jurisdiction IS NOT NULL AND level IS NOT NULL AND CAST(event_timestamp AS DATE) <= DATE '2024-06-30'
)
SELECT r.jurisdiction, r.level AS latest_level, COUNT(*) AS user_count,
       COUNT(*) - COUNT(a.user_id) AS dormant_count,
       CAST(COUNT(*) - COUNT(a.user_id) AS DOUBLE) / COUNT(*) AS dormant_share
FROM u LEFT JOIN ranked r ON r.user_id = u.user_id AND r.rn = 1
LEFT JOIN active a ON a.user_id = u.user_id
GROUP BY 1, 2
"""


def withdrawals_after_password_reset(
    withdrawals_fact: DataFrame, login_events: DataFrame, window: dt.timedelta = dt.timedelta(hours=24)
) -> DataFrame:
    """Completed withdrawals made within ``window`` after the account's password was reset.

    ``reset_timestamp`` is the latest such reset, and ``failed_logins`` counts
    the failed logins in the same span of time.

    Time is cut into spans as long as the window. An event matters to its own
    span and the next, so each account and span can be put in order by itself,
    and no withdrawal is paired with single events.
    """
    span = window // dt.timedelta(microseconds=1)
    columns = ["user_id", "event_timestamp", "amount", "currency"]
    name = F.col("event_name")
    withdrawals = withdrawals_fact.select(
        *columns, F.lit(None).cast("string").alias("event_name"), F.lit(0).alias("_later")
    )
    events = login_events.where(name.isin("password_reset", "login_failed")).select(
        "user_id",
        "event_timestamp",
        F.lit(None).cast("decimal(20,8)").alias("amount"),
        F.lit(None).cast("string").alias("currency"),
        "event_name",
        F.explode(F.array(F.lit(0), F.lit(1))).alias("_later"),
    )
    rows = (
        withdrawals.unionByName(events)
        .where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .withColumn("_at", epoch_micros())
        .withColumn("_span", F.floor(F.col("_at") / span) + F.col("_later"))
    )
    before = Window.partitionBy("user_id", "_span").orderBy("_at").rangeBetween(-span, 0)
    return (
        rows.withColumn("reset_timestamp", F.max(F.when(name == "password_reset", F.col("event_timestamp"))).over(before))
        .withColumn("failed_logins", F.count(F.when(name == "login_failed", 1)).over(before))
        .where(name.isNull() & F.col("reset_timestamp").isNotNull())
        .select(*columns, "reset_timestamp", "failed_logins")
    )


WITHDRAWALS_AFTER_PASSWORD_RESET_SQL = """
WITH w AS (
  SELECT user_id, event_timestamp, amount, currency,
         (SELECT MAX(e.event_timestamp) FROM login_events e
          WHERE e.user_id = w.user_id AND e.event_name = 'password_reset'
            AND e.event_timestamp BETWEEN w.event_timestamp - INTERVAL 24 HOUR AND w.event_timestamp) AS reset_timestamp,
         (SELECT COUNT(*) FROM login_events e
          WHERE e.user_id = w.user_id AND e.event_name = 'login_failed'
            AND e.event_timestamp BETWEEN w.event_timestamp - INTERVAL 24 HOUR AND w.event_timestamp) AS failed_logins
  FROM withdrawals w WHERE tx_status = 'complete'
)
SELECT * FROM w WHERE reset_timestamp IS NOT NULL
"""
