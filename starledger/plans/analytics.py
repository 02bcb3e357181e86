"""Business questions over the star schema.

Each query is a function from facts and dimensions to a lazy DataFrame.
Beside each one is ``<NAME>_SQL``: the same question in standard SQL over
the raw feeds (tables ``users``, ``user_levels``, ``deposits``,
``withdrawals``, ``login_events``, ``products``, ``jurisdictions``), written
independently of the DataFrame plan. It runs on DuckDB and serves as the
expected answer in tests; its parameters are the defaults.

Scale notes: every query that meets a feed on ``user_id`` aggregates the feed
per account first, so a hot account shrinks to one row per map task before
any shuffle, and the joins then see at most one row per account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.calendar import as_date, event_date, month_start
from starledger.operators.facts import activity_rows, is_complete
from starledger.operators.history import asof_join, latest_user_level

MONEY_TYPES = ("deposit", "withdrawal")


def _money_activity(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("activity_type").isin(*MONEY_TYPES))


def _logins(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("activity_type") == "login")


def _mean(amount: Column) -> Column:
    """Mean of non-null amounts as a double: the exact decimal sum divided by
    the count, null when there is nothing to average."""
    return F.try_divide(F.sum(amount).cast("double"), F.count(amount))


# --------------------------------------------------------------------------
# Daily active users


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Distinct accounts per day with a deposit or withdrawal of any status.

    Logins do not count; a day whose rows all lack an account shows 0. The
    distinct count runs as two aggregations (account-day pairs, then days),
    each with a map-side partial step.
    """
    return (
        _money_activity(activity)
        .groupBy("activity_date")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


_MONEY_ROWS = (
    "(SELECT user_id, event_timestamp FROM deposits "
    "UNION ALL SELECT user_id, event_timestamp FROM withdrawals)"
)

DAILY_ACTIVE_USERS_SQL = f"""
SELECT CAST(event_timestamp AS DATE) AS activity_date, COUNT(DISTINCT user_id) AS active_users
FROM {_MONEY_ROWS} t
GROUP BY 1
"""


def approx_daily_active_users(activity: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct depositing or withdrawing accounts per day.

    Sketches merge map-side, so no account-day pairs are shuffled at all.
    With 2^14 registers the standard error is 0.8%, and small days are
    practically exact. The set of days itself is exact.
    """
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", sketch_bits))
    return (
        _money_activity(activity)
        .groupBy("activity_date")
        .agg(F.coalesce(estimate, F.lit(0)).cast("long").alias("approx_active_users"))
    )


def monthly_active_users(activity: DataFrame) -> DataFrame:
    """Distinct accounts per calendar month with a deposit or withdrawal."""
    return (
        _money_activity(activity)
        .groupBy(month_start("event_timestamp").alias("activity_month"))
        .agg(F.count_distinct("user_id").alias("active_users"))
    )


MONTHLY_ACTIVE_USERS_SQL = f"""
SELECT CAST(date_trunc('month', event_timestamp) AS DATE) AS activity_month,
       COUNT(DISTINCT user_id) AS active_users
FROM {_MONEY_ROWS} t
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Deposits: registered accounts, counts, currencies, totals


def users_without_deposits(users_dim: DataFrame, deposits_fact: DataFrame) -> DataFrame:
    """Registered accounts with no completed deposit.

    The fact is reduced to its distinct accounts before the anti join, so
    the join sees one row per account on both sides. A null id never
    matches and is always returned.
    """
    depositors = deposits_fact.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    return users_dim.join(depositors, "user_id", "left_anti")


USERS_WITHOUT_DEPOSITS_SQL = """
SELECT u.user_id
FROM (SELECT DISTINCT user_id FROM users) u
WHERE u.user_id IS NULL
   OR u.user_id NOT IN (SELECT user_id FROM deposits WHERE tx_status = 'complete' AND user_id IS NOT NULL)
"""


def frequent_depositors(
    deposits_fact: DataFrame, more_than: int = 5, cutoff: str | dt.date | None = None
) -> DataFrame:
    """Accounts with strictly more than ``more_than`` completed deposits,
    optionally counting only deposits dated on or before ``cutoff``."""
    rows = deposits_fact
    if cutoff is not None:
        rows = rows.where(F.col("deposit_date") <= F.lit(as_date(cutoff)))
    return (
        rows.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > more_than)
        .select("user_id")
    )


FREQUENT_DEPOSITORS_SQL = """
SELECT user_id FROM deposits WHERE tx_status = 'complete'
GROUP BY user_id HAVING COUNT(*) > 5
"""

FREQUENT_DEPOSITORS_CUTOFF_SQL = """
SELECT user_id FROM deposits
WHERE tx_status = 'complete' AND CAST(event_timestamp AS DATE) <= DATE '2024-01-01'
GROUP BY user_id HAVING COUNT(*) > 5
"""


def daily_currencies(fact: DataFrame, date_col: str) -> DataFrame:
    """Distinct non-null currency codes per day (exact text)."""
    return fact.groupBy(date_col).agg(F.count_distinct("currency").alias("unique_currencies"))


DAILY_DEPOSIT_CURRENCIES_SQL = """
SELECT CAST(event_timestamp AS DATE) AS deposit_date, COUNT(DISTINCT currency) AS unique_currencies
FROM deposits WHERE tx_status = 'complete' GROUP BY 1
"""

DAILY_WITHDRAWAL_CURRENCIES_SQL = """
SELECT CAST(event_timestamp AS DATE) AS withdrawal_date, COUNT(DISTINCT currency) AS unique_currencies
FROM withdrawals WHERE tx_status = 'complete' GROUP BY 1
"""


def daily_deposit_total(deposits_fact: DataFrame, currency: str | None = "USD") -> DataFrame:
    """Exact amount deposited per day in one currency (exact code match);
    ``currency=None`` reports every currency, each in its own rows."""
    rows = deposits_fact if currency is None else deposits_fact.where(F.col("currency") == currency)
    return rows.groupBy("deposit_date", "currency").agg(F.sum("amount").alias("total_amount"))


DAILY_DEPOSIT_TOTAL_SQL = """
SELECT CAST(event_timestamp AS DATE) AS deposit_date, currency, SUM(amount) AS total_amount
FROM deposits WHERE tx_status = 'complete' AND currency = 'USD' GROUP BY 1, 2
"""


def daily_deposit_totals_by_currency(deposits_fact: DataFrame) -> DataFrame:
    """Count and exact total of completed deposits per day and currency."""
    return deposits_fact.groupBy("deposit_date", "currency").agg(
        F.count(F.lit(1)).alias("deposit_count"), F.sum("amount").alias("total_amount")
    )


DAILY_DEPOSIT_TOTALS_BY_CURRENCY_SQL = """
SELECT CAST(event_timestamp AS DATE) AS deposit_date, currency,
       COUNT(*) AS deposit_count, SUM(amount) AS total_amount
FROM deposits WHERE tx_status = 'complete' GROUP BY 1, 2
"""


def daily_currency_flows(deposits_fact: DataFrame, withdrawals_fact: DataFrame) -> DataFrame:
    """Money in, money out and net flow per day and currency.

    Both facts are tagged and unioned, then aggregated once: one shuffle
    instead of two aggregations and a full outer join.
    """
    zero = F.lit(0).cast("decimal(30,8)")
    rows = deposits_fact.select(
        F.col("deposit_date").alias("flow_date"), "currency", "amount", F.lit(True).alias("_in")
    ).unionByName(
        withdrawals_fact.select(
            F.col("withdrawal_date").alias("flow_date"), "currency", "amount", F.lit(False).alias("_in")
        )
    )
    sums = rows.groupBy("flow_date", "currency").agg(
        F.count_if(F.col("_in")).alias("deposit_count"),
        F.count_if(~F.col("_in")).alias("withdrawal_count"),
        F.coalesce(F.sum(F.when(F.col("_in"), F.col("amount"))), zero).alias("deposit_total"),
        F.coalesce(F.sum(F.when(~F.col("_in"), F.col("amount"))), zero).alias("withdrawal_total"),
    )
    return sums.withColumn("net_flow", F.col("deposit_total") - F.col("withdrawal_total"))


DAILY_CURRENCY_FLOWS_SQL = """
WITH t AS (
  SELECT CAST(event_timestamp AS DATE) AS flow_date, currency, amount, 1 AS is_in
  FROM deposits WHERE tx_status = 'complete'
  UNION ALL
  SELECT CAST(event_timestamp AS DATE), currency, amount, 0
  FROM withdrawals WHERE tx_status = 'complete'
)
SELECT flow_date, currency,
       SUM(is_in) AS deposit_count,
       SUM(1 - is_in) AS withdrawal_count,
       COALESCE(SUM(CASE WHEN is_in = 1 THEN amount END), 0) AS deposit_total,
       COALESCE(SUM(CASE WHEN is_in = 0 THEN amount END), 0) AS withdrawal_total,
       COALESCE(SUM(CASE WHEN is_in = 1 THEN amount END), 0)
         - COALESCE(SUM(CASE WHEN is_in = 0 THEN amount END), 0) AS net_flow
FROM t GROUP BY 1, 2
"""


def tx_status_breakdown(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Rows and amounts per feed, day and raw status, for monitoring failed
    and pending transactions (statuses are not normalised)."""
    rows = deposits.select(F.lit("deposit").alias("kind"), "event_timestamp", "tx_status", "amount").unionByName(
        withdrawals.select(F.lit("withdrawal").alias("kind"), "event_timestamp", "tx_status", "amount")
    )
    return rows.groupBy("kind", event_date("event_timestamp").alias("tx_date"), "tx_status").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("amount").alias("total_amount")
    )


TX_STATUS_BREAKDOWN_SQL = """
SELECT kind, CAST(event_timestamp AS DATE) AS tx_date, tx_status,
       COUNT(*) AS tx_count, SUM(amount) AS total_amount
FROM (SELECT 'deposit' AS kind, event_timestamp, tx_status, amount FROM deposits
      UNION ALL
      SELECT 'withdrawal', event_timestamp, tx_status, amount FROM withdrawals) t
GROUP BY 1, 2, 3
"""


def avg_deposit_by_currency(deposits_fact: DataFrame) -> DataFrame:
    """Average completed deposit per currency, as a double."""
    return deposits_fact.groupBy("currency").agg(
        F.count("amount").alias("amount_count"), _mean(F.col("amount")).alias("avg_amount")
    )


AVG_DEPOSIT_BY_CURRENCY_SQL = """
SELECT currency, COUNT(amount) AS amount_count, CAST(AVG(amount) AS DOUBLE) AS avg_amount
FROM deposits WHERE tx_status = 'complete' GROUP BY currency
"""


def approx_deposit_quantiles(
    deposits_fact: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate median and upper percentiles of deposit amounts per currency.

    Greenwald-Khanna sketches merge map-side; each value is a real amount
    whose rank is within ``1/accuracy`` of the target rank.
    """
    rows = deposits_fact.where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    q = F.percentile_approx(F.col("amount"), list(probabilities), accuracy)
    out = rows.groupBy("currency").agg(F.count(F.lit(1)).alias("amount_count"), q.alias("_q"))
    names = ["p" + f"{p * 100:g}".replace(".", "_") for p in probabilities]
    return out.select(
        "currency", "amount_count", *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


# --------------------------------------------------------------------------
# Logins


def last_login(activity: DataFrame) -> DataFrame:
    """Last login day per account; accounts that never logged in have no row."""
    return _logins(activity).groupBy("user_id").agg(F.max("activity_date").alias("last_login_date"))


LAST_LOGIN_SQL = """
SELECT user_id, MAX(CAST(event_timestamp AS DATE)) AS last_login_date
FROM login_events GROUP BY user_id
"""


def logins_between(
    activity: DataFrame, start: str | dt.date = "2024-01-01", end: str | dt.date = "2024-01-31"
) -> DataFrame:
    """Logins per account from ``start`` through ``end``, whole days, repeats
    counted. The date range reaches the scan as a timestamp range."""
    rows = _logins(activity).where(F.col("activity_date").between(F.lit(as_date(start)), F.lit(as_date(end))))
    return rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("login_count"))


LOGINS_BETWEEN_SQL = """
SELECT user_id, COUNT(*) AS login_count FROM login_events
WHERE CAST(event_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
GROUP BY user_id
"""

LOGINS_BETWEEN_FILTERED_SQL = """
SELECT user_id, COUNT(*) AS login_count FROM login_events
WHERE CAST(event_timestamp AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
  AND event_name = 'login'
GROUP BY user_id
"""


def daily_logins(activity: DataFrame) -> DataFrame:
    """Session events and distinct accounts per day."""
    return (
        _logins(activity)
        .groupBy("activity_date")
        .agg(F.count(F.lit(1)).alias("login_count"), F.count_distinct("user_id").alias("login_users"))
    )


DAILY_LOGINS_SQL = """
SELECT CAST(event_timestamp AS DATE) AS activity_date, COUNT(*) AS login_count,
       COUNT(DISTINCT user_id) AS login_users
FROM login_events GROUP BY 1
"""


def dormant_users(
    users_dim: DataFrame, login_events: DataFrame, as_of: str | dt.date = "2024-06-30", days: int = 90
) -> DataFrame:
    """Registered accounts with no login in the ``days`` before ``as_of``,
    including accounts that never logged in.

    Logins are reduced to one last date per account before the join.
    """
    as_of_date = as_date(as_of)
    last = (
        login_events.select("user_id", event_date("event_timestamp").alias("d"))
        .where(F.col("user_id").isNotNull() & (F.col("d") <= F.lit(as_of_date)))
        .groupBy("user_id")
        .agg(F.max("d").alias("last_login_date"))
    )
    registered = users_dim.where(F.col("user_id").isNotNull())
    horizon = F.lit(as_of_date - dt.timedelta(days=days))
    return (
        registered.join(last, "user_id", "left")
        .where(F.col("last_login_date").isNull() | (F.col("last_login_date") < horizon))
        .select("user_id", "last_login_date")
    )


DORMANT_USERS_SQL = """
WITH u AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
l AS (
  SELECT user_id, MAX(CAST(event_timestamp AS DATE)) AS last_login_date
  FROM login_events
  WHERE user_id IS NOT NULL AND CAST(event_timestamp AS DATE) <= DATE '2024-06-30'
  GROUP BY user_id
)
SELECT u.user_id, l.last_login_date
FROM u LEFT JOIN l ON u.user_id = l.user_id
WHERE l.last_login_date IS NULL OR l.last_login_date < DATE '2024-04-01'
"""


# --------------------------------------------------------------------------
# Account profiles and cohorts


def user_activity_profile(deposits: DataFrame, withdrawals: DataFrame, login_events: DataFrame) -> DataFrame:
    """Per-account first and last activity and counts per activity type.

    One tagged union, one aggregation: the completed-deposit count rides
    along as a flag instead of a second aggregation and join.
    """
    rows = activity_rows(
        deposits,
        withdrawals,
        login_events,
        extra={"_completed": (is_complete(), F.lit(False), F.lit(False))},
    )
    kind = F.col("activity_type")
    return (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("event_timestamp").alias("first_activity"),
            F.max("event_timestamp").alias("last_activity"),
            F.count_if(kind == "deposit").alias("deposit_count"),
            F.count_if(kind == "withdrawal").alias("withdrawal_count"),
            F.count_if(kind == "login").alias("login_count"),
            F.count_if(F.coalesce(F.col("_completed"), F.lit(False))).alias("completed_deposit_count"),
        )
    )


USER_ACTIVITY_PROFILE_SQL = """
WITH a AS (
  SELECT user_id, event_timestamp, 'deposit' AS kind, tx_status = 'complete' AS ok FROM deposits
  UNION ALL SELECT user_id, event_timestamp, 'withdrawal', FALSE FROM withdrawals
  UNION ALL SELECT user_id, event_timestamp, 'login', FALSE FROM login_events
)
SELECT user_id,
       MIN(event_timestamp) AS first_activity,
       MAX(event_timestamp) AS last_activity,
       COUNT(*) FILTER (WHERE kind = 'deposit') AS deposit_count,
       COUNT(*) FILTER (WHERE kind = 'withdrawal') AS withdrawal_count,
       COUNT(*) FILTER (WHERE kind = 'login') AS login_count,
       COUNT(*) FILTER (WHERE ok) AS completed_deposit_count
FROM a WHERE user_id IS NOT NULL GROUP BY user_id
"""


def deposit_cohort_retention(deposits_fact: DataFrame) -> DataFrame:
    """Monthly retention of depositor cohorts.

    Deposits shrink to distinct (account, month) pairs first; the cohort of
    an account is its earliest month. Both sides of the join then hold a
    handful of rows per account, so no account can skew it. Cohort sizes
    come from the offset-0 row of the (small) result.
    """
    months = (
        deposits_fact.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .select("user_id", month_start("event_timestamp").alias("month"))
        .distinct()
    )
    cohorts = months.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    offsets = months.join(cohorts, "user_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_users"))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return counts.withColumn("cohort_size", size)


DEPOSIT_COHORT_RETENTION_SQL = """
WITH d AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', event_timestamp) AS DATE) AS m
  FROM deposits
  WHERE tx_status = 'complete' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
),
c AS (SELECT user_id, MIN(m) AS cohort_month FROM d GROUP BY user_id),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, d.m) AS INTEGER) AS month_offset,
       COUNT(*) AS active_users, s.cohort_size
FROM d JOIN c ON d.user_id = c.user_id JOIN s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, month_offset, s.cohort_size
"""


def unknown_user_transactions(
    users: DataFrame, deposits: DataFrame, withdrawals: DataFrame, login_events: DataFrame
) -> DataFrame:
    """Feed rows naming accounts missing from the users extract, per feed and
    account. Rows are counted per (feed, account) before the anti join."""
    rows = (
        deposits.select(F.lit("deposits").alias("feed"), "user_id")
        .unionByName(withdrawals.select(F.lit("withdrawals").alias("feed"), "user_id"))
        .unionByName(login_events.select(F.lit("login_events").alias("feed"), "user_id"))
        .where(F.col("user_id").isNotNull())
    )
    counts = rows.groupBy("feed", "user_id").agg(F.count(F.lit(1)).alias("row_count"))
    known = users.select("user_id").where(F.col("user_id").isNotNull()).distinct().withColumn("_known", F.lit(True))
    # A left join plus a null test rather than an anti join: Catalyst would
    # push an anti join below the count, onto the raw (skewed) feed rows.
    return (
        counts.join(known, "user_id", "left")
        .where(F.col("_known").isNull())
        .select("feed", "user_id", "row_count")
    )


UNKNOWN_USER_TRANSACTIONS_SQL = """
WITH r AS (
  SELECT 'deposits' AS feed, user_id FROM deposits
  UNION ALL SELECT 'withdrawals', user_id FROM withdrawals
  UNION ALL SELECT 'login_events', user_id FROM login_events
)
SELECT feed, user_id, COUNT(*) AS row_count FROM r
WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------
# Levels


# Validity intervals in SQL, shared by the level queries below.
INTERVALS_CTE = """
ev AS (
  SELECT DISTINCT user_id, jurisdiction, level, event_timestamp FROM user_levels
  WHERE user_id IS NOT NULL AND jurisdiction IS NOT NULL AND level IS NOT NULL
    AND event_timestamp IS NOT NULL
),
iv_all AS (
  SELECT user_id, jurisdiction, level, event_timestamp AS valid_from,
         LEAD(event_timestamp) OVER (PARTITION BY user_id, jurisdiction
                                     ORDER BY event_timestamp, level) AS valid_to
  FROM ev
),
iv AS (SELECT * FROM iv_all WHERE valid_to IS NULL OR valid_to <> valid_from)
"""

USER_LEVEL_INTERVALS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT user_id, jurisdiction, level, valid_from, valid_to FROM iv
"""

LATEST_USER_LEVEL_SQL = f"""
WITH {INTERVALS_CTE},
ranked AS (
  SELECT user_id, jurisdiction, level,
         ROW_NUMBER() OVER (PARTITION BY user_id, jurisdiction
                            ORDER BY event_timestamp DESC, level DESC) AS rn
  FROM ev
)
SELECT user_id, jurisdiction, level AS latest_level FROM ranked WHERE rn = 1
"""

MAX_USER_LEVEL_SQL = """
SELECT user_id, jurisdiction, MAX(level) AS max_level
FROM (SELECT DISTINCT user_id, jurisdiction, level, event_timestamp FROM user_levels) l
GROUP BY 1, 2
"""


def users_by_latest_level(user_levels: DataFrame) -> DataFrame:
    """How many accounts currently sit at each level in each jurisdiction."""
    return (
        latest_user_level(user_levels)
        .groupBy("jurisdiction", "latest_level")
        .agg(F.count(F.lit(1)).alias("user_count"))
    )


USERS_BY_LATEST_LEVEL_SQL = f"""
WITH {INTERVALS_CTE},
ranked AS (
  SELECT user_id, jurisdiction, level,
         ROW_NUMBER() OVER (PARTITION BY user_id, jurisdiction
                            ORDER BY event_timestamp DESC, level DESC) AS rn
  FROM ev
)
SELECT jurisdiction, level AS latest_level, COUNT(*) AS user_count
FROM ranked WHERE rn = 1 GROUP BY 1, 2
"""


def level_transitions(intervals: DataFrame) -> DataFrame:
    """Monthly upgrades, downgrades and unchanged re-confirmations per
    jurisdiction, comparing each interval with the one before it.

    Intervals of an account and jurisdiction are contiguous, so the one
    before an interval is the one whose ``valid_to`` equals its
    ``valid_from``: an equi-join on (account, jurisdiction, instant), which
    spreads even a very long history over many tasks, where a ``lag``
    window would hold it in one.
    """
    before = intervals.where(F.col("valid_to").isNotNull()).select(
        "user_id", "jurisdiction", F.col("valid_to").alias("valid_from"), F.col("level").alias("_prev")
    )
    steps = intervals.join(before, ["user_id", "jurisdiction", "valid_from"], "inner").select(
        "jurisdiction", "valid_from", "level", "_prev"
    )
    direction = (
        F.when(F.col("level") > F.col("_prev"), "upgrade")
        .when(F.col("level") < F.col("_prev"), "downgrade")
        .otherwise("same")
    )
    return steps.groupBy(
        "jurisdiction", month_start("valid_from").alias("change_month"), direction.alias("direction")
    ).agg(F.count(F.lit(1)).alias("transitions"))


LEVEL_TRANSITIONS_SQL = f"""
WITH {INTERVALS_CTE},
t AS (
  SELECT jurisdiction, valid_from, level,
         LAG(level) OVER (PARTITION BY user_id, jurisdiction ORDER BY valid_from) AS prev
  FROM iv
)
SELECT jurisdiction, CAST(date_trunc('month', valid_from) AS DATE) AS change_month,
       CASE WHEN level > prev THEN 'upgrade' WHEN level < prev THEN 'downgrade' ELSE 'same' END
         AS direction,
       COUNT(*) AS transitions
FROM t WHERE prev IS NOT NULL GROUP BY 1, 2, 3
"""


def deposit_level_asof(deposits_fact: DataFrame, intervals: DataFrame) -> DataFrame:
    """Each completed deposit with the level its account held at that instant,
    one row per jurisdiction where it held one."""
    facts = deposits_fact.select("user_id", "event_timestamp", "amount", "currency")
    return asof_join(facts, intervals)


DEPOSIT_LEVEL_ASOF_SQL = f"""
WITH {INTERVALS_CTE}
SELECT d.user_id, d.event_timestamp, d.amount, d.currency, iv.jurisdiction, iv.level
FROM deposits d JOIN iv
  ON iv.user_id = d.user_id AND iv.valid_from <= d.event_timestamp
 AND (iv.valid_to IS NULL OR d.event_timestamp < iv.valid_to)
WHERE d.tx_status = 'complete'
"""


def deposits_by_level_asof(deposits_fact: DataFrame, intervals: DataFrame) -> DataFrame:
    """Completed deposits per (jurisdiction, level held at the time, currency)."""
    return (
        deposit_level_asof(deposits_fact, intervals)
        .groupBy("jurisdiction", "level", "currency")
        .agg(F.count(F.lit(1)).alias("deposit_count"), F.sum("amount").alias("total_amount"))
    )


DEPOSITS_BY_LEVEL_ASOF_SQL = f"""
WITH {INTERVALS_CTE}
SELECT iv.jurisdiction, iv.level, d.currency, COUNT(*) AS deposit_count, SUM(d.amount) AS total_amount
FROM deposits d JOIN iv
  ON iv.user_id = d.user_id AND iv.valid_from <= d.event_timestamp
 AND (iv.valid_to IS NULL OR d.event_timestamp < iv.valid_to)
WHERE d.tx_status = 'complete'
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------
# Average deposit of accounts at a level in a jurisdiction


def _per_account_deposits(deposits_fact: DataFrame) -> DataFrame:
    """Exact sum and count of non-null amounts per account (null accounts
    dropped: they never match a registered account)."""
    return (
        deposits_fact.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("_sum"), F.count("amount").alias("_cnt"))
    )


def _registered(users_dim: DataFrame) -> DataFrame:
    return users_dim.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def avg_deposit_by_level(
    deposits_fact: DataFrame,
    users_dim: DataFrame,
    user_levels: DataFrame,
    level: int = 2,
    jurisdiction: str = "MX",
) -> DataFrame:
    """Mean completed deposit of registered accounts that ever held ``level``
    in ``jurisdiction``; each deposit counts once and currencies are mixed
    without conversion."""
    qualifying = (
        user_levels.where((F.col("level") == level) & (F.col("jurisdiction") == jurisdiction))
        .select("user_id")
        .distinct()
        .join(_registered(users_dim), "user_id", "left_semi")
    )
    # An inner join with a distinct key set (not a semi join, which Catalyst
    # would push below the per-account sums onto the raw deposit rows).
    per_account = _per_account_deposits(deposits_fact).join(qualifying, "user_id", "inner")
    return per_account.agg(
        F.try_divide(F.sum("_sum").cast("double"), F.sum("_cnt")).alias("avg_deposit")
    )


AVG_DEPOSIT_BY_LEVEL_SQL = """
SELECT CAST(AVG(d.amount) AS DOUBLE) AS avg_deposit
FROM deposits d
WHERE d.tx_status = 'complete'
  AND d.user_id IN (SELECT user_id FROM users)
  AND d.user_id IN (SELECT user_id FROM user_levels WHERE level = 2 AND jurisdiction = 'MX')
"""


def avg_deposit_by_level_weighted(
    deposits_fact: DataFrame,
    users_dim: DataFrame,
    level_dimension: DataFrame,
    level: int = 2,
    jurisdiction: str = "MX",
) -> DataFrame:
    """The literal join form of the level average: each deposit weighted by
    the number of matching distinct level events of its account.

    Rather than multiplying deposit rows, per-account sums are scaled by the
    per-account weight, which gives the same mean exactly.
    """
    weights = (
        level_dimension.where((F.col("level") == level) & (F.col("jurisdiction") == jurisdiction))
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("_w"))
        .join(_registered(users_dim), "user_id", "left_semi")
    )
    per_account = _per_account_deposits(deposits_fact).join(weights, "user_id", "inner")
    # Summed exactly for each weight; the few sums are then weighted as doubles.
    per_weight = per_account.groupBy("_w").agg(F.sum("_sum").cast("double").alias("_sum"), F.sum("_cnt").alias("_cnt"))
    return per_weight.agg(
        F.try_divide(F.sum(F.col("_sum") * F.col("_w")), F.sum(F.col("_cnt") * F.col("_w"))).alias("avg_deposit")
    )


AVG_DEPOSIT_BY_LEVEL_WEIGHTED_SQL = """
SELECT CAST(AVG(d.amount) AS DOUBLE) AS avg_deposit
FROM deposits d
JOIN (SELECT DISTINCT user_id FROM users) u ON d.user_id = u.user_id
JOIN (SELECT DISTINCT user_id, jurisdiction, level, event_timestamp FROM user_levels) l
  ON d.user_id = l.user_id
WHERE d.tx_status = 'complete' AND l.level = 2 AND l.jurisdiction = 'MX'
"""


def avg_deposit_by_level_asof(
    deposits_fact: DataFrame,
    users_dim: DataFrame,
    intervals: DataFrame,
    level: int = 2,
    jurisdiction: str = "MX",
) -> DataFrame:
    """Mean completed deposit made while the account held ``level`` in
    ``jurisdiction`` (a deposit at the instant of a change takes the new
    level). Registration is checked on the intervals, which hold a few rows
    per account, rather than on the deposits."""
    held = (
        intervals.where((F.col("jurisdiction") == jurisdiction) & (F.col("level") == level))
        .join(_registered(users_dim), "user_id", "left_semi")
    )
    facts = deposits_fact.select("user_id", "event_timestamp", "amount")
    matched = asof_join(facts, held)
    return matched.agg(_mean(F.col("amount")).alias("avg_deposit"))


AVG_DEPOSIT_BY_LEVEL_ASOF_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST(AVG(d.amount) AS DOUBLE) AS avg_deposit
FROM deposits d
WHERE d.tx_status = 'complete'
  AND d.user_id IN (SELECT user_id FROM users)
  AND EXISTS (
    SELECT 1 FROM iv
    WHERE iv.user_id = d.user_id AND iv.jurisdiction = 'MX' AND iv.level = 2
      AND iv.valid_from <= d.event_timestamp
      AND (iv.valid_to IS NULL OR d.event_timestamp < iv.valid_to)
  )
"""


# --------------------------------------------------------------------------
# Balances, login failures and new depositors


def account_currency_balances(deposits_fact: DataFrame, withdrawals_fact: DataFrame) -> DataFrame:
    """Net ledger position per account and currency from completed money
    movements: deposited, withdrawn and their difference (amounts as sent,
    so reversals and zero amounts count as they are).

    One tagged union and one aggregation; a hot account becomes one row per
    currency per map task before the shuffle.
    """
    zero = F.lit(0).cast("decimal(30,8)")
    rows = deposits_fact.select("user_id", "currency", "amount", F.lit(True).alias("_in")).unionByName(
        withdrawals_fact.select("user_id", "currency", "amount", F.lit(False).alias("_in"))
    )
    sums = (
        rows.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "currency")
        .agg(
            F.count_if(F.col("_in")).alias("deposit_count"),
            F.count_if(~F.col("_in")).alias("withdrawal_count"),
            F.coalesce(F.sum(F.when(F.col("_in"), F.col("amount"))), zero).alias("deposited"),
            F.coalesce(F.sum(F.when(~F.col("_in"), F.col("amount"))), zero).alias("withdrawn"),
        )
    )
    return sums.withColumn("balance", F.col("deposited") - F.col("withdrawn"))


ACCOUNT_CURRENCY_BALANCES_SQL = """
WITH t AS (
  SELECT user_id, currency, amount, 1 AS is_in FROM deposits WHERE tx_status = 'complete'
  UNION ALL
  SELECT user_id, currency, amount, 0 FROM withdrawals WHERE tx_status = 'complete'
)
SELECT user_id, currency,
       SUM(is_in) AS deposit_count,
       SUM(1 - is_in) AS withdrawal_count,
       COALESCE(SUM(CASE WHEN is_in = 1 THEN amount END), 0) AS deposited,
       COALESCE(SUM(CASE WHEN is_in = 0 THEN amount END), 0) AS withdrawn,
       COALESCE(SUM(CASE WHEN is_in = 1 THEN amount END), 0)
         - COALESCE(SUM(CASE WHEN is_in = 0 THEN amount END), 0) AS balance
FROM t WHERE user_id IS NOT NULL GROUP BY 1, 2
"""


def login_failure_rate(login_events: DataFrame) -> DataFrame:
    """Per day: login attempts (events named exactly 'login' or
    'login_failed'), failures, their ratio, and the accounts that failed.
    Days without attempts keep a row with a null rate."""
    name = F.col("event_name")
    failed = name == "login_failed"
    return (
        login_events.groupBy(event_date("event_timestamp").alias("activity_date"))
        .agg(
            F.count_if(name.isin("login", "login_failed")).alias("attempts"),
            F.count_if(failed).alias("failures"),
            F.count_distinct(F.when(failed, F.col("user_id"))).alias("failing_users"),
        )
        .withColumn("failure_rate", F.try_divide(F.col("failures").cast("double"), F.col("attempts")))
        .select("activity_date", "attempts", "failures", "failure_rate", "failing_users")
    )


LOGIN_FAILURE_RATE_SQL = """
SELECT CAST(event_timestamp AS DATE) AS activity_date,
       COUNT(*) FILTER (WHERE event_name IN ('login', 'login_failed')) AS attempts,
       COUNT(*) FILTER (WHERE event_name = 'login_failed') AS failures,
       CAST(COUNT(*) FILTER (WHERE event_name = 'login_failed') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE event_name IN ('login', 'login_failed')), 0) AS failure_rate,
       COUNT(DISTINCT CASE WHEN event_name = 'login_failed' THEN user_id END) AS failing_users
FROM login_events GROUP BY 1
"""


def new_depositors(deposits_fact: DataFrame) -> DataFrame:
    """Accounts whose first completed deposit fell on each day."""
    firsts = (
        deposits_fact.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("_first"))
    )
    return firsts.groupBy(event_date("_first").alias("first_deposit_date")).agg(
        F.count(F.lit(1)).alias("new_depositors")
    )


NEW_DEPOSITORS_SQL = """
SELECT CAST(first_ts AS DATE) AS first_deposit_date, COUNT(*) AS new_depositors
FROM (SELECT user_id, MIN(event_timestamp) AS first_ts FROM deposits
      WHERE tx_status = 'complete' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
      GROUP BY user_id) f
GROUP BY 1
"""


def local_currency_deposits(
    deposits_fact: DataFrame, intervals: DataFrame, jurisdictions: DataFrame
) -> DataFrame:
    """Completed deposits per month and jurisdiction the account held a level
    in at the time, counting only deposits in that jurisdiction's local
    settlement currency (several jurisdictions may share one, e.g. USD).

    Jurisdictions that share a code and a currency count a deposit once.
    """
    matched = deposit_level_asof(deposits_fact, intervals)
    local = jurisdictions.select(
        F.col("country_code").alias("jurisdiction"), F.col("currency").alias("local_currency")
    ).distinct()
    joined = matched.join(
        local, (matched["jurisdiction"] == local["jurisdiction"]) & (matched["currency"] == local["local_currency"])
    )
    return joined.groupBy(
        month_start(matched["event_timestamp"]).alias("deposit_month"), matched["jurisdiction"], "local_currency"
    ).agg(F.count(F.lit(1)).alias("deposit_count"), F.sum(matched["amount"]).alias("total_amount"))


LOCAL_CURRENCY_DEPOSITS_SQL = f"""
WITH {INTERVALS_CTE}
SELECT CAST(date_trunc('month', d.event_timestamp) AS DATE) AS deposit_month, iv.jurisdiction,
       j.currency AS local_currency, COUNT(*) AS deposit_count, SUM(d.amount) AS total_amount
FROM deposits d
JOIN iv ON iv.user_id = d.user_id AND iv.valid_from <= d.event_timestamp
       AND (iv.valid_to IS NULL OR d.event_timestamp < iv.valid_to)
JOIN (SELECT DISTINCT country_code, currency FROM jurisdictions) j
  ON j.country_code = iv.jurisdiction AND j.currency = d.currency
WHERE d.tx_status = 'complete'
GROUP BY 1, 2, 3
"""


def level_upgrade_lag(deposits_fact: DataFrame, intervals: DataFrame) -> DataFrame:
    """Verification friction per jurisdiction: for accounts whose first
    completed deposit was followed by a level upgrade there, how many such
    accounts, and the mean and longest wait in days from that deposit to
    the first upgrade after it.

    An upgrade is an interval whose level is above the interval before it
    (found by the contiguity equi-join, as in :func:`level_transitions`).
    Both sides are reduced to a few rows per account before they meet.
    """
    before = intervals.where(F.col("valid_to").isNotNull()).select(
        "user_id", "jurisdiction", F.col("valid_to").alias("valid_from"), F.col("level").alias("_prev")
    )
    upgrades = (
        intervals.join(before, ["user_id", "jurisdiction", "valid_from"], "inner")
        .where(F.col("level") > F.col("_prev"))
        .select("user_id", "jurisdiction", "valid_from")
    )
    first = (
        deposits_fact.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
        .groupBy("user_id")
        .agg(F.min("event_timestamp").alias("_first"))
    )
    waits = (
        upgrades.join(first, "user_id", "inner")
        .where(F.col("valid_from") > F.col("_first"))
        .groupBy("user_id", "jurisdiction", "_first")
        .agg(F.min("valid_from").alias("_upgraded"))
        .select("jurisdiction", F.datediff(F.to_date("_upgraded"), F.to_date("_first")).alias("_days"))
    )
    return waits.groupBy("jurisdiction").agg(
        F.count(F.lit(1)).alias("upgraded_accounts"),
        F.avg("_days").alias("avg_lag_days"),
        F.max("_days").alias("max_lag_days"),
    )


LEVEL_UPGRADE_LAG_SQL = f"""
WITH {INTERVALS_CTE},
t AS (
  SELECT user_id, jurisdiction, valid_from, level,
         LAG(level) OVER (PARTITION BY user_id, jurisdiction ORDER BY valid_from) AS prev
  FROM iv
),
up AS (SELECT user_id, jurisdiction, valid_from FROM t WHERE prev IS NOT NULL AND level > prev),
f AS (
  SELECT user_id, MIN(event_timestamp) AS first_ts FROM deposits
  WHERE tx_status = 'complete' AND user_id IS NOT NULL AND event_timestamp IS NOT NULL
  GROUP BY user_id
),
w AS (
  SELECT up.jurisdiction, f.first_ts, MIN(up.valid_from) AS upgraded
  FROM up JOIN f ON f.user_id = up.user_id
  WHERE up.valid_from > f.first_ts
  GROUP BY up.user_id, up.jurisdiction, f.first_ts
)
SELECT jurisdiction, COUNT(*) AS upgraded_accounts,
       AVG(CAST(upgraded AS DATE) - CAST(first_ts AS DATE)) AS avg_lag_days,
       CAST(MAX(CAST(upgraded AS DATE) - CAST(first_ts AS DATE)) AS INTEGER) AS max_lag_days
FROM w GROUP BY jurisdiction
"""
