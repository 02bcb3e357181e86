"""Fact builders and enrichments.

Facts are narrow projections of a feed: a filter and computed columns, with
no shuffle. The currency key is computed from the code itself, so it equals
the currency dimension's key without a join and works on streams too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.calendar import event_date
from starledger.functions.keys import currency_key, row_fingerprint
from starledger.operators.skew import DEFAULT_COPIES_PER_TASK, expand_copies
from starledger.schemas import AMOUNT_TYPE

COMPLETE = "complete"
ACTIVITY_TYPES = ("deposit", "withdrawal", "login")
ACTIVITY_COLUMNS = [
    "user_id",
    "event_timestamp",
    "activity_date",
    "amount",
    "currency",
    "activity_type",
    "currency_id",
]


def is_complete(status: str = "tx_status") -> Column:
    """Exact 'complete' status: 'Complete', ' complete' and null are not."""
    return F.col(status) == F.lit(COMPLETE)


def _transaction_fact(feed: DataFrame, date_name: str) -> DataFrame:
    return feed.where(is_complete()).select(
        "user_id",
        "event_timestamp",
        event_date("event_timestamp").alias(date_name),
        "amount",
        "currency",
        currency_key("currency").alias("currency_id"),
    )


def fact_deposits(deposits: DataFrame) -> DataFrame:
    """Completed deposits, repeats kept, amounts unchecked, with their day
    and currency key."""
    return _transaction_fact(deposits, "deposit_date")


def fact_withdrawals(withdrawals: DataFrame) -> DataFrame:
    """Completed withdrawals; amounts stay as sent (not negated)."""
    return _transaction_fact(withdrawals, "withdrawal_date")


def activity_rows(
    deposits: DataFrame,
    withdrawals: DataFrame,
    login_events: DataFrame,
    completed_only: bool = False,
    login_filter: Column | None = None,
    extra: dict[str, tuple[Column, Column, Column]] | None = None,
) -> DataFrame:
    """Tagged bag union of the three feeds (the activity fact before its
    derived columns).

    ``extra`` adds columns as ``name -> (deposit expr, withdrawal expr,
    login expr)``. The tag is a literal, so a filter on ``activity_type``
    prunes whole branches of the union at planning time.
    """
    extra = extra or {}
    dep, wd = deposits, withdrawals
    if completed_only:
        dep, wd = dep.where(is_complete()), wd.where(is_complete())
    logins = login_events if login_filter is None else login_events.where(login_filter)

    def branch(df: DataFrame, tag: str, amount: Column, currency: Column, idx: int) -> DataFrame:
        cols = [
            F.col("user_id"),
            F.col("event_timestamp"),
            amount.alias("amount"),
            currency.alias("currency"),
            F.lit(tag).alias("activity_type"),
        ]
        cols += [exprs[idx].alias(name) for name, exprs in extra.items()]
        return df.select(cols)

    no_amount = F.lit(None).cast(AMOUNT_TYPE)
    no_currency = F.lit(None).cast("string")
    return (
        branch(dep, "deposit", F.col("amount"), F.col("currency"), 0)
        .unionByName(branch(wd, "withdrawal", F.col("amount"), F.col("currency"), 1))
        .unionByName(branch(logins, "login", no_amount, no_currency, 2))
    )


def fact_user_activity(
    deposits: DataFrame,
    withdrawals: DataFrame,
    login_events: DataFrame,
    completed_only: bool = False,
    login_filter: Column | None = None,
) -> DataFrame:
    """Every deposit, withdrawal and session event as one tagged log.

    By default all statuses count and every session event is a 'login';
    ``completed_only`` keeps only completed money movements and
    ``login_filter`` (a predicate on ``login_events``) narrows the sessions.
    """
    rows = activity_rows(deposits, withdrawals, login_events, completed_only, login_filter)
    return rows.select(
        "user_id",
        "event_timestamp",
        event_date("event_timestamp").alias("activity_date"),
        "amount",
        "currency",
        "activity_type",
        currency_key("currency").alias("currency_id"),
    )


def currency_enrichment(fact: DataFrame, currencies: DataFrame) -> DataFrame:
    """Attach ``currency_id`` from the currency dimension by exact code.

    A left join: rows are never lost or multiplied (codes are unique in the
    dimension), and a null or unknown code keeps a null key.
    """
    dim = currencies.select(F.col("currency_code").alias("currency"), "currency_id")
    base = fact.drop("currency_id") if "currency_id" in fact.columns else fact
    return base.join(dim, "currency", "left").select(*base.columns, "currency_id")


def calendar_enrichment(fact: DataFrame, calendar: DataFrame, date_col: str = "deposit_date") -> DataFrame:
    """Attach ``date_id, year, month, day, weekday`` through the date key.

    Dates outside the calendar or null get null attributes.
    """
    attrs = calendar.select(
        F.col("calendar_date").alias(date_col), "date_id", "year", "month", "day", "weekday"
    )
    return fact.join(attrs, date_col, "left").select(
        *fact.columns, "date_id", "year", "month", "day", "weekday"
    )


def with_row_ids(fact: DataFrame) -> DataFrame:
    """Add a unique 64-bit ``row_id`` (with gaps; values depend on partitioning)."""
    return fact.select(F.monotonically_increasing_id().alias("row_id"), *fact.columns)


def with_activity_ids(activity: DataFrame, copies_per_task: int = DEFAULT_COPIES_PER_TASK) -> DataFrame:
    """Add a reproducible unique ``activity_id``.

    Exact repeats are legitimate rows, so the id hashes the row's values
    together with its occurrence number among identical rows. Identical rows
    are first collapsed with a count (a partial aggregation, so repeats cost
    one shuffled row) and then regenerated with their occurrence numbers,
    which makes the ids independent of partitioning and row order.
    """
    cols = activity.columns
    counted = activity.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = expand_copies(counted, per_task=copies_per_task)
    return numbered.select(
        row_fingerprint(cols, F.col("_occurrence")).alias("activity_id"),
        *cols,
    )


# Expected answers in SQL over the raw feeds (DuckDB dialect), used by tests.

_KEY = "CAST(('0x' || substr(md5(currency), 1, 15)) AS BIGINT)"


def _fact_sql(feed: str, date_name: str) -> str:
    return f"""
SELECT user_id, event_timestamp, CAST(event_timestamp AS DATE) AS {date_name}, amount, currency,
       {_KEY} AS currency_id
FROM {feed} WHERE tx_status = 'complete'
"""


FACT_DEPOSITS_SQL = _fact_sql("deposits", "deposit_date")
FACT_WITHDRAWALS_SQL = _fact_sql("withdrawals", "withdrawal_date")


def _activity_sql(where: str) -> str:
    money = [
        f"""SELECT user_id, event_timestamp, CAST(event_timestamp AS DATE) AS activity_date, amount, currency,
       '{tag}' AS activity_type, {_KEY} AS currency_id
FROM {feed}{where}"""
        for feed, tag in (("deposits", "deposit"), ("withdrawals", "withdrawal"))
    ]
    logins = """SELECT user_id, event_timestamp, CAST(event_timestamp AS DATE), CAST(NULL AS DECIMAL(20, 8)),
       CAST(NULL AS VARCHAR), 'login', CAST(NULL AS BIGINT)
FROM login_events"""
    return "\nUNION ALL\n".join([*money, logins])


FACT_USER_ACTIVITY_SQL = _activity_sql("")
FACT_USER_ACTIVITY_COMPLETED_SQL = _activity_sql(" WHERE tx_status = 'complete'")

CURRENCY_ENRICHMENT_SQL = """
WITH c AS (
  SELECT DISTINCT currency AS code FROM
    (SELECT currency FROM deposits UNION ALL SELECT currency FROM withdrawals) t
  WHERE currency IS NOT NULL
)
SELECT w.user_id, w.event_timestamp, CAST(w.event_timestamp AS DATE) AS withdrawal_date, w.amount, w.currency,
       CAST(('0x' || substr(md5(c.code), 1, 15)) AS BIGINT) AS currency_id
FROM withdrawals w LEFT JOIN c ON c.code = w.currency
WHERE w.tx_status = 'complete'
"""

CALENDAR_ENRICHMENT_SQL = f"""
WITH f AS ({FACT_DEPOSITS_SQL}),
g AS (
  SELECT *, deposit_date BETWEEN DATE '2019-01-02' AND DATE '2024-06-22' AS in_cal FROM f
)
SELECT user_id, event_timestamp, deposit_date, amount, currency, currency_id,
       CASE WHEN in_cal THEN CAST(deposit_date - DATE '2019-01-01' AS INTEGER) END AS date_id,
       CASE WHEN in_cal THEN CAST(year(deposit_date) AS INTEGER) END AS year,
       CASE WHEN in_cal THEN CAST(month(deposit_date) AS INTEGER) END AS month,
       CASE WHEN in_cal THEN CAST(day(deposit_date) AS INTEGER) END AS day,
       CASE WHEN in_cal THEN CAST(dayofweek(deposit_date) + 1 AS INTEGER) END AS weekday
FROM g
"""
