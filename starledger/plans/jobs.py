"""Runnable jobs: one function per query, taking a session and the folder
that holds the feeds and catalogues (``<root>/<name>.parquet``).

Each job reads what it needs with the declared schemas and returns a lazy
DataFrame, except where the job's purpose is to write (sinks, the star
ETL, streaming): those write below a fresh folder in the session's shared
checkpoint area and return what they read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger import schemas
from starledger.functions.calendar import as_date
from starledger.operators import dimensions as dims
from starledger.operators import facts
from starledger.operators import history
from starledger.plans import active_ranges
from starledger.plans import analytics as qa
from starledger.plans import availability
from starledger.plans import behaviour
from starledger.plans import cleaning
from starledger.plans import holding
from starledger.plans import quality
from starledger.plans import sampling
from starledger.plans import star
from starledger.plans import structuring
from starledger.plans import treasury
from starledger.session import scratch_dir
from starledger.sources import readers, sinks
from starledger.streaming import jobs as streams

# The day the one-shot ETL jobs build: the last day of the activity span.
DEFAULT_LOGICAL_DATE = "2024-06-30"


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return readers.read_input(spark, root, name)


def _fact_deposits(spark, root):
    return facts.fact_deposits(_read(spark, root, "deposits"))


def _fact_withdrawals(spark, root):
    return facts.fact_withdrawals(_read(spark, root, "withdrawals"))


def _activity(spark, root, **options):
    return facts.fact_user_activity(
        _read(spark, root, "deposits"), _read(spark, root, "withdrawals"), _read(spark, root, "login_events"), **options
    )


def _intervals(spark, root):
    return history.user_level_intervals(_read(spark, root, "user_levels"))


# --------------------------------------------------------------------------
# Dimensions, bridge and history


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_users(_read(spark, root, "users"))


def dim_user_levels(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_user_levels(_read(spark, root, "user_levels"))


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_products(_read(spark, root, "products"))


def dim_jurisdictions(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_jurisdictions(_read(spark, root, "jurisdictions"))


def dim_currencies(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_currencies(_read(spark, root, "deposits"), _read(spark, root, "withdrawals"))


def product_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    return dims.product_jurisdiction(_read(spark, root, "products"), _read(spark, root, "jurisdictions"))


def products_available_on_date(spark: SparkSession, root: str, on_date: str = "2024-06-30") -> DataFrame:
    """Products live in each jurisdiction on ``on_date``."""
    products = _read(spark, root, "products")
    jurisdictions = _read(spark, root, "jurisdictions")
    bridge = dims.product_jurisdiction(products, jurisdictions)
    live = bridge.where(F.col("availability_date") <= F.lit(as_date(on_date)))
    return (
        live.join(products.select("product_id", "product_name"), "product_id")
        .join(jurisdictions.select("jurisdiction_id", "country_code"), "jurisdiction_id")
        .select("product_id", "jurisdiction_id", "product_name", "country_code")
    )


def user_level_intervals(spark: SparkSession, root: str) -> DataFrame:
    return _intervals(spark, root)


def latest_user_level(spark: SparkSession, root: str) -> DataFrame:
    return history.latest_user_level(_read(spark, root, "user_levels"))


def max_user_level(spark: SparkSession, root: str) -> DataFrame:
    return history.max_user_level(dims.dim_user_levels(_read(spark, root, "user_levels")))


def users_by_latest_level(spark: SparkSession, root: str) -> DataFrame:
    return qa.users_by_latest_level(_read(spark, root, "user_levels"))


def level_transitions(spark: SparkSession, root: str) -> DataFrame:
    return qa.level_transitions(_intervals(spark, root))


def deposit_level_asof(spark: SparkSession, root: str) -> DataFrame:
    return qa.deposit_level_asof(_fact_deposits(spark, root), _intervals(spark, root))


def deposits_by_level_asof(spark: SparkSession, root: str) -> DataFrame:
    return qa.deposits_by_level_asof(_fact_deposits(spark, root), _intervals(spark, root))


# --------------------------------------------------------------------------
# Facts and enrichments


def fact_deposits(spark: SparkSession, root: str) -> DataFrame:
    return _fact_deposits(spark, root)


def fact_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return _fact_withdrawals(spark, root)


def fact_user_activity(spark: SparkSession, root: str) -> DataFrame:
    return _activity(spark, root)


def fact_user_activity_completed(spark: SparkSession, root: str) -> DataFrame:
    return _activity(spark, root, completed_only=True)


def currency_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """The withdrawal fact keyed through the currency dimension by join."""
    fact = _fact_withdrawals(spark, root).drop("currency_id")
    currencies = dims.dim_currencies(_read(spark, root, "deposits"), _read(spark, root, "withdrawals"))
    return facts.currency_enrichment(fact, currencies)


def calendar_enrichment(spark: SparkSession, root: str) -> DataFrame:
    return facts.calendar_enrichment(_fact_deposits(spark, root), dims.dim_date(spark))


def weekday_deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Completed deposits per weekday and currency, through the calendar."""
    enriched = facts.calendar_enrichment(_fact_deposits(spark, root), dims.dim_date(spark))
    return enriched.groupBy("weekday", "currency").agg(
        F.count(F.lit(1)).alias("deposit_count"), F.sum("amount").alias("total_amount")
    )


def activity_ids(spark: SparkSession, root: str) -> DataFrame:
    return facts.with_activity_ids(_activity(spark, root))


def row_ids(spark: SparkSession, root: str) -> DataFrame:
    return facts.with_row_ids(_fact_deposits(spark, root).drop("currency_id"))


# --------------------------------------------------------------------------
# Analytical queries


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_active_users(_activity(spark, root))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return qa.approx_daily_active_users(_activity(spark, root))


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return qa.monthly_active_users(_activity(spark, root))


def users_without_deposits(spark: SparkSession, root: str) -> DataFrame:
    return qa.users_without_deposits(dims.dim_users(_read(spark, root, "users")), _fact_deposits(spark, root))


def frequent_depositors(spark: SparkSession, root: str) -> DataFrame:
    return qa.frequent_depositors(_fact_deposits(spark, root))


def frequent_depositors_cutoff(spark: SparkSession, root: str, cutoff: str = "2024-01-01") -> DataFrame:
    return qa.frequent_depositors(_fact_deposits(spark, root), cutoff=cutoff)


def last_login(spark: SparkSession, root: str) -> DataFrame:
    return qa.last_login(_activity(spark, root))


def logins_between(spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31") -> DataFrame:
    return qa.logins_between(_activity(spark, root), start, end)


def logins_between_filtered(
    spark: SparkSession, root: str, start: str = "2024-01-01", end: str = "2024-01-31"
) -> DataFrame:
    """As logins_between, counting only session events named exactly 'login'."""
    activity = _activity(spark, root, login_filter=F.col("event_name") == "login")
    return qa.logins_between(activity, start, end)


def daily_logins(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_logins(_activity(spark, root))


def dormant_users(spark: SparkSession, root: str) -> DataFrame:
    return qa.dormant_users(dims.dim_users(_read(spark, root, "users")), _read(spark, root, "login_events"))


def daily_deposit_currencies(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_currencies(_fact_deposits(spark, root), "deposit_date")


def daily_withdrawal_currencies(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_currencies(_fact_withdrawals(spark, root), "withdrawal_date")


def daily_deposit_total(spark: SparkSession, root: str, currency: str | None = "USD") -> DataFrame:
    return qa.daily_deposit_total(_fact_deposits(spark, root), currency)


def daily_deposit_totals_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_deposit_totals_by_currency(_fact_deposits(spark, root))


def daily_currency_flows(spark: SparkSession, root: str) -> DataFrame:
    return qa.daily_currency_flows(_fact_deposits(spark, root), _fact_withdrawals(spark, root))


def tx_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return qa.tx_status_breakdown(_read(spark, root, "deposits"), _read(spark, root, "withdrawals"))


def avg_deposit_by_currency(spark: SparkSession, root: str) -> DataFrame:
    return qa.avg_deposit_by_currency(_fact_deposits(spark, root))


def approx_deposit_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return qa.approx_deposit_quantiles(_fact_deposits(spark, root))


def user_activity_profile(spark: SparkSession, root: str) -> DataFrame:
    return qa.user_activity_profile(
        _read(spark, root, "deposits"), _read(spark, root, "withdrawals"), _read(spark, root, "login_events")
    )


def deposit_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return qa.deposit_cohort_retention(_fact_deposits(spark, root))


def unknown_user_transactions(spark: SparkSession, root: str) -> DataFrame:
    return qa.unknown_user_transactions(
        _read(spark, root, "users"),
        _read(spark, root, "deposits"),
        _read(spark, root, "withdrawals"),
        _read(spark, root, "login_events"),
    )


def avg_deposit_by_level(spark: SparkSession, root: str, level: int = 2, jurisdiction: str = "MX") -> DataFrame:
    return qa.avg_deposit_by_level(
        _fact_deposits(spark, root), dims.dim_users(_read(spark, root, "users")),
        _read(spark, root, "user_levels"), level, jurisdiction,
    )


def avg_deposit_by_level_weighted(
    spark: SparkSession, root: str, level: int = 2, jurisdiction: str = "MX"
) -> DataFrame:
    return qa.avg_deposit_by_level_weighted(
        _fact_deposits(spark, root), dims.dim_users(_read(spark, root, "users")),
        dims.dim_user_levels(_read(spark, root, "user_levels")), level, jurisdiction,
    )


def avg_deposit_by_level_asof(
    spark: SparkSession, root: str, level: int = 2, jurisdiction: str = "MX"
) -> DataFrame:
    return qa.avg_deposit_by_level_asof(
        _fact_deposits(spark, root), dims.dim_users(_read(spark, root, "users")),
        _intervals(spark, root), level, jurisdiction,
    )


def local_currency_deposits(spark: SparkSession, root: str) -> DataFrame:
    return qa.local_currency_deposits(_fact_deposits(spark, root), _intervals(spark, root), _read(spark, root, "jurisdictions"))


def level_upgrade_lag(spark: SparkSession, root: str) -> DataFrame:
    return qa.level_upgrade_lag(_fact_deposits(spark, root), _intervals(spark, root))


def account_currency_balances(spark: SparkSession, root: str) -> DataFrame:
    return qa.account_currency_balances(_fact_deposits(spark, root), _fact_withdrawals(spark, root))


def login_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    return qa.login_failure_rate(_read(spark, root, "login_events"))


def new_depositors(spark: SparkSession, root: str) -> DataFrame:
    return qa.new_depositors(_fact_deposits(spark, root))


def currency_mix_by_jurisdiction(spark: SparkSession, root: str) -> DataFrame:
    return treasury.currency_mix_by_jurisdiction(
        _fact_deposits(spark, root), _intervals(spark, root), _read(spark, root, "exchange_rates")
    )


def funding_cube(spark: SparkSession, root: str) -> DataFrame:
    return treasury.funding_cube(_fact_deposits(spark, root), _intervals(spark, root), _read(spark, root, "exchange_rates"))


def rate_correlation(spark: SparkSession, root: str) -> DataFrame:
    return treasury.rate_correlation(_read(spark, root, "exchange_rates"))


def daily_custody_value(
    spark: SparkSession, root: str, first_day: str = "2023-07-01", last_day: str = "2024-06-30"
) -> DataFrame:
    return treasury.daily_custody_value(
        _fact_deposits(spark, root), _fact_withdrawals(spark, root), _read(spark, root, "exchange_rates"), first_day, last_day
    )


def deposit_holding_time(spark: SparkSession, root: str) -> DataFrame:
    return holding.deposit_holding_time(_fact_deposits(spark, root), _fact_withdrawals(spark, root), scratch_dir(spark, "holding_time"))


def active_users_in_range(
    spark: SparkSession, root: str, first_day: str = "2023-07-01", last_day: str = "2024-06-30", lengths: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Accounts active in the week and the month that end on each day, from daily summaries."""
    path = f"{scratch_dir(spark, 'active_users')}/summaries"
    active_ranges.add_to_summaries(spark, [_read(spark, root, "deposits"), _read(spark, root, "withdrawals")], path)
    return active_ranges.active_users_in_range(spark, path, active_ranges.rolling_ranges(first_day, last_day, lengths))


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.activity_sessions(_activity(spark, root))


def onboarding_funnel(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.onboarding_funnel(
        _read(spark, root, "user_levels"), _read(spark, root, "login_events"),
        _fact_deposits(spark, root), _fact_withdrawals(spark, root),
    )


def dormant_users_by_level(spark: SparkSession, root: str, as_of: str = "2024-06-30", days: int = 90) -> DataFrame:
    return behaviour.dormant_users_by_level(
        dims.dim_users(_read(spark, root, "users")), _read(spark, root, "user_levels"),
        _read(spark, root, "login_events"), as_of, days,
    )


def withdrawals_after_password_reset(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.withdrawals_after_password_reset(_fact_withdrawals(spark, root), _read(spark, root, "login_events"))


def product_jurisdiction_history(spark: SparkSession, root: str) -> DataFrame:
    return availability.product_jurisdiction_history(
        _read(spark, root, "product_availability"), _read(spark, root, "products"), _read(spark, root, "jurisdictions")
    )


def product_reach(
    spark: SparkSession, root: str, first_month: str = "2023-07-01", last_month: str = "2024-06-01"
) -> DataFrame:
    return availability.product_reach(
        _read(spark, root, "products"), _read(spark, root, "jurisdictions"), product_jurisdiction_history(spark, root),
        _read(spark, root, "user_levels"), first_month, last_month,
    )


# --------------------------------------------------------------------------
# Loading and quality


def load_feeds(spark: SparkSession, root: str) -> DataFrame:
    return quality.load_report(readers.load_feeds(spark, root))


def structured_deposits(spark: SparkSession, root: str) -> DataFrame:
    return structuring.structured_deposits(*(_read(spark, root, name) for name in ("users", "deposits", "exchange_rates")))


def sample_tier(spark: SparkSession, root: str, share: float = sampling.DEFAULT_SHARE) -> DataFrame:
    feeds, catalogues = readers.load_feeds(spark, root), readers.load_catalogues(spark, root)
    return sampling.write_sample_tier(spark, feeds, catalogues, scratch_dir(spark, "sample_tier"), DEFAULT_LOGICAL_DATE, share)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return quality.feed_quality_report(readers.load_feeds(spark, root))


def star_integrity_report(spark: SparkSession, root: str) -> DataFrame:
    tables = star.build_tables(spark, readers.load_feeds(spark, root), readers.load_catalogues(spark, root))
    return quality.star_integrity_report(tables)


def clean_transactions(spark: SparkSession, root: str) -> DataFrame:
    users, deposits, withdrawals = (_read(spark, root, name) for name in ("users", "deposits", "withdrawals"))
    return cleaning.clean_transactions(spark, users, deposits, withdrawals, scratch_dir(spark, "clean_transactions"))


# --------------------------------------------------------------------------
# Sinks: write to a fresh folder, return what reads back


def _round_trip(spark, df, schema, purpose: str, fmt: str, **options) -> DataFrame:
    out = scratch_dir(spark, purpose)
    sinks.save_table(df, out, fmt, **options)
    return sinks.read_saved(spark, out, schema, fmt)


def csv_sink(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, _read(spark, root, "deposits"), schemas.TRANSACTIONS, "csv_sink", "csv")


def parquet_sink(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, _read(spark, root, "login_events"), schemas.LOGIN_EVENTS, "parquet_sink", "parquet")


def json_sink(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, _read(spark, root, "deposits"), schemas.TRANSACTIONS, "json_sink", "json")


def orc_sink(spark: SparkSession, root: str) -> DataFrame:
    return _round_trip(spark, _read(spark, root, "user_levels"), schemas.USER_LEVELS, "orc_sink", "orc")


def single_file_sink(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    return _round_trip(
        spark, _read(spark, root, "withdrawals"), schemas.TRANSACTIONS, "single_file_sink", fmt, single_file=True
    )


def overwrite_sink(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    """Save withdrawals as table T, then replace T with deposits."""
    out = f"{scratch_dir(spark, 'overwrite_sink')}/T"
    sinks.save_table(_read(spark, root, "withdrawals"), out, fmt)
    sinks.save_table(_read(spark, root, "deposits"), out, fmt)
    return sinks.read_saved(spark, out, schemas.TRANSACTIONS, fmt)


def partitioned_sink(spark: SparkSession, root: str) -> DataFrame:
    """The deposit fact by day, sorted by account within files; a second
    write replaces the days of January 2024 only."""
    fact = _fact_deposits(spark, root)
    out = scratch_dir(spark, "partitioned_sink")
    options = {"partition_by": ["deposit_date"], "sort_by": ["user_id"]}
    sinks.save_table(fact, out, "parquet", **options)
    january = fact.where(F.col("deposit_date").between(F.lit(as_date("2024-01-01")), F.lit(as_date("2024-01-31"))))
    sinks.save_table(january, out, "parquet", replace="partitions", **options)
    return sinks.read_partitioned(spark, out, fact.schema)


def jdbc_sink(spark: SparkSession, root: str) -> DataFrame:
    """The withdrawal fact through JDBC into an embedded in-memory Derby
    database (visible only to this process) and back."""
    fact = _fact_withdrawals(spark, root)
    url = f"jdbc:derby:memory:starledger_{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.write_jdbc(fact, url, "FACT_WITHDRAWALS", props)
    return sinks.read_jdbc(spark, url, "FACT_WITHDRAWALS", fact.schema, props, split_by="withdrawal_date")


# --------------------------------------------------------------------------
# The star ETL


def build_star(spark: SparkSession, root: str, logical_date: str = DEFAULT_LOGICAL_DATE, fmt: str = "parquet") -> DataFrame:
    return star.build_star(spark, root, scratch_dir(spark, "star"), logical_date, fmt)


# --------------------------------------------------------------------------
# Streaming


def _stream(spark, root, feed):
    # The pattern matches a table that is one file and one that is a folder of part files.
    return streams.read_feed_stream(spark, f"{root}/{feed}.parquet*", feed)


def streaming_ingest(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "streaming_ingest")
    return streams.streaming_ingest(
        spark,
        _stream(spark, root, "deposits"),
        _stream(spark, root, "withdrawals"),
        _stream(spark, root, "login_events"),
        f"{work}/facts",
        f"{work}/checkpoints",
    )


def streaming_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "streaming_daily_active_users")
    return streams.streaming_daily_active_users(
        _stream(spark, root, "deposits"), _stream(spark, root, "withdrawals"), f"{work}/table", f"{work}/checkpoint"
    )


def streaming_daily_deposit_totals(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "streaming_daily_deposit_totals")
    return streams.streaming_daily_deposit_totals(
        _stream(spark, root, "deposits"), f"{work}/table", f"{work}/checkpoint"
    )


def streaming_last_login(spark: SparkSession, root: str) -> DataFrame:
    work = scratch_dir(spark, "streaming_last_login")
    return streams.streaming_last_login(
        _stream(spark, root, "login_events"), f"{work}/table", f"{work}/checkpoint"
    )


# --------------------------------------------------------------------------
# Expected answers in SQL over the raw feeds (DuckDB dialect) for the jobs
# above whose result SQL can state; used by tests.

PRODUCTS_AVAILABLE_ON_DATE_SQL = f"""
WITH b AS ({dims.PRODUCT_JURISDICTION_SQL})
SELECT b.product_id, b.jurisdiction_id, p.product_name, j.country_code
FROM b JOIN products p ON p.product_id = b.product_id
JOIN jurisdictions j ON j.jurisdiction_id = b.jurisdiction_id
WHERE b.availability_date <= DATE '2024-06-30'
"""

WEEKDAY_DEPOSIT_TOTALS_SQL = """
WITH d AS (
  SELECT CAST(event_timestamp AS DATE) AS dd, currency, amount FROM deposits WHERE tx_status = 'complete'
)
SELECT CASE WHEN dd BETWEEN DATE '2019-01-02' AND DATE '2024-06-22'
            THEN CAST(dayofweek(dd) + 1 AS INTEGER) END AS weekday,
       currency, COUNT(*) AS deposit_count, SUM(amount) AS total_amount
FROM d GROUP BY 1, 2
"""

# Sinks return what they read back, which must be their input unchanged.
CSV_SINK_SQL = "SELECT user_id, event_timestamp, amount, currency, tx_status FROM deposits"
JSON_SINK_SQL = CSV_SINK_SQL
OVERWRITE_SINK_SQL = CSV_SINK_SQL
PARQUET_SINK_SQL = "SELECT user_id, event_timestamp, event_name FROM login_events"
ORC_SINK_SQL = "SELECT user_id, jurisdiction, level, event_timestamp FROM user_levels"
SINGLE_FILE_SINK_SQL = "SELECT user_id, event_timestamp, amount, currency, tx_status FROM withdrawals"
PARTITIONED_SINK_SQL = facts.FACT_DEPOSITS_SQL
JDBC_SINK_SQL = facts.FACT_WITHDRAWALS_SQL


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS table_name, COUNT(*) AS row_count FROM ({sql}) t"


# The tables of the star that depend on a drop.
STAR_TABLE_SQL = {
    "DimUsers": dims.DIM_USERS_SQL,
    "DimUserLevels": dims.DIM_USER_LEVELS_SQL,
    "DimProducts": dims.DIM_PRODUCTS_SQL,
    "DimJurisdictions": dims.DIM_JURISDICTIONS_SQL,
    "DimCurrencies": dims.DIM_CURRENCIES_SQL,
    "ProductJurisdiction": dims.PRODUCT_JURISDICTION_SQL,
    "FactDeposits": facts.FACT_DEPOSITS_SQL,
    "FactWithdrawals": facts.FACT_WITHDRAWALS_SQL,
    "FactUserActivity": facts.FACT_USER_ACTIVITY_SQL,
}
BUILD_STAR_SQL = "\nUNION ALL\n".join(
    ["SELECT 'DimDate' AS table_name, CAST(1999 AS BIGINT) AS row_count", *(_count_sql(*x) for x in STAR_TABLE_SQL.items())]
)

STREAMING_INGEST_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("FactDeposits", facts.FACT_DEPOSITS_SQL),
        _count_sql("FactWithdrawals", facts.FACT_WITHDRAWALS_SQL),
        _count_sql("FactUserActivity", facts.FACT_USER_ACTIVITY_SQL),
    ]
)
# The streaming aggregates end equal to their batch counterparts.
STREAMING_DAILY_ACTIVE_USERS_SQL = qa.DAILY_ACTIVE_USERS_SQL
STREAMING_DAILY_DEPOSIT_TOTALS_SQL = qa.DAILY_DEPOSIT_TOTALS_BY_CURRENCY_SQL
STREAMING_LAST_LOGIN_SQL = qa.LAST_LOGIN_SQL
