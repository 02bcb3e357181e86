"""Every query against its SQL statement of the same question, run by DuckDB
over the same tables: the dirty ``odd`` tables and the smallest scale."""

import pytest

from helpers import assert_matches_sql, data_dir, duck_over
from starledger.operators import dimensions as dims
from starledger.operators import facts
from starledger.plans import analytics as qa
from starledger.plans import availability, behaviour, cleaning, holding, jobs, quality, structuring, treasury

QUERIES = {
    "daily_active_users": (jobs.daily_active_users, qa.DAILY_ACTIVE_USERS_SQL),
    "users_without_deposits": (jobs.users_without_deposits, qa.USERS_WITHOUT_DEPOSITS_SQL),
    "frequent_depositors": (jobs.frequent_depositors, qa.FREQUENT_DEPOSITORS_SQL),
    "frequent_depositors_cutoff": (jobs.frequent_depositors_cutoff, qa.FREQUENT_DEPOSITORS_CUTOFF_SQL),
    "last_login": (jobs.last_login, qa.LAST_LOGIN_SQL),
    "logins_between": (jobs.logins_between, qa.LOGINS_BETWEEN_SQL),
    "logins_between_filtered": (jobs.logins_between_filtered, qa.LOGINS_BETWEEN_FILTERED_SQL),
    "daily_deposit_currencies": (jobs.daily_deposit_currencies, qa.DAILY_DEPOSIT_CURRENCIES_SQL),
    "daily_withdrawal_currencies": (jobs.daily_withdrawal_currencies, qa.DAILY_WITHDRAWAL_CURRENCIES_SQL),
    "daily_deposit_total": (jobs.daily_deposit_total, qa.DAILY_DEPOSIT_TOTAL_SQL),
    "avg_deposit_by_level": (jobs.avg_deposit_by_level, qa.AVG_DEPOSIT_BY_LEVEL_SQL),
    "avg_deposit_by_level_weighted": (jobs.avg_deposit_by_level_weighted, qa.AVG_DEPOSIT_BY_LEVEL_WEIGHTED_SQL),
    "avg_deposit_by_level_asof": (jobs.avg_deposit_by_level_asof, qa.AVG_DEPOSIT_BY_LEVEL_ASOF_SQL),
    "daily_deposit_totals_by_currency": (
        jobs.daily_deposit_totals_by_currency,
        qa.DAILY_DEPOSIT_TOTALS_BY_CURRENCY_SQL,
    ),
    "daily_currency_flows": (jobs.daily_currency_flows, qa.DAILY_CURRENCY_FLOWS_SQL),
    "tx_status_breakdown": (jobs.tx_status_breakdown, qa.TX_STATUS_BREAKDOWN_SQL),
    "monthly_active_users": (jobs.monthly_active_users, qa.MONTHLY_ACTIVE_USERS_SQL),
    "user_activity_profile": (jobs.user_activity_profile, qa.USER_ACTIVITY_PROFILE_SQL),
    "deposits_by_level_asof": (jobs.deposits_by_level_asof, qa.DEPOSITS_BY_LEVEL_ASOF_SQL),
    "users_by_latest_level": (jobs.users_by_latest_level, qa.USERS_BY_LATEST_LEVEL_SQL),
    "level_transitions": (jobs.level_transitions, qa.LEVEL_TRANSITIONS_SQL),
    "dormant_users": (jobs.dormant_users, qa.DORMANT_USERS_SQL),
    "deposit_cohort_retention": (jobs.deposit_cohort_retention, qa.DEPOSIT_COHORT_RETENTION_SQL),
    "daily_logins": (jobs.daily_logins, qa.DAILY_LOGINS_SQL),
    "products_available_on_date": (jobs.products_available_on_date, jobs.PRODUCTS_AVAILABLE_ON_DATE_SQL),
    "weekday_deposit_totals": (jobs.weekday_deposit_totals, jobs.WEEKDAY_DEPOSIT_TOTALS_SQL),
    "unknown_user_transactions": (jobs.unknown_user_transactions, qa.UNKNOWN_USER_TRANSACTIONS_SQL),
    "avg_deposit_by_currency": (jobs.avg_deposit_by_currency, qa.AVG_DEPOSIT_BY_CURRENCY_SQL),
    "account_currency_balances": (jobs.account_currency_balances, qa.ACCOUNT_CURRENCY_BALANCES_SQL),
    "login_failure_rate": (jobs.login_failure_rate, qa.LOGIN_FAILURE_RATE_SQL),
    "new_depositors": (jobs.new_depositors, qa.NEW_DEPOSITORS_SQL),
    "local_currency_deposits": (jobs.local_currency_deposits, qa.LOCAL_CURRENCY_DEPOSITS_SQL),
    "level_upgrade_lag": (jobs.level_upgrade_lag, qa.LEVEL_UPGRADE_LAG_SQL),
    "currency_mix_by_jurisdiction": (jobs.currency_mix_by_jurisdiction, treasury.CURRENCY_MIX_BY_JURISDICTION_SQL),
    "daily_custody_value": (jobs.daily_custody_value, treasury.DAILY_CUSTODY_VALUE_SQL),
    "funding_cube": (jobs.funding_cube, treasury.FUNDING_CUBE_SQL),
    "rate_correlation": (jobs.rate_correlation, treasury.RATE_CORRELATION_SQL),
    "deposit_holding_time": (jobs.deposit_holding_time, holding.DEPOSIT_HOLDING_TIME_SQL),
    "structured_deposits": (jobs.structured_deposits, structuring.STRUCTURED_DEPOSITS_SQL),
    "activity_sessions": (jobs.activity_sessions, behaviour.ACTIVITY_SESSIONS_SQL),
    "onboarding_funnel": (jobs.onboarding_funnel, behaviour.ONBOARDING_FUNNEL_SQL),
    "dormant_users_by_level": (jobs.dormant_users_by_level, behaviour.DORMANT_USERS_BY_LEVEL_SQL),
    "withdrawals_after_password_reset": (jobs.withdrawals_after_password_reset, behaviour.WITHDRAWALS_AFTER_PASSWORD_RESET_SQL),
    "dim_users": (jobs.dim_users, dims.DIM_USERS_SQL),
    "dim_user_levels": (jobs.dim_user_levels, dims.DIM_USER_LEVELS_SQL),
    "dim_products": (jobs.dim_products, dims.DIM_PRODUCTS_SQL),
    "dim_jurisdictions": (jobs.dim_jurisdictions, dims.DIM_JURISDICTIONS_SQL),
    "dim_currencies": (jobs.dim_currencies, dims.DIM_CURRENCIES_SQL),
    "product_jurisdiction": (jobs.product_jurisdiction, dims.PRODUCT_JURISDICTION_SQL),
    "user_level_intervals": (jobs.user_level_intervals, qa.USER_LEVEL_INTERVALS_SQL),
    "latest_user_level": (jobs.latest_user_level, qa.LATEST_USER_LEVEL_SQL),
    "max_user_level": (jobs.max_user_level, qa.MAX_USER_LEVEL_SQL),
    "deposit_level_asof": (jobs.deposit_level_asof, qa.DEPOSIT_LEVEL_ASOF_SQL),
    "fact_deposits": (jobs.fact_deposits, facts.FACT_DEPOSITS_SQL),
    "fact_withdrawals": (jobs.fact_withdrawals, facts.FACT_WITHDRAWALS_SQL),
    "fact_user_activity": (jobs.fact_user_activity, facts.FACT_USER_ACTIVITY_SQL),
    "fact_user_activity_completed": (jobs.fact_user_activity_completed, facts.FACT_USER_ACTIVITY_COMPLETED_SQL),
    "currency_enrichment": (jobs.currency_enrichment, facts.CURRENCY_ENRICHMENT_SQL),
    "calendar_enrichment": (jobs.calendar_enrichment, facts.CALENDAR_ENRICHMENT_SQL),
    "load_feeds": (jobs.load_feeds, quality.LOAD_FEEDS_SQL),
    "feed_quality_report": (jobs.feed_quality_report, quality.FEED_QUALITY_REPORT_SQL),
    "star_integrity_report": (jobs.star_integrity_report, quality.STAR_INTEGRITY_REPORT_SQL),
    "clean_transactions": (jobs.clean_transactions, cleaning.CLEAN_TRANSACTIONS_SQL),
    "product_jurisdiction_history": (
        jobs.product_jurisdiction_history,
        availability.PRODUCT_JURISDICTION_HISTORY_SQL,
    ),
    "product_reach": (jobs.product_reach, availability.PRODUCT_REACH_SQL),
}

# Jobs that write (sinks, the star ETL, streaming) and read back.
WRITING = {
    "csv_sink": (jobs.csv_sink, jobs.CSV_SINK_SQL),
    "parquet_sink": (jobs.parquet_sink, jobs.PARQUET_SINK_SQL),
    "json_sink": (jobs.json_sink, jobs.JSON_SINK_SQL),
    "orc_sink": (jobs.orc_sink, jobs.ORC_SINK_SQL),
    "single_file_sink": (jobs.single_file_sink, jobs.SINGLE_FILE_SINK_SQL),
    "overwrite_sink": (jobs.overwrite_sink, jobs.OVERWRITE_SINK_SQL),
    "partitioned_sink": (jobs.partitioned_sink, jobs.PARTITIONED_SINK_SQL),
    "jdbc_sink": (jobs.jdbc_sink, jobs.JDBC_SINK_SQL),
    "build_star": (jobs.build_star, jobs.BUILD_STAR_SQL),
    "streaming_ingest": (jobs.streaming_ingest, jobs.STREAMING_INGEST_SQL),
    "streaming_daily_active_users": (jobs.streaming_daily_active_users, jobs.STREAMING_DAILY_ACTIVE_USERS_SQL),
    "streaming_last_login": (jobs.streaming_last_login, jobs.STREAMING_LAST_LOGIN_SQL),
    "streaming_daily_deposit_totals": (
        jobs.streaming_daily_deposit_totals,
        jobs.STREAMING_DAILY_DEPOSIT_TOTALS_SQL,
    ),
}


@pytest.fixture(scope="module")
def odd():
    return data_dir("odd"), duck_over(data_dir("odd"))


@pytest.fixture(scope="module")
def smallest():
    return data_dir("sf0.001"), duck_over(data_dir("sf0.001"))


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_on_dirty_tables(spark, odd, name):
    folder, con = odd
    job, sql = QUERIES[name]
    assert_matches_sql(job(spark, folder), con, sql)


@pytest.mark.parametrize("name", sorted(WRITING))
def test_writing_job(spark, smallest, name):
    folder, con = smallest
    job, sql = WRITING[name]
    assert_matches_sql(job(spark, folder), con, sql)
