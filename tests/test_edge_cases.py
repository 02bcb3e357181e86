"""Builders and queries on the hand-made ledger, against answers worked out
by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_data import d, edge_catalogues, edge_feeds, ts
from starledger.operators import dimensions as dims
from starledger.operators import facts, history
from starledger.plans import analytics as qa


@pytest.fixture(scope="module")
def feeds(spark):
    return edge_feeds(spark)


@pytest.fixture(scope="module")
def fd(feeds):
    return facts.fact_deposits(feeds.deposits)


def as_map(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_dimension_and_fact_sizes(feeds):
    assert dims.dim_users(feeds.users).count() == 5
    assert dims.dim_user_levels(feeds.user_levels).count() == 8
    assert facts.fact_deposits(feeds.deposits).count() == 8
    assert facts.fact_withdrawals(feeds.withdrawals).count() == 2
    assert facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events).count() == 19
    completed = facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events, completed_only=True)
    assert completed.count() == 15


def test_currency_dimension_keeps_exact_codes(feeds):
    cur = dims.dim_currencies(feeds.deposits, feeds.withdrawals)
    assert sorted(r.currency_code for r in cur.collect()) == ["BTC", "MXN", "USD", "usd"]
    ids = [r.currency_id for r in cur.collect()]
    assert len(set(ids)) == 4 and all(i is not None and i >= 0 for i in ids)


def test_fact_currency_key_equals_dimension_key(feeds, fd):
    cur = as_map(dims.dim_currencies(feeds.deposits, feeds.withdrawals), "currency_code", "currency_id")
    for r in fd.collect():
        assert r.currency_id == (cur[r.currency] if r.currency is not None else None)


def test_currency_enrichment_matches_by_exact_code(spark, feeds):
    fw = facts.fact_withdrawals(feeds.withdrawals).drop("currency_id")
    cur = spark.createDataFrame([(7, "USD")], "currency_id bigint, currency_code string")
    out = facts.currency_enrichment(fw, cur).collect()
    assert len(out) == 2
    assert {r.currency: r.currency_id for r in out} == {"USD": 7, "BTC": None}


def test_intervals(feeds):
    iv = history.user_level_intervals(feeds.user_levels)
    rows = {(r.user_id, r.jurisdiction, r.valid_from): (r.level, r.valid_to) for r in iv.collect()}
    assert len(rows) == 7
    assert rows[("u1", "MX", ts("2023-12-01 00:00:00"))] == (2, ts("2024-01-10 00:00:00"))
    assert rows[("u1", "MX", ts("2024-01-15 00:00:00"))] == (2, None)
    # At the tie the higher level holds; the lower one has an empty interval.
    assert rows[("u3", "US", ts("2024-01-01 00:00:00"))] == (2, None)


def test_daily_active_users(feeds):
    activity = facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events)
    got = as_map(qa.daily_active_users(activity), "activity_date", "active_users")
    assert got == {
        d("2024-01-01"): 3, d("2024-01-02"): 2, d("2024-01-03"): 1,
        d("2024-01-10"): 2, d("2024-01-20"): 1, d("2024-01-31"): 1,
    }


def test_users_without_deposits(feeds, fd):
    got = sorted((r.user_id for r in qa.users_without_deposits(dims.dim_users(feeds.users), fd).collect()),
                 key=lambda v: (v is None, v))
    assert got == ["u3", "u4", None]


def test_frequent_depositors(fd):
    assert [r.user_id for r in qa.frequent_depositors(fd).collect()] == ["u1"]
    assert qa.frequent_depositors(fd, cutoff="2024-01-20").count() == 0


def test_logins(feeds):
    activity = facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events)
    assert as_map(qa.last_login(activity), "user_id", "last_login_date") == {
        "u1": d("2024-01-31"), "u2": d("2024-02-01")
    }
    assert as_map(qa.logins_between(activity), "user_id", "login_count") == {"u1": 2, "u2": 1}
    only_logins = facts.fact_user_activity(
        feeds.deposits, feeds.withdrawals, feeds.login_events, login_filter=F.col("event_name") == "login"
    )
    assert as_map(qa.logins_between(only_logins), "user_id", "login_count") == {"u1": 2}


def test_daily_currencies_and_totals(feeds, fd):
    assert as_map(qa.daily_currencies(fd, "deposit_date"), "deposit_date", "unique_currencies") == {
        d("2024-01-01"): 2, d("2024-01-10"): 2, d("2024-01-20"): 1, d("2024-01-31"): 0
    }
    fw = facts.fact_withdrawals(feeds.withdrawals)
    assert as_map(qa.daily_currencies(fw, "withdrawal_date"), "withdrawal_date", "unique_currencies") == {
        d("2024-01-01"): 2
    }
    assert as_map(qa.daily_deposit_total(fd), "deposit_date", "total_amount") == {
        d("2024-01-01"): Decimal("120"), d("2024-01-10"): Decimal("40")
    }


def test_max_and_latest_level(feeds):
    expected = {("u1", "MX"): 3, ("u2", "MX"): 2, ("u2", "US"): 1, ("u3", "US"): 2, ("u9", "MX"): 2}
    mx = history.max_user_level(dims.dim_user_levels(feeds.user_levels)).collect()
    assert {(r.user_id, r.jurisdiction): r.max_level for r in mx} == expected
    latest = history.latest_user_level(feeds.user_levels).collect()
    assert {(r.user_id, r.jurisdiction): r.latest_level for r in latest} == {**expected, ("u1", "MX"): 2}


def test_level_averages(feeds, fd):
    users = dims.dim_users(feeds.users)
    ever = qa.avg_deposit_by_level(fd, users, feeds.user_levels).first().avg_deposit
    weighted = qa.avg_deposit_by_level_weighted(fd, users, dims.dim_user_levels(feeds.user_levels)).first()
    iv = history.user_level_intervals(feeds.user_levels)
    asof = qa.avg_deposit_by_level_asof(fd, users, iv).first().avg_deposit
    assert ever == pytest.approx(40.0)
    assert weighted.avg_deposit == pytest.approx(380 / 11)
    assert asof == pytest.approx(25.0)


def test_level_average_is_null_without_matches(feeds, fd):
    users = dims.dim_users(feeds.users)
    assert qa.avg_deposit_by_level(fd, users, feeds.user_levels, level=4).first().avg_deposit is None


def test_product_bridge_normalises_the_availability_list(spark):
    products, jurisdictions = edge_catalogues(spark)
    rows = dims.product_jurisdiction(products, jurisdictions).collect()
    assert sorted((r.product_id, r.jurisdiction_id) for r in rows) == [(1, 1), (1, 2), (2, 1), (3, 2)]
    assert {r.product_id: r.availability_date for r in rows}[3] == d("2025-11-30")


def test_calendar(spark, fd):
    cal = dims.dim_date(spark)
    assert cal.count() == 1999
    first = cal.orderBy("date_id").first()
    last = cal.orderBy(F.col("date_id").desc()).first()
    assert tuple(first) == (1, d("2019-01-02"), 2019, 1, 2, 4)
    assert tuple(last) == (1999, d("2024-06-22"), 2024, 6, 22, 7)
    enriched = facts.calendar_enrichment(fd, cal).collect()
    assert len(enriched) == 8
    jan1 = {(r.date_id, r.year, r.month, r.day, r.weekday) for r in enriched if r.deposit_date == d("2024-01-01")}
    assert jan1 == {(1826, 2024, 1, 1, 2)}
    short = facts.calendar_enrichment(fd, dims.dim_date(spark, end="2024-01-15")).collect()
    late = [r for r in short if r.deposit_date > d("2024-01-15")]
    assert late and all(r.date_id is None and r.weekday is None for r in late)


def test_activity_ids_unique_and_reproducible(feeds):
    activity = facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events)
    first = facts.with_activity_ids(activity).collect()
    second = facts.with_activity_ids(activity.repartition(5).orderBy(F.rand(7))).collect()
    assert len(first) == 19 and len({r.activity_id for r in first}) == 19
    assert sorted(r.activity_id for r in first) == sorted(r.activity_id for r in second)


def test_row_ids_unique(fd):
    rows = facts.with_row_ids(fd.repartition(3)).collect()
    assert len(rows) == 8 and len({r.row_id for r in rows}) == 8
