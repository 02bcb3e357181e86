"""Queries on the hand-made ledger, against answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from edge_data import JURISDICTIONS, d, edge_feeds, ts
from starledger import schemas
from starledger.operators import dimensions as dims
from starledger.operators import facts, history
from starledger.plans import analytics as qa
from starledger.plans import behaviour, quality, treasury

JANUARY = d("2024-01-01")


@pytest.fixture(scope="module")
def feeds(spark):
    return edge_feeds(spark)


@pytest.fixture(scope="module")
def fd(feeds):
    return facts.fact_deposits(feeds.deposits)


@pytest.fixture(scope="module")
def fw(feeds):
    return facts.fact_withdrawals(feeds.withdrawals)


@pytest.fixture(scope="module")
def intervals(feeds):
    return history.user_level_intervals(feeds.user_levels)


@pytest.fixture(scope="module")
def rates(spark):
    # Made-up rates: one peso rate arrives a day after the first peso deposit.
    rows = [(1, "USD", d("2024-01-01"), Decimal("1")), (2, "MXN", d("2024-01-02"), Decimal("0.05"))]
    return spark.createDataFrame(rows, schemas.EXCHANGE_RATES)


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_user_activity_profile(feeds):
    got = {r.user_id: tuple(r)[1:] for r in qa.user_activity_profile(feeds.deposits, feeds.withdrawals, feeds.login_events).collect()}
    assert got == {
        "u1": (ts("2023-12-31 23:59:59"), ts("2024-01-31 23:59:59.999999"), 6, 0, 3, 6),
        "u2": (ts("2024-01-01 10:00:00"), ts("2024-02-01 00:00:00"), 2, 1, 2, 1),
        "u3": (ts("2024-01-02 11:00:00"), ts("2024-01-02 12:00:00"), 2, 0, 0, 0),
        "u4": (ts("2024-01-01 12:00:00"), ts("2024-01-03 12:00:00"), 0, 2, 0, 0),
        "u9": (ts("2024-01-10 08:00:00"), ts("2024-01-10 08:00:00"), 1, 0, 0, 1),
    }


def test_cohorts_and_new_depositors(fd):
    assert rows(qa.deposit_cohort_retention(fd)) == {(JANUARY, 0, 3, 3)}
    assert rows(qa.new_depositors(fd)) == {(JANUARY, 2), (d("2024-01-10"), 1)}


def test_dormant_users(feeds):
    users = dims.dim_users(feeds.users)
    got = qa.dormant_users(users, feeds.login_events, as_of="2024-02-01", days=1)
    assert rows(got) == {("u3", None), ("u4", None)}
    got = qa.dormant_users(users, feeds.login_events, as_of="2024-02-01", days=0)
    assert rows(got) == {("u1", d("2024-01-31")), ("u3", None), ("u4", None)}


def test_levels(fd, intervals):
    assert rows(qa.level_transitions(intervals)) == {("MX", JANUARY, "upgrade", 1), ("MX", JANUARY, "downgrade", 1)}
    assert rows(qa.level_upgrade_lag(fd, intervals)) == {("MX", 1, 9.0, 9)}
    assert rows(qa.deposits_by_level_asof(fd, intervals)) == {
        ("MX", 2, "USD", 2, Decimal(20)),
        ("MX", 2, "MXN", 2, Decimal(930)),
        ("MX", 3, "USD", 1, Decimal(40)),
        ("MX", 2, "usd", 1, Decimal(50)),
        ("MX", 2, None, 1, None),
        ("US", 1, "USD", 1, Decimal(100)),
    }


def test_local_currency_deposits_count_once_when_jurisdictions_share_a_code(spark, fd, intervals):
    shared = [*JURISDICTIONS, (3, "MX", "Mexico, second entity", "MXN", "Made-up text, third")]
    got = qa.local_currency_deposits(fd, intervals, spark.createDataFrame(shared, schemas.JURISDICTIONS))
    assert rows(got) == {(JANUARY, "MX", "MXN", 2, Decimal(930)), (JANUARY, "US", "USD", 1, Decimal(100))}


def test_money_flows(feeds, fd, fw):
    dust = Decimal("0.00000001")
    assert rows(qa.daily_currency_flows(fd, fw)) == {
        (JANUARY, "USD", 3, 1, Decimal(120), Decimal(20), Decimal(100)),
        (JANUARY, "MXN", 1, 0, Decimal(30), Decimal(0), Decimal(30)),
        (JANUARY, "BTC", 0, 1, Decimal(0), dust, -dust),
        (d("2024-01-10"), "USD", 1, 0, Decimal(40), Decimal(0), Decimal(40)),
        (d("2024-01-10"), "MXN", 1, 0, Decimal(900), Decimal(0), Decimal(900)),
        (d("2024-01-20"), "usd", 1, 0, Decimal(50), Decimal(0), Decimal(50)),
        (d("2024-01-31"), None, 1, 0, Decimal(0), Decimal(0), Decimal(0)),
    }
    balances = {(r.user_id, r.currency): r.balance for r in qa.account_currency_balances(fd, fw).collect()}
    assert balances == {
        ("u1", "USD"): 60, ("u1", "MXN"): 30, ("u1", "usd"): 50, ("u1", None): 0,
        ("u2", "USD"): 80, ("u4", "BTC"): -dust, ("u9", "MXN"): 900,
    }
    assert rows(qa.tx_status_breakdown(feeds.deposits, feeds.withdrawals)) == {
        ("deposit", JANUARY, "complete", 4, Decimal(150)),
        ("deposit", d("2024-01-02"), "pending", 1, Decimal(5)),
        ("deposit", d("2024-01-02"), "failed", 1, Decimal(7)),
        ("deposit", d("2024-01-02"), "Complete", 1, Decimal(8)),
        ("deposit", d("2024-01-10"), "complete", 2, Decimal(940)),
        ("deposit", d("2024-01-20"), "complete", 1, Decimal(50)),
        ("deposit", d("2024-01-31"), "complete", 1, None),
        ("withdrawal", JANUARY, "complete", 2, 20 + dust),
        ("withdrawal", d("2024-01-03"), "failed", 1, Decimal(2)),
    }


def test_feed_quality(feeds):
    unknown = qa.unknown_user_transactions(feeds.users, feeds.deposits, feeds.withdrawals, feeds.login_events)
    assert rows(unknown) == {("deposits", "u9", 1)}
    assert rows(quality.feed_quality_report(feeds)) == {
        ("user_levels", 9, 0, 0, 1, 1),
        ("deposits", 11, 0, 0, 1, 1),
        ("withdrawals", 3, 0, 0, 0, 0),
        ("login_events", 5, 0, 0, 0, 0),
    }


def test_login_failure_rate(spark):
    # Made-up session events.
    events = [
        ("u1", ts("2024-01-01 08:00:00"), "login_failed"),
        ("u1", ts("2024-01-01 08:01:00"), "login_failed"),
        ("u2", ts("2024-01-01 09:00:00"), "login"),
        ("u2", ts("2024-01-01 09:00:00"), "login"),
        ("u2", ts("2024-01-02 09:00:00"), "logout"),
    ]
    got = qa.login_failure_rate(spark.createDataFrame(events, schemas.LOGIN_EVENTS))
    assert rows(got) == {(JANUARY, 4, 2, 0.5, 1), (d("2024-01-02"), 0, 0, None, 0)}


def test_sessions_cross_midnight_and_include_the_exact_gap(feeds):
    activity = facts.fact_user_activity(feeds.deposits, feeds.withdrawals, feeds.login_events)
    half_hour, hour = (rows(behaviour.activity_sessions(activity, dt.timedelta(minutes=m))) for m in (30, 60))
    night = ("u1", ts("2023-12-31 23:59:59"), ts("2024-01-01 00:00:00"), 2, 0, 0)
    assert night in half_hour and night in hour
    assert ("u1", ts("2024-01-01 09:00:00"), ts("2024-01-01 09:00:00"), 0, 2, 0) in half_hour
    assert ("u2", ts("2024-01-01 10:00:00"), ts("2024-01-01 10:00:00"), 0, 1, 0) in half_hour
    assert ("u2", ts("2024-01-01 10:00:00"), ts("2024-01-01 11:00:00"), 0, 1, 1) in hour
    assert sum(sum(r[3:]) for r in half_hour) == sum(sum(r[3:]) for r in hour) == 19


def test_onboarding_funnel(feeds, fd, fw):
    got = behaviour.onboarding_funnel(feeds.user_levels, feeds.login_events, fd, fw)
    assert rows(got) == {
        ("MX", d("2023-12-01"), 2, 1, 1, 0),
        ("MX", JANUARY, 1, 1, 0, 0),
        ("US", d("2023-12-01"), 1, 1, 0, 0),
        ("US", JANUARY, 1, 0, 0, 0),
    }


def test_dormant_users_by_level(feeds):
    users = dims.dim_users(feeds.users)
    got = behaviour.dormant_users_by_level(users, feeds.user_levels, feeds.login_events, as_of="2024-02-01", days=0)
    assert rows(got) == {("MX", 2, 2, 1, 0.5), ("US", 1, 1, 0, 0.0), ("US", 2, 1, 1, 1.0), (None, None, 1, 1, 1.0)}


def test_withdrawals_after_password_reset(spark, fw):
    # Made-up session events: a reset exactly a day before, and one just after.
    events = [
        ("u2", ts("2023-12-31 11:00:00"), "password_reset"),
        ("u2", ts("2023-12-31 10:59:59.999999"), "login_failed"),
        ("u2", ts("2024-01-01 11:00:00"), "login_failed"),
        ("u2", ts("2024-01-01 09:00:00"), "login_failed"),
        ("u4", ts("2024-01-01 12:00:00.000001"), "password_reset"),
    ]
    got = behaviour.withdrawals_after_password_reset(fw, spark.createDataFrame(events, schemas.LOGIN_EVENTS))
    assert rows(got) == {("u2", ts("2024-01-01 11:00:00"), Decimal(20), "USD", ts("2023-12-31 11:00:00"), 2)}


def test_custody_value(fd, fw, rates):
    out = treasury.daily_custody_value(fd, fw, rates, "2024-01-01", "2024-01-10").collect()
    got = {(r.day.day, r.currency): (r.balance, r.usd_value) for r in out}
    assert len(out) == len(got) == 30
    assert got[1, "USD"] == got[9, "USD"] == (100, 100.0)
    assert got[10, "USD"] == (140, 140.0)
    assert got[1, "MXN"] == (30, None) and got[2, "MXN"] == (30, 1.5) and got[10, "MXN"] == (930, 46.5)
    assert got[5, "BTC"] == (Decimal("-0.00000001"), None)


def test_currency_mix(fd, intervals, rates):
    out = treasury.currency_mix_by_jurisdiction(fd, intervals, rates).collect()
    got = {(r.jurisdiction, r.currency): (r.deposit_count, r.usd_volume, r.usd_share) for r in out}
    assert got == {
        ("MX", "USD"): (3, 60.0, pytest.approx(60 / 105)),
        ("MX", "MXN"): (2, 45.0, pytest.approx(45 / 105)),
        ("MX", "usd"): (1, None, None),
        ("MX", None): (1, None, None),
        ("US", "USD"): (1, 100.0, 1.0),
    }
