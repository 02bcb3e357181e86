"""Approximate queries against exact answers, within their error bounds."""

import bisect

from helpers import data_dir
from starledger.plans import jobs
from starledger.plans.analytics import approx_daily_active_users


def test_approx_daily_active_users_within_five_percent(spark):
    folder = data_dir("sf0.01")
    approx = {r.activity_date: r.approx_active_users for r in jobs.approx_daily_active_users(spark, folder).collect()}
    exact = {r.activity_date: r.active_users for r in jobs.daily_active_users(spark, folder).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, (day, approx[day], n)


def test_approx_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("odd")
    fd = jobs.fact_deposits(spark, folder).where("amount IS NOT NULL AND currency IS NOT NULL")
    amounts: dict[str, list[float]] = {}
    for r in fd.select("currency", "amount").collect():
        amounts.setdefault(r.currency, []).append(float(r.amount))
    rows = jobs.approx_deposit_quantiles(spark, folder).collect()
    assert {r.currency for r in rows} == set(amounts)
    for r in rows:
        values = sorted(amounts[r.currency])
        n = len(values)
        assert r.amount_count == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in values
            lo, hi = bisect.bisect_left(values, got), bisect.bisect_right(values, got)
            target = p * n
            # Some rank held by the returned amount lies within 1% of n of the target rank.
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.currency, p, got)


def test_small_days_are_practically_exact(spark):
    """Thousands of days of 18 accounts each, made up for the test: one collision would already be over five percent."""
    rows = spark.range(3000 * 18).selectExpr(
        "concat('a', id) AS user_id", "'deposit' AS activity_type", "date_add(DATE'2020-01-01', int(id % 3000)) AS activity_date"
    )
    found = approx_daily_active_users(rows).collect()
    assert len(found) == 3000 and {r.approx_active_users for r in found} == {18}
