"""Subtotals of funding and the correlation of rates, worked out by hand. The rows are made up for the tests."""

import re
from decimal import Decimal

import pytest

from edge_data import d, edge_feeds, ts
from starledger import schemas
from starledger.operators import facts, history
from starledger.plans import treasury


def rates(spark, rows):
    return spark.createDataFrame([(k, c, d(day), Decimal(str(v))) for k, (c, day, v) in enumerate(rows)], schemas.ALL_INPUTS["exchange_rates"])


def test_rate_correlation(spark):
    days = ["2024-01-01", "2024-01-02", "2024-01-05", "2024-01-06"]
    rows = [("USD", day, 1) for day in days] + [("A", day, v) for day, v in zip(days, (1, 2, 1, 3))]
    rows += [("B", day, v) for day, v in zip(days, (10, 20, 10, 30))]
    rows += [("C", days[0], 8), ("C", days[2], 4), ("C", days[3], 1), ("C", days[1], 0), ("D", "2020-01-01", 1)]
    got = {tuple(r)[:2]: tuple(r)[2:] for r in treasury.rate_correlation(rates(spark, rows)).collect()}
    assert len(got) == 10 and got["A", "USD"] == (3, None) and got["A", "D"] == (0, None)
    assert got["A", "B"] == (3, pytest.approx(1.0))
    assert got["A", "C"] == (2, pytest.approx(-1.0))  # A: no change, then times 3; C: halved, then a quarter


def test_funding_cube(spark):
    deposits = [
        ("a", ts("2024-01-05"), Decimal(2), "EUR", "complete"), ("a", ts("2024-01-20"), Decimal(3), "EUR", "complete"),
        ("b", ts("2024-01-20"), Decimal(5), None, "complete"), (None, None, Decimal(7), "EUR", "complete"),
    ]
    levels = [("a", "MX", 1, ts("2024-01-01")), ("a", "US", 1, ts("2024-01-10")), ("a", "BR", 1, ts("2024-01-10"))]
    cube = treasury.funding_cube(
        facts.fact_deposits(spark.createDataFrame(deposits, schemas.TRANSACTIONS)),
        history.user_level_intervals(spark.createDataFrame(levels, schemas.USER_LEVELS)),
        rates(spark, [("EUR", "2024-01-01", 2)]),
    )
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    january, yes, no = d("2024-01-01"), True, False
    assert got[None, None, None, yes, yes, yes] == (4, 2, 10.0)
    assert got[january, "MX", "EUR", no, no, no] == (1, 1, 4.0)
    assert got[january, "BR", "EUR", no, no, no] == (1, 1, 6.0)
    assert got[january, None, None, no, yes, yes] == (3, 2, 10.0)
    assert got[january, None, None, no, no, no] == (1, 1, None)  # no jurisdiction and no currency
    assert got[None, None, "EUR", no, no, no] == (1, 0, None)
    assert sum(v[0] for k, v in got.items() if k[3:] == (no, no, no)) == 4


def test_cube_spreads_accounts_over_more_tasks(spark):
    feeds = edge_feeds(spark)
    intervals = history.user_level_intervals(feeds.user_levels)
    cube = treasury.funding_cube(facts.fact_deposits(feeds.deposits), intervals, rates(spark, [("USD", "2024-01-01", 1)]))
    tasks = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(rf"RepartitionByExpression \[user_id#\d+\], {tasks}\b", plan)
