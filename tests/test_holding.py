"""First-in-first-out matching of withdrawals with deposits. The rows are made up for the tests."""

import datetime as dt
import random
from collections import deque
from decimal import Decimal

from edge_data import edge_feeds, ts
from helpers import bag_difference
from starledger import schemas
from starledger.operators import facts
from starledger.plans import holding
from starledger.plans.holding import deposit_holding_time


def queue_by_hand(deposits, withdrawals):
    """Every account's money as a queue that withdrawals empty from the front."""
    events = sorted(
        [(u, c, t, 0, a) for u, t, a, c, _ in deposits] + [(u, c, t, 1, a) for u, t, a, c, _ in withdrawals]
    )
    held, moved = {}, {}

    def note(user, currency, came, went, amount):
        moved[user, currency, came, went] = moved.get((user, currency, came, went), 0) + amount

    for user, currency, at, goes, amount in events:
        queue = held.setdefault((user, currency), deque())
        if not goes:
            queue.append([at, amount])
            continue
        while amount and queue:
            part = min(amount, queue[0][1])
            note(user, currency, queue[0][0], at, part)
            amount -= part
            queue[0][1] -= part
            if not queue[0][1]:
                queue.popleft()
        if amount:
            note(user, currency, None, at, amount)
    for (user, currency), queue in held.items():
        for came, amount in queue:
            note(user, currency, came, None, amount)
    return [(*k, a, (k[3] - k[2]).total_seconds() if k[2] and k[3] else None) for k, a in moved.items()]


def run(spark, deposits, withdrawals):
    d, w = (spark.createDataFrame(rows, schemas.TRANSACTIONS) for rows in (deposits, withdrawals))
    return deposit_holding_time(facts.fact_deposits(d), facts.fact_withdrawals(w)).collect()


def test_known_answer(spark):
    deposits = [("a", ts("2024-01-01 10:00"), Decimal(10), "USD", "complete"), ("a", ts("2024-01-03 10:00"), Decimal(5), "USD", "complete")]
    withdrawals = [
        ("a", ts("2024-01-01 09:00"), Decimal(3), "USD", "complete"),  # before any deposit
        ("a", ts("2024-01-03 10:00"), Decimal(12), "USD", "complete"),  # takes money of the same instant too
        ("a", ts("2024-01-04 10:00"), Decimal(4), "USD", "complete"),  # one more than there is
    ]
    one, two, three = ts("2024-01-01 10:00"), ts("2024-01-03 10:00"), ts("2024-01-04 10:00")
    assert bag_difference(
        run(spark, deposits, withdrawals),
        [
            ("a", "USD", None, ts("2024-01-01 09:00"), Decimal(3), None),
            ("a", "USD", one, two, Decimal(10), 172800.0),
            ("a", "USD", two, two, Decimal(2), 0.0),
            ("a", "USD", two, three, Decimal(3), 86400.0),
            ("a", "USD", None, three, Decimal(1), None),
        ],
    ) is None


def test_equals_a_queue(spark):
    made = random.Random(5)

    def rows(n):
        start = ts("2024-01-01 00:00")
        return [
            (
                made.choice(["busy", "busy", "b", "c"]),
                start + dt.timedelta(hours=made.randrange(400), microseconds=made.choice([0, 1])),
                Decimal(made.randrange(1, 10**12)) / 10**8,
                made.choice(["USD", "BTC"]),
                "complete",
            )
            for _ in range(n)
        ]

    deposits, withdrawals = rows(900), rows(800)
    assert bag_difference(run(spark, deposits, withdrawals), queue_by_hand(deposits, withdrawals)) is None
    assert run(spark, [], []) == []


def test_stored_sums_give_the_same_rows(spark, workdir):
    feeds = edge_feeds(spark)
    paid_in, paid_out = facts.fact_deposits(feeds.deposits), facts.fact_withdrawals(feeds.withdrawals)
    got = deposit_holding_time(paid_in, paid_out, f"{workdir}/sums").collect()
    assert bag_difference(got, deposit_holding_time(paid_in, paid_out).collect()) is None
    assert spark.read.parquet(f"{workdir}/sums").count() > 0


def test_running_sums_read_the_facts_once(spark, workdir):
    feeds = edge_feeds(spark)
    for name in ("deposits", "withdrawals"):
        getattr(feeds, name).write.parquet(f"{workdir}/{name}")
    paid_in = facts.fact_deposits(spark.read.parquet(f"{workdir}/deposits"))
    places = holding._positions(holding._flows(paid_in, facts.fact_withdrawals(spark.read.parquet(f"{workdir}/withdrawals"))))
    assert places.collect()
    plan = places._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("FileScan parquet") == 2 and "ReusedExchange" in plan


def test_first_money_of_a_day_is_taken_over_several_days(spark):
    one, two, three = ts("2024-01-01 10:00"), ts("2024-01-02 10:00"), ts("2024-01-03 10:00")
    deposits = [("a", at, Decimal(4), "USD", "complete") for at in (one, two, two + dt.timedelta(hours=1))]
    deposits += [(None, one, Decimal(4), "USD", "complete"), ("a", None, Decimal(4), "USD", "complete"), ("a", one, None, "USD", "complete")]
    withdrawals = [("a", two, Decimal(5), "USD", "complete"), ("a", three, Decimal(3), "USD", "complete")]
    late = two + dt.timedelta(hours=1)
    assert bag_difference(
        run(spark, deposits, withdrawals),
        [
            ("a", "USD", one, two, Decimal(4), 86400.0),
            ("a", "USD", two, two, Decimal(1), 0.0),
            ("a", "USD", two, three, Decimal(3), 86400.0),
            ("a", "USD", late, None, Decimal(4), None),
        ],
    ) is None
