"""Changes between snapshots, the sample tier and split deposits. All rows are made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from edge_data import d, edge_catalogues, edge_feeds, ts
from starledger import schemas
from starledger.plans import changes, sampling, star, structuring
from starledger.sources import readers
from starledger.sources.readers import Catalogues


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_row_changes_count_copies(spark):
    before = spark.createDataFrame([("a", 1)] * 3 + [(None, 2), ("b", None)], "k string, v int")
    after = spark.createDataFrame([(1, "a"), (2, None), (None, "b"), (None, "b"), (4, "a ")], "v int, k string")
    got = bag(changes.row_changes(before, after))
    assert got == sorted([("a", 1, "removed")] * 2 + [("b", None, "added"), ("a ", 4, "added")], key=str)
    swapped = bag(changes.row_changes(after, before).select("k", "v", "change"))
    other = {"added": "removed", "removed": "added"}
    assert swapped == sorted([(k, v, other[c]) for k, v, c in got], key=str)
    assert changes.row_changes(before, before).count() == 0


def test_stored_changes_are_counted_once(spark, workdir):
    before = spark.createDataFrame([("a", 1)] * 3 + [(None, 2), ("b", None), (None, None)], "k string, v int")
    after = spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("b", None), (None, None), ("", 4)], "k string, v int")
    stored = changes.row_changes(before, after, f"{workdir}/changed")
    assert bag(stored) == bag(changes.row_changes(before, after)) and stored.count() == 4
    assert "Aggregate" not in stored._jdf.queryExecution().optimizedPlan().toString()
    assert changes.row_changes(before, before, f"{workdir}/none").count() == 0


def test_star_changes(spark, workdir):
    feeds, catalogues = edge_feeds(spark), Catalogues(*edge_catalogues(spark))
    old = star.build_tables(spark, feeds, catalogues)
    new = {**old, "FactDeposits": old["FactDeposits"].limit(1).unionByName(old["FactDeposits"].limit(1))}
    star.write_snapshot(spark, old, workdir, "2024-01-01")
    with pytest.raises(star.SnapshotIncomplete):
        changes.star_changes(spark, workdir, "2024-01-01", "2024-01-02", f"{workdir}/changes")
    star.write_snapshot(spark, new, workdir, "2024-01-02")
    got = {r.table_name: tuple(r)[1:] for r in changes.star_changes(spark, workdir, "2024-01-01", "2024-01-02", f"{workdir}/changes").collect()}
    assert set(got) == set(star.STAR_TABLES)
    assert all(b + a - r == n for b, a, r, n in got.values())
    assert [t for t, (_, a, r, _) in got.items() if a or r] == ["FactDeposits"]
    removed = spark.read.parquet(f"{workdir}/changes/FactDeposits/change=removed")
    assert removed.count() == got["FactDeposits"][2] > 0


def test_sample_keeps_whole_accounts(spark, workdir):
    users = spark.createDataFrame([(f"u{k % 900}",) for k in range(1000)] + [(None,), (" x\n",)], schemas.USERS)
    logins = spark.createDataFrame([(f"u{k % 50}", ts("2024-01-01"), "login") for k in range(400)], schemas.LOGIN_EVENTS)
    edge = edge_feeds(spark)
    feeds = readers.Feeds(users, edge.user_levels, edge.deposits, edge.withdrawals, logins)
    full = {r.user_id: tuple(r) for r in sampling.rows_per_account(feeds).collect()}
    for share in (0.2, 1.0):
        got = {r.user_id: tuple(r) for r in sampling.write_sample_tier(spark, feeds, Catalogues(*edge_catalogues(spark)), f"{workdir}/{share}", "2024-01-05", share).collect()}
        assert all(full[user] == row for user, row in got.items())
        assert abs(len(got) - share * len(full)) <= 5 * (share * len(full)) ** 0.5
        totals = {r.feed: r for r in spark.read.parquet(f"{workdir}/{share}/sample_report/2024/1/5/totals").collect()}
        assert abs(totals["users"].estimated_rows - 1002) <= 5 * totals["users"].standard_error + 1e-6
    assert got == full and totals["login_events"].standard_error == 0
    kept = [{r.user_id for r in users.where(sampling.in_sample(share)).collect()} for share in (0, 0.1, 0.5)]
    assert not kept[0] and kept[1] < kept[2]
    counts = star.run_daily_etl(spark, f"{workdir}/0.2", f"{workdir}/star", "2024-01-05", tier="sample", input_format="csv")
    assert counts.count() == len(star.STAR_TABLES)


def split(spark, deposits, **options):
    users = spark.createDataFrame([(u,) for u in {x[0] for x in deposits}], schemas.USERS)
    rows = [(u, ts(at), Decimal(v), "EUR", "complete") for u, at, v in deposits]
    rates = [(1, "EUR", d("2024-01-01"), Decimal("0.5")), (2, "EUR", d("2024-01-01"), Decimal(2)), (3, "EUR", d("2024-02-01"), Decimal(1))]
    found = structuring.structured_deposits(
        users, spark.createDataFrame(rows, schemas.TRANSACTIONS), spark.createDataFrame(rates, schemas.EXCHANGE_RATES), **options
    )
    return sorted((u, str(at), n, total) for u, at, n, total in found.collect())


def test_split_deposits(spark):
    deposits = [
        ("a", "2024-01-05 10:00:00", "250"), ("a", "2024-01-06 10:00:00", "250"),  # exactly a day apart, exactly the limit
        ("b", "2024-01-05 10:00:00", "250"), ("b", "2024-01-06 10:00:01", "250"),
        ("c", "2024-01-05 10:00:00", "500"), ("c", "2024-01-05 11:00:00", "1"),  # one that is reported anyway
        ("d", "2024-01-05 10:00:00", "250"), ("d", "2024-01-05 11:00:00", "249.99999999"),
        ("e", "2023-12-31 10:00:00", "400"), ("e", "2023-12-31 11:00:00", "400"),  # no rate yet
        ("f", "2024-03-01 10:00:00", "600"), ("f", "2024-03-01 10:00:00", "400"),  # at the same time, after the last rate
        ("g", "2024-01-05 10:00:00", "300"), ("g", "2024-01-05 10:00:00", "300"),  # delivered twice
    ]
    assert split(spark, deposits) == [("a", "2024-01-06 10:00:00", 2, 1000.0), ("f", "2024-03-01 10:00:00", 2, 1000.0)]
    wider = split(spark, deposits, window=dt.timedelta(hours=25))
    assert [x[0] for x in wider] == ["a", "b", "f"]


def test_split_deposits_of_a_busy_day_cost_one_pass(spark):
    n = 3000
    rows = [("a", ts("2024-01-05 22:00:00") + dt.timedelta(seconds=60 * i), Decimal(1), "EUR", "complete") for i in range(n)]
    rates = spark.createDataFrame([(1, "EUR", d("2024-01-01"), Decimal(1))], schemas.EXCHANGE_RATES)
    found = structuring.structured_deposits(
        spark.createDataFrame([("a",)], schemas.USERS), spark.createDataFrame(rows, schemas.TRANSACTIONS), rates
    )
    # A day and its first minute hold 1441 deposits; windows are running sums, not sums of their own rows.
    assert sorted(r.deposit_count for r in found.collect()) == [min(i + 1, 1441) for i in range(999, n)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "specifiedwindowframe(RangeFrame, -" not in plan and "unboundedpreceding$()" in plan
