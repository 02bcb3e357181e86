"""Distinct accounts in ranges of days, from stored daily summaries. Rows are made up for the tests."""

import datetime as dt
import os

import duckdb
import pytest

from helpers import data_dir
from starledger import schemas
from starledger.plans import active_ranges, jobs


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_within_five_percent(spark, name):
    folder = data_dir(name)
    rows = jobs.active_users_in_range(spark, folder).collect()
    assert len({(r.first_day, r.last_day) for r in rows}) == len(rows) == 732
    con = duckdb.connect()
    pairs = con.execute(
        "SELECT DISTINCT CAST(event_timestamp AS DATE), user_id FROM "
        f"(FROM '{folder}/deposits.parquet' UNION ALL FROM '{folder}/withdrawals.parquet') "
        "WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL"
    ).fetchall()
    by_day = {}
    for day, user in pairs:
        by_day.setdefault(day, set()).add(user)
    for r in rows:
        days = [r.first_day + dt.timedelta(days=k) for k in range((r.last_day - r.first_day).days + 1)]
        exact = len(set().union(*(by_day.get(day, set()) for day in days)))
        assert abs(r.active_users - exact) <= 0.05 * exact


def test_new_and_late_rows(spark, workdir):
    def feed(rows):
        return spark.createDataFrame([(u, dt.datetime(2024, 1, d), None, None, None) for u, d in rows], schemas.TRANSACTIONS)

    first = [(f"u{k}", 1 + k % 5) for k in range(3000)]
    second = [(f"v{k}", 5) for k in range(900)] + [(f"u{k}", 6) for k in range(900)]
    ranges = [("2024-01-01", "2024-01-05"), ("2024-01-05", "2024-01-06"), ("2024-01-05", "2024-01-06"), ("2023-01-01", "2023-02-01")]

    def answers(path):
        return {(str(r[0]), str(r[1])): r[2] for r in active_ranges.active_users_in_range(spark, path, ranges).collect()}

    step, whole = f"{workdir}/step", f"{workdir}/whole"
    active_ranges.add_to_summaries(spark, [feed(first)], step)
    untouched = {f: os.path.getmtime(f"{step}/activity_date=2024-01-01/{f}") for f in os.listdir(f"{step}/activity_date=2024-01-01")}
    for _ in range(2):  # the second time changes nothing
        active_ranges.add_to_summaries(spark, [feed(second)], step)
    assert untouched == {f: os.path.getmtime(f"{step}/activity_date=2024-01-01/{f}") for f in os.listdir(f"{step}/activity_date=2024-01-01")}
    active_ranges.add_to_summaries(spark, [feed(first), feed(second)], whole)
    assert answers(step) == answers(whole) and len(answers(step)) == 3
    assert answers(step)["2023-01-01", "2023-02-01"] == 0
    active_ranges.add_to_summaries(spark, [feed([])], f"{workdir}/none")
    assert set(answers(f"{workdir}/none").values()) == {0}
