"""Product availability, cleaned transactions and the star's audit, against
answers worked out by hand. All rows are made up for the tests."""

from decimal import Decimal

import pytest

from edge_data import d, edge_catalogues, edge_feeds, ts
from starledger import schemas
from starledger.plans import availability, cleaning, quality, star
from starledger.sources.readers import Catalogues


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [str(v) for v in r])


@pytest.fixture(scope="module")
def spans(spark):
    changes = [
        (1, 1, "MX", d("2023-08-01"), "offered"),
        (2, 1, "MX", d("2023-08-20"), "offered"),  # announced again
        (3, 1, "MX", d("2023-10-31"), "withdrawn"),
        (4, 1, "MX", d("2023-12-01"), "offered"),
        (5, 1, "US", d("2023-09-01"), "offered"),
        (6, 1, "US", d("2023-09-01"), "withdrawn"),  # wins on its date
        (7, 2, "US", d("2023-07-31"), "offered"),
        (8, 2, "mx", d("2023-07-01"), "offered"),
        (9, 99, "US", d("2023-07-01"), "offered"),
        (10, 3, "US", d("2023-07-01"), "withdrawn"),
        (11, 2, "MX", None, "offered"),
    ]
    return availability.product_jurisdiction_history(
        spark.createDataFrame(changes, schemas.PRODUCT_AVAILABILITY), *edge_catalogues(spark)
    ).cache()


def test_spans(spans):
    assert rows(spans) == [
        (1, 1, d("2023-08-01"), d("2023-10-31")),
        (1, 1, d("2023-12-01"), None),
        (2, 2, d("2023-07-31"), None),
    ]


def test_reach(spark, spans):
    levels = [
        ("a", "MX", 1, ts("2023-01-01 00:00:00")),
        ("a", "US", 1, ts("2023-12-31 23:00:00")),
        ("b", "MX", 1, ts("2023-12-31 00:00:00")),
        ("c", "US", None, ts("2023-01-01 00:00:00")),
        ("e", "mx", 1, ts("2023-01-01 00:00:00")),
    ]
    products, jurisdictions = edge_catalogues(spark)
    reach = availability.product_reach(
        products, jurisdictions, spans, spark.createDataFrame(levels, schemas.USER_LEVELS), "2023-09-01", "2023-12-01"
    )
    got = {(r.month.month, r.product_id): (r.jurisdiction_count, r.account_count) for r in reach.collect()}
    expected = {(m, p): (0, 0) for m in range(9, 13) for p in range(1, 5)}
    expected |= {(9, 1): (1, 1), (12, 1): (1, 2), (9, 2): (1, 0), (10, 2): (1, 0), (11, 2): (1, 0), (12, 2): (1, 1)}
    assert got == expected


def test_clean_transactions(spark, workdir):
    when = ts("2024-01-01 09:00:00")
    users = spark.createDataFrame([("u1 ",), (None,), (" ",)], schemas.USERS)
    deposits = [
        (" u1", when, Decimal(1), "usd ", " Complete"),
        ("u1", when, Decimal(1), "USD", "complete"),
        ("U1", when, Decimal(1), "USD", "complete"),
        ("u1", None, Decimal(1), " ", "complete"),
        ("", when, Decimal(-5), "USD", "complete"),
    ]
    feed = spark.createDataFrame(deposits, schemas.TRANSACTIONS)
    clean = cleaning.clean_transactions(spark, users, feed, feed.limit(0), workdir)
    assert rows(clean) == [("deposit", "u1", when, Decimal(1), "USD", "complete")]
    quarantine = spark.read.parquet(f"{workdir}/quarantine")
    assert rows(quarantine.select("reason")) == [("no event_timestamp, no currency",), ("no user_id",), ("unknown account",)]
    again = cleaning.judged_transactions(users, clean.drop("kind"), feed.limit(0))
    assert rows(again.drop("reason")) == rows(clean)


def test_star_integrity(spark):
    tables = star.build_tables(spark, edge_feeds(spark), Catalogues(*edge_catalogues(spark)))
    report = {tuple(r)[:2]: tuple(r)[2:] for r in quality.star_integrity_report(tables).collect()}
    assert len(report) == 13
    assert report["FactDeposits", "user_id"] == (8, 0, 1, 1)
    assert report["FactDeposits", "currency_id"] == (8, 1, 0, 0)
    assert report["DimUserLevels", "user_id"] == (8, 0, 1, 1)
    assert report["ProductJurisdiction", "product_id"] == (4, 0, 0, 0)


def test_table_profiles(spark):
    t = spark.createDataFrame([(1, None), (1, None), (None, None), (2, "x")], "a int, b string")
    assert rows(quality.table_profiles({"t": t, "none": t.limit(0)})) == [("none", 0, 0, 0), ("t", 4, 3, 4)]
