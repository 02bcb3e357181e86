"""Readers bind by name and sinks round-trip values exactly."""

import glob
import itertools
import os
import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import bag_difference
from starledger import schemas
from starledger.sources import readers, sinks

# Made-up rows with awkward text: edge spaces, empty strings, commas, quotes.
TRICKY = [
    (" a ", dt.datetime(2024, 1, 1, 0, 0, 0, 1), Decimal("0.00000001"), "", "complete"),
    ("b,c", dt.datetime(1970, 1, 1), Decimal("999999999.12345678"), ' "q" ', "failed: x, y"),
    (None, None, None, None, None),
    ("d", dt.datetime(2037, 12, 31, 23, 59, 59, 999999), Decimal("-5.50000000"), "usd", " complete"),
    ("d", dt.datetime(2037, 12, 31, 23, 59, 59, 999999), Decimal("-5.50000000"), "usd", " complete"),
]


@pytest.fixture()
def tricky(spark):
    return spark.createDataFrame(TRICKY, schemas.TRANSACTIONS)


@pytest.mark.parametrize("fmt", ["csv", "json", "parquet", "orc"])
def test_round_trip_is_exact(spark, tricky, workdir, fmt):
    path = f"{workdir}/t"
    sinks.save_table(tricky, path, fmt)
    back = sinks.read_saved(spark, path, schemas.TRANSACTIONS, fmt)
    assert back.schema == schemas.TRANSACTIONS
    assert bag_difference(back.collect(), TRICKY) is None


def test_csv_text_keeps_microseconds_and_plain_decimals(tricky, workdir):
    sinks.save_table(tricky, f"{workdir}/t", "csv")
    text = "".join(open(f).read() for f in glob.glob(f"{workdir}/t/*.csv"))
    assert "2024-01-01 00:00:00.000001" in text
    assert "0.00000001" in text and "E-" not in text


def test_csv_binds_by_header_name(spark, workdir):
    path = f"{workdir}/in.csv"
    with open(path, "w") as fh:
        fh.write("tx_status,currency,note,amount,user_id,event_timestamp\n")
        fh.write('complete,USD,"free, text",1.50,007 ,2024-01-02 03:04:05.000006\n')
        fh.write(',"",,,,\n')
    rows = readers.read_csv(spark, path, schemas.TRANSACTIONS).collect()
    assert rows[0].asDict() == {
        "user_id": "007 ",
        "event_timestamp": dt.datetime(2024, 1, 2, 3, 4, 5, 6),
        "amount": Decimal("1.50000000"),
        "currency": "USD",
        "tx_status": "complete",
    }
    assert rows[1].currency == "" and rows[1].tx_status is None and rows[1].user_id is None


def test_missing_column_fails_the_load(spark, workdir):
    path = f"{workdir}/in.csv"
    with open(path, "w") as fh:
        fh.write("user_id,amount\nu1,1\n")
    with pytest.raises(readers.FeedError):
        readers.read_csv(spark, path, schemas.TRANSACTIONS)


def test_missing_feed_fails_the_load(spark, workdir):
    with pytest.raises(readers.FeedError):
        readers.load_feeds(spark, workdir)


def test_json_ignores_extra_keys(spark, workdir):
    path = f"{workdir}/in.json"
    with open(path, "w") as fh:
        fh.write('{"user_id": "u1", "event_timestamp": "2024-01-01 00:00:00.000001", "event_name": "Login "}\n')
        # Made-up extra key, as some producers add.
        fh.write('{"user_id": null, "event_timestamp": null, "event_name": "login", "client": "web"}\n')
    rows = readers.read_json(spark, path, schemas.LOGIN_EVENTS).collect()
    assert [tuple(r) for r in rows] == [
        ("u1", dt.datetime(2024, 1, 1, 0, 0, 0, 1), "Login "),
        (None, None, "login"),
    ]


def test_unknown_format_fails_before_writing(tricky, workdir):
    path = f"{workdir}/t"
    with pytest.raises(ValueError):
        sinks.save_table(tricky, path, "xlsx")
    assert not os.path.exists(path)


def test_overwrite_replaces_whole_table(spark, tricky, workdir):
    path = f"{workdir}/T"
    sinks.save_table(tricky, path, "csv")
    sinks.save_table(tricky.limit(1), path, "csv")
    assert sinks.read_saved(spark, path, schemas.TRANSACTIONS, "csv").count() == 1


def test_single_file(tricky, workdir):
    sinks.save_table(tricky.repartition(4), f"{workdir}/t", "csv", single_file=True)
    data = [f for f in os.listdir(f"{workdir}/t") if f.startswith("part-")]
    assert len(data) == 1


def _rows_read_by_tasks(df):
    return [r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_tasks_write_a_single_text_file_together(spark, tricky, workdir, fmt, monkeypatch):
    pieces = []
    copied = sinks._save_joined
    monkeypatch.setattr(sinks, "_save_joined", lambda out, *a: (pieces.append(out.rdd.getNumPartitions()), copied(out, *a)))
    path = f"{workdir}/a b/t"
    sinks.save_table(tricky.limit(1), path, fmt)
    many = tricky.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(200)))).drop("n").repartition(4)
    sinks.save_table(many, path, fmt, single_file=True)
    assert pieces == [4]
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) == 1
    assert os.listdir(f"{workdir}/a b") == ["t"]
    assert bag_difference(sinks.read_saved(spark, path, schemas.TRANSACTIONS, fmt).collect(), TRICKY * 200) is None


def test_a_single_file_is_sorted_and_may_be_empty(spark, workdir):
    ids = spark.range(1000).select(F.col("id").cast("string").alias("user_id"), F.lit(1).alias("one")).repartition(4)
    sinks.save_table(ids, f"{workdir}/t", "csv", single_file=True, sort_by=["user_id"])
    lines = open(glob.glob(f"{workdir}/t/*.csv")[0]).read().splitlines()
    assert lines == ["user_id,one", *sorted(f"{n},1" for n in range(1000))]
    sinks.save_table(ids.limit(0), f"{workdir}/t", "csv", single_file=True)
    assert open(glob.glob(f"{workdir}/t/*.csv")[0]).read() == "user_id,one\n"


# Made-up texts that open, close or hide quotes and lines in CSV.
HARD_TEXTS = ["\n", "\r", '"', "\\", ",", " ", "a", ""]


def _read_in_small_splits(spark, monkeypatch, path):
    monkeypatch.setattr(readers, "SHARED_FILE_BYTES", 100)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = readers.read_csv(spark, path, schemas.LOGIN_EVENTS)
        return df.collect(), len(_rows_read_by_tasks(df))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


@pytest.mark.parametrize("breaks", [False, True])
def test_tasks_share_a_large_csv_file_without_line_breaks_in_fields(spark, workdir, monkeypatch, breaks):
    texts = ["".join(t) for t in itertools.product(HARD_TEXTS if breaks else HARD_TEXTS[2:], repeat=3)]
    rows = [(a, None, b) for a, b in zip(texts, reversed(texts))]
    df = spark.createDataFrame(rows, schemas.LOGIN_EVENTS)
    sinks.save_table(df, f"{workdir}/t", "csv", single_file=True)
    whole = readers.read_csv(spark, f"{workdir}/t", schemas.LOGIN_EVENTS).collect()
    shared, tasks = _read_in_small_splits(spark, monkeypatch, f"{workdir}/t")
    assert bag_difference(shared, whole) is None
    assert tasks == 1 if breaks else tasks > 1


@pytest.mark.parametrize("text", ['x"y,"a\nb"', '"a\nb,c\nd"', '"a\\"\nb"', "a\\,\"b\n\"", '"a"b\n"'])
def test_lines_that_are_no_records_are_found(spark, workdir, text):
    with open(f"{workdir}/in.csv", "w") as fh:
        fh.write(f"user_id,event_name\n{text}\n")
    assert not readers._one_record_a_line(spark, f"{workdir}/in.csv")


def test_partitioned_overwrite_replaces_only_written_days(spark, workdir):
    rows = [
        ("u2", dt.datetime(2024, 1, 1, 9), dt.date(2024, 1, 1), Decimal(1), "USD", 1),
        ("u1", dt.datetime(2024, 1, 1, 8), dt.date(2024, 1, 1), Decimal(2), "USD", 1),
        ("u1", dt.datetime(2024, 2, 1, 8), dt.date(2024, 2, 1), Decimal(3), "USD", 1),
        ("u1", None, None, Decimal(4), "USD", 1),
    ]
    schema = (
        "user_id string, event_timestamp timestamp_ntz, deposit_date date, amount decimal(20,8), "
        "currency string, currency_id bigint"
    )
    df = spark.createDataFrame(rows, schema)
    path = f"{workdir}/p"
    opts = {"partition_by": ["deposit_date"], "sort_by": ["user_id"]}
    sinks.save_table(df, path, "parquet", **opts)
    feb = sorted(os.listdir(f"{path}/deposit_date=2024-02-01"))
    feb_mtime = [os.path.getmtime(f"{path}/deposit_date=2024-02-01/{f}") for f in feb]
    jan = df.where(F.col("deposit_date") == F.lit(dt.date(2024, 1, 1))).limit(1)
    sinks.save_table(jan, path, "parquet", replace="partitions", **opts)
    assert sorted(os.listdir(f"{path}/deposit_date=2024-02-01")) == feb
    assert [os.path.getmtime(f"{path}/deposit_date=2024-02-01/{f}") for f in feb] == feb_mtime
    back = sinks.read_partitioned(spark, path, df.schema)
    assert back.count() == 3
    pruned = back.where(F.col("deposit_date") == F.lit(dt.date(2024, 2, 1)))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "deposit_date" in plan
    assert pruned.count() == 1
    # Rows are sorted by account within each file.
    for f in glob.glob(f"{path}/*/*.parquet"):
        ids = [r.user_id for r in spark.read.parquet(f).collect()]
        assert ids == sorted(ids)


def test_dated_and_tiered_paths(spark, tricky, workdir):
    sinks.save_table(tricky, f"{workdir}/full/2024/1/5", "parquet")
    sinks.save_table(tricky.limit(1), f"{workdir}/sample", "parquet")
    assert readers.read_dated(spark, workdir, "deposits", "2024-01-05").count() == 5
    assert readers.read_tier(spark, workdir, "deposits", "sample").count() == 1
    with pytest.raises(readers.FeedError):
        readers.read_dated(spark, workdir, "deposits", "2024-01-06")
    with pytest.raises(ValueError):
        readers.read_tier(spark, workdir, "deposits", "medium")


def test_jdbc_round_trip(spark, tricky):
    url = "jdbc:derby:memory:starledger_io_test;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    sinks.write_jdbc(tricky, url, "T", props)
    sinks.write_jdbc(tricky, url, "T", props)
    back = sinks.read_jdbc(spark, url, "T", schemas.TRANSACTIONS, props)
    assert bag_difference(back.collect(), TRICKY) is None


def test_write_errors_are_raised(tricky, workdir, caplog):
    blocker = f"{workdir}/file"
    with open(blocker, "w") as fh:
        fh.write("a plain file where a folder should go")
    with pytest.raises(Exception):
        sinks.save_table(tricky, f"{blocker}/t", "parquet")
    assert "failed" in caplog.text


def test_jdbc_round_trip_ignores_session_time_zone(spark, tricky):
    url = "jdbc:derby:memory:starledger_io_tz;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Mexico_City")
    try:
        sinks.write_jdbc(tricky, url, "T", props)
        back = sinks.read_jdbc(spark, url, "T", schemas.TRANSACTIONS, props).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert bag_difference(back, TRICKY) is None


def test_csv_with_optional_type_inference(spark, workdir):
    path = f"{workdir}/in.csv"
    with open(path, "w") as fh:
        fh.write("amount,user_id,event_timestamp,currency,tx_status\n2.5,u1,2024-01-02 03:04:05,USD,complete\n")
    row = readers.read_csv(spark, path, schemas.TRANSACTIONS, infer_types=True).first()
    assert row.amount == Decimal("2.5") and row.event_timestamp == dt.datetime(2024, 1, 2, 3, 4, 5)
