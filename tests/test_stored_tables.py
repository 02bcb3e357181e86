"""Tables of several part files, interrupted writes and exact CSV. The rows are made up for the tests."""

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edge_data import edge_feeds, ts, write_edge_tables
from helpers import bag_difference, data_dir
from starledger import schemas
from starledger.plans import jobs, level_history
from starledger.plans.star import STAR_TABLES, build_star
from starledger.sources import readers, sinks


def test_streams_read_folders_of_part_files(spark, workdir):
    small = data_dir("sf0.001")
    for name in ("deposits", "withdrawals", "login_events"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{workdir}/{name}.parquet")
    for name, batch in (
        ("streaming_daily_active_users", jobs.daily_active_users),
        ("streaming_daily_deposit_totals", jobs.daily_deposit_totals_by_currency),
        ("streaming_last_login", jobs.last_login),
    ):
        assert bag_difference(getattr(jobs, name)(spark, workdir).collect(), batch(spark, small).collect()) is None
    counts = {r.table_name: r.row_count for r in jobs.streaming_ingest(spark, workdir).collect()}
    assert counts["FactDeposits"] == jobs.fact_deposits(spark, small).count()


def test_merge_rewrites_only_touched_partitions(spark, workdir):
    levels = [(f"u{k}", "MX", 1, ts("2024-01-01")) for k in range(40)]
    path = f"{workdir}/levels"
    level_history.merge_level_events(spark, path, spark.createDataFrame(levels, schemas.USER_LEVELS), parts=8)
    before = {part: os.listdir(f"{path}/{part}") for part in os.listdir(path) if part.startswith("part=")}
    batch = spark.createDataFrame([("u3", "MX", 2, ts("2024-02-01"))], schemas.USER_LEVELS)
    level_history.merge_level_events(spark, path, batch, parts=8)
    assert sum(os.listdir(f"{path}/{part}") != files for part, files in before.items()) == 1
    rows = level_history.read_level_history(spark, path).collect()
    assert len(rows) == 41 and {r.valid_to for r in rows if r.user_id == "u3"} == {ts("2024-02-01"), None}
    level_history.merge_level_events(spark, path, batch, parts=8)
    assert bag_difference(level_history.read_level_history(spark, path).collect(), rows) is None


TEXTS = ["\\N", "\u0000", "", None, " a\nb ", 'q"\r\n,', "null", "\\"]


@pytest.mark.parametrize("columns", [1, 2])
def test_csv_keeps_every_text(spark, workdir, columns):
    schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(columns)])
    rows = [(a, b)[:columns] for a in TEXTS for b in TEXTS]
    sinks.save_table(spark.createDataFrame(rows, schema), f"{workdir}/csv", "csv")
    got = [tuple(r) for r in sinks.read_saved(spark, f"{workdir}/csv", schema, "csv").collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_csv_snapshots_are_compressed_files_with_headers(spark, workdir):
    write_edge_tables(spark, f"{workdir}/in")
    build_star(spark, f"{workdir}/in", f"{workdir}/out", "2024-01-31", fmt="csv")
    for name in STAR_TABLES:
        files = glob.glob(f"{workdir}/out/2024/1/31/{name}/part-*")
        assert files and all(f.endswith(".csv.gz") for f in files)
        for file in files:
            with gzip.open(file, "rt") as text:
                assert text.readline().strip().split(",")[: len(spark.table(name).columns)] == spark.table(name).columns


def test_compressed_csv_keeps_every_text_in_files_of_few_rows(spark, workdir, monkeypatch):
    monkeypatch.setattr(sinks, "GZIP_FILE_ROWS", 10)
    schema = T.StructType([T.StructField(c, T.StringType()) for c in "ab"])
    rows = [(a, b) for a in TEXTS for b in TEXTS]
    sinks.save_table(spark.createDataFrame(rows, schema).coalesce(1), f"{workdir}/csv", "csv", gzip=True)
    assert len(glob.glob(f"{workdir}/csv/part-*.csv.gz")) == 7
    got = [tuple(r) for r in sinks.read_saved(spark, f"{workdir}/csv", schema, "csv").collect()]
    assert sorted(got, key=repr) == sorted(rows, key=repr)


def test_csv_files_with_other_column_orders_are_not_misread(spark, workdir):
    for name, text in (("a.csv", "x,y\n1,2\n"), ("b.csv", "y,x\n2,1\n")):
        with open(f"{workdir}/{name}", "w") as f:
            f.write(text)
    schema = T.StructType([T.StructField("x", T.IntegerType()), T.StructField("y", T.IntegerType())])
    with pytest.raises(Exception, match="(?i)header"):
        readers.read_csv(spark, workdir, schema).collect()


def test_partitioned_write_makes_few_files(spark, workdir):
    rows = spark.range(4000).select((F.col("id") % 20).alias("day"), F.col("id").alias("v")).repartition(32)
    sinks.save_table(rows, f"{workdir}/p", partition_by=["day"], sort_by=["v"])
    files = [f for _, _, names in os.walk(f"{workdir}/p") for f in names if f.endswith(".parquet")]
    assert len(files) <= 40 and spark.read.parquet(f"{workdir}/p").count() == 4000


def test_star_from_csv_files_with_names_of_their_own(spark, workdir):
    write_edge_tables(spark, f"{workdir}/parquet")
    names = {}
    for name in (*schemas.FEEDS, *schemas.CATALOGUES):
        names[name] = f"export_{name}_v1.txt"
        sinks.save_table(spark.read.parquet(f"{workdir}/parquet/{name}.parquet"), f"{workdir}/drop/{names[name]}", "csv")
    plain = build_star(spark, f"{workdir}/parquet", f"{workdir}/a", "2024-01-31").collect()
    named = build_star(spark, f"{workdir}/drop", f"{workdir}/b", "2024-01-31", fmt="csv", input_format="csv", paths=names).collect()
    assert sorted(named) == sorted(plain) and edge_feeds(spark).users.count() == 6
