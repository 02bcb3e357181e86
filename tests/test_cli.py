"""The command line runs a query into a folder and the daily ETL."""

from edge_data import write_edge_tables
from helpers import data_dir
from starledger.__main__ import main


def test_query_to_folder(spark, workdir):
    out = f"{workdir}/dau"
    assert main(["query", "daily_active_users", "--tables", data_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_daily_etl(spark, workdir):
    write_edge_tables(spark, f"{workdir}/in/full/2024/1/31")
    assert main(["etl", "--input", f"{workdir}/in", "--output", f"{workdir}/out", "--date", "2024-01-31"]) == 0
    assert spark.read.parquet(f"{workdir}/out/2024/1/31/FactDeposits").count() == 8
