"""A stored level-validity table maintained by merging batches of level events.

Batches may arrive in any order and repeat. The table is partitioned by a hash
of account and jurisdiction, and a merge replaces the partitions that its batch
touches: it rebuilds their intervals from the stored interval starts plus the
batch's events. Stored starts are enough: an interval's start and level are the
event that opened it, and the events a tie dropped can never hold a level again.
So merging a batch twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starledger.operators.history import INTERVAL_COLUMNS, LEVEL_KEYS, complete_events, user_level_intervals
from starledger.sources.missing import is_missing_path
from starledger.sources.sinks import save_table

STORED_SCHEMA = (
    "user_id string, jurisdiction string, level int, valid_from timestamp_ntz, valid_to timestamp_ntz, part int"
)
# Partitions of the table, which must stay the same for its lifetime. Each is written by as many tasks as its size asks for.
PARTS = 16


def _part(parts: int):
    return F.pmod(F.xxhash64(*LEVEL_KEYS), F.lit(parts)).cast("int").alias("part")


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(STORED_SCHEMA).parquet(path)
    except AnalysisException as error:
        if is_missing_path(error):
            return spark.createDataFrame([], STORED_SCHEMA)
        raise


def read_level_history(spark: SparkSession, path: str) -> DataFrame:
    """The stored intervals."""
    return _stored(spark, path).select(*INTERVAL_COLUMNS)


def merge_level_events(spark: SparkSession, path: str, batch: DataFrame, parts: int = PARTS) -> None:
    """Merge a batch of raw level events into the table at ``path``."""
    events = complete_events(batch)
    touched = [r[0] for r in events.select(_part(parts)).distinct().collect()]
    if not touched:
        return
    stored = _stored(spark, path).where(F.col("part").isin(touched))
    starts = stored.select("user_id", "jurisdiction", "level", F.col("valid_from").alias("event_timestamp"))
    rebuilt = user_level_intervals(starts.unionByName(events)).select(*INTERVAL_COLUMNS, _part(parts))
    save_table(rebuilt, path, partition_by=["part"], replace="partitions")


def merge_level_batches(spark: SparkSession, path: str, batches: list[DataFrame]) -> DataFrame:
    """Merge ``batches`` in order into the table at ``path`` and return it."""
    for batch in batches:
        merge_level_events(spark, path, batch)
    return read_level_history(spark, path)
