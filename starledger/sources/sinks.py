"""Sinks: save tables as files or into a JDBC database, and read them back.

Writes are parallel by default (one file per task). A single output file is
an explicit option for consumers that need one, and partitioned output can
replace only the partitions a write touches.
"""

from __future__ import annotations

import logging
import os
import shutil
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starledger.sources.readers import CSV_NO_NULL_MARKER, TEXT_TIMESTAMP_FORMAT, read_csv, read_table

WRITE_FORMATS = ("csv", "parquet", "json", "orc")

log = logging.getLogger(__name__)


def check_format(fmt: str) -> str:
    """Reject an unknown format before anything is written."""
    if fmt not in WRITE_FORMATS:
        raise ValueError(f"unknown output format {fmt!r}; expected one of {WRITE_FORMATS}")
    return fmt


def _text_ready(df: DataFrame) -> DataFrame:
    """Decimals as plain text (``0.00000001``, never ``1E-8``) for CSV output."""
    cols = [
        F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(cols)


# A CSV row of one column that holds null would be a blank line, which readers
# skip, so tables of one column get a second, constant one.
FILLER_COLUMN = "_row"
# Rows in a CSV file at most: files that may hold line breaks can't be split on reading.
CSV_FILE_ROWS = 1_000_000
# The same for compressed files: tasks get files by size, and these hold more rows for theirs.
GZIP_FILE_ROWS = 250_000


def writer_options(fmt: str) -> dict[str, str]:
    """How the library writes files of a format."""
    if fmt == "csv":
        # Null is an unquoted empty field, "" a quoted one; white space is data.
        return {
            "header": "true",
            "timestampNTZFormat": TEXT_TIMESTAMP_FORMAT,
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }
    if fmt == "json":
        return {"timestampNTZFormat": TEXT_TIMESTAMP_FORMAT}
    if fmt == "parquet":
        return {"compression": "zstd"}
    return {}


# Formats whose files can be joined end to end.
TEXT_FORMATS = ("csv", "json")


def _copy_piece(piece: str, whole: str, offset: int) -> None:
    """Copy a file to its place in a larger one, which other tasks write at the same time."""
    with open(piece, "rb") as source, open(os.open(whole, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as target:
        target.seek(offset)
        shutil.copyfileobj(source, target, 1 << 20)


def _can_join(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is on a mounted file system: others can't write in the middle of a file."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getUri().getScheme() == "file"


def _save_joined(out: DataFrame, path: str, fmt: str) -> None:
    """Write one text file with many tasks: each writes pieces, then copies them to their places in the file."""
    spark, options = out.sparkSession, writer_options(fmt)
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folder = fs.makeQualified(Path(path))
    work = Path(folder.getParent(), f"_joining-{uuid.uuid4().hex}")
    no_rows = spark.createDataFrame([], out.schema).write.format(fmt).options(**options)

    def files(of) -> list:
        return sorted((f for f in fs.listStatus(of) if f.getPath().getName().startswith("part-")), key=lambda f: f.getPath().getName())

    try:
        # A table without rows is the header, if the format has one.
        head, rows, whole = Path(work, "head"), Path(work, "rows"), Path(work, "whole")
        no_rows.save(head.toString())
        headless = out.write.format(fmt).options(**{**options, "header": "false"})
        headless.option("maxRecordsPerFile", CSV_FILE_ROWS).save(rows.toString())
        pieces, end, target = [], 0, whole.toUri().getPath()
        for file in files(head) + files(rows):
            pieces.append((file.getPath().toUri().getPath(), target, end))
            end += file.getLen()
        spark.sparkContext.parallelize(pieces, len(pieces)).foreach(lambda piece: _copy_piece(*piece))
        if fs.getFileStatus(whole).getLen() != end:
            raise OSError(f"{whole.toString()} does not have the {end} bytes of its pieces")
        # Spark replaces the old table by one without rows, whose only file then gives way to the whole one.
        no_rows.mode("overwrite").save(path)
        file = files(folder)[0].getPath()
        if not (fs.delete(file, False) and fs.rename(whole, file)):
            raise OSError(f"cannot move {whole.toString()} to {path}")
    finally:
        fs.delete(work, True)


def save_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    replace: str = "all",
    gzip: bool = False,
) -> str:
    """Write ``df`` to ``path``, replacing what was there.

    ``replace="all"`` replaces the whole table folder; ``replace="partitions"``
    (with ``partition_by``) replaces only the partitions present in ``df`` and
    leaves every other partition's files untouched. ``sort_by`` orders rows
    within each file. With ``single_file``, tasks write one CSV or JSON file
    together if ``path`` is on a mounted file system. Elsewhere, and in other
    formats, one task takes in all rows, so keep it for extracts that really
    need one file. With ``gzip``, the files of a CSV table are compressed
    (``.csv.gz``), which the readers need not be told; a single file stays plain.
    Write errors propagate to the caller.

    Partitioned writes are range-partitioned on the partition and sort columns,
    so each partition value gets few files. A hash of the row comes last in
    that order, so a dominant value is still spread over tasks. Other writes
    keep their tasks and need no shuffle.
    """
    check_format(fmt)
    if replace not in ("all", "partitions"):
        raise ValueError(f"replace must be 'all' or 'partitions', not {replace!r}")
    if replace == "partitions" and not partition_by:
        raise ValueError("replace='partitions' needs partition_by")
    out = _text_ready(df) if fmt == "csv" else df
    if fmt == "csv" and len(df.columns) == 1:
        out = out.withColumn(FILLER_COLUMN, F.lit(1))
    joined = single_file and fmt in TEXT_FORMATS and not partition_by and _can_join(df.sparkSession, path)
    if joined:
        out = out.orderBy(*sort_by) if sort_by else out
    elif single_file:
        # repartition, not coalesce: upstream work stays parallel and only
        # the final write runs in one task.
        out = out.repartition(1)
        if sort_by:
            out = out.sortWithinPartitions(*sort_by)
    elif sort_by and not partition_by:
        out = out.sortWithinPartitions(*sort_by)
    elif partition_by:
        keys = [*partition_by, *sort_by]
        out = out.repartitionByRange(*keys, F.xxhash64(*out.columns)).sortWithinPartitions(*keys)
    writer = out.write.format(fmt).mode("overwrite").options(**writer_options(fmt))
    if fmt == "csv" and not single_file:
        writer = writer.option("maxRecordsPerFile", GZIP_FILE_ROWS if gzip else CSV_FILE_ROWS)
        if gzip:
            writer = writer.option("compression", "gzip")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace == "partitions":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    try:
        if joined:
            _save_joined(out, path, fmt)
        else:
            writer.save(path)
    except Exception:
        log.exception("writing %s table to %s failed", fmt, path)
        raise
    return path


def read_saved(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by :func:`save_table` with its declared types."""
    check_format(fmt)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return read_table(spark, path, schema, fmt)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned table with a declared schema, partition columns
    included, so a filter on a partition column prunes directories."""
    check_format(fmt)
    reader = spark.read.schema(schema).format(fmt)
    if fmt == "csv":
        reader = reader.options(**writer_options("csv")).option("nullValue", CSV_NO_NULL_MARKER).option("multiLine", True)
    elif fmt == "json":
        reader = reader.options(**writer_options("json"))
    return reader.load(path).select([f.name for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Create or replace ``table`` in the database at ``url`` with the rows of ``df``."""
    df.write.mode("overwrite").jdbc(url, table, properties=properties or {})


# Connections that read one JDBC table side by side, unless told otherwise.
JDBC_CONNECTIONS = 8


def _ranges(spark: SparkSession, url: str, table: str, column: str, connections: int, properties: dict[str, str]) -> list[str]:
    """Conditions that cut a table into ranges of ``column`` with about equally many rows.

    The database counts the rows of each value, so the column should have few
    values, like a date. A value is never cut.
    """
    query = f'(SELECT "{column}" AS v, COUNT(*) AS n FROM {table} WHERE "{column}" IS NOT NULL GROUP BY "{column}") AS c'
    counted = spark.read.jdbc(url, query, properties=properties).toDF("v", "n")
    counts = [(str(r["v"]), r["n"]) for r in counted.orderBy("v").collect()]
    total, seen, starts = sum(n for _, n in counts), 0, []
    for value, n in counts:
        if seen * connections >= total * (len(starts) + 1):
            starts.append("'" + value.replace("'", "''") + "'" if not value.lstrip("-").isdigit() else value)
        seen += n
    if not starts:
        return ["1 = 1"]
    conditions = [f'"{column}" >= {low} AND "{column}" < {high}' for low, high in zip(starts, starts[1:])]
    return [f'"{column}" < {starts[0]} OR "{column}" IS NULL', *conditions, f'"{column}" >= {starts[-1]}']


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    schema: T.StructType,
    properties: dict[str, str] | None = None,
    split_by: str | None = None,
    connections: int = JDBC_CONNECTIONS,
) -> DataFrame:
    """Read a JDBC table back with the declared column types.

    With ``split_by``, up to ``connections`` connections read a range of that
    column each. Database timestamps are read as wall-clock ``TIMESTAMP_NTZ``
    values, so the round trip does not depend on the session or JVM time zone.
    """
    properties = {"preferTimestampNTZ": "true", **(properties or {})}
    if split_by:
        ranges = _ranges(spark, url, table, split_by, connections, properties)
        raw = spark.read.jdbc(url, table, predicates=ranges, properties=properties)
    else:
        raw = spark.read.jdbc(url, table, properties=properties)
    # Databases may upper-case identifiers; bind case-insensitively by name.
    by_lower = {c.lower(): c for c in raw.columns}
    return raw.select([F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])
