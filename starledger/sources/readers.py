"""Readers for the raw feeds and catalogues.

Every reader binds columns by name against a declared schema: extra columns
are ignored, a missing column fails before any data is processed, and no
pass over the data is spent on type inference. Text formats (CSV, JSON) are
read as text and cast, so a value keeps its exact spelling (white space,
case, leading zeros) and a malformed value fails loudly under ANSI casts.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from starledger import schemas
from starledger.functions.calendar import dated_segment

TIERS = ("full", "sample")
READ_FORMATS = ("parquet", "orc", "csv", "json")

# CSV text conventions shared by the CSV reader and the CSV sink: timestamps
# carry all six fractional digits, white space is data, an unquoted empty
# field is null and a quoted empty field ("") is the empty string.
TEXT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Unquoted empty fields are null and "" is the empty string, so the reader must
# not take "" for null: it is given a null marker that no data holds.
CSV_NO_NULL_MARKER = f"no null marker {uuid.uuid4().hex}"


class FeedError(ValueError):
    """A feed is missing, or lacks a declared column."""


def bind_by_name(df: DataFrame, schema: T.StructType, source: str = "input") -> DataFrame:
    """Select the declared columns by name and cast them to the declared types."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise FeedError(f"{source}: missing declared column(s) {missing}")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])


# Text files above this size are worth sharing among tasks.
SHARED_FILE_BYTES = 128 << 20


def _line_is_no_record() -> Column:
    """Whether a line of CSV text may be less than one record, or be read otherwise on its own.

    Without escaped characters and whole quoted fields, no quote may be left: it
    would open a field that goes on in the next line. Carriage returns can end
    lines, and lines of white space alone are skipped, so both count as well.
    """
    line = F.col("value")
    unescaped = F.regexp_replace(line, r'\\[\\"]', "")
    unquoted = F.regexp_replace(unescaped, r'(?<![^,])"[^"]*"(?![^,])', "")
    return unquoted.contains('"') | line.contains("\r") | line.rlike(r"^[\x00-\x20]+$")


def _has_large_files(spark: SparkSession, path: str) -> bool:
    files = spark.read.format("binaryFile").load(path)
    return not files.where(F.col("length") > SHARED_FILE_BYTES).select("length").isEmpty()


def _one_record_a_line(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path, lineSep="\n")
    return not lines.agg(F.max(_line_is_no_record())).first()[0]


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    multi_line: bool = True,
    infer_types: bool = False,
) -> DataFrame:
    """Headered CSV, bound by header name and cast from text.

    An unquoted empty field is null and a quoted one ("") the empty string.
    All files of ``path`` must have the same header; one that differs, in the
    order of its columns too, fails the read. Quoted fields may hold line
    breaks, so a file is read whole by one task unless it is known to hold
    none. Where a file is larger than ``SHARED_FILE_BYTES``, a pass over the
    lines finds that out, and tasks share the files if every line is a record.
    ``multi_line=False`` says so beforehand and saves the pass.
    ``infer_types`` adds Spark's type-inference pass over the file before
    the cast to the declared types; it costs a full extra read and can turn
    text such as ``007`` into ``7``, so it is off by default.
    """
    if multi_line and _has_large_files(spark, path):
        multi_line = not _one_record_a_line(spark, path)
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", infer_types)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NO_NULL_MARKER)
        .option("enforceSchema", False)
        .option("multiLine", multi_line)
        .csv(path)
    )
    return bind_by_name(raw, schema, path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with a declared schema; keys bind by name, extra keys are ignored.

    Every field is first read as text so that timestamps in either ISO
    spelling and decimals in any notation are cast exactly.
    """
    raw = spark.read.schema(_text_schema(schema)).option("primitivesAsString", True).json(path)
    return bind_by_name(raw, schema, path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table in ``fmt`` and bind it to ``schema``."""
    if fmt not in READ_FORMATS:
        raise ValueError(f"unknown input format {fmt!r}; expected one of {READ_FORMATS}")
    try:
        if fmt == "csv":
            return read_csv(spark, path, schema)
        if fmt == "json":
            return read_json(spark, path, schema)
        return bind_by_name(spark.read.format(fmt).load(path), schema, path)
    except AnalysisException as exc:
        raise FeedError(f"cannot read {path}: {exc}") from exc


def input_folder(root: str, tier: str | None = None, logical_date: str | dt.date | None = None) -> str:
    """Folder of one drop: ``root[/tier][/year/month/day]`` with unpadded numbers."""
    folder = root.rstrip("/")
    if tier is not None:
        if tier not in TIERS:
            raise ValueError(f"unknown input tier {tier!r}; expected one of {TIERS}")
        folder = f"{folder}/{tier}"
    if logical_date is not None:
        folder = f"{folder}/{dated_segment(logical_date)}"
    return folder


def table_path(folder: str, name: str, fmt: str = "parquet", paths: dict[str, str] | None = None) -> str:
    """Location of a named input inside a drop folder (``<folder>/<name>.<fmt>``
    unless ``paths`` names another file for it)."""
    if paths and name in paths:
        return f"{folder}/{paths[name]}"
    return f"{folder}/{name}.{fmt}"


@dataclass(frozen=True)
class Feeds:
    """The five raw feeds of one drop."""

    users: DataFrame
    user_levels: DataFrame
    deposits: DataFrame
    withdrawals: DataFrame
    login_events: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(name, getattr(self, name)) for name in schemas.FEEDS]


@dataclass(frozen=True)
class Catalogues:
    """The product and jurisdiction catalogues."""

    products: DataFrame
    jurisdictions: DataFrame


def read_input(
    spark: SparkSession, folder: str, name: str, fmt: str = "parquet", paths: dict[str, str] | None = None
) -> DataFrame:
    """Read one feed or catalogue by name with its declared schema."""
    return read_table(spark, table_path(folder, name, fmt, paths), schemas.ALL_INPUTS[name], fmt)


def load_feeds(
    spark: SparkSession, folder: str, fmt: str = "parquet", paths: dict[str, str] | None = None
) -> Feeds:
    """Read all five feeds; a missing feed or declared column fails the whole load."""
    return Feeds(**{name: read_input(spark, folder, name, fmt, paths) for name in schemas.FEEDS})


def load_catalogues(
    spark: SparkSession, folder: str, fmt: str = "parquet", paths: dict[str, str] | None = None
) -> Catalogues:
    return Catalogues(**{name: read_input(spark, folder, name, fmt, paths) for name in schemas.CATALOGUES})


def read_dated(
    spark: SparkSession, root: str, name: str, logical_date: str | dt.date, tier: str = "full", fmt: str = "parquet"
) -> DataFrame:
    """One logical day's drop of a feed from ``<root>/<tier>/<year>/<month>/<day>/``.

    The path comes from the explicit date; a day without a drop fails.
    """
    folder = input_folder(root, tier, logical_date)
    return read_table(spark, folder, schemas.ALL_INPUTS[name], fmt)


def read_tier(spark: SparkSession, root: str, name: str, tier: str, fmt: str = "parquet") -> DataFrame:
    """A feed from the ``full`` or the ``sample`` tier; the reader samples nothing."""
    return read_table(spark, input_folder(root, tier), schemas.ALL_INPUTS[name], fmt)
