"""Conversion of legacy web archives (ARC) to WARC.

An ARC file is a sequence of records: a header line, whose fields depend on
the version (5 in version 1, 10 in version 2), and as many bytes as the line's
last field declares. Each becomes a WARC record with an equivalent type, date,
identifier and digests. Of HTTP responses with equal payloads of
``MIN_SHARED`` bytes or more, one keeps the payload and the others revisit it.

Files are read whole by a task each, and only along declared lengths, so
payloads may hold anything, record headers included. Write archives of bounded
size: ``FILE_RECORDS`` limits those written here.

Edge cases: a record cut off at a file's end is an error; an empty payload is a
response; equal records each get an identifier of their own; records with equal
payloads and equal rank are all responses; a null rank comes after all others; archives without records give empty ones.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.llm.tables import written

MIN_SHARED = 1000
FILE_RECORDS = 5000
OUT_BYTES = 4 << 20

_ARC = "url string, date string, mime string, location string, head binary, payload binary"
_WARC = (
    "record_type string, record_id string, refers_to_id string, url string, date string, location string, "
    "payload_bytes long, payload_digest string"
)


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _taken(file: io.BufferedIOBase, length: int) -> bytes:
    block = file.read(length)
    if len(block) != length:
        raise ValueError(f"an archive ends {length - len(block)} bytes before the end of its last record")
    return block


def arc_records(content: bytes) -> Iterator[tuple]:
    """URL, 14-digit date, media type, location, HTTP header and payload of each record of an ARC file."""
    file, version = _opened(content), 1
    while line := file.readline():
        if not line.strip():
            continue
        if line.startswith(b"filedesc://"):
            # The first record: its own line ends with the length in either version, its text starts with the version.
            about = _taken(file, int(line.rsplit(b" ", 1)[1]))
            version = int(about.split(b" ", 1)[0])
            yield line.split(b" ", 1)[0].decode(), line.split(b" ")[2].decode(), "text/plain", None, b"", about
            continue
        fields = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4 if version == 1 else 9)
        url, _, date, mime = fields[:4]
        location = fields[6] if version > 1 and fields[6] != "-" else None
        block = _taken(file, int(fields[-1]))
        head, end, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
        yield url, date, mime, location, head + end, payload


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, by lower-case name, and block of each record of a WARC file."""
    file = _opened(content)
    while line := file.readline():
        if not line.strip():
            continue
        fields = {}
        while (line := file.readline().strip()):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, _taken(file, int(fields["content-length"]))


def _from_files(spark: SparkSession, path: str, parse, schema: str, heavy: int) -> DataFrame:
    """Rows that ``parse`` makes of each file; ``heavy`` is the position of their largest field.

    A last column, ``place``, says in which file each record stands, and which it is there.
    """
    schema += ", place string"
    names = [f.split()[0] for f in schema.split(", ")]
    kinds = {"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}
    types = [kinds[f.split()[1]] for f in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                rows, size = [], 0
                for number, row in enumerate(parse(content.as_py())):
                    rows.append((*row, f"{path.rsplit('/', 1)[-1]} {number}"))
                    size += len(row[heavy] or "") if isinstance(row[heavy], (bytes, str)) else 0
                    if size > OUT_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    return files.mapInArrow(run, schema)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all ARC files in a folder."""
    return _from_files(spark, path, arc_records, _ARC, 5)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of all WARC files in a folder.

    ``payload_bytes`` and ``payload_digest`` (SHA-1, hexadecimal) are those of
    the full payload, for revisits too; a stored payload is checked against
    its digest.
    """

    def parse(content: bytes) -> Iterator[tuple]:
        for fields, block in warc_records(content):
            kind = fields["warc-type"]
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            length = int(fields["x-payload-length"])
            if kind != "revisit":
                payload = block[len(block) - length :]
                if hashlib.sha1(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {fields['warc-record-id']} doesn't match its digest")
            yield (
                kind, fields["warc-record-id"], fields.get("warc-refers-to"), fields.get("warc-target-uri"),
                fields["warc-date"], fields.get("x-location"), length, digest,
            )

    return _from_files(spark, path, parse, _WARC, 3)


def with_referred(records: DataFrame, column: str, name: str = "refers_to") -> DataFrame:
    """``records`` with ``name``: what ``column`` says in the response that a revisit refers to."""
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col(column).alias(name))
    return records.join(responses, "refers_to_id", "left").select(*records.columns, name)


def convert_archives(spark: SparkSession, arc_path: str, warc_path: str, rank: Column | None = None) -> None:
    """Write the records of the ARC files in ``arc_path`` as compressed WARC files to ``warc_path``.

    Of equal payloads, the record with the largest ``rank`` (an expression
    over the columns of :func:`read_arc`; the date by default) is the response.
    """
    rank = F.col("date") if rank is None else rank
    is_page = ~F.col("url").startswith("filedesc://")
    records = (
        read_arc(spark, arc_path)
        .withColumn("rank", rank)
        .withColumn("digest", F.sha1("payload"))
        .withColumn("uuid", F.md5(F.concat_ws(" ", "place", "url", "date", "digest")))
    )
    shared = records.where(is_page & (F.length("payload") >= MIN_SHARED)).select("digest", "rank", "uuid")
    most = shared.groupBy("digest").agg(F.count("*").alias("n"), F.max("rank").alias("most"))
    # The response of each repeated payload; of several with the same rank, revisits name one.
    repeated = shared.join(most.where("n > 1"), "digest").where(F.col("rank").eqNullSafe(F.col("most")))
    kept = written(repeated.groupBy("digest", "most").agg(F.min("uuid").alias("kept")), "repeated-payloads")

    joined = records.join(kept, "digest", "left")
    revisit = is_page & (F.length("payload") >= MIN_SHARED) & F.col("kept").isNotNull() & ~F.col("rank").eqNullSafe(F.col("most"))
    marked = joined.withColumn("revisit", F.coalesce(revisit, F.lit(False)))

    def urn(uuid: Column) -> Column:
        return F.regexp_replace(uuid, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")

    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.length("head") > 0
    block = F.when(F.col("revisit"), F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.0\r\n"),
        field("WARC-Type", F.when(~is_page, "warcinfo").when(F.col("revisit"), "revisit").otherwise("response")),
        field("WARC-Record-ID", urn(F.col("uuid"))),
        field("WARC-Date", F.regexp_replace("date", "^(....)(..)(..)(..)(..)(..)$", "$1-$2-$3T$4:$5:$6Z")),
        field("WARC-Target-URI", F.when(is_page, F.col("url"))),
        field("WARC-Refers-To", F.when(F.col("revisit"), urn(F.col("kept")))),
        field("WARC-Profile", F.when(F.col("revisit"), F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"))),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        field("X-Payload-Length", F.length("payload").cast("string")),
        field("X-Location", F.col("location")),
        field("Content-Type", F.when(http, "application/http;msgtype=response").otherwise(F.col("mime"))),
        field("Content-Length", F.length(block).cast("string")),
        F.lit("\r\n"),
    )
    record = F.concat(header.cast("binary"), block).cast("string")
    writer = marked.select(record.alias("record")).write.option("compression", "gzip")
    writer.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", FILE_RECORDS).text(warc_path)
