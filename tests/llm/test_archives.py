"""Conversion of ARC files to WARC. The archives are made up for the tests."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from starledger.llm.archives import arc_records, convert_archives, read_warc, with_referred
from starledger.llm.tables import shared_path

V1 = b"1 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 Example\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(about, rows):
    out = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %s%d\n" % (b"200 - - 0 x.arc " if about is V2 else b"", len(about))
    out += about + b"\n"
    for place, payload in rows:
        block = b"HTTP/1.0 200 OK\r\nX: y\r\n\r\n" + payload
        middle = b"200 - %s 0 x.arc " % place if about is V2 else b""
        out += b"http://a.example/%s 192.0.2.7 20010203040506 text/html %s%d\n" % (place, middle, len(block)) + block + b"\n"
    return out


def test_conversion(spark, workdir):
    long = b"\r\n\r\nWARC/1.0\r\n\xff<p>" * 80
    rows = [(b"1", long), (b"2", b"short"), (b"10", long), (b"3", b"short"), (b"4", b""), (b"9", long), (b"5", long + b"x")]
    with open(f"{workdir}/part-1", "wb") as f:
        f.write(arc(V2, rows[:4]))
    with gzip.open(f"{workdir}/part-2.gz", "wb") as f:
        f.write(arc(V2, rows[4:]))
    out = shared_path(spark, "test-warc")
    convert_archives(spark, workdir, out, F.col("location").cast("long"))
    records = {int(r.location): r for r in read_warc(spark, out).where("record_type <> 'warcinfo'").collect()}
    assert {k: (r.payload_bytes, r.payload_digest) for k, r in records.items()} == {
        int(k): (len(p), hashlib.sha1(p).hexdigest()) for k, p in rows
    }
    assert {k for k, r in records.items() if r.record_type == "revisit"} == {1, 9}
    assert records[1].refers_to_id == records[9].refers_to_id == records[10].record_id
    assert records[2].date == "2001-02-03T04:05:06Z" and records[2].url == "http://a.example/2"


def test_repeated_and_no_records(spark, workdir):
    long = b"<p>long</p>" * 100
    for name, rows in (("part-1", [(b"1", long), (b"7", long), (b"7", long)]), ("part-2", [(b"7", long), (b"8", b"")])):
        with open(f"{workdir}/{name}", "wb") as f:
            f.write(arc(V2, rows))
    out = shared_path(spark, "test-warc")
    convert_archives(spark, workdir, out, F.col("location").cast("long"))
    records = with_referred(read_warc(spark, out), "location").where("record_type <> 'warcinfo'").collect()
    assert len(records) == len({r.record_id for r in records}) == 5
    assert sorted((r.location, r.record_type, r.refers_to) for r in records) == [
        ("1", "revisit", "7"), ("7", "response", None), ("7", "response", None), ("7", "response", None), ("8", "response", None)
    ]
    empty = shared_path(spark, "test-empty")
    spark.createDataFrame([], "record string").write.text(empty)
    convert_archives(spark, empty, f"{empty}-warc")
    assert read_warc(spark, f"{empty}-warc").count() == 0


def test_versions_and_cut_files():
    rows = [(b"1", b"a\n\nb"), (b"2", b"")]
    for about in (V1, V2):
        got = list(arc_records(arc(about, rows)))
        assert [(r[0], r[5]) for r in got[1:]] == [("http://a.example/1", b"a\n\nb"), ("http://a.example/2", b"")]
    with pytest.raises(ValueError, match="ends"):
        list(arc_records(arc(V1, rows)[:-10]))
    assert list(arc_records(b"")) == []
