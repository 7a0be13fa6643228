"""Archives come back as they were written."""

import gzip
import tempfile
from base64 import b32encode
from hashlib import sha1
from pathlib import Path

from pyspark.sql import functions as F

from peerval.llm.warc import read_pieces, read_records, write_archive


def test_round_trip(spark):
    long = "é\r\n\r\n\x00<p>" * 5000
    pages = [(1, "http://a/ b\r\nX: y", "same"), (2, None, "same"), (3, "c", "same"), (4, "d", ""), (5, "e", None), (6, "f", long), (7, "g", long), (8, "h", "WARC/1.1\r\n\r\n"), (9, "i", "x"), (9, "i", "x"), (None, "j", "z")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    write_archive(frame, path, piece_bytes=1000)
    rows = read_records(spark, path).collect()
    assert len(rows) == len(pages)
    by_page = {r.page_id: r for r in rows}
    for page, _, html in pages:
        r, payload = by_page[page], (html or "").encode()
        last = max((p for p, _, h in pages if (h or "") == (html or "") and p), default=None)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), b32encode(sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if page == last else ("revisit", last))
    pieces = read_pieces(spark, path).where("page_id = 7").orderBy("piece").collect()
    assert b"".join(p["data"] for p in pieces).decode() == long and max(len(p["data"]) for p in pieces) == 1000
    files = b"".join(gzip.decompress(p.read_bytes()) for p in Path(path).glob("part-*"))
    assert files.count(b"WARC-Type: response") == 6 + 1


def test_small_payloads_are_not_revisits_and_tables_may_be_empty(spark):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    top = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write_archive(pages, f"{top}/a", min_revisit_bytes=3)
    assert {r.record_type for r in read_records(spark, f"{top}/a").collect()} == {"response"}
    write_archive(pages.limit(0), f"{top}/b")
    assert read_records(spark, f"{top}/b").count() == 0


def test_a_payload_of_most_pages(spark):
    """An error page that two thirds of all pages are: one response, all others name it."""
    pages = spark.range(3000).selectExpr("id as page_id", "'u' as url", "if(id % 3 = 0, string(id), 'not found') as html")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/archive"
    write_archive(pages, path)
    rows = read_records(spark, path)
    assert rows.count() == 3000 and rows.where("record_type = 'response'").count() == 1001
    assert {r.refers_to for r in rows.where("record_type = 'revisit'").select("refers_to").distinct().collect()} == {2999}
