"""Write web pages as WARC records and read them back, in pieces of bounded size.

A record travels as rows (record id, piece number, bytes): payloads above the
piece size become WARC segments, a first record and its continuations.  Each
piece is one gzip member, and the members of a file are parted by an empty
one, which gunzip skips.  So Spark's text files hold valid archives, any
number of tasks can write and read them in any storage, and nobody needs a
whole payload in memory.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerval.session import materialize

PIECE_BYTES = 1 << 20
BATCH_BYTES = 1 << 23
# An empty gzip member, as text of one character per byte.
SEPARATOR = (bytes.fromhex("1f8b0800000000000003") + bytes.fromhex("0300") + bytes(8)).decode("latin-1")
PIECES = "record_id string, piece long, segmented boolean, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, data binary"


def _member(head: dict, data: memoryview | bytes) -> bytes:
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join(gzip.compress(x) for x in (f"WARC/1.1\r\n{lines}\r\n".encode(), data, b"\r\n\r\n")) + gzip.flush()


def _encode(date: str, piece_bytes: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, held = [], 0
            pages = batch.drop_columns(["html"]).to_pylist()
            for page, html in zip(pages, batch.column("html").cast(pa.large_binary())):
                payload = memoryview(html.as_buffer())
                revisit = page["record_type"] == "revisit"
                name, body = f"<urn:uuid:{uuid.uuid4()}>", payload[:0] if revisit else payload
                url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", page["url"] or "about:blank")
                count = max(1, -(-len(body) // piece_bytes))
                for i in range(count):
                    part = body[i * piece_bytes : (i + 1) * piece_bytes]
                    head = {
                        "WARC-Type": page["record_type"] if i == 0 else "continuation",
                        "WARC-Record-ID": name if i == 0 else f"<urn:uuid:{uuid.uuid4()}>",
                        "WARC-Date": date,
                        "WARC-Target-URI": url,
                        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
                        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
                        "WARC-Segment-Number": i + 1 if count > 1 else None,
                        "WARC-Segment-Origin-ID": name if i else None,
                        "WARC-Segment-Total-Length": len(body) if count > 1 and i == count - 1 else None,
                        "X-Page-ID": page["page_id"],
                        "X-Refers-To-Page-ID": page["refers_to"],
                        "X-Payload-Length": len(payload),
                        "Content-Type": "text/html; charset=utf-8",
                        "Content-Length": len(part),
                    }
                    out.append(_member(head, part))
                    held += len(out[-1])
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])
                        out, held = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])

    return encode


def write_archive(pages: DataFrame, path: str, date: str = "2026-01-01T00:00:00Z", min_revisit_bytes: int = 0, piece_bytes: int = PIECE_BYTES) -> None:
    """Write one WARC record per page (page_id, url, html) to a new folder ``path``.

    The payload is the html in UTF-8, empty for null.  Of pages with equal
    payloads of at least ``min_revisit_bytes`` the one with the largest page_id
    is a response and the others are revisits of it without payload; repeated
    rows of that page are all responses.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("digest"), F.octet_length(html).alias("length"))
    repeated = pages.groupBy("digest", "length").agg(F.max("page_id").alias("first"), F.count("*").alias("copies")).where(F.col("copies") > 1)
    # Written first, so that the join can split a payload that very many pages have.
    repeated = materialize(repeated.where(F.col("length") >= min_revisit_bytes), pages.sparkSession, "repeated-payloads")
    revisit = F.col("copies").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = pages.join(repeated, ["digest", "length"], "left").select(
        "page_id", "url", "html", "digest",
        F.when(revisit, "revisit").otherwise("response").alias("record_type"),
        F.when(revisit, F.col("first")).alias("refers_to"),
    )
    pieces = records.mapInArrow(_encode(date, piece_bytes), "value binary")
    pieces.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR).text(path)


def _piece_table(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], [x.split()[0] for x in PIECES.split(", ")])


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = lambda x: None if x is None else int(x)
    for batch in batches:
        rows, held = [], 0
        for member in batch.column("value"):
            raw = zlib.decompress(member.as_buffer(), 31)
            end = raw.index(b"\r\n\r\n")
            head = dict(x.split(": ", 1) for x in raw[:end].decode().split("\r\n")[1:])
            data = raw[end + 4 : end + 4 + int(head["Content-Length"])]
            rows.append((
                head.get("WARC-Segment-Origin-ID", head["WARC-Record-ID"]), int(head.get("WARC-Segment-Number", 1)), "WARC-Segment-Number" in head,
                number(head.get("X-Page-ID")), head["WARC-Type"], number(head.get("X-Refers-To-Page-ID")), int(head["X-Payload-Length"]), head["WARC-Payload-Digest"].removeprefix("sha1:"), data,
            ))
            held += len(data)
            if held >= BATCH_BYTES:
                yield _piece_table(rows)
                rows, held = [], 0
        yield _piece_table(rows)


def read_pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records as rows of ``PIECES``, one for each piece of a payload."""
    members = spark.read.option("encoding", "ISO-8859-1").option("lineSep", SEPARATOR).text(path)
    return members.where("value != ''").select(F.col("value").cast("binary")).mapInArrow(_decode, PIECES)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its pieces in order, with the digest carried from piece to piece."""
    names, current, digest, length = ["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"], None, None, 0

    def closed() -> list[tuple]:
        if current is None:
            return []
        found = base64.b32encode(digest.digest()).decode()
        if current["record_type"] != "revisit" and (found, length) != (current["payload_digest"], current["payload_bytes"]):
            raise ValueError(f"record {current['record_id']} is damaged: {length} bytes, digest {found}")
        return [tuple(current[x] for x in names)]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names)

    for batch in batches:
        rows = []
        for head, data in zip(batch.drop_columns(["data"]).to_pylist(), batch.column("data")):
            if current is None or head["record_id"] != current["record_id"]:
                rows += closed()
                current, digest, length = head, hashlib.sha1(), 0
            digest.update(data.as_buffer())
            length += len(data.as_buffer())
        yield table(rows)
    yield table(closed())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: page_id, record_type, refers_to, payload_bytes, payload_digest.

    The payload of every response is read and its length and digest checked; a
    revisit carries those of the page it refers to.  Only the pieces of
    oversized payloads are brought together.
    """
    schema = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"
    pieces = read_pieces(spark, path)
    whole = pieces.where("not segmented").mapInArrow(_verify, schema)
    parts = pieces.where("segmented").repartition("record_id").sortWithinPartitions("record_id", "piece")
    return whole.unionByName(parts.mapInArrow(_verify, schema))
