"""Write and read WARC web archives with Spark.

Payloads are sent as HTTP responses in chunked transfer framing.  A block longer than
``SEGMENT_BYTES`` is cut into a first record and continuation records, which may end
up in any archive file.  Reading groups continuations by the record they belong to,
puts them in order, checks the total length and takes the framing off.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracecast.session import materialize

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
BATCH_BYTES = 4 << 20
FILE_RECORDS = 5_000  # with SEGMENT_BYTES, bounds what one archive file unpacks to
MIN_SHARED_BYTES = 1_000
_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_END = "\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, record_type string, url string, refers_to string, digest string, segment int, origin string, total bigint, block binary"


def mark_revisits(pages: DataFrame, min_bytes: int = MIN_SHARED_BYTES) -> DataFrame:
    """Add ``digest`` (hex SHA-1 of ``payload``) and ``refers_to`` to rows of ``record_id`` and ``payload``.

    Of the rows with one payload of at least ``min_bytes``, all but the one with the
    largest ``record_id`` refer to that one.  The table of repeated payloads is stored
    first, so Spark knows its size and broadcasts it only if it is small; a payload that
    many rows share never brings them into one task.
    """
    rows = pages.withColumn("payload", F.coalesce("payload", F.lit(b""))).withColumn("digest", F.sha1("payload"))
    large = rows.where(F.octet_length("payload") >= min_bytes)
    shared = large.groupBy("digest").agg(F.max("record_id").alias("_original"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    marked = rows.join(materialize(shared, "shared-payloads"), "digest", "left")
    return marked.withColumn("refers_to", F.when(F.col("_original") != F.col("record_id"), F.col("_original"))).drop("_original")


def _chunked(payload: bytes) -> bytes:
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        chunk = payload[at : at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(chunk), chunk, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size


def _record(fields: list[tuple[str, object]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", len(block))] if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block


def _records(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> Iterator[bytes]:
    name = f"<urn:page:{record_id}>"
    address = None if url is None else url.replace("\r", "%0D").replace("\n", "%0A")
    common = [("WARC-Date", date), ("WARC-Target-URI", address)]
    whole = [("WARC-Record-ID", name), *common, ("WARC-Payload-Digest", f"sha1:{digest}")]
    if refers_to is not None:
        yield _record([("WARC-Type", "revisit"), *whole, ("WARC-Profile", _PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")], b"")
        return
    block = _HTTP + _chunked(payload)
    n = -(-len(block) // SEGMENT_BYTES)
    yield _record([("WARC-Type", "response"), *whole, ("WARC-Segment-Number", 1 if n > 1 else None)], block[:SEGMENT_BYTES])
    for k in range(1, n):
        own = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:page:{record_id}:segment:{k + 1}>"), *common]
        segment = [("WARC-Segment-Origin-ID", name), ("WARC-Segment-Number", k + 1), ("WARC-Segment-Total-Length", len(block) if k == n - 1 else None)]
        yield _record([*own, *segment], block[k * SEGMENT_BYTES : (k + 1) * SEGMENT_BYTES])


def write_warc(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write rows of ``record_id`` (long), ``url``, ``payload`` (binary), ``digest`` and ``refers_to`` to gzipped archives.

    Null payloads are empty; a null url has no target header.  ``folder`` must not exist
    yet, or be on a file system where Spark can write it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, size = [], 0
            for row in zip(*[batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to")]):
                for record in _records(*[x.as_py() for x in row], date):
                    out.append(record)
                    size += len(record)
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])
                    out, size = [], 0
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["record"])

    rows = pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "digest", "refers_to")
    records = rows.mapInArrow(run, "record binary").select(F.col("record").cast("string").alias("value"))
    records.write.option("lineSep", _END).option("compression", "gzip").option("maxRecordsPerFile", FILE_RECORDS).text(folder)


def _parse(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of an archive."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (at := data.find(b"WARC/", at)) >= 0:
        head = data.index(b"\r\n\r\n", at)
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        at = head + 4 + int(fields["content-length"])
        yield fields, data[head + 4 : at]


def _read_records(spark: SparkSession, folder: str, segmented: bool) -> DataFrame:
    """The records of all archives that are cut into segments, or those that are not."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in _RECORD.split(", ")]
        types = [pa.string()] * 5 + [pa.int32(), pa.string(), pa.int64(), pa.binary()]
        for batch in batches:
            for archive in batch.column("content"):
                rows = [
                    (
                        f.get("warc-record-id"),
                        f.get("warc-type"),
                        f.get("warc-target-uri"),
                        f.get("warc-refers-to"),
                        f.get("warc-payload-digest"),
                        int(f.get("warc-segment-number", 0)),
                        f.get("warc-segment-origin-id", f.get("warc-record-id")),
                        int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None,
                        block,
                    )
                    for f, block in _parse(archive.as_py())
                    if ("warc-segment-number" in f) == segmented
                ]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInArrow(run, _RECORD)


def _payload(block: bytes) -> bytes:
    """An HTTP response's body without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _with_payload(records: DataFrame) -> DataFrame:
    """Decode each record's ``block``; ``intact`` is false if it can't be, or isn't what the digest says."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            payloads, intact = [], []
            for kind, digest, total, block in zip(*[batch.column(c).to_pylist() for c in ("record_type", "digest", "total", "block")]):
                payload, good = None, True
                if kind != "revisit":
                    try:
                        payload = _payload(block)
                        good = total in (None, len(block)) and digest in (None, f"sha1:{hashlib.sha1(payload).hexdigest()}")
                    except ValueError:
                        good = False
                payloads.append(payload)
                intact.append(good)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("record_id", "record_type", "url", "refers_to", "digest")], pa.array(payloads, pa.binary()), pa.array(intact)],
                names=["record_id", "record_type", "url", "refers_to", "digest", "payload", "intact"],
            )

    return records.mapInArrow(run, "record_id string, record_type string, url string, refers_to string, digest string, payload binary, intact boolean")


def _reassembled(segments: DataFrame) -> DataFrame:
    """Join the segments of each record, in order; missing ones leave a wrong total length behind."""
    part = F.struct("segment", "record_id", "record_type", "url", "digest", "total", "block")
    groups = segments.groupBy("origin").agg(F.sort_array(F.collect_list(part)).alias("parts"))
    first = F.col("parts")[0]
    # Bytes travel as hexadecimal text because arrays of binary values can't be joined.
    block = F.unhex(F.array_join(F.transform("parts", lambda p: F.hex(p["block"])), ""))
    return groups.select(
        F.col("origin").alias("record_id"),
        first["record_type"].alias("record_type"),
        first["url"].alias("url"),
        F.lit(None).cast("string").alias("refers_to"),
        first["digest"].alias("digest"),
        F.coalesce(F.array_max(F.transform("parts", lambda p: p["total"])), F.lit(-1)).alias("total"),
        block.alias("block"),
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every response and revisit of the archives in a folder, cut records put together again.

    Columns: ``record_id``, ``record_type``, ``url``, ``refers_to``, ``digest`` (as written),
    ``payload`` (null for revisits) and ``intact`` (false if segments are missing, the
    framing is broken or the digest differs).  A folder without archives has no rows.
    """
    whole = _read_records(spark, folder, segmented=False).drop("segment", "origin")
    cut = _reassembled(_read_records(spark, folder, segmented=True))
    return _with_payload(whole.unionByName(cut))
