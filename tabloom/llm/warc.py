"""WARC archives: writing pages as records and reading archives back.

A record whose block is longer than a segment is written as a first segment and continuation
records.  Reading groups continuations by the record they continue, orders them by segment
number, checks the total length, and decodes chunked transfer framing.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_path
from .tables import saved, table

SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4_096
ARCHIVE_BYTES = 32 << 20
REVISIT_BYTES = 1_000
_BATCH_BYTES = 4 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of at most ``size`` bytes that don't split a UTF-8 character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def chunked(payload: bytes) -> bytes:
    parts = [b"%x\r\n%s\r\n" % (len(x), x) for x in _cut(payload, CHUNK_BYTES)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked framing; raises ValueError if it is cut short."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(out)
        chunk = body[end + 2:end + 2 + size]
        if len(chunk) < size:
            raise ValueError("chunk cut short")
        out.append(chunk)
        at = end + 4 + size


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [b"WARC/1.1"] + [f"{k}: {v}".encode() for k, v in headers.items() if v is not None]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block), b"", block])


def _new_id() -> str:
    return f"<urn:uuid:{uuid4()}>"


def page_records(key: int | None, url: str | None, payload: bytes, digest: str, record: str | None,
                 first: str | None, date: str) -> Iterator[bytes]:
    """The records of one page.

    ``record`` is the id of its record if others refer to it, and ``first`` that of the record
    whose payload it repeats, if any.
    """
    record = record or _new_id()
    url = None if url is None else quote(url, safe=":/?#[]@!$&'()*+,;=%")
    headers = {"WARC-Type": "response", "WARC-Record-ID": record, "Page-ID": key,
               "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": f"sha1:{digest}",
               "Content-Type": "application/http; msgtype=response"}
    if first is not None:
        yield _record(headers | {"WARC-Type": "revisit", "WARC-Profile": PROFILE,
                                 "WARC-Refers-To": first}, b"")
        return
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload))
    pieces = list(_cut(block, SEGMENT_BYTES))
    if len(pieces) == 1:
        yield _record(headers, block)
        return
    yield _record(headers | {"WARC-Segment-Number": 1}, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record({
            "WARC-Type": "continuation", "WARC-Record-ID": _new_id(),
            "WARC-Date": date, "WARC-Segment-Number": number,
            "WARC-Segment-Origin-ID": record,
            "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece)


def _text_batch(records: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(records, pa.binary()).cast(pa.string())], ["value"])


def _write(date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records, size = [], 0
            for row in zip(*batch.columns):
                for record in page_records(*(x.as_py() for x in row), date):
                    records.append(record)
                    size += len(record)
                if size >= _BATCH_BYTES:
                    yield _text_batch(records)
                    records, size = [], 0
            yield _text_batch(records)
    return run


def write_warc(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` in gzip files below ``path``, with the html in UTF-8 as its payload.

    Of pages with equal payloads of ``REVISIT_BYTES`` or more, the one with the largest id is
    a response and the others revisit it.  A null html is an empty payload; a null url or id
    is left out.  Each row has a record id of its own, also where rows or ids repeat.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        payload.alias("payload"), F.sha1(payload).alias("digest"))
    sizes = rows.select("id", "url", "digest", F.length("payload").alias("bytes"))
    mean = sizes.agg(F.avg("bytes")).first()[0] or 0
    kept = (sizes.where(F.col("bytes") >= REVISIT_BYTES)
            .groupBy("digest", "id", "url").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("digest").agg(F.max(F.struct("id", "url", "n")).alias("first"), F.sum("n").alias("n"))
            .where("n > 1").select("digest", "first", F.format_string("<urn:uuid:%s>", F.uuid()).alias("to")))
    kept = saved(kept, "repeated-payloads")  # the ids are drawn once
    is_first = (F.col("first").isNotNull() & F.col("id").eqNullSafe(F.col("first.id"))
                & F.col("url").eqNullSafe(F.col("first.url")))
    records = (rows.join(kept, "digest", "left").where(~is_first | (F.col("first.n") == 1))
               .select("id", "url", "payload", "digest", F.when(is_first, F.col("to")).alias("record"),
                       F.when(~is_first, F.col("to")).alias("refers_to")))
    several = kept.where("first.n > 1")
    if not several.isEmpty():  # equal rows: one is the response, the others revisit it
        none = F.lit(None).cast("string")
        payloads = rows.join(several.select("digest"), "digest").groupBy("digest").agg(
            F.max("payload").alias("payload"))
        responses = several.join(payloads, "digest").select(
            "first.id", "first.url", "payload", "digest", "to", none)
        revisits = several.withColumn("copy", F.explode(F.sequence(F.lit(2), "first.n"))).select(
            "first.id", "first.url", F.lit(b""), "digest", none, "to")
        records = records.union(responses).union(revisits)
    (records.mapInArrow(_write(date), "value string").write
     .option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", int(ARCHIVE_BYTES / (mean + 1000)))
     .text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by lower-case name, and block of every record."""
    data = gzip.decompress(archive) if archive[:2] == b"\x1f\x8b" else archive
    at = 0
    while (start := data.find(b"WARC/", at)) >= 0:
        end = data.index(b"\r\n\r\n", start)
        lines = data[start:end].decode("utf-8", "replace").split("\r\n")[1:]
        headers = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
        at = end + 4 + int(headers["content-length"])
        yield headers, data[end + 4:at]


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP response; None if its framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    try:
        return unchunked(body)
    except ValueError:
        return None


_FIELDS = {"record_id": "warc-record-id", "record_type": "warc-type", "url": "warc-target-uri",
           "page_id": "page-id", "refers_to": "warc-refers-to", "digest": "warc-payload-digest",
           "origin": "warc-segment-origin-id", "segment": "warc-segment-number",
           "total": "warc-segment-total-length"}
_NUMBERS = ("segment", "total")
_PARSED = ", ".join(f"{x} {'long' if x in _NUMBERS else 'string'}" for x in _FIELDS) + ", block binary"


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64() if x in _NUMBERS else pa.string() for x in _FIELDS] + [pa.binary()]
    schema = pa.schema(list(zip([*_FIELDS, "block"], kinds)))
    for batch in batches:
        for archive in batch.column(0):
            rows, size = [], 0
            for headers, block in parse_records(archive.as_py()):
                row = {x: headers.get(name) for x, name in _FIELDS.items()}
                row |= {x: int(row[x]) for x in _NUMBERS if row[x]}
                if row["segment"] is None and row["record_type"] == "response":
                    block = http_payload(block)
                rows.append(row | {"block": block})
                size += len(block or b"")
                if size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)


def _join_segments(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("segment").sort_values("segment")
    out = rows.iloc[:1].copy()
    block = b"".join(rows["block"])
    whole = (list(rows["segment"]) == list(range(1, len(rows) + 1))
             and rows["total"].iloc[-1] == len(block))
    out["block"] = [http_payload(block) if whole else None]
    return out


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """``(record_id, record_type, url, page_id, refers_to, digest, payload)`` of every record in
    the archives below ``path``, plain or gzipped, with segments joined.

    The payload is null if a segment is missing, the total length differs or the chunked
    framing is broken.  An archive is read as one value, so it has to fit in memory.
    """
    parsed = (spark.read.format("binaryFile").load(path).select("content")
              .mapInArrow(_parse, _PARSED))
    segments = (parsed.where("segment IS NOT NULL")
                .groupBy(F.coalesce("origin", "record_id").alias("of"))
                .applyInPandas(_join_segments, _PARSED))
    return (parsed.where("segment IS NULL").union(segments).drop(*_NUMBERS, "origin")
            .withColumnRenamed("block", "payload"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and report each page's payload."""
    path = work_path(spark, "archives")
    write_warc(table(spark, data_dir, "pages"), path)
    read = saved(read_warc(spark, path).select(
        F.col("page_id").cast("long").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"), "record_type", "record_id", "refers_to"),
        "archived-pages")
    responses = read.where("record_type = 'response'")
    first = responses.select("record_id", "payload_bytes", "payload_digest", F.col("page_id").alias("refers_to"))
    revisits = read.where("record_type = 'revisit'").select(
        "page_id", "record_type", F.col("refers_to").alias("record_id")).join(first, "record_id")
    return (responses.withColumn("refers_to", F.lit(None).cast("long")).drop("record_id")
            .unionByName(revisits.drop("record_id")))
