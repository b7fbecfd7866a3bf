"""Web archives (WARC 1.1) that store each payload once.

Of pages with the same payload one is written as a ``response``; the others become
``revisit`` records that refer to it. Which page refers to which is settled on the
headers alone: digests are shuffled, not pages, and the pages are then joined with
the outcome by their id, so that a payload shared by very many pages never gathers
them in one task. Archives are ordinary files of records; Spark's text writer ends
each record with the two line breaks that the format asks for.
"""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.tables import read_table, stored
from stockroom.session import fresh_dir

# Payloads below this many bytes are always stored: a revisit would save nothing.
SHARED_BYTES = 1000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_BATCH_RECORDS = 1_000


def revisits(pages: DataFrame, smallest: int = SHARED_BYTES) -> DataFrame:
    """The pages whose payload another page stores: page_id, payload_digest and
    refers_to, the greatest page_id with that payload. Copies of that page's own row
    all stay responses; so do pages without an id whose payload no page with an id has."""
    headers = pages.select(
        "page_id",
        F.sha1(F.col("payload").cast("binary")).alias("payload_digest"),
        F.octet_length("payload").alias("bytes"),
    ).where(F.col("bytes") >= smallest)
    heads = stored(headers, "warc-headers")
    originals = (
        heads.groupBy("payload_digest", "bytes")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND refers_to IS NOT NULL")
        .drop("n")
    )
    return (
        heads.join(stored(originals, "warc-originals"), ["payload_digest", "bytes"])
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select("page_id", "payload_digest", "refers_to")
        .distinct()
    )


def _lines(*lines: Column) -> Column:
    return F.concat_ws("\r\n", *lines)


def _header(name: str, *value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), *[v if isinstance(v, Column) else F.lit(v) for v in value])


def write_archives(pages: DataFrame, path: str, smallest: int = SHARED_BYTES, written: dt.datetime | None = None) -> None:
    """Write ``pages`` (page_id, url, html) as gzipped WARC files under ``path``.

    A null html is an empty payload, a null url an absent target. White space and
    control characters in a url are percent-encoded, since they would end the header."""
    date = (written or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    source = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\s\p{Cntrl}]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    known = stored(revisits(source, smallest), "warc-revisits").select(
        F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to"
    )
    resolved = source.join(
        known, source.page_id.eqNullSafe(known["_id"]) & (source.digest == known["_digest"]), "left"
    )
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = _lines(
        F.lit("HTTP/1.1 200 OK"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        _header("Content-Length", F.octet_length("payload").cast("string")),
        F.lit("\r\n"),
    )
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    record = _lines(
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", f"<{_ID}", number, ">"),
        _header("WARC-Date", date),
        F.when(F.col("url") != "", _header("WARC-Target-URI", F.col("url"))),
        _header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(revisit, _header("WARC-Refers-To", f"<{_ID}", F.col("refers_to").cast("string"), ">")),
        F.when(revisit, _header("WARC-Profile", PROFILE)),
        F.lit("Content-Type: application/http; msgtype=response"),
        _header("Content-Length", F.octet_length("block").cast("string")),
        F.lit(""),
        F.col("block"),
    )
    resolved.withColumn("block", block).select(record.alias("record")).write.text(
        path, compression="gzip", lineSep="\r\n\r\n"
    )


def _headers(file: io.BufferedIOBase) -> dict[str, str]:
    """The header lines up to the next empty one."""
    out = {}
    while line := file.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        out[name.lower()] = value.strip()
    return out


def records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of an archive: its headers, the HTTP headers and the payload."""
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record: {line[:40]!r}")
        head = _headers(file)
        block = io.BytesIO(file.read(int(head["content-length"])))
        block.readline()
        yield head, _headers(block), block.read()


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Per record of the archives under ``path``: page_id, url, record_type, refers_to,
    payload_bytes, payload_digest (both of the full payload, also for a revisit) and
    payload, null for a revisit or where ``payloads`` is false. A response whose
    payload doesn't match its digest fails the read."""
    fields = pa.schema(
        [
            ("page_id", pa.int64()),
            ("url", pa.string()),
            ("record_type", pa.string()),
            ("refers_to", pa.int64()),
            ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()),
            ("payload", pa.binary()),
        ]
    )

    def page(urn: str | None) -> int | None:
        number = (urn or "").strip("<>").removeprefix(_ID)
        return int(number) if number else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), fields.types)], schema=fields)

    def parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for content in batch["content"]:
                with gzip.open(pa.BufferReader(content.as_buffer())) as file:
                    for head, http, payload in records(file):
                        kind, digest = head["warc-type"], head["warc-payload-digest"].removeprefix("sha1:")
                        size = int(http["content-length"])
                        if kind == "response" and (len(payload), hashlib.sha1(payload).hexdigest()) != (size, digest):
                            raise ValueError(f"damaged payload in record {head['warc-record-id']}")
                        refers = page(head.get("warc-refers-to"))
                        kept = payload if payloads and kind == "response" else None
                        rows.append((page(head["warc-record-id"]), head.get("warc-target-uri"), kind, refers, size, digest, kept))
                        if len(rows) >= _BATCH_RECORDS:
                            yield batch_of(rows)
                            rows = []
        if rows:
            yield batch_of(rows)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(
        parsed,
        "page_id long, url string, record_type string, refers_to long, payload_bytes long, "
        "payload_digest string, payload binary",
    )


def archived_pages(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to archives and describe every record read back from them."""
    path = fresh_dir(pages.sparkSession, "warc")
    write_archives(pages, path)
    return read_archives(pages.sparkSession, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages as WARC files that store repeated payloads once."""
    return archived_pages(read_table(spark, tables_dir, "pages"))
