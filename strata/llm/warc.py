"""Write web pages as deduplicated WARC archives, and read such archives.

Only headers are shuffled to find repeated payloads: page, address and payload
digest. Of the pages with one digest, the largest ``page_id`` keeps the payload as a
``response`` record; the others become ``revisit`` records that name it.

A record ends with two line breaks, so Spark's text writer makes archives with that
as its line separator, gzip-compressed, on any file system and safe against lost tasks.

A null payload is empty. A null address becomes ``about:blank``. Control characters
and spaces in an address are percent-encoded so that they can't break a header.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.iterate import materialize

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: An archive has at most so many records, since it is read as a whole.
ARCHIVE_RECORDS = 2000


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: twenty bits at a time, as four digits of five bits."""
    hexed = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(hexed, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(page_id, payload_digest, refers_to, refers_url)`` of every page whose payload another page keeps.

    Payloads under ``least_bytes`` are never revisits. Pages that share id and payload give one row.
    """
    long_enough = headers.where(F.col("payload_bytes") >= least_bytes)
    originals = materialize(long_enough.groupBy("payload_digest").agg(
        F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies")).where("copies > 1"))
    return (long_enough.join(originals, "payload_digest").where(F.col("page_id") != F.col("original.page_id"))
            .groupBy("page_id", "payload_digest").agg(F.first("original.page_id").alias("refers_to"), F.first("original.url").alias("refers_url")))


def write_archives(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Write ``pages(page_id, url, html)`` as archives in a new folder. ``date`` is an ISO 8601 time in UTC."""
    url = F.coalesce("url", F.lit("about:blank"))
    for code in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", url.alias("url"), payload.alias("html"), F.octet_length(payload).alias("payload_bytes"),
                         payload_digest(payload).alias("payload_digest"))
    revisits = resolve_revisits(pages.select("page_id", "url", "payload_bytes", "payload_digest"), least_bytes)
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    block = F.concat(http, F.when(again, "").otherwise(F.col("html")))
    lines = [F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
             F.lit("\r\nWARC-Record-ID: <urn:page:"), F.col("page_id"), F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
             F.col("url"), F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("payload_digest"),
             F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("refers_to"),
                                    F.lit(">\r\nWARC-Refers-To-Target-URI: "), F.col("refers_url"),
                                    F.lit(f"\r\nWARC-Profile: {PROFILE}"))).otherwise(""),
             F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
             (F.octet_length(http) + F.when(again, 0).otherwise(F.col("payload_bytes"))), F.lit("\r\n\r\n")]
    (pages.join(revisits, ["page_id", "payload_digest"], "left").select(F.concat(*lines, block).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", ARCHIVE_RECORDS).text(path, compression="gzip"))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of one uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(b"\r\n\r\n", at)
        version, *lines = archive[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines)
        at = end + 4 + int(headers["Content-Length"])
        yield headers, archive[end + 4:at]
        at += 4


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record. The payload's size comes from the HTTP header, and its digest is checked where it is present."""
    def read(files: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in files:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(gzip.decompress(content)):
                    http, payload = block.split(b"\r\n\r\n", 1)
                    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    size = int(http.rsplit(b"Content-Length: ", 1)[1])
                    if headers["WARC-Type"] == "response" and (
                            len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
                    page, original = (int(h[len("<urn:page:"):-1]) if (h := headers.get(k)) else None
                                      for k in ("WARC-Record-ID", "WARC-Refers-To"))
                    rows.append((page, size, digest, headers["WARC-Type"], original, headers["WARC-Target-URI"], payload))
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    schema = ("page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, "
              "url string, payload binary")
    names = [c.split()[0] for c in schema.split(", ")]
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInPandas(read, schema)
