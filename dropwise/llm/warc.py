"""WARC archives that store each payload once.

Pages with equal payloads share one ``response`` record, that of the largest
page id; the others become ``revisit`` records that refer to it.  Headers are
resolved first: only digests and ids are grouped, and payloads move once, to the
archive they are written to.

A WARC record ends with two line breaks, which is also what Spark's text writer
can put after each row.  Archives are therefore plain files of the text writer:
any storage works, and a lost task is repeated without leaving partial files.

A null payload is empty; empty payloads are equal to each other.  A null page id
sorts below all others and refers to nothing itself.  Rows repeated with the
largest id of a group are all responses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dropwise.llm.scratch import write_table

BREAK = "\r\n"
HEX32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
PAGE_URN = "urn:page:"
# Payload bytes that an archive holds on average; readers load one archive at a time.
ARCHIVE_BYTES = 16 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32: five hexadecimal digits are four base32 ones."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX32, BASE32)


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``payload``, ``payload_bytes``, ``payload_digest`` and ``refers_to`` to page_id and url.

    ``refers_to`` is the page that keeps an equal payload, null for that page itself.
    """
    rows = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("payload"))
            .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
            .withColumn("payload_digest", base32_sha1(F.col("payload"))))
    headers = rows.filter(F.col("payload_bytes") >= min_bytes).select("page_id", "payload_digest")
    originals = write_table(
        headers.groupBy("payload_digest")
        .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
        .filter("copies > 1").drop("copies"), "originals")
    return (rows.join(originals, "payload_digest", "left")
            .withColumn("refers_to", F.when((F.col("payload_bytes") >= min_bytes)
                                            & ~F.col("page_id").eqNullSafe(F.col("original")), F.col("original")))
            .drop("original"))


def utc_date(at: Column) -> Column:
    """A moment as an archive states it, in UTC whatever the session's time zone."""
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=F.unix_seconds(at))
    return F.concat(F.translate(utc.cast("string"), " ", "T"), F.lit("Z"))


def warc_record(captured_at: Column) -> Column:
    """The text of one record, without the line breaks that end it."""
    revisit = F.col("refers_to").isNotNull()
    page = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}Content-Length: "),
                    F.col("payload_bytes").cast("string"), F.lit(BREAK * 2))
    content = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    return F.concat(
        F.lit(f"WARC/1.1{BREAK}WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit(f"{BREAK}WARC-Record-ID: <{PAGE_URN}"), page,
        F.lit(f">{BREAK}WARC-Target-URI: "), F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", ""),
        F.lit(f"{BREAK}WARC-Date: "), utc_date(captured_at),
        F.lit(f"{BREAK}WARC-Payload-Digest: sha1:"), F.col("payload_digest"),
        F.when(revisit, F.concat(F.lit(f"{BREAK}WARC-Refers-To: <{PAGE_URN}"), F.col("refers_to").cast("string"),
                                 F.lit(f">{BREAK}WARC-Profile: {PROFILE}"))).otherwise(""),
        F.lit(f"{BREAK}Content-Type: application/http; msgtype=response{BREAK}Content-Length: "),
        F.octet_length(content).cast("string"), F.lit(BREAK * 2), content)


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per page below ``path``, each payload once."""
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 1
    (resolve_revisits(pages).select(warc_record(F.current_timestamp()).alias("record"))
     .write.option("lineSep", BREAK * 2).option("maxRecordsPerFile", max(1, int(ARCHIVE_BYTES / max(mean, 1))))
     .text(path))


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content block of each record of an uncompressed archive."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        lines = data[at:end].decode("utf-8").split(BREAK)
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record starts at byte {at}")
        headers = dict(line.split(": ", 1) for line in lines[1:])
        start = end + 4
        at = start + int(headers["Content-Length"]) + 4
        yield headers, data[start:at - 4]


def _page(urn: str | None) -> int | None:
    number = re.search(rf"<{PAGE_URN}(-?\d+)>", urn or "")
    return int(number[1]) if number else None


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for data in pdf["content"]:
            rows = []
            for headers, block in parse_archive(data):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                revisit = headers["WARC-Type"] == "revisit"
                rows.append((_page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size,
                             headers["WARC-Payload-Digest"].removeprefix("sha1:"), headers["WARC-Type"],
                             _page(headers.get("WARC-Refers-To")),
                             None if revisit else payload.decode("utf-8")))
            yield pd.DataFrame(rows, columns=["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to", "payload"]).astype(
                {"page_id": "Int64", "refers_to": "Int64"})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records below ``path``; revisits have a null payload."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInPandas(_read, "page_id long, url string, payload_bytes long, payload_digest string, "
                                    "record_type string, refers_to long, payload string")
