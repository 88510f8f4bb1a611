"""Web archives (WARC) of crawled pages, with repeated payloads stored once.

Headers are grouped by payload digest, so that only digests and ids decide
which record is the original. The others become revisit records that refer to
it and carry no payload. Reading an archive back joins them to their original
again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omnicx.llm.frames import stored
from omnicx.sources.tables import work_dir

MIN_REVISIT_BYTES = 100
END = "\r\n\r\n"
_LENGTH = re.compile(rb"\r\nContent-Length: (\d+)")
_FIELDS = {"page_id": re.compile(rb"\r\nWARC-Record-ID: <urn:page:(-?\d+)>"),
           "record_type": re.compile(rb"\r\nWARC-Type: (\w+)"),
           "refers_to": re.compile(rb"\r\nWARC-Refers-To: <urn:page:(-?\d+)>"),
           "url": re.compile(rb"\r\nWARC-Target-URI: ([^\r]*)"),
           "digest": re.compile(rb"\r\nWARC-Payload-Digest: sha256:(\w+)")}


def _line(name: str, value: Column) -> Column:
    """A header line, left out if the value is null."""
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), value), F.lit(""))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES, date: dt.datetime | None = None,
                   id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write a WARC record for each row of `pages` to gzipped files in the new folder `folder`.

    Of records with equal payloads of at least `min_bytes` bytes, the one with
    the smallest id is the response and the others revisit it. A null payload
    is empty. Line breaks in a URL become %0D and %0A; a null URL leaves its
    header out. Rows without an id are responses without a record id.
    """
    payload = F.coalesce(pages[payload_col].cast("string"), F.lit(""))
    rows = pages.select(pages[id_col].cast("long").alias("page_id"), pages[url_col].cast("string").alias("url"),
                        payload.alias("payload"), F.octet_length(payload).alias("bytes"), F.sha2(payload, 256).alias("digest"))
    repeated = (rows.where((F.col("bytes") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("digest")
                .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").select("digest", "original"))
    resolved = rows.join(repeated, "digest", "left").withColumn("revisit", F.coalesce(F.expr("page_id <> original"), F.lit(False)))
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    record = F.concat(
        F.lit("WARC/1.1"), _line("WARC-Type", F.when(F.col("revisit"), "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn("page_id")), _line("WARC-Date", F.lit(when)), _line("WARC-Target-URI", url),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _line("WARC-Refers-To", F.when(F.col("revisit"), urn("original"))),
        _line("Content-Type", F.lit("text/html; charset=utf-8")),
        _line("Content-Length", F.when(F.col("revisit"), 0).otherwise(F.col("bytes")).cast("string")), F.lit(END),
        F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    resolved.select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(folder)


def _records(data: bytes) -> Iterator[tuple[bytes, bytes]]:
    """(header, payload) of each record of an unpacked archive."""
    at = 0
    while at < len(data):
        body = data.index(b"\r\n\r\n", at) + 4
        header = data[at:body]
        end = body + int(_LENGTH.search(header)[1])
        yield header, data[body:end]
        at = end + 4


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, record_type, refers_to, payload_bytes, payload_digest of every record stored in `folder`.

    Sizes and digests of responses come from the payloads as read; those of a
    revisit from the original that it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows: dict[str, list] = {k: [] for k in (*_FIELDS, "bytes")}
                for header, payload in _records(zlib.decompress(content.as_py(), 47)):
                    found = {k: (m := p.search(header)) and m[1].decode() for k, p in _FIELDS.items()}
                    if found["record_type"] == "response":
                        found["digest"] = hashlib.sha256(payload).hexdigest()
                    for k, v in (found | {"bytes": len(payload)}).items():
                        rows[k].append(int(v) if v is not None and k in ("page_id", "refers_to") else v)
                yield pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64() if k in ("page_id", "refers_to", "bytes") else pa.string())
                                                  for k, v in rows.items()})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).select("content")
    records = stored(files.mapInArrow(run, "page_id long, record_type string, refers_to long, url string, digest string, bytes long"),
                     "warc-records")
    originals = (records.where("record_type = 'response'")
                 .select(F.col("page_id").alias("refers_to"), F.col("bytes").alias("original_bytes"), F.col("digest").alias("original_digest")))
    revisits = records.where("record_type = 'revisit'").join(originals, "refers_to")
    columns = ["page_id", "url", "record_type", "refers_to"]
    return (records.where("record_type = 'response'").select(*columns, F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"))
            .union(revisits.select(*columns, "original_bytes", "original_digest")))


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive `pages` in a new shared folder and return what the archives hold."""
    folder = f"{work_dir(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    write_archives(pages, folder)
    return read_archives(pages.sparkSession, folder)
