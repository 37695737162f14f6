"""Writes, reads and deduplicates WARC archives.

Archives are folders of gzip files. Writing is a plain text sink: a record is its
header lines followed by its block, and the four characters that end a record are
the sink's line separator. Reading parses each file by the lengths its headers
state, so a payload may hold anything. Payloads stay where they are until copies
are known: only headers are grouped by digest.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.session import Outputs

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
RECORDS_PER_FILE = 5000  # a file is read by one task
BATCH_BYTES = 16 << 20

HEADERS = "record_id string, page_id bigint, record_type string, uri string, date string, payload_digest string, refers_to_record string, payload_bytes bigint"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of the bytes in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload.cast("binary"))
    letters = []
    for start in range(1, 41, 10):  # ten hexadecimal digits make eight base32 digits
        bits = F.conv(F.substring(digest, start, 10), 16, 10).cast("bigint")
        letters += [F.substring(F.lit(BASE32), (F.shiftright(bits, shift).bitwiseAND(31) + 1).cast("int"), F.lit(1)) for shift in range(35, -1, -5)]
    return F.concat(*letters)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing when the value is null. Line breaks in the value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as WARC files.

    records: the columns of ``HEADERS`` but ``payload_bytes``, and ``payload`` (text;
    null for revisits). ``page_id`` goes into a header of its own.
    """
    revisit = F.col("record_type") == "revisit"
    block = F.concat(F.lit(HTTP_HEAD), F.when(revisit, F.lit("")).otherwise(F.coalesce("payload", F.lit(""))))
    written = records.withColumn("block", block).select(F.concat(
        F.lit("WARC/1.0\r\n"), _field("WARC-Type", F.col("record_type")), _field("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        _field("WARC-Date", F.col("date")), _field("WARC-Target-URI", F.col("uri")), _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Refers-To", F.concat(F.lit("<"), "refers_to_record", F.lit(">"))), F.when(revisit, _field("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(F.lit("")),
        _field("Page-ID", F.col("page_id")), F.lit("Content-Type: application/http; msgtype=response\r\n"), _field("Content-Length", F.octet_length("block")),
        F.lit("\r\n"), "block").alias("value"))
    written.write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and payload of every record of one gzip file."""
    file = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 20)
    while version := file.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {version[:40]!r}")
        fields = {}
        while (line := file.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if len(block) < int(fields["content-length"]) or file.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {fields.get('warc-record-id')}")
        yield fields, block.partition(b"\r\n\r\n")[2]


def read_archive(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of an archive: the columns of ``HEADERS``, and ``payload`` if asked for.

    Payloads are checked against their digests; a damaged record fails the job.
    ``payload_bytes`` is null for revisits, which carry no payload.
    """

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("page_id", pa.int64()), ("record_type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                            ("payload_digest", pa.string()), ("refers_to_record", pa.string()), ("payload_bytes", pa.int64())] + [("payload", pa.string())] * with_payload)
        rows, size = [], 0
        for batch in batches:
            for archive in batch.column("content"):
                for fields, payload in parse_records(archive.as_py()):
                    get, revisit = fields.get, fields["warc-type"] == "revisit"
                    digest = get("warc-payload-digest", "").removeprefix("sha1:")
                    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                        raise ValueError(f"payload of {get('warc-record-id')} doesn't match its digest")
                    page = get("page-id")
                    refers = get("warc-refers-to")
                    rows.append((fields["warc-record-id"].strip("<>"), page and int(page), fields["warc-type"], get("warc-target-uri"), get("warc-date"), digest,
                                 refers and refers.strip("<>"), None if revisit else len(payload)) + ((payload.decode(),) if with_payload else ()))
                    size += len(payload) * with_payload + 200
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parsed, HEADERS + ", payload string" * with_payload)


def archive_pages(pages: DataFrame, path: str, date: datetime | None = None) -> None:
    """Write one response record per page, with its whole HTML as payload (null: empty).

    date: when the pages were fetched, now by default. Repeated rows become records of their own.
    """
    payload = F.coalesce("html", F.lit(""))
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    digested = pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"), sha1_base32(payload).alias("payload_digest"))
    unique = F.md5(F.concat_ws("|", "payload_digest", "page_id", F.monotonically_increasing_id()))
    uuid = F.regexp_replace(unique, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "urn:uuid:$1-$2-$3-$4-$5")
    write_archive(digested.select("*", uuid.alias("record_id"), F.lit("response").alias("record_type"), F.lit(when).alias("date"), F.lit(None).cast("string").alias("refers_to_record")), path)


def deduplicate(spark: SparkSession, archive: str, path: str, min_bytes: int = 0) -> None:
    """Rewrite an archive so that equal payloads of at least ``min_bytes`` are stored once.

    The record with the largest page id keeps the payload; the others become
    revisits with fresh headers that refer to it. Records without a page id come
    last; among equal ids the largest record id wins.
    """
    headers = read_archive(spark, archive, with_payload=False).where(F.col("payload_bytes") >= min_bytes)
    copies = headers.groupBy("payload_digest").agg(F.max(F.struct("page_id", "record_id")).alias("original"), F.count("*").alias("n")).where("n > 1")
    originals = Outputs(spark, "archive").write("originals", copies.select("payload_digest", F.col("original.record_id").alias("original")))
    records = read_archive(spark, archive).drop("refers_to_record").join(originals, "payload_digest", "left")
    revisit = F.col("original").isNotNull() & (F.col("original") != F.col("record_id"))
    write_archive(records.withColumns({"record_type": F.when(revisit, "revisit").otherwise("response"), "refers_to_record": F.when(revisit, F.col("original"))}), path)


def resolve(records: DataFrame) -> DataFrame:
    """One row per record with the size of its full payload; revisits take it from the response they refer to.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and
    ``refers_to`` (that response's page id, null for responses).
    """
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").select("page_id", "payload_digest", "record_type", "refers_to_record")
    originals = responses.select(F.col("record_id").alias("refers_to_record"), "payload_bytes", F.col("page_id").alias("refers_to"))
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return responses.withColumn("refers_to", F.lit(None).cast("bigint")).select(columns).unionByName(revisits.join(originals, "refers_to_record", "left").select(columns))
