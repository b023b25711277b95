"""Read and write web pages as dictionary-compressed WARC archives.

Records are compressed independently, so the compressor cannot exploit markup shared across pages.
To compensate, a Zstandard dictionary is trained on a sample of the records and embedded in every
archive.
"""

import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pricetide.llm import warc_format
from pricetide.llm.batches import MAX_SLICE_BYTES, iter_slices
from pricetide.llm.documents import MAX_BROADCAST_BYTES
from pricetide.llm.scratch import Scratch, materialize
from pricetide.llm.skew import salted_join
from pricetide.operators.joins import broadcast_if_small

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 16 * 2**20
COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 * 2**10
SAMPLE_RECORDS = 1000
SAMPLE_RECORD_BYTES = 32 * 2**10
MIN_SAMPLE_RECORDS = 64
UNKNOWN_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)

RECORD_FIELDS = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per (page_id, url, html) row to ``output_dir``, which must not exist yet.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    page_id becomes a response record and the rest become revisit records. Null ids sort lowest, and
    the larger url breaks ties. A null html is written as an empty payload. Invalid URL characters
    are percent-encoded. Duplicate rows produce duplicate records with the same id. Other columns
    are ignored, and empty input produces no records. Records are dated ``captured_at``, which
    defaults to the current time.

    Archives roll over once they reach ``archive_bytes``. They are stored with Spark's text writer,
    so any file system works and failed or re-executed tasks leave no partial or extra files. The
    files are named ``part-*.txt`` but contain ``.warc.zst`` data.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    pages = pages.select(
        "page_id", make_valid_utf8("url").alias("url"), payload.alias("payload")
    )
    dictionary = _train_dictionary(pages, date)

    pages = pages.withColumn("page", _payload_hash())
    records = pages.join(_find_revisits(pages, min_revisit_bytes), "page", "left")
    records = records.select(
        "page", "original", "payload", F.sha1("payload").alias("sha1")
    )
    archives = records.mapInArrow(
        partial(_build_archives, dictionary, date, archive_bytes), "content binary"
    )
    writer = archives.select(col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep="\n")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archives in ``input_dir`` as one row per record, with schema ``RECORD_FIELDS``.

    Revisit records have a null payload; ``refers_to_record`` identifies the record that stores it.
    """
    files = spark.read.format("binaryFile").load(input_dir).select("path", "content")
    return files.mapInArrow(_parse_archives, from_arrow_schema(RECORD_FIELDS))


def describe_payloads(records: DataFrame) -> DataFrame:
    """Return page_id, payload_bytes, payload_digest (SHA-1), record_type and refers_to (page_id).

    Size and digest are computed from the stored payload. Revisit records take them from the
    referenced response, or get nulls if that response is missing from ``records``.
    """
    payload_stats = records.select(
        coalesce("refers_to_record", "record_id").alias("response"),
        xxhash64("archive", "offset").alias("place"),
        "page_id",
        "record_type",
        length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    payload_stats = materialize(payload_stats, "records")
    is_revisit = col("record_type") == "revisit"
    responses = payload_stats.where(~is_revisit)
    originals = responses.select(
        "response", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = payload_stats.where(is_revisit).drop("payload_bytes", "payload_digest")
    revisits = salted_join(
        revisits, originals.distinct(), ["response"], "place", "left"
    )
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _payload_hash() -> Column:
    """Build the (page_id, url, sha256) key. Uses SHA-256 as SHA-1 collisions can be crafted."""
    return struct("page_id", "url", sha2("payload", 256).alias("sha256"))


def _find_revisits(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return (page, original) for pages that duplicate another, without shuffling payloads."""
    with Scratch(pages.sparkSession) as scratch:
        candidates = pages.where(length("payload") >= min_bytes).select(
            "page", "page.sha256"
        )
        candidates = scratch.save(candidates.distinct())
        originals = candidates.groupBy("sha256").agg(
            F.max("page").alias("original"), count("*").alias("copies")
        )
        originals = originals.where(col("copies") > 1).drop("copies")
        revisits = salted_join(
            candidates, originals, ["sha256"], spread_by="page"
        ).drop("sha256")
        return broadcast_if_small(
            revisits.where("page != original"), MAX_BROADCAST_BYTES
        )


def _train_dictionary(pages: DataFrame, date: str) -> bytes:
    """Train on up to ``SAMPLE_RECORDS`` records, truncating payloads to ``SAMPLE_RECORD_BYTES``.

    Training fails with too few records, so small samples are padded with empty-page records.
    """
    sample = (
        pages.sample(min(1.0, SAMPLE_RECORDS / max(1, pages.count())), seed=0)
        .withColumn("payload", substring("payload", 1, SAMPLE_RECORD_BYTES))
        .select(
            _payload_hash().alias("page"), "payload", F.sha1("payload").alias("sha1")
        )
        .orderBy("sha1")
        .limit(SAMPLE_RECORDS)
    )
    records = [
        _serialize_record(date, original=None, **row)
        for row in sample.toArrow().to_pylist()
    ]
    for page_id in range(len(records), MIN_SAMPLE_RECORDS):
        records.append(
            _serialize_record(date, {"page_id": page_id, "url": None}, None, b"", "")
        )
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=256, d=8).as_bytes()


def _serialize_record(
    date: str, page: dict, original: dict | None, payload: bytes, sha1: str
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(page, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": f"sha1:{sha1}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        headers["Page-ID"] = page["page_id"]
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    http_headers = HTTP_HEAD % len(payload) + warc_format.BLANK_LINE
    return warc_format.serialize(
        headers, http_headers if original else http_headers + payload
    )


def _record_id(page: dict, date: str) -> str:
    """Derive the id from content so a revisit can reference a record written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii([*page.values(), date])).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"], safe=punctuation) if page["url"] else UNKNOWN_URL


def _build_archives(
    dictionary: bytes, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compress records into archives and yield one row per archive.

    The text writer appends a newline to every row. Each archive therefore ends with the header of
    a one-byte skippable frame, and the newline becomes that frame's content.
    """
    compressor = warc_format.create_compressor(dictionary, COMPRESSION_LEVEL)
    compressed_dict = zstandard.compress(dictionary)
    header = warc_format.skippable_frame(
        warc_format.DICTIONARY_FRAME_MAGIC, compressed_dict
    )
    trailer = warc_format.skippable_frame(warc_format.SKIPPABLE_FRAME_MAGIC, b"\n")[:-1]

    def build_archive_batch(frames: bytearray) -> pa.RecordBatch:
        return pa.record_batch({"content": [b"".join([header, frames, trailer])]})

    frames = bytearray()
    for batch in batches:
        for row_slice in iter_slices(batch["payload"]):
            for row in batch[row_slice].to_pylist():
                frames += compressor.compress(_serialize_record(date, **row))
                if len(frames) >= archive_bytes:
                    yield build_archive_batch(frames)
                    frames.clear()
    if frames:
        yield build_archive_batch(frames)


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for record in warc_format.parse_archive(memoryview(content.as_buffer())):
                rows.append(_record_to_row(path, record))
                if (
                    n_bytes := n_bytes + len(record.block) + len(path)
                ) >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)
                    rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_FIELDS)


def _record_to_row(path: str, record: warc_format.Record) -> dict:
    headers, payload = record.headers, record.block
    if headers.get("content-type", "").startswith("application/http"):
        payload = payload.partition(warc_format.BLANK_LINE)[2]
    url = headers.get("warc-target-uri")
    return {
        "archive": path,
        "offset": record.offset,
        "record_id": headers["warc-record-id"],
        "record_type": headers["warc-type"],
        "page_id": int(headers["page-id"]) if "page-id" in headers else None,
        "url": None if url == UNKNOWN_URL else url,
        "date": headers["warc-date"],
        "refers_to_record": headers.get("warc-refers-to"),
        "payload": None if headers["warc-type"] == "revisit" else payload,
    }
