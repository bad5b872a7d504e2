"""Write pages as WARC archives, and read archives back with segmented records reassembled.

All I/O uses Spark's built-in readers and writers, so any file system available to the cluster works and task
retries do not create duplicates. On read, only segments are shuffled: they are grouped by origin record,
regardless of which files contain them.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm.kernels import warc_format
from reeltally.llm.kernels.warc_format import CRLF, MEMBER_END, FramingError
from reeltally.llm.support.blocks import (
    BLOCK_BYTES,
    ROW_BYTES,
    arrow_schema,
    block_slices,
)
from reeltally.operators.skew import salted_join
from reeltally.sources import filesystem
from reeltally.sources.scratch import stage

# Maximum sizes of a WARC record segment and an HTTP payload chunk.
SEGMENT_BYTES = 16_384
CHUNK_BYTES = 4096
# Duplicates of a row are numbered in ranges of this size, so the work can be spread across tasks.
COPIES_PER_RUN = 100_000
# Maximum number of concurrent requests when renaming committed files.
MAX_CONCURRENT_RENAMES = 16

_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID_FIELD = "Page-ID"

# Maps output columns to the WARC header fields they are read from.
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_HEADER_SCHEMA = (
    ", ".join(f"{name} string" for name in ("file", *_HEADER_COLUMNS))
    + ", page_id bigint"
)
_SEGMENTS_SCHEMA = f"{_HEADER_SCHEMA}, origin string, number bigint, total_length bigint, block binary, fault string"
RECORDS_SCHEMA = f"{_HEADER_SCHEMA}, n_segments int, payload binary, payload_digest string, fault string"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    segment_bytes: int = SEGMENT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``*.warc.gz`` files in a new ``folder``.

    Each record is gzipped separately, as required by tools that index or seek within archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the lowest ``page_id`` is written as a
    response and the rest as revisit records. Null ids sort last, and ties are broken by ascending URL. Duplicate rows
    each get a record. A null ``html`` becomes an empty payload and a null ``url`` becomes ``about:blank``; whitespace
    and control characters in URLs are percent-encoded. Other columns are ignored, and empty input produces archives
    with no records.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_id = F.col("page_id").cast("bigint")
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    page = F.struct(
        page_id.isNull().alias("unnumbered"), page_id.alias("id"), url.alias("url")
    )
    rows = pages.select(
        page.alias("page"), F.sha1(payload).alias("digest"), payload.alias("payload")
    )
    is_small = F.length("payload") < min_revisit_bytes

    # Duplicate payloads are combined map-side before the shuffle, and revisit records need only the digest.
    large_rows = rows.filter(~is_small)
    first_copy = F.lit(1).cast("bigint").alias("copy")
    originals = large_rows.groupBy("digest").agg(
        F.min("page").alias("page"), F.first("payload").alias("payload"), first_copy
    )
    numbered = stage(_with_copy_number(large_rows.drop("payload")))
    joined = salted_join(
        numbered,
        numbered.groupBy("digest").agg(F.min("page").alias("original")),
        ["digest"],
    )
    revisits = joined.filter((F.col("page") != F.col("original")) | (F.col("copy") > 1))
    revisits = revisits.withColumn(
        "refers_to", _record_id(F.col("original"), first_copy)
    ).drop("original")
    records = originals.unionByName(revisits, allowMissingColumns=True)
    if min_revisit_bytes > 0:
        records = records.unionByName(
            _with_copy_number(rows.filter(is_small)), allowMissingColumns=True
        )

    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    record_id = _record_id(F.col("page"), F.col("copy")).alias("record_id")
    records = records.select(
        "payload", record_id, "page.id", "page.url", "digest", "refers_to"
    )
    formatted = records.mapInArrow(
        partial(_format_records, date, segment_bytes, chunk_bytes), "record binary"
    )
    # The text writer does not validate bytes, and its line separator supplies the last byte of each gzip member.
    formatted.select(F.col("record").cast("string")).write.text(
        folder, compression="none", lineSep=MEMBER_END.decode()
    )
    _add_archive_extensions(pages.sparkSession, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in ``folder``, returning one ``RECORDS_SCHEMA`` row per logical record.

    Segments are sorted, deduplicated and validated against their total length. ``payload`` is the de-chunked body
    for HTTP messages and the entire block for other records. ``payload_digest`` is computed from it. Both are null
    for revisit records.

    No records are dropped: truncation, a missing segment or a digest mismatch sets ``fault`` and leaves the payload
    null. ``*.gz`` files are streamed. All other files are read whole and must fit in executor memory.
    """
    path = F.col("_metadata.file_path").alias("file")
    read_options = {"recursiveFileLookup": "true"}
    lines = spark.read.text(
        folder, lineSep=CRLF.decode(), pathGlobFilter="*.gz", **read_options
    )
    binary_files = spark.read.load(folder, "binaryFile", **read_options).filter(
        ~F.col("_metadata.file_name").endswith(".gz")
    )
    fragments = lines.select(
        path, F.concat(F.col("value").cast("binary"), F.lit(CRLF)).alias("piece")
    )
    fragments = fragments.union(binary_files.select(path, "content"))
    record_schema = arrow_schema(RECORDS_SCHEMA)
    segment_schema = arrow_schema(_SEGMENTS_SCHEMA)

    def read_unsegmented(
        partition: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (_decode([row]) for row in _parse(partition) if not row["origin"]),
            record_schema,
            "payload",
        )

    def read_segments(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (row for row in _parse(partition) if row["origin"]), segment_schema, "block"
        )

    def reassemble(partition: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = (group.as_py() for batch in partition for group in batch["segments"])
        return _to_record_batches(map(_decode, groups), record_schema, "payload")

    grouped = fragments.mapInArrow(read_segments, _SEGMENTS_SCHEMA).groupBy("origin")
    grouped = grouped.agg(
        F.collect_set(F.struct(*segment_schema.names)).alias("segments")
    )
    return fragments.mapInArrow(read_unsegmented, RECORDS_SCHEMA).union(
        grouped.mapInArrow(reassemble, RECORDS_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Iterable[str] = ("payload", "payload_digest")
) -> DataFrame:
    """Fill each revisit's ``inherited_cols`` from its response, and add the response's page id as ``refers_to``.

    A revisit whose response is missing or invalid gets a ``fault``. ``records`` is materialized first, so drop or
    summarize ``payload`` beforehand unless it is needed.
    """
    records, inherited_cols = stage(records), list(inherited_cols)
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    valid_by_id = records.filter(~is_revisit & F.col("fault").isNull()).groupBy(
        F.col("record_id").alias("refers_to_record")
    )
    responses = valid_by_id.agg(
        F.min(F.struct("page_id", *inherited_cols)).alias("_response")
    )
    joined = salted_join(
        records.filter(is_revisit), responses, ["refers_to_record"], "left"
    )
    response = F.col("_response")
    fault = F.coalesce(
        "fault", F.when(response.isNull(), "the revisited record is missing or faulty")
    )
    resolved = joined.withColumns({name: response[name] for name in inherited_cols})
    resolved = resolved.withColumns(
        {"refers_to": response["page_id"], "fault": fault}
    ).drop("_response")
    return (
        records.filter(~is_revisit)
        .withColumn("refers_to", F.lit(None).cast("bigint"))
        .unionByName(resolved)
    )


def _add_archive_extensions(spark: SparkSession, folder: str) -> None:
    """Rename the committed ``.txt`` files to ``.warc.gz`` so that readers recognize them as archives."""

    def rename(name: str) -> None:
        filesystem.rename(
            spark, f"{folder}/{name}", f"{folder}/{name.removesuffix('.txt')}.warc.gz"
        )

    with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename,
                (
                    name
                    for name in filesystem.list_names(spark, folder)
                    if name.endswith(".txt")
                ),
            )
        )


def _with_copy_number(rows: DataFrame) -> DataFrame:
    """Add ``copy``, a 1-based row number within each group of identical rows."""
    counts = rows.groupBy(*rows.columns).count()
    start = F.col("start")
    ranges = counts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "count", F.lit(COPIES_PER_RUN)))
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rebalanced = ranges.filter(start == 1).union(
        ranges.filter(start > 1).repartition(num_partitions, "digest", "start")
    )
    copy_numbers = F.sequence(start, F.least(start + COPIES_PER_RUN - 1, "count"))
    return rebalanced.select(*rows.columns, F.explode(copy_numbers).alias("copy"))


def _record_id(page: Column, copy_number: Column) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across task retries."""
    name_hash = F.md5(
        F.to_json(F.struct(page.alias("page"), "digest", copy_number.alias("copy")))
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_records(
    date: str, segment_bytes: int, chunk_bytes: int, partition: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in partition:
        for row_slice in block_slices(batch["payload"]):
            pages = batch[row_slice].to_pylist()
            records = (
                record
                for page in pages
                for record in _format_page(page, date, segment_bytes, chunk_bytes)
            )
            gzip_members = [
                warc_format.compress_record(record).removesuffix(MEMBER_END)
                for record in records
            ]
            yield pa.record_batch({"record": pa.array(gzip_members, pa.binary())})


def _format_page(
    page: dict, date: str, segment_bytes: int, chunk_bytes: int
) -> Iterator[bytes]:
    common_fields = {
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"]
        ),
    }
    fields = {
        "WARC-Type": "revisit" if page["refers_to"] else "response",
        "WARC-Record-ID": page["record_id"],
        **common_fields,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['digest'])).decode()}",
        _PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if page["refers_to"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": page["refers_to"],
        }
        yield warc_format.format_record(fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + warc_format.encode_chunks(page["payload"], chunk_bytes)
    offsets = range(0, len(block), segment_bytes)
    fields["WARC-Segment-Number"] = 1 if len(offsets) > 1 else None
    yield warc_format.format_record(fields, block[:segment_bytes])
    for segment_number, offset in enumerate(offsets[1:], 2):
        fields = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{page['record_id'][:-1]}#{segment_number}>",
            **common_fields,
            "WARC-Segment-Origin-ID": page["record_id"],
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if segment_number == len(offsets) else None
            ),
        }
        yield warc_format.format_record(fields, block[offset : offset + segment_bytes])


def _parse(partition: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Parse a partition's physical records. Files are never split across tasks, so fragments arrive in order."""
    fragments = (
        row
        for batch in partition
        for row in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns))
    )
    for file, rows in groupby(fragments, itemgetter(0)):
        for fields, block, fault in warc_format.parse_records(map(itemgetter(1), rows)):
            row = {
                column: fields.get(field) for column, field in _HEADER_COLUMNS.items()
            }
            is_segmented = "warc-segment-number" in fields
            yield row | {
                "file": file,
                "page_id": warc_format.parse_integer(
                    fields.get(_PAGE_ID_FIELD.lower())
                ),
                "origin": fields.get(
                    "warc-segment-origin-id", row["record_id"] if is_segmented else None
                ),
                "number": warc_format.parse_integer(fields.get("warc-segment-number")),
                "total_length": warc_format.parse_integer(
                    fields.get("warc-segment-total-length")
                ),
                "block": block,
                "fault": fault,
            }


def _decode(segments: list[dict]) -> dict:
    """Reassemble ``segments`` into a logical record with its payload, or a ``fault`` if it is invalid."""
    segments = sorted(
        segments, key=lambda segment: (segment["number"] or 0, segment["file"])
    )
    segments = list(
        {
            itemgetter("number", "total_length", "block")(segment): segment
            for segment in segments
        }.values()
    )
    record = segments[0] | {"n_segments": len(segments)}
    try:
        block = _join_segments(segments)
        if record["record_type"] == "revisit":
            return record
        is_http = (record["content_type"] or "").lower().startswith("application/http")
        payload = warc_format.http_payload(block) if is_http else block
        digest = warc_format.payload_digest(payload)
        declared_digest = (record["declared_digest"] or "").upper()
        if (
            re.fullmatch("SHA1:[A-Z2-7]{32}", declared_digest)
            and declared_digest != f"SHA1:{digest}"
        ):
            raise FramingError("payload does not match its digest")
    except FramingError as exc:
        return record | {"fault": str(exc)}
    return record | {"payload": payload, "payload_digest": digest}


def _join_segments(segments: list[dict]) -> bytes:
    for segment in segments:
        if segment["fault"]:
            raise FramingError(segment["fault"])
    block = b"".join(segment["block"] for segment in segments)
    if segments[0]["origin"]:
        if [segment["number"] for segment in segments] != list(
            range(1, len(segments) + 1)
        ):
            raise FramingError("segments are missing or in conflict")
        if segments[-1]["total_length"] is None:
            raise FramingError("the last segment is missing")
        if segments[-1]["total_length"] != len(block):
            raise FramingError("segments do not add up to their total length")
    return block


def _to_record_batches(
    rows: Iterable[dict], schema: pa.Schema, binary_col: str
) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row.get(binary_col) or b"") + ROW_BYTES
        if batch_bytes >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, batch_bytes = [], 0
    if batch:
        yield pa.RecordBatch.from_pylist(batch, schema)
