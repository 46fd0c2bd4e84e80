"""Write web pages to WARC archives and read them back, reassembling segmented records.

A large record is stored as a first segment plus ``continuation`` records, which may appear in any
file and in any order. The reader groups them by origin id, sorts them by segment number and
validates the total length before decoding the chunked transfer encoding, because chunks can span
segments. Unsegmented records are decoded map-side, without a shuffle.

All file I/O goes through Spark, so any file system works and task retries leave no partial output.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from casewright.llm import warc_format
from casewright.llm.arrays import iter_text_chunks
from casewright.llm.frames import (
    IntermediateTables,
    saved,
    shuffles_released,
    sanitize_text,
)
from casewright.sources.filesystem import FileSystem

_HTTP_RESPONSE = "application/http; msgtype=response"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    b"Transfer-Encoding: chunked\r\n\r\n"
)
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps each string column to the WARC header field it is read from.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": "warc-page-id",
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_DECODED_SCHEMA = pa.schema(
    {
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "problem": pa.string(),
    }
)
_STORED_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("file", *_FIELDS, "stated_digest")]
    + [("block", pa.binary()), *_DECODED_SCHEMA]
)
_RECORD_COLUMNS = ["file", *list(_FIELDS)[:7], "stated_digest"]
_BATCH_BYTES = 4 << 20


@dataclass(frozen=True)
class ArchiveLayout:
    """Layout options for writing archives. Each segment counts towards ``records_per_file``."""

    revisit_from_bytes: int = 1000
    segment_bytes: int = 16 << 10
    chunk_bytes: int = 4 << 10
    records_per_file: int = 20_000

    def __post_init__(self) -> None:
        if min(self.segment_bytes, self.chunk_bytes, self.records_per_file) < 1:
            raise ValueError("segments, chunks and files cannot be empty")


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(parts))}>"


def _build_page_records(
    page: dict, layout: ArchiveLayout, captured_at: str
) -> Iterator[bytes]:
    digest = page["digest"]
    original_page_id = page["original"]
    record_id = _record_id(
        page["page_id"], digest, page["url"] if page["page_id"] is None else None
    )
    common_fields = {"WARC-Date": captured_at, "WARC-Target-URI": page["url"]}
    fields = {
        "WARC-Type": "response" if original_page_id is None else "revisit",
        "WARC-Record-ID": record_id,
        **common_fields,
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": warc_format.format_digest(digest),
        "Content-Type": _HTTP_RESPONSE,
    }
    if original_page_id is not None:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_page_id, digest, None)
        yield warc_format.format_record(fields, _HTTP_HEADER)
        return
    block = _HTTP_HEADER + warc_format.encode_chunked(
        page["payload"], layout.chunk_bytes
    )
    offsets = range(0, len(block), layout.segment_bytes)
    for segment_number, offset in enumerate(offsets, 1):
        if segment_number > 1:
            fields = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_fields,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Total-Length": (
                    len(block) if segment_number == len(offsets) else None
                ),
            }
        fields["WARC-Segment-Number"] = segment_number if len(offsets) > 1 else None
        yield warc_format.format_record(
            fields, block[offset : offset + layout.segment_bytes]
        )


def _compress_record(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as the line separator.

    That byte is the most significant byte of the uncompressed length, so it is zero for records
    under 16 MiB. Larger records are followed by an empty gzip member, which does end in zero.
    """
    member = zlib.compress(record, 3, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def write_warc(
    pages: DataFrame,
    path: str,
    layout: ArchiveLayout = ArchiveLayout(),
    captured_at: datetime | None = None,
) -> None:
    """Write ``page_id``, ``url`` and ``html`` to a new directory of ``.warc.gz`` files.

    Identical payloads of at least ``layout.revisit_from_bytes`` are deduplicated: the page with the
    largest id is written as a response and the others as revisit records that refer to it.

    Null html is written as an empty payload, and a null id or url omits that field. A revisit never
    refers to a page without an id. Rows tied for the largest id are all written as responses, and
    duplicate rows are written again under the same record id. Empty input produces a directory with
    no records. Other columns are ignored.
    """
    spark = pages.sparkSession
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialize_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["payload"], _BATCH_BYTES):
                page_rows = batch[chunk].to_pylist()
                records = (
                    record
                    for page in page_rows
                    for record in _build_page_records(page, layout, warc_date)
                )
                yield pa.record_batch(
                    [pa.array(map(_compress_record, records), pa.binary())], ["line"]
                )

    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    with IntermediateTables(
        spark, "warc-originals"
    ) as intermediates, shuffles_released(spark):
        originals = intermediates.save(
            payloads.where(F.length("payload") >= layout.revisit_from_bytes)
            .groupBy("digest")
            .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
            .where("copies > 1")
            .drop("copies")
        )
        lines = (
            payloads.join(originals, "digest", "left")
            .withColumn("original", F.nullif("original", "page_id"))
            .mapInArrow(serialize_pages, "line binary")
        )
        writer = lines.select(F.col("line").cast("string")).write
        writer.option("maxRecordsPerFile", layout.records_per_file).text(
            path, "none", "\0"
        )
    FileSystem(spark, path).change_extension(path, ".txt", ".warc.gz")


def _decode_block(block: bytes, content_type: str | None) -> dict:
    try:
        payload = warc_format.extract_payload(block, content_type)
    except warc_format.FormatError as error:
        return {"problem": str(error)}
    digest = hashlib.sha1(payload).hexdigest()
    return {"payload": payload, "payload_bytes": len(payload), "payload_digest": digest}


def _iter_stored_records(file_path: str, archive: bytes) -> Iterator[dict]:
    """Yield decoded unsegmented records, raw segments, and an error row if the file is corrupt."""
    try:
        for fields, block in warc_format.parse_records(archive):
            row = {column: fields.get(field) for column, field in _FIELDS.items()}
            row["file"] = file_path
            row["stated_digest"] = warc_format.parse_digest(
                fields.get("warc-payload-digest")
            )
            if row["segment"] is not None:
                row["block"] = block
            elif row["record_type"] != "revisit":
                row |= _decode_block(block, row["content_type"])
            yield row
    except warc_format.FormatError as error:
        yield {"file": file_path, "problem": str(error)}


def _batch_rows(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("block") or row.get("payload") or b"") + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _STORED_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _STORED_SCHEMA)


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file_path, content in zip(batch["path"], batch["content"]):
            yield from _batch_rows(
                _iter_stored_records(file_path.as_py(), content.as_py())
            )


def _decode_blocks(blocks: pa.Array, content_types: pa.Array) -> pa.Array:
    decoded = [
        _decode_block(block.as_py(), content_type.as_py()) if block.is_valid else {}
        for block, content_type in zip(blocks, content_types)
    ]
    return pa.array(decoded, pa.struct(_DECODED_SCHEMA))


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Reassemble segments into one row per first segment or group of orphaned continuations."""
    segment_struct = F.struct(
        F.col("segment").try_cast("long").alias("number"), "block"
    )
    is_continuation = F.col("record_type").eqNullSafe("continuation")
    continuations = (
        segments.where(is_continuation)
        .groupBy(F.col("origin_id").alias("record_id"))
        .agg(
            F.sort_array(F.collect_set(segment_struct)).alias("rest"),
            F.max(F.col("total_length").try_cast("long")).alias("stated_length"),
        )
    )
    first_segments = segments.where(~is_continuation).select(
        *_RECORD_COLUMNS, segment_struct.alias("first")
    )
    all_segments = F.concat(F.array("first"), F.coalesce("rest", F.array()))
    full_block = F.array_join(F.col("parts.block").cast("array<string>"), "").cast(
        "binary"
    )
    is_contiguous = F.col("parts.number") == F.sequence(
        F.lit(1).cast("long"), F.size("parts")
    )
    segment_error = (
        F.when(F.col("first").isNull(), "no_first_segment")
        .when(~is_contiguous | F.col("stated_length").isNull(), "missing_segment")
        .when(F.length("whole") != F.col("stated_length"), "wrong_total_length")
    )
    decode_udf = F.arrow_udf(_decode_blocks, from_arrow_schema(_DECODED_SCHEMA))
    return (
        first_segments.join(continuations, "record_id", "full")
        .withColumn("parts", all_segments)
        .withColumn("whole", full_block)
        .withColumn("fault", segment_error)
        .withColumn(
            "decoded",
            decode_udf(F.when(F.isnull("fault"), F.col("whole")), "content_type"),
        )
        .select(
            *_RECORD_COLUMNS,
            F.size(F.array_compact("parts")).alias("segments"),
            *[f"decoded.{name}" for name in _DECODED_SCHEMA.names[:-1]],
            F.coalesce("fault", "decoded.problem").alias("problem"),
        )
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under ``path`` into one row per logical record.

    Each row has the record's header fields, its ``segments`` count, and its ``payload``,
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1). Revisits have only their declared digest.

    Corrupt data never fails the job and is reported in ``problem`` as ``no_first_segment``,
    ``missing_segment``, ``wrong_total_length``, ``bad_http_header``, ``bad_chunks`` or
    ``wrong_digest``. A partially readable file yields the records before the error, plus a row with
    ``not_a_record``, ``cut_off`` or ``bad_compression``. Duplicate records are kept, but duplicate
    continuations are dropped. Each file is read by a single task and must be under 2 GB.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )
    raw_records = saved(
        files.select("path", "content").mapInArrow(
            _parse_files, from_arrow_schema(_STORED_SCHEMA)
        ),
        "warc-records",
    )
    unsegmented = raw_records.where(F.isnull("segment")).select(
        *_RECORD_COLUMNS, F.lit(1).alias("segments"), *_DECODED_SCHEMA.names
    )
    records = unsegmented.unionByName(
        _reassemble_segments(raw_records.where(F.isnotnull("segment")))
    )
    digest_error = F.when(
        F.col("stated_digest") != F.col("payload_digest"), "wrong_digest"
    )
    return records.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "captured_at": F.col("captured_at").try_cast("timestamp"),
            "payload_digest": F.coalesce("payload_digest", "stated_digest"),
            "problem": F.coalesce("problem", digest_error),
        }
    ).drop("stated_digest")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join revisits to their responses to fill in ``payload_bytes`` and ``refers_to`` (page id).

    A revisit with no matching valid response has ``problem`` set to ``no_response``.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = saved(
        records.where(~is_revisit & F.isnull("problem"))
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(
            F.max("page_id").alias("refers_to"),
            F.max("payload_bytes").alias("full_bytes"),
        ),
        "warc-responses",
    )
    unresolved_error = F.when(F.isnull("full_bytes"), "no_response")
    revisits = (
        records.where(is_revisit)
        .join(responses, "refers_to_record", "left")
        .withColumns(
            {
                "payload_bytes": F.col("full_bytes"),
                "problem": F.coalesce("problem", unresolved_error),
            }
        )
        .drop("full_bytes")
    )
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)
