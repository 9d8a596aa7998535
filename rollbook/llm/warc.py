"""Write web pages to WARC archives, and read archives whose records may be split across files."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.llm.tasks import CHUNK_BYTES, map_chunks, map_text_column, ship_package
from rollbook.llm.warc_records import (
    PAGE_ID_FIELD,
    parse_http_payload,
    build_page_records,
    read_records,
)
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize
from rollbook.sources.folders import Folder

_TEXT_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "stated_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
}
_NUMBER_FIELDS = {
    "page_id": PAGE_ID_FIELD.lower(),
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}
_PARSED_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["archive", "problem", *_TEXT_FIELDS], pa.string()),
        **dict.fromkeys(_NUMBER_FIELDS, pa.int64()),
        "is_http": pa.bool_(),
        "payload": pa.binary(),
    }
)
_HEADER_COLUMNS = (
    "archive",
    "record_type",
    "page_id",
    "url",
    "refers_to_record",
    "stated_digest",
)

_MAX_SEGMENT_BYTES = 8 * 1024**2


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime,
    *,
    segment_bytes: int = 16 * 1024,
    archive_bytes: int = 128 * 1024**2,
    min_revisit_bytes: int = 100,
) -> None:
    """Write a record for each row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in a new folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest id gets a response record and the
    others get revisit records. Responses over ``segment_bytes`` are split into continuation records, and each
    file's blocks total at most ``archive_bytes``. Null html becomes an empty payload and a missing url ``about:blank``.
    Duplicate rows are all written, and a row with a null id is always a response. Other columns are
    ignored, and empty input writes no records.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(
            f"Segments must have between 1 and {_MAX_SEGMENT_BYTES} bytes."
        )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page_id = F.col("page_id").cast("long")
    pages = pages.select(
        page_id,
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    by_digest = pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest")
    id_ranges = by_digest.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("last")
    )
    with_originals = lookup_join(
        pages,
        materialize(id_ranges.where("first < last").drop("last")),
        ["digest"],
        "left",
    )
    with_originals = with_originals.select(
        "page_id", "url", "payload", F.when(F.col("first") < page_id, F.col("first"))
    )
    warc_date = crawled_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def build_gzip_members(batch: pa.RecordBatch) -> pa.RecordBatch:
        page_rows = zip(*(column.to_pylist() for column in batch.columns))
        records = (
            record
            for page in page_rows
            for record in build_page_records(*page, warc_date, segment_bytes)
        )
        return pa.record_batch(
            {"member": pa.array(map(_gzip_line, records), pa.binary())}
        )

    # Spark's text writer writes bytes unchanged to any file system, and commits a task's files only once.
    lines = map_chunks(
        with_originals.toDF("page_id", "url", "payload", "original"),
        "payload",
        build_gzip_members,
        "member BINARY",
    )
    writer = lines.select(F.col("member").cast("string")).write
    writer.option("maxRecordsPerFile", max(archive_bytes // segment_bytes, 1)).text(
        folder, "none", "\0"
    )
    output_folder = Folder(pages.sparkSession, folder)
    for name in output_folder.find("part-*.txt"):
        output_folder.rename(name, f"{name.removesuffix('.txt')}.warc.gz")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files into one row per logical record, with its ``payload``.

    Segments are grouped by origin across files, ordered by number and validated against their total length;
    unsegmented records are not shuffled. Chunked transfer encoding is decoded. The payload is null for revisits
    and records with a ``problem``: ``missing_segment``, ``conflicting_segments``, ``wrong_length``, ``broken_framing``
    or ``wrong_digest``. The unreadable remainder of a file yields one ``damaged_archive`` row. Records are
    not deduplicated. Each file must fit in task memory, as must each record together
    with the headers of all its duplicates.
    """
    ship_package(spark)
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(folder)
    )
    # Scanning twice is cheaper than caching or shuffling all the unsegmented records.
    unsegmented, segments = (
        files.select("path", "content").mapInArrow(
            partial(_parse_archives, segmented), from_arrow_schema(_PARSED_SCHEMA)
        )
        for segmented in (False, True)
    )
    unsegmented = unsegmented.select(
        "record_id",
        *_HEADER_COLUMNS,
        F.lit(1).alias("n_segments"),
        "payload",
        "problem",
    )
    records = unsegmented.unionByName(_reassemble_segments(segments))

    expected_digest = F.lower(
        F.regexp_extract("stated_digest", r"(?i)^sha-?256:([0-9a-f]{64})$", 1)
    )
    problem = F.coalesce(
        "problem",
        F.when(
            F.col("payload").isNull() & (F.col("record_type") != "revisit"),
            "broken_framing",
        ),
        F.when(
            (expected_digest != "") & (expected_digest != F.col("payload_digest")),
            "wrong_digest",
        ),
    )
    validated = records.withColumn("payload_digest", F.sha2("payload", 256)).withColumn(
        "problem", problem
    )
    return validated.withColumn(
        "payload", F.when(F.col("problem").isNull(), F.col("payload"))
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return metadata for ``read_archives`` records, including the actual ``payload_bytes`` and ``payload_digest``.

    A revisit inherits both from the response whose page it ``refers_to``, or is flagged as ``no_original``.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload"
        )
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    inherited_columns = ("payload_bytes", "payload_digest")
    originals = metadata.where(F.col("payload_bytes").isNotNull()).select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        *inherited_columns,
    )
    revisits = lookup_join(
        metadata.where(is_revisit).drop(*inherited_columns),
        originals.dropDuplicates(["refers_to_record"]),
        ["refers_to_record"],
        "left",
        sized_like=metadata,
    )
    problem = F.coalesce(
        "problem", F.when(F.col("payload_bytes").isNull(), "no_original")
    )
    return metadata.where(~is_revisit).unionByName(
        revisits.withColumn("problem", problem), allowMissingColumns=True
    )


def _gzip_line(record: bytes) -> bytes:
    """Compress a record into a gzip member, omitting the trailing zero byte that the writer adds as a line separator."""
    member = gzip.compress(record, compresslevel=1, mtime=0)
    # The last byte is the high byte of the record length. If it is nonzero (16 MiB or more), append an empty member.
    return (member + gzip.compress(b"", mtime=0) if member[-1] else member)[:-1]


def _parse_archives(
    segmented: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for row in _rows(content.as_py(), segmented):
                rows.append({**row, "archive": path.as_py()})
                if (
                    buffered_bytes := buffered_bytes
                    + len(row.get("payload") or b"")
                    + 1024
                ) >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def _rows(archive: bytes, segmented: bool) -> Iterator[dict]:
    """Yield segments with their raw blocks if ``segmented``, otherwise unsegmented records with their payloads."""
    try:
        for fields, block in read_records(archive):
            numeric_fields = {
                column: _parse_long(fields.get(name, ""))
                for column, name in _NUMBER_FIELDS.items()
            }
            if segmented != (numeric_fields["segment"] is not None):
                continue
            row = {column: fields.get(name) for column, name in _TEXT_FIELDS.items()}
            is_http = fields.get("content-type", "").startswith("application/http")
            if not segmented:
                block = (
                    None
                    if row["record_type"] == "revisit"
                    else parse_http_payload(block) if is_http else block
                )
            yield {**row, **numeric_fields, "is_http": is_http, "payload": block}
    except ValueError:
        if not segmented:
            yield {"problem": "damaged_archive"}


def _parse_long(text: str) -> int | None:
    return (
        int(text)
        if text.removeprefix("-").isdecimal() and -(2**63) <= int(text) < 2**63
        else None
    )


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    header = F.when(F.col("segment") == 1, F.struct(*_HEADER_COLUMNS, "is_http"))
    part = F.struct("segment", F.col("payload").cast("string").alias("block"))
    grouped = segments.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.collect_list(header).alias("headings"),
        F.array_sort(F.collect_set(part)).alias("parts"),
        F.max("total_length").alias("total_length"),
    )
    segment_numbers = F.array_distinct("parts.segment")
    assembled = grouped.withColumn(
        "block", F.array_join("parts.block", "").cast("binary")
    )
    problem = (
        F.when(
            F.col("total_length").isNull()
            | (segment_numbers != F.sequence(F.lit(1), F.size(segment_numbers))),
            "missing_segment",
        )
        .when(F.size(segment_numbers) != F.size("parts"), "conflicting_segments")
        .when(F.length("block") != F.col("total_length"), "wrong_length")
    )
    records = assembled.select(
        "record_id",
        F.size(segment_numbers).alias("n_segments"),
        problem.alias("problem"),
        "block",
        F.inline_outer("headings"),
    )
    valid_block = F.when(F.col("problem").isNull(), F.col("block"))
    payload = F.when(
        F.col("is_http"), _extract_http_payload(segments.sparkSession, valid_block)
    ).otherwise(valid_block)
    return records.withColumn("payload", payload).drop("block", "is_http")


def _extract_http_payload(spark: SparkSession, message_column: Column) -> Column:
    def parse_payloads(messages: pa.Array) -> pa.Array:
        return pa.array(
            [
                message and parse_http_payload(message)
                for message in messages.to_pylist()
            ],
            pa.binary(),
        )

    return map_text_column(spark, message_column, parse_payloads, "BINARY")
