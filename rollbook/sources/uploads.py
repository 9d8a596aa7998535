"""Decode uploaded files into indexed rows of string cells.

An upload is a row of ``source_file``, ``arrived_at`` and ``content``, or a row of a landing directory listing.
Uploads with the same path are duplicates. Decoding produces *records*: the header at ``row_idx`` -1
and data rows from 0, or a single row with a ``file_error`` if the file cannot be read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import (
    DOWNLOAD_ERROR,
    PARSE_ERROR,
    FILE_LEVEL_ROW_IDX,
    Exports,
    cells_at,
)
from rollbook.operators.sizes import (
    get_broadcast_threshold,
    count_and_bytes,
    fits_broadcast,
)
from rollbook.sources.csv_files import csv_records
from rollbook.sources.landing import is_listing, with_content
from rollbook.sources.tables import BRONZE, Table
from rollbook.sources.workbooks import workbook_records

RECORDS = Table(
    BRONZE,
    "records",
    """source_file STRING NOT NULL, arrived_at TIMESTAMP NOT NULL, row_idx BIGINT NOT NULL,
    cells ARRAY<STRING>, file_error STRING""",
)


def deduplicate_uploads(
    uploads: DataFrame,
    path_filter: Callable[[DataFrame], DataFrame] = lambda files: files,
) -> DataFrame:
    """Return one upload per path selected by ``path_filter``, as the decoders require.

    A listing is already unique by path and has no content. Otherwise the filter uses only the paths, and if
    the selected paths can be broadcast, only the content of duplicated files is shuffled.
    """
    if is_listing(uploads):
        return path_filter(uploads)
    if not fits_broadcast(uploads):
        path_counts = path_filter(uploads.groupBy("source_file").count())
        if count_and_bytes(path_counts, "source_file")[1] <= get_broadcast_threshold(
            uploads
        ):
            unique_uploads, duplicate_uploads = (
                uploads.join(
                    F.broadcast(path_counts.filter(condition)),
                    "source_file",
                    "left_semi",
                )
                for condition in ("count = 1", "count > 1")
            )
            return unique_uploads.union(
                duplicate_uploads.dropDuplicates(["source_file"])
            )
    return path_filter(uploads.dropDuplicates(["source_file"]))


def decode_csv(uploads: DataFrame) -> DataFrame:
    """Decode ``*.csv`` uploads into records."""
    return _decode(uploads, r"(?i)\.csv\z", csv_records)


def decode_workbooks(uploads: DataFrame) -> DataFrame:
    """Decode ``*.xlsx`` and ``*.xls`` uploads into records. The legacy binary format yields a parse error."""
    return _decode(uploads, r"(?i)\.xlsx?\z", workbook_records)


def decode_uploads(uploads: DataFrame) -> DataFrame:
    return decode_csv(uploads).unionByName(decode_workbooks(uploads))


def to_exports(records: DataFrame) -> Exports:
    is_header = F.col("row_idx") == FILE_LEVEL_ROW_IDX
    files = records.filter(is_header).select(
        "source_file",
        "arrived_at",
        F.col("cells").alias("header"),
        F.col("file_error").alias("read_error"),
        (F.col("file_error") == DOWNLOAD_ERROR).alias("never_came"),
    )
    return Exports(
        files, records.filter(~is_header).select("source_file", "row_idx", "cells")
    )


def _decode(
    uploads: DataFrame, extension_pattern: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    files = with_content(uploads.filter(F.col("source_file").rlike(extension_pattern)))
    error_reason = F.when(F.col("content").isNull(), DOWNLOAD_ERROR).otherwise(
        PARSE_ERROR
    )
    records = parse(
        files.select(
            "source_file", "arrived_at", error_reason.alias("failure"), "content"
        )
    )

    raw_cells = F.col("cells")
    padded_cells = cells_at("sequence(0, width - 1)")
    return records.select(
        "source_file",
        "arrived_at",
        (F.zeroifnull("line") - 1).cast("long").alias("row_idx"),
        F.when(F.col("line") > 0, padded_cells).otherwise(raw_cells).alias("cells"),
        F.when(raw_cells.isNull(), F.col("failure")).alias("file_error"),
    )
