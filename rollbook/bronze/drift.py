"""Schema drift detection for form and spreadsheet exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import FILE_LEVEL_ROW_IDX
from rollbook.bronze.layouts import with_clean_header
from rollbook.functions.times import utc_timestamp_literal
from rollbook.operators.joins import lookup_join
from rollbook.operators.merge import get_rows_to_insert
from rollbook.operators.sizes import materialize_for_size_stats
from rollbook.sources.tables import rejects_table
from rollbook.sources.warehouse import Warehouse

SCHEMA_MISMATCH = "schema_mismatch"
SCHEMA_REJECTS = rejects_table("schema")


def compare_headers(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return the closest expected layout for each readable file's path, with any missing and extra columns.

    Paths are truncated to each distinct prefix length so that prefix matching becomes an equi-join. Each
    distinct header is compared with its candidate layouts once, regardless of how many files share it.
    """
    header_keys = ["path_prefix", "header"]
    prefix_lengths = manifest.agg(F.collect_set(F.length("path_prefix"))).scalar()
    file_prefixes = (
        with_clean_header(files.filter(F.col("header").isNotNull()))
        .select(
            "source_file",
            F.array_sort(F.array_distinct("header")).alias("header"),
            prefix_lengths.alias("lengths"),
        )
        .withColumn("length", F.explode("lengths"))
        .select(
            "source_file",
            F.left("source_file", "length").alias("path_prefix"),
            "header",
        )
    )
    expected = F.array_compact("expected_columns")
    missing = F.array_except(expected, "header")
    extra = F.array_except("header", expected)
    header_diff = F.struct(
        (F.size(missing) + F.size(extra)).alias("distance"),
        "layout",
        F.sort_array(missing).alias("missing_columns"),
        extra.alias("extra_columns"),
    )
    candidates = lookup_join(
        file_prefixes.select(*header_keys).distinct(), manifest, ["path_prefix"]
    )
    best_matches = materialize_for_size_stats(
        candidates.groupBy(*header_keys).agg(F.min(header_diff).alias("fit"))
    )
    return (
        lookup_join(file_prefixes, best_matches, header_keys)
        .groupBy("source_file")
        .agg(F.min("fit").alias("fit"))
        .select("source_file", "fit.*")
        .withColumn(
            "verdict", F.when(F.col("distance") == 0, "ok").otherwise(SCHEMA_MISMATCH)
        )
        .drop("distance")
    )


def quarantine_schema_mismatches(
    comparison: DataFrame, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    """Quarantine one ``schema_mismatch`` row per mismatched file, skipping mismatches already recorded."""
    rejects = comparison.filter(F.col("verdict") == SCHEMA_MISMATCH).select(
        "source_file",
        F.lit(FILE_LEVEL_ROW_IDX).alias("row_idx"),
        utc_timestamp_literal(run_time).alias("ingestion_time"),
        F.col("verdict").alias("reject_reason"),
        F.to_json(F.struct("layout", "missing_columns", "extra_columns")).alias(
            "raw_row"
        ),
    )
    new_rejects = get_rows_to_insert(
        warehouse.read(SCHEMA_REJECTS), rejects, ["source_file", "raw_row"]
    )
    return warehouse.append(SCHEMA_REJECTS, new_rejects)
