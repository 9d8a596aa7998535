"""Exports with different headers, represented as two DataFrames so that they share one query plan."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.layouts import Layout
from rollbook.functions.sharing import ColumnTransform
from rollbook.functions.text import MAX_DOCUMENT_LENGTH, cut, sql_literals
from rollbook.operators.joins import find_hot_keys, salted_join
from rollbook.operators.sizes import (
    get_broadcast_threshold,
    count_and_bytes,
    fits_broadcast,
    underutilizes_cores,
    repartition_by_size,
)
from rollbook.session import materialize

# Sentinel row_idx for file-level records, such as the header or a read error.
FILE_LEVEL_ROW_IDX = -1

PARSE_ERROR = "parse_error"
DOWNLOAD_ERROR = "download_error"

# Target stored bytes per task. Cleaning this much cell data takes a sizeable fraction of a second.
_ROW_BYTES_PER_TASK = 256 * 1024

# Estimated broadcast size per file: either its path hash, or the positions and labels sent with its path.
_HASH_BYTES = 8
_FACT_BYTES = 128

# Strings that represent missing values in spreadsheets and statistics packages.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def cell_at(position_sql: str) -> Column:
    """Return the raw cell at the position given by a SQL expression, or null if absent or a null marker."""
    return F.expr(_null_if_missing(f"get(cells, {position_sql})"))


def cells_at(positions_sql: str) -> Column:
    """Like ``cell_at``, but for an array of positions."""
    raw_cells_sql = f"transform({positions_sql}, place -> get(cells, place))"
    return F.expr(f"transform({raw_cells_sql}, cell -> {_null_if_missing('cell')})")


def _null_if_missing(cell_sql: str) -> str:
    return f"IF({cell_sql} IN ({sql_literals(*NULL_MARKERS)}), NULL, {cell_sql})"


def header_columns() -> Column:
    """Return a file's header as an array of ``(position, name)`` structs."""
    return F.expr("transform(header, (name, position) -> struct(position, name))")


@dataclass(frozen=True)
class Exports:
    """A batch of exports: ``files(source_file, arrived_at, header, read_error)``, ``rows(source_file, row_idx, cells)``.

    A null header marks an unreadable file; the optional ``never_came`` flag indicates a download failure.
    Rows whose file is not in ``files`` are ignored. ``few_files`` means the file metadata was measured and
    is small enough to broadcast, regardless of Spark's estimate. Otherwise, ``large_files`` may hold the
    skewed join keys that need salting, and ``few_hashes`` indicates whether the path hashes can be broadcast.
    ``chosen_from`` is the full listing that ``files`` was filtered from.
    """

    files: DataFrame
    rows: DataFrame
    few_files: bool = False
    large_files: DataFrame | None = None
    few_hashes: bool = False
    chosen_from: DataFrame | None = None

    @property
    def listing(self) -> DataFrame:
        """The file listing used as an upper bound on the size of ``files``."""
        return self.files if self.chosen_from is None else self.chosen_from

    def with_files(self, files: DataFrame) -> Exports:
        return Exports(files, self.rows)

    def narrowed(self, files: DataFrame, *, dry_run: bool = False) -> Exports:
        """Restrict to a subset of files. If it can be broadcast, other files' rows are dropped before any shuffle.

        Spark estimates a filtered listing at its unfiltered size, so a subset of a large listing is measured. It is
        materialized first to avoid recomputing it for every join, except in a ``dry_run``, which writes nothing.
        """
        if fits_broadcast(self.listing):
            return Exports(files, self.rows, few_files=True)
        files = files if dry_run else materialize(files)
        (file_count, path_bytes), threshold = count_and_bytes(
            files, "source_file"
        ), get_broadcast_threshold(files)
        subset = Exports(files, self.rows, chosen_from=self.listing)
        if path_bytes + file_count * _FACT_BYTES <= threshold:
            return replace(subset, few_files=True)
        large_files = files.sparkSession.createDataFrame(
            find_hot_keys(self.rows, ["source_file"]).toArrow()
        )
        return replace(
            subset,
            large_files=large_files,
            few_hashes=file_count * _HASH_BYTES <= threshold,
        )

    def of(self, layout: Layout) -> Sheets:
        """Select the exports that match the layout's path and pass its header validation."""
        files = layout.readable(self.files).filter(layout.accepts_header())
        rows = self.rows
        needs_repartition = underutilizes_cores(rows)
        if self.few_hashes or (
            needs_repartition and self.few_files and self.chosen_from is not None
        ):
            path_hashes = self.files.filter(layout.has_path()).select(
                F.xxhash64("source_file").alias("path_hash")
            )
            rows = rows.join(
                F.broadcast(path_hashes),
                F.xxhash64("source_file") == F.col("path_hash"),
                "left_semi",
            )
        if needs_repartition:
            rows = repartition_by_size(
                rows, ["source_file", "row_idx"], _ROW_BYTES_PER_TASK
            )
        can_broadcast = self.few_files or fits_broadcast(self.listing)
        return Sheets(
            layout,
            files,
            rows.filter(layout.has_path()),
            self.listing,
            can_broadcast,
            self.large_files,
        )

    def with_header(self, df: DataFrame, layout: Layout) -> DataFrame:
        """Join rows of the given layout to their file's cleaned ``header``."""
        headers = layout.readable(self.files).select("source_file", "header")
        if fits_broadcast(self.listing):
            return df.join(F.broadcast(headers), "source_file")
        # Headers repeat across files, so their size on disk is a poor estimate of their broadcast size.
        return salted_join(
            df, headers, ["source_file"], heavy=self.large_files, may_broadcast=False
        )

    def failure(self) -> Column:
        """Classify a file with no header as a download error or a parse error."""
        download_failed = (
            F.col("never_came") if "never_came" in self.files.columns else F.lit(False)
        )
        return F.when(download_failed, DOWNLOAD_ERROR).otherwise(PARSE_ERROR)


@dataclass(frozen=True)
class Sheets:
    """Exports that share a layout. Headers are resolved once per file, then cells are read by position."""

    layout: Layout
    files: DataFrame
    rows: DataFrame
    listing: DataFrame
    few_files: bool
    large_files: DataFrame | None

    def with_files(self, files: DataFrame) -> Sheets:
        return replace(self, files=files)

    def read(
        self, *file_columns: Column | str, clean: ColumnTransform | None = None
    ) -> DataFrame:
        """Return the rows with ``file_columns`` and one column per role, applying ``clean`` to each role column."""
        positions = self.layout.positions().alias("positions")
        file_metadata = self.files.select("source_file", positions, *file_columns)
        if self.few_files:
            joined = self.rows.join(F.broadcast(file_metadata), "source_file")
        else:
            # A subset measured as too large can look small once materialized, so check the full listing's paths.
            can_broadcast = self.large_files is None or fits_broadcast(
                self.listing.select("source_file")
            )
            joined = salted_join(
                self.rows,
                file_metadata,
                ["source_file"],
                heavy=self.large_files,
                may_broadcast=can_broadcast,
            )
        return with_role_columns(joined, self.layout, clean)

    def roles_only(self) -> Sheets:
        """If the rows will be shuffled, null out cells at positions that no file maps to a role."""
        if self.few_files:
            return self
        used_positions = self.files.select(
            F.explode(self.layout.positions()).alias("at")
        ).agg(F.collect_set("at"))
        cells = F.transform(
            "cells", lambda cell, at: F.when(F.array_contains("used", at), cell)
        )
        return replace(
            self,
            rows=self.rows.withColumn("used", used_positions.scalar())
            .withColumn("cells", cells)
            .drop("used"),
        )


def with_role_columns(
    df: DataFrame, layout: Layout, clean: ColumnTransform | None = None
) -> DataFrame:
    """Add one column per role to a DataFrame that has ``cells`` and the layout's ``positions``."""
    input_columns = df.columns
    extract_exprs = (
        f"get(cells, get(positions, {index})) AS {role}"
        for index, role in enumerate(layout.roles)
    )
    nullify_exprs = (f"{_null_if_missing(role)} AS {role}" for role in layout.roles)
    df = df.selectExpr("*", *extract_exprs).selectExpr(*input_columns, *nullify_exprs)
    return (
        df.withColumns({role: clean(F.expr(role)) for role in layout.roles})
        if clean
        else df
    )


def raw_row() -> Column:
    """Serialize a row's ``cells`` as a JSON object keyed by the names in its ``header``."""
    cells_by_name = F.map_from_arrays(
        F.transform("header", _deduplicate_column_name),
        cells_at("sequence(0, size(header) - 1)"),
    )
    return cut(F.to_json(cells_by_name), MAX_DOCUMENT_LENGTH)


def _deduplicate_column_name(name: Column, at: Column) -> Column:
    """Give a duplicate column name the next suffix (.1, .2, ...) not already used in the header."""
    prior_count = at - F.size(F.array_remove(F.slice("header", F.lit(1), at), name))
    candidates = F.transform(
        F.sequence(F.lit(1), F.size("header")),
        lambda suffix: F.concat_ws(".", name, suffix),
    )
    return F.when(prior_count == 0, name).otherwise(
        F.get(F.array_except(candidates, "header"), prior_count - 1)
    )
