"""Shared ingestion logic for channel exports.

Files land as ``<channel>/<account id>/<report date>/<file name>``. Reports can overlap or be redelivered,
so rows from a new file overwrite the rows they restate, unless a later report is already stored.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports, Sheets
from rollbook.bronze.layouts import ColumnMatcher, Layout
from rollbook.functions.text import sql_literals
from rollbook.functions.times import DATE_PATTERN, utc_timestamp_literal
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.frames import union_all, union_labelled
from rollbook.operators.merge import prune_target
from rollbook.session import map_concurrently
from rollbook.silver.run_log import SKIPPED, SUCCESS, log_rows, was_loaded
from rollbook.sources.tables import RUN_LOG, Table
from rollbook.sources.warehouse import Warehouse

SILVER_MARKETING = "silver_marketing"

REPORT_COLUMNS = ("account_id", "report_date")
REPORT_DDL = "account_id BIGINT NOT NULL, report_date DATE NOT NULL"

LINEAGE_DDL = "source_file STRING NOT NULL, ingestion_time TIMESTAMP NOT NULL"

# When two files report the same metric, the one that sorts last by these columns takes precedence.
PRECEDENCE_COLUMNS = ("report_date", "arrived_at", "source_file")
PRECEDENCE_DDL = (
    f"{LINEAGE_DDL}, report_date DATE NOT NULL, arrived_at TIMESTAMP NOT NULL"
)

SUPERSEDED = "superseded_by_later_file"

_REPORT_KEY = (*REPORT_COLUMNS, "report_kind")

_REPORT_PATH = sql_literals(rf"\A[^/]*/(\d{{1,18}})/({DATE_PATTERN})/[^/]*\z")
_ACCOUNT_ID = f"try_cast(regexp_extract(source_file, {_REPORT_PATH}, 1) AS BIGINT)"
_REPORT_DATE = f"try_cast(regexp_extract(source_file, {_REPORT_PATH}, 2) AS DATE)"


def channel_layout(
    folder: str,
    roles: Mapping[str, ColumnMatcher],
    unless: Sequence[ColumnMatcher] = (),
) -> Layout:
    return Layout(
        f"source_file LIKE '{folder}/%' AND {_REPORT_DATE} IS NOT NULL",
        roles,
        unless=unless,
    )


@dataclass(frozen=True)
class Feed:
    """A type of channel export and its target table.

    ``transform`` returns the target rows, each with its ``source_file``. If ``report_kind`` is set, only the
    last file to arrive is loaded for each account, report date and kind. A keyed table must also include
    ``PRECEDENCE_COLUMNS``, which resolve conflicts between rows with the same key.
    """

    layout: Layout
    table: Table
    transform: Callable[[Sheets], DataFrame]
    report_kind: Callable[[], Column] | None = None

    def content(self, warehouse: Warehouse) -> DataFrame:
        """Read the target table without the metadata columns that only incremental loads need."""
        metadata_columns = ["report_date", "arrived_at"] if self.table.key else []
        return warehouse.read(self.table).drop("ingestion_time", *metadata_columns)

    def load(
        self, exports: Exports, warehouse: Warehouse, run_time: datetime, dry_run: bool
    ) -> tuple[DataFrame, DataFrame]:
        """Merge the pending files, and return their rows and outcomes. Reloading a file replaces its existing rows."""
        run_log = warehouse.read(RUN_LOG).filter(
            F.isnull("loader") | (F.col("loader") == self.table.name)
        )
        pending_files = filter_pending_files(
            exports.files.filter(self.layout.has_path()), run_log
        )
        sheets = exports.narrowed(pending_files, dry_run=dry_run).of(self.layout)
        candidate_files = sheets.files.selectExpr(
            "*", f"{_ACCOUNT_ID} AS account_id", f"{_REPORT_DATE} AS report_date"
        )
        selected_files = (
            self._latest_reports(candidate_files, warehouse)
            if self.report_kind
            else candidate_files
        )
        rows = self.transform(sheets.with_files(selected_files)).withColumn(
            "ingestion_time", utc_timestamp_literal(run_time)
        )
        if self.table.key:
            rows = _drop_stale_rows(rows, warehouse, self.table)
        if not dry_run:
            rows = self._store(rows, selected_files, warehouse)
        return rows, self._outcomes(
            {"listed": candidate_files, "counted": selected_files, "row": rows}
        )

    @property
    def _reports(self) -> Table:
        """The table tracking each report's current file. The target table cannot track this, as a file may have no rows."""
        ddl = f"{REPORT_DDL}, report_kind STRING, arrived_at TIMESTAMP, source_file STRING NOT NULL"
        return Table(
            SILVER_MARKETING, f"{self.table.name}_reports", ddl, key=_REPORT_KEY
        )

    def _latest_reports(self, files: DataFrame, warehouse: Warehouse) -> DataFrame:
        order_by = ["arrived_at", "source_file"]
        files = files.select(
            *REPORT_COLUMNS,
            self.report_kind().alias("report_kind"),
            *order_by,
            "header",
            "lower_header",
        )
        return _drop_stale_rows(
            deduplicate_by_max(files, _REPORT_KEY, order_by), warehouse, self._reports
        )

    def _store(
        self, rows: DataFrame, files: DataFrame, warehouse: Warehouse
    ) -> DataFrame:
        if self.table.key:
            return warehouse.upsert(self.table, rows)
        if not self.report_kind:
            return warehouse.replace_where(
                self.table, rows, files.select("source_file")
            )
        warehouse.upsert(self._reports, files)
        report_keys = files.select(
            *(name for name in _REPORT_KEY if name in self.table.columns)
        )
        return warehouse.replace_where(self.table, rows, report_keys)

    def _outcomes(self, dfs_by_stage: Mapping[str, DataFrame]) -> DataFrame:
        is_selected = F.bool_or(F.col("mention") == "counted")
        return (
            union_labelled(dfs_by_stage, "mention", ["source_file"])
            .groupBy("source_file")
            .agg(
                F.lit(self.table.name).alias("loader"),
                F.when(is_selected, SUCCESS).otherwise(SKIPPED).alias("status"),
                F.count_if(F.col("mention") == "row").alias("row_count"),
                F.lit(0).cast("long").alias("error_count"),
                F.when(~is_selected, SUPERSEDED).alias("message"),
            )
        )


@dataclass(frozen=True)
class FeedResult:
    """Load results: ``rows`` holds each feed's new rows, and ``files`` holds one outcome per file and feed."""

    rows: Mapping[Feed, DataFrame]
    files: DataFrame


def load_feeds(
    feeds: Sequence[Feed],
    exports: Exports,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    dry_run: bool = False,
) -> FeedResult:
    """Merge the pending files into the feeds' tables, then log them. With ``dry_run`` nothing is written."""
    results = map_concurrently(
        warehouse.spark,
        lambda feed: feed.load(exports, warehouse, run_time, dry_run),
        feeds,
    )
    outcomes = union_all(files for _, files in results.values())
    if not dry_run:
        outcomes = warehouse.append(RUN_LOG, log_rows(outcomes, run_time))
    return FeedResult({feed: rows for feed, (rows, _) in results.items()}, outcomes)


def filter_pending_files(files: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the files not marked as loaded or superseded in the run log."""
    processed = run_log.filter(was_loaded() | (F.col("message") == SUPERSEDED))
    return files.join(
        processed.select("source_file").distinct(), "source_file", "left_anti"
    )


def single_kind() -> Column:
    return F.lit("standard")


def _drop_stale_rows(
    candidates: DataFrame, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Drop candidates superseded by a stored row with the same key and higher precedence."""
    if not warehouse.labels(table):
        return candidates
    precedence = F.struct(*PRECEDENCE_COLUMNS)
    existing = prune_target(warehouse.read(table), candidates, table.key)
    joined = candidates.join(
        existing.select(*table.key, precedence.alias("to_beat")),
        list(table.key),
        "left",
    )
    return joined.filter(F.isnull("to_beat") | (precedence >= F.col("to_beat"))).drop(
        "to_beat"
    )
