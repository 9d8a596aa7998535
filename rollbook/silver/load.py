"""Load pending files into the Silver tables, reject tables, identity map and run log.

The run log is written last because it marks a file as loaded. If a load is interrupted before then,
its files stay pending and the next load writes only the missing rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import PARSE_ERROR, FILE_LEVEL_ROW_IDX, Exports, raw_row
from rollbook.functions.times import utc_timestamp_literal
from rollbook.operators.digests import pack_digests
from rollbook.session import cached, map_concurrently, materialize, run_concurrently
from rollbook.silver.identity import merge_identities, select_latest_candidates
from rollbook.silver.loader import Loader
from rollbook.silver.outcomes import compute_file_outcomes
from rollbook.silver.routing import LOADERS, is_routed
from rollbook.silver.run_log import log_rows, pending, was_loaded
from rollbook.sources.tables import REGISTRATIONS, RUN_LOG, Table
from rollbook.sources.uploads import (
    RECORDS,
    to_exports,
    decode_uploads,
    deduplicate_uploads,
)
from rollbook.sources.warehouse import Warehouse

_LABEL_PREFIX = "load-"
_ROW_KEY = ["source_file", "row_idx"]


@dataclass(frozen=True)
class LoadResult:
    """The new Silver rows for each loader (``rows``) and one outcome per file and loader (``files``)."""

    rows: Mapping[Loader, DataFrame]
    files: DataFrame


def load_uploads(
    uploads_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    loaders: Sequence[Loader] = LOADERS,
    dry_run: bool = False,
    batch_id: str | None = None,
) -> LoadResult:
    """Decode the pending uploads once into Bronze, then load them as ``load_exports`` does."""
    run_log = warehouse.read(RUN_LOG)
    records_df = decode_uploads(
        deduplicate_uploads(
            uploads_df.filter(is_routed(loaders)), partial(pending, run_log=run_log)
        )
    )
    if dry_run:
        return LoadJob(to_exports(records_df), warehouse, run_time, loaders).run(
            dry_run=True
        )
    bronze_exports = to_exports(warehouse.append(RECORDS, records_df, batch_id))
    return LoadJob(
        bronze_exports.narrowed(bronze_exports.files),
        warehouse,
        run_time,
        loaders,
        batch_id,
    ).run()


def load_exports(
    exports: Exports,
    warehouse: Warehouse,
    run_time: datetime,
    *,
    loaders: Sequence[Loader] = LOADERS,
    dry_run: bool = False,
) -> LoadResult:
    """Load the exports that are not yet marked as loaded in the run log.

    With ``dry_run``, nothing is written and the result shows what a real run would write and log.
    """
    pending_exports = exports.narrowed(
        pending(exports.files, warehouse.read(RUN_LOG)), dry_run=dry_run
    )
    return LoadJob(pending_exports, warehouse, run_time, loaders).run(dry_run)


class LoadJob:
    """A job that loads all the given exports. ``run`` orders the steps so that it is safe to retry.

    Loads with the same ``batch_id`` must have the same input, which makes reruns idempotent.
    """

    def __init__(
        self,
        exports: Exports,
        warehouse: Warehouse,
        run_time: datetime,
        loaders: Sequence[Loader] = LOADERS,
        batch_id: str | None = None,
    ):
        self._label = _LABEL_PREFIX + (batch_id or uuid.uuid4().hex)
        self._exports = exports
        self._warehouse = warehouse
        self._run_time = run_time
        self._rejected = F.col("reject_reason").isNotNull()

        def apply_transform(loader: Loader) -> DataFrame:
            return loader.transform(exports).withColumn(
                "cells", F.when(self._rejected, F.col("cells"))
            )

        self._rows = map_concurrently(warehouse.spark, apply_transform, loaders)

    def run(self, dry_run: bool = False) -> LoadResult:
        if dry_run:
            silver_dfs = {
                loader: loader.table.conform(self._kept(loader))
                for loader in self._rows
            }
            return LoadResult(silver_dfs, self.outcomes())
        spark = self._warehouse.spark
        # Cache rather than stage in scratch storage because these rows still contain PII (emails and names).
        with cached(self._exports.files, *self._rows.values()):
            # The Silver write populates the caches, which the other steps reuse.
            silver_dfs, outcomes_df = run_concurrently(
                spark, [self.store_silver, self.outcomes]
            )
            run_concurrently(spark, [self.store_rejects, self.store_identities])
            return LoadResult(silver_dfs, self.store_log(outcomes_df))

    def run_as_replacement(self) -> DataFrame:
        """Like ``run``, but overwrite the rows and rejects of each file that loads. Return the log rows."""
        with cached(self._exports.files, *self._rows.values()):
            outcomes_df = materialize(self.outcomes())

            def overwrite_rows(loader: Loader) -> None:
                paths_df = outcomes_df.filter(
                    was_loaded() & (F.col("loader") == loader.name)
                ).select("source_file")
                self._warehouse.replace_where(
                    loader.table, self._kept(loader), paths_df
                )
                self._warehouse.replace_where(
                    loader.rejects_table, self._stamped(self._refused(loader)), paths_df
                )

            map_concurrently(self._warehouse.spark, overwrite_rows, self._rows)
            self.store_identities()
            return self.store_log(outcomes_df)

    def outcomes(self) -> DataFrame:
        """Return the status, valid and rejected row counts, and message for each file and loader."""
        return compute_file_outcomes(self._exports, self._rows)

    def store_silver(self) -> dict[Loader, DataFrame]:
        """Append valid rows to Silver and return the written rows, keyed by loader."""
        return map_concurrently(self._warehouse.spark, self._store_silver, self._rows)

    def store_rejects(self) -> dict[Loader, DataFrame]:
        """Quarantine rejected rows and unreadable files and return the written rows, keyed by loader."""
        return map_concurrently(self._warehouse.spark, self._store_rejects, self._rows)

    def store_identities(self) -> None:
        for loader in self._rows:
            if loader.table == REGISTRATIONS:
                latest_df = select_latest_candidates(pack_digests(self._kept(loader)))
                merge_identities(
                    latest_df, self._warehouse, self._run_time, self._label
                )

    def store_log(self, outcomes_df: DataFrame) -> DataFrame:
        return self._warehouse.append(
            RUN_LOG, log_rows(outcomes_df, self._run_time), self._label
        )

    def _kept(self, loader: Loader) -> DataFrame:
        return self._stamped(self._rows[loader].filter(~self._rejected))

    def _refused(self, loader: Loader) -> DataFrame:
        """Return rejected rows with ``raw_row``. Only this small subset is joined to the file headers."""
        rejected_df = (
            self._rows[loader]
            .filter(self._rejected)
            .select(*_ROW_KEY, "reject_reason", "cells")
        )
        with_header_df = self._exports.with_header(rejected_df, loader.layout)
        return with_header_df.select(
            *_ROW_KEY, "reject_reason", raw_row().alias("raw_row")
        )

    def _stamped(self, df: DataFrame) -> DataFrame:
        return df.withColumn("ingestion_time", utc_timestamp_literal(self._run_time))

    def _store_silver(self, loader: Loader) -> DataFrame:
        return self._append_missing(loader.table, self._kept(loader))

    def _store_rejects(self, loader: Loader) -> DataFrame:
        # Unreadable files stay pending and are retried on every load, so exclude those already quarantined.
        quarantined_df = self._warehouse.read(loader.rejects_table).filter(
            F.col("reject_reason") == PARSE_ERROR
        )
        unreadable_df = (
            self._exports.files.filter(loader.layout.has_path())
            .filter(F.isnull("header") & (self._exports.failure() == PARSE_ERROR))
            .join(
                quarantined_df.select("source_file").distinct(),
                "source_file",
                "left_anti",
            )
            .select(
                "source_file",
                F.lit(FILE_LEVEL_ROW_IDX).alias("row_idx"),
                F.lit(PARSE_ERROR).alias("reject_reason"),
                F.to_json(F.create_map(F.lit("error"), "read_error")).alias("raw_row"),
            )
        )
        rejects_df = self._refused(loader).unionByName(unreadable_df)
        return self._append_missing(loader.rejects_table, self._stamped(rejects_df))

    def _append_missing(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows, skipping any already written by loads that stopped before updating the run log."""
        warehouse = self._warehouse
        load_labels = {
            label
            for label in warehouse.labels(table)
            if label.startswith(_LABEL_PREFIX)
        }
        if interrupted_labels := load_labels - warehouse.labels(RUN_LOG):
            # Force a sort-merge join: there is one key per stored row, but they compress so well
            # that Spark would broadcast them.
            df = df.join(
                warehouse.read_labelled(table, interrupted_labels).hint("merge"),
                _ROW_KEY,
                "left_anti",
            )
        return warehouse.append(table, df, self._label)
