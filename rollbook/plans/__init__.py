"""Ready-to-run jobs over a directory of Parquet tables (see ``rollbook.sources.dataset``).

Each job takes ``(spark, data_dir)`` and returns a DataFrame. The input directory is never modified. Jobs that
write tables use ``output_root`` if given, or else shared scratch space that lasts until the application ends.
With an ``output_root``, a job first seeds the warehouse with the historical data it needs, then processes that
along with anything other jobs have loaded there. This lets jobs share one warehouse and run in any order.

Each module has a ``*_sql`` counterpart with equivalent DuckDB queries, which the tests use as a reference.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.times import utc_timestamp_literal
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import LINEAGE_COLUMNS, Table
from rollbook.sources.warehouse import Warehouse

# Default run timestamps. Jobs take the current time as an argument so that runs are reproducible.
RUN_TIME = datetime(2026, 7, 1, tzinfo=timezone.utc)
FIRST_GOLD_RUN = datetime(2025, 7, 1, tzinfo=timezone.utc)


class _WarehouseBackedDataset(Dataset):
    """A dataset that reads from a warehouse after seeding it with historical data."""

    def __init__(self, warehouse: Warehouse, data_dir: str):
        super().__init__(warehouse.spark, data_dir)
        self._warehouse = warehouse

    def read(self, table: Table) -> DataFrame:
        return (
            seed_history(self._warehouse, self, table)
            .read(table)
            .drop(*LINEAGE_COLUMNS)
        )


def open_job(
    spark: SparkSession, data_dir: str, output_root: str | None
) -> tuple[Dataset, Warehouse]:
    """Return the input dataset and output warehouse for a job that writes tables."""
    if not output_root:
        return Dataset(spark, data_dir), Warehouse.in_scratch(spark)
    warehouse = Warehouse(spark, output_root, sole_writer=True)
    return _WarehouseBackedDataset(warehouse, data_dir), warehouse


def seed_history(warehouse: Warehouse, dataset: Dataset, *tables: Table) -> Warehouse:
    """Seed the warehouse with the dataset's history for the given tables, and return the warehouse."""
    warehouse.take_over({table: dataset.history(table) for table in tables})
    return warehouse


def get_run_snapshots(
    df: DataFrame, first_run: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return a table's snapshot as of ``first_run`` and its current snapshot."""
    return df.filter(F.col("ingestion_time") < utc_timestamp_literal(first_run)), df
