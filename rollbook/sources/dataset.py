"""Parquet dataset containing landing zone data and historical warehouse tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.bronze.exports import Exports
from rollbook.functions.numbers import finite
from rollbook.marketing.load import METRICS
from rollbook.sources import tables
from rollbook.sources.tables import Table

UPLOADS_DDL = "source_file STRING, arrived_at TIMESTAMP, content BINARY"
FILES_DDL = (
    "source_file STRING, arrived_at TIMESTAMP, header ARRAY<STRING>, read_error STRING"
)
ROWS_DDL = "source_file STRING, row_idx BIGINT, cells ARRAY<STRING>"
MANIFEST_DDL = "layout STRING, path_prefix STRING, expected_columns ARRAY<STRING>"
REJECTS_DDL = """source_file STRING, loader STRING, ingestion_time TIMESTAMP, reject_reason STRING,
    raw_row STRING"""
CAMPAIGNS_DDL = """campaign_id BIGINT, account_id BIGINT, channel STRING, first_day DATE, last_day DATE,
    spend DOUBLE, learner_value DOUBLE"""


class Dataset:
    """Reads ``<data_dir>/<name>.parquet`` tables with explicit schemas. NaN and infinity become null."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = str(data_dir).rstrip("/")

    @cached_property
    def uploads(self) -> DataFrame:
        return self._read("uploads", UPLOADS_DDL)

    @cached_property
    def exports(self) -> Exports:
        return Exports(
            self._read("bronze_files", FILES_DDL), self._read("bronze_rows", ROWS_DDL)
        )

    @cached_property
    def manifest(self) -> DataFrame:
        return self._read("schema_manifest", MANIFEST_DDL)

    @cached_property
    def rejects(self) -> DataFrame:
        return self._read("rejects", REJECTS_DDL)

    @cached_property
    def marketing_metrics(self) -> DataFrame:
        return self.read(METRICS)

    @cached_property
    def campaigns(self) -> DataFrame:
        return self._read("campaigns", CAMPAIGNS_DDL)

    @cached_property
    def registrations(self) -> DataFrame:
        return self.read(tables.REGISTRATIONS)

    @cached_property
    def scores(self) -> DataFrame:
        return self.read(tables.SCORES)

    @cached_property
    def activity(self) -> DataFrame:
        return self.read(tables.ACTIVITY)

    @cached_property
    def feedback(self) -> DataFrame:
        return self.read(tables.FEEDBACK)

    @cached_property
    def identity_map(self) -> DataFrame:
        return self.read(tables.IDENTITY_MAP)

    @cached_property
    def run_log(self) -> DataFrame:
        return self.read(tables.RUN_LOG)

    def read(self, table: Table) -> DataFrame:
        """Read a warehouse table for use as job input."""
        return self.history(table)

    def history(self, table: Table) -> DataFrame:
        """Read a warehouse table's historical rows from the data directory."""
        source_fields = [
            field for field in table.schema if field.name not in tables.LINEAGE_COLUMNS
        ]
        return self._read(table.name, StructType(source_fields))

    def _read(self, name: str, schema: StructType | str) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(f"{self._data_dir}/{name}.parquet")
        double_columns = [column for column, dtype in df.dtypes if dtype == "double"]
        if not double_columns:
            return df
        return df.withColumns(
            {column: finite(F.col(column)) for column in double_columns}
        )
