"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from rollbook.bronze.exports import Exports
from rollbook.marketing.load import METRICS
from rollbook.sources.dataset import FILES_DDL, REJECTS_DDL, ROWS_DDL
from rollbook.sources.tables import (
    IDENTITY_MAP,
    LINEAGE_COLUMNS,
    RUN_LOG,
    SILVER_TABLES,
    Table,
)


def data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample datasets.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_arrow_table(ddl: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    schema = StructType(
        [StructField(f.name, f.dataType) for f in StructType.fromDDL(ddl)]
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(ddl, rows))


def listing(sheets: Mapping[str, Sequence[Sequence] | None]) -> tuple[list, list]:
    """Build file and row tuples from sheets (header, then data rows), with arrival times one second apart."""
    files, rows = [], []
    for file_idx, (path, lines) in enumerate(sheets.items()):
        arrived_at = datetime.fromtimestamp(
            utc("2026-06-01").timestamp() + file_idx, timezone.utc
        )
        if lines is None:
            files.append((path, arrived_at, None, "quote never closed"))
        else:
            files.append((path, arrived_at, lines[0], None))
            rows += [(path, row_idx, cells) for row_idx, cells in enumerate(lines[1:])]
    return files, rows


def make_exports(
    spark: SparkSession, sheets: Mapping[str, Sequence[Sequence] | None]
) -> Exports:
    files, rows = listing(sheets)
    return Exports(make_df(spark, FILES_DDL, files), make_df(spark, ROWS_DDL, rows))


def write_dataset(
    dataset_dir: Path,
    rows_by_table: Mapping[Table, Iterable],
    sheets: Mapping[str, Sequence[Sequence] | None] | None = None,
    rejects: Iterable[Sequence | Mapping] = (),
) -> str:
    """Write the given rows and exports as a Parquet dataset and return its path. Other tables are empty."""
    files, rows = listing(sheets or {})
    table_data = {
        "bronze_files": (FILES_DDL, files),
        "bronze_rows": (ROWS_DDL, rows),
        "rejects": (REJECTS_DDL, rejects),
    }
    for table in (IDENTITY_MAP, *SILVER_TABLES, RUN_LOG, METRICS):
        table_data[table.name] = (
            table.without(*LINEAGE_COLUMNS).ddl,
            rows_by_table.get(table, ()),
        )
    for name, (ddl, table_rows) in table_data.items():
        parquet.write_table(
            make_arrow_table(ddl, table_rows), dataset_dir / f"{name}.parquet"
        )
    return str(dataset_dir)


def collect_sorted(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting columns when the input is a DataFrame."""
    if isinstance(data, DataFrame):
        data = (data.select(*columns) if columns else data).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in data.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, rounding float sort keys so floating-point error does not affect the order."""

    def sort_key(value) -> tuple:
        return (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )

    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def run_sql(statement: str, dataset_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(dataset_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(result: DataFrame, statement: str, dataset_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(statement, dataset_dir)
    assert expected.num_rows, "An empty result would prove nothing."
    assert actual.column_names == expected.column_names, expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert_same_rows(collect_sorted(actual), collect_sorted(expected))


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-11)
    return got == wanted
