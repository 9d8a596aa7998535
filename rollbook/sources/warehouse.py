"""Versioned tables stored as plain Parquet in immutable directories.

Every write is a standard ``DataFrame.write.parquet`` to a new directory::

    <root>/<namespace>/<table>/<version>/write=<base|more>.<label>.<attempt>/

An append adds a directory to the current version. Any other change rewrites the whole table as a new
version, so any Parquet reader can read the current version as the table. A write is committed once Spark
creates its ``_SUCCESS`` marker, and a new version is committed with its base write. Existing data stays
readable during writes, and nothing is renamed or deleted. A write is skipped if its label is already
committed, which makes retries idempotent. Each table supports one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rollbook.functions.times import utc_timestamp_literal, utc_date
from rollbook.operators.digests import (
    LEARNER_ID,
    original,
    pack_digests,
    unpack_digests,
)
from rollbook.operators.frames import create_literal_df, union_all
from rollbook.operators.joins import join_null_safe
from rollbook.operators.merge import get_rows_to_insert
from rollbook.session import map_concurrently, scratch_path
from rollbook.sources.folders import Folder
from rollbook.sources.tables import SECURE, Table

# Much of the data is hex digests, which Zstandard compresses by half and Snappy cannot compress.
COMPRESSION = "zstd"

_SCHEMA_FILE = "_schema.json"
_FIRST_VERSION = "v000000000"
_LOAD_MONTH = "load_month"
_LABEL_PATTERN = r"[A-Za-z0-9_-]+"
_WRITE_FOLDER = re.compile(
    rf"(v\d{{9}}[^/]*)/write=(base|more)\.({_LABEL_PATTERN})\.\w+"
)


class _Write(NamedTuple):
    folder: str
    version: str
    kind: str
    label: str


class Warehouse:
    """Reads and writes tables under ``root``. Identity (PII) tables are stored under ``secure_root``.

    With ``sole_writer``, the job assumes exclusive write access: each table's listing is cached and
    updated with the job's own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        secure_root: str | None = None,
        *,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.secure_root = (secure_root or f"{self.root}-secure").rstrip("/")
        self._folder = cache(lambda table: Folder(spark, self._home(table)))
        self._sole_writer = sole_writer
        self._listed: dict[str, list[_Write]] = {}

    @classmethod
    def in_scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"), sole_writer=True)

    def look_again(self) -> None:
        """Invalidate cached listings, since other jobs may have run while the sole writer was idle."""
        self._listed.clear()

    def location(self, table: Table) -> str:
        """Return the path of the table's current version."""
        return f"{self._home(table)}/{_latest_version(self._finished(table))}"

    def exists(self, table: Table) -> bool:
        return self._folder(table).has(_SCHEMA_FILE)

    def create(self, *tables: Table) -> None:
        """Create each table if it does not already exist."""
        for table in tables:
            if not self.exists(table):
                self._folder(table).add_file(_SCHEMA_FILE, table.schema.json().encode())

    def read(self, table: Table, loaded_after: datetime | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        For a table with ``dated_by``, ``loaded_after`` filters by load time and prunes earlier monthly partitions.
        """
        writes = self._finished(table)
        version = _latest_version(writes)
        return self._rows(
            table, [write for write in writes if write.version == version], loaded_after
        )

    def labels(self, table: Table) -> set[str]:
        """Return the labels of the table's committed writes."""
        return {write.label for write in self._finished(table)}

    def read_labelled(self, table: Table, labels: Collection[str]) -> DataFrame:
        """Read the rows written under the given labels."""
        writes = [write for write in self._finished(table) if write.label in labels]
        versions = {write.version for write in writes} or {_FIRST_VERSION}
        return union_all(
            self._rows(table, [w for w in writes if w.version == version])
            for version in versions
        )

    def append(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Append rows and return them as stored."""
        if label in self.labels(table):
            return self.read_labelled(table, [label])
        return self._finish(
            table,
            self._write(
                table, rows, _latest_version(self._finished(table)), "more", label
            ),
        )

    def insert_new(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Insert rows whose key is not already in the table and return them as stored."""
        return self.append(
            table,
            (
                get_rows_to_insert(self.read(table), rows, table.key)
                if self.labels(table)
                else rows
            ),
            label,
        )

    def seed(self, table: Table, seed_rows: Collection[tuple]) -> None:
        """Insert any missing seed rows. Repeat calls trigger no Spark job unless the seed rows change."""
        label = "seed-" + hashlib.sha256(repr(sorted(seed_rows)).encode()).hexdigest()
        if label not in self.labels(table):
            self.insert_new(
                table, create_literal_df(self.spark, seed_rows, table.ddl), label
            )

    def take_over(self, history: Mapping[Table, DataFrame]) -> None:
        """Backfill tables with historical rows. Idempotent, and never overwrites an existing key."""

        def backfill_table(table: Table) -> None:
            if "history" not in self.labels(table):
                (self.insert_new if table.key else self.append)(
                    table, history[table], "history"
                )

        map_concurrently(self.spark, backfill_table, history)

    def replace(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        if label in self.labels(table):
            return self.read_labelled(table, [label])
        return self._finish(
            table, self._write(table, rows, self._next_version(table), "base", label)
        )

    def upsert(
        self, table: Table, rows: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Upsert rows on the table's key and return them as stored."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to merge on.")
        if not (labels := self.labels(table)) or label in labels:
            return self.append(table, rows, label)
        staged_write = self._write(
            table, rows, self._next_version(table), "more", label
        )
        changes = self._rows(table, [staged_write])
        return (
            changes
            if changes.isEmpty()
            else self._carry_over(table, staged_write, changes.select(*table.key))
        )

    def replace_where(
        self, table: Table, rows: DataFrame, keys: DataFrame
    ) -> DataFrame:
        """Replace all rows that match ``keys`` on its columns with ``rows``, and return the new rows."""
        if (
            not self.labels(table)
            or join_null_safe(
                self.read(table), keys, keys.columns, "left_semi"
            ).isEmpty()
        ):
            return self.append(table, rows)
        return self._carry_over(
            table, self._write(table, rows, self._next_version(table), "more"), keys
        )

    def superseded(self, table: Table) -> list[str]:
        """Return the paths of old and uncommitted versions, which can be expired when no job is running."""
        version_paths = (
            f"{self._home(table)}/{version}"
            for version in self._folder(table).find("v*")
        )
        return sorted(set(version_paths) - {self.location(table)})

    def _home(self, table: Table) -> str:
        root = self.secure_root if table.namespace == SECURE else self.root
        return f"{root}/{table.namespace}/{table.name}"

    def _next_version(self, table: Table) -> str:
        version_number = int(
            _latest_version(self._finished(table))[1 : len(_FIRST_VERSION)]
        )
        return f"v{version_number + 1:09d}-{_new_attempt_id()}"

    def _carry_over(
        self, table: Table, staged_write: _Write, keys: DataFrame
    ) -> DataFrame:
        unchanged_rows = unpack_digests(
            join_null_safe(
                pack_digests(self.read(table)),
                pack_digests(keys),
                keys.columns,
                "left_anti",
            )
        )
        return self._finish(
            table,
            staged_write,
            self._write(table, unchanged_rows, staged_write.version, "base"),
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        version: str,
        kind: str,
        label: str | None = None,
    ) -> _Write:
        label = label or uuid.uuid4().hex
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"A label may hold only letters, digits, '_' and '-': {label!r}"
            )
        write = _Write(
            f"{version}/write={kind}.{label}.{_new_attempt_id()}", version, kind, label
        )
        self.create(table)
        rows = _apply_file_layout(table, table.conform(rows))
        partition_cols = table.partition_by
        if table.dated_by:
            rows = rows.withColumn(_LOAD_MONTH, _month(F.col(table.dated_by)))
            partition_cols = (_LOAD_MONTH, *partition_cols)
        writer = rows.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(*partition_cols).parquet(
            f"{self._home(table)}/{write.folder}", compression=COMPRESSION
        )
        return write

    def _finish(self, table: Table, write: _Write, *other_writes: _Write) -> DataFrame:
        self._listed[self._home(table)].extend([write, *other_writes])
        return self._rows(table, [write])

    def _finished(self, table: Table) -> list[_Write]:
        table_path = self._home(table)
        if not (self._sole_writer and table_path in self._listed):
            matches = filter(
                None,
                map(
                    _WRITE_FOLDER.match, self._folder(table).find("v*/write=*/_SUCCESS")
                ),
            )
            writes = [_Write(match[0], *match.groups()) for match in matches]
            committed_versions = {
                _FIRST_VERSION,
                *(write.version for write in writes if write.kind == "base"),
            }
            self._listed[table_path] = [
                write for write in writes if write.version in committed_versions
            ]
        return self._listed[table_path]

    def _rows(
        self,
        table: Table,
        writes: Sequence[_Write],
        loaded_after: datetime | None = None,
    ) -> DataFrame:
        """Read the given writes, which must all belong to the same version."""
        if not writes:
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in table.schema
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        table_path = self._home(table)
        partition_cols = ["write", *[_LOAD_MONTH] * bool(table.dated_by)]
        schema = StructType(
            [
                *table.schema,
                *(StructField(name, StringType()) for name in partition_cols),
            ]
        )
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{table_path}/{writes[0].version}"
        )
        rows = reader.parquet(*(f"{table_path}/{write.folder}" for write in writes))
        if loaded_after:
            cutoff = utc_timestamp_literal(loaded_after)
            rows = rows.filter(
                (F.col(_LOAD_MONTH) >= _month(cutoff))
                & (F.col(table.dated_by) > cutoff)
            )
        return rows.selectExpr(*table.columns)


def _latest_version(writes: Sequence[_Write]) -> str:
    return max((write.version for write in writes), default=_FIRST_VERSION)


def _new_attempt_id() -> str:
    """Generate a random ID so a write does not collide with partial output from a failed attempt."""
    return uuid.uuid4().hex[:8]


def _month(timestamp: Column) -> Column:
    return F.substring(utc_date(timestamp).cast("string"), 1, len("YYYY-MM"))


def _apply_file_layout(table: Table, rows: DataFrame) -> DataFrame:
    if table.cluster_by:
        sort_cols = [*table.partition_by, *table.cluster_by]
        rows = pack_digests(rows)
        range_keys = (
            original(rows) if name == LEARNER_ID else name for name in sort_cols
        )
        # Salt with a row hash so a skewed key, such as a null learner ID, can span several files.
        repartitioned = rows.repartitionByRange(*range_keys, F.xxhash64(*rows.columns))
        return unpack_digests(repartitioned).sortWithinPartitions(*sort_cols)
    if table.partition_by:
        # These tables have many small partitions: write one file per partition, using all cores.
        num_partitions = rows.sparkSession.sparkContext.defaultParallelism
        return rows.repartition(num_partitions, *table.partition_by)
    return rows
