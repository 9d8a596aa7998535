"""Merge registrations into the stored star schema.

Every merge is idempotent, so a failed refresh can simply be rerun.
Merges never delete rows, and all but the learner dimension merge are insert-only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.times import utc_timestamp_literal
from rollbook.gold import dimensions
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.operators.merge import (
    get_rows_to_upsert,
    get_new_dimension_members,
    get_rows_to_insert,
    take_incoming,
)
from rollbook.session import materialize
from rollbook.sources.tables import (
    BRIDGE,
    DIM_COHORT,
    DIM_DATE,
    DIM_FIELD,
    DIM_INSTITUTION,
    DIM_LEARNER,
    DIM_PROVIDER,
    GOLD,
    REGISTRATIONS,
    STAR_TABLES,
    Table,
)
from rollbook.sources.warehouse import COMPRESSION, Warehouse

# State of the last completed refresh: the ingestion high-water mark and the total registration count.
REFRESHES = Table(
    GOLD, "refreshes", "loaded_until TIMESTAMP NOT NULL, registrations BIGINT NOT NULL"
)


def merge_dates(registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.insert_new(DIM_DATE, dimensions.calendar(registrations))


def merge_fields(warehouse: Warehouse) -> None:
    warehouse.seed(DIM_FIELD, dimensions.FIELDS.items())


def merge_providers(warehouse: Warehouse) -> None:
    warehouse.seed(DIM_PROVIDER, dimensions.PROVIDERS.items())


def merge_cohorts(registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.insert_new(DIM_COHORT, dimensions.cohorts(registrations))


def merge_institutions(registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    existing = warehouse.read(DIM_INSTITUTION)
    school_names = dimensions.extract_school_names(registrations)
    new_members = get_new_dimension_members(
        existing, school_names, "institution_name", "institution_id"
    )
    return warehouse.append(DIM_INSTITUTION, new_members)


def merge_learners(registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert learners from their full registration history. ``first_seen_date`` can only move earlier."""
    existing = pack_digests(warehouse.read(DIM_LEARNER))
    incoming = dimensions.learners(pack_digests(registrations))
    on_match = {
        "first_seen_date": F.least,
        "latest_cohort_id": take_incoming,
        "registration_count": take_incoming,
        "counted_until": take_incoming,
    }
    return warehouse.upsert(
        DIM_LEARNER,
        unpack_digests(
            get_rows_to_upsert(existing, incoming, DIM_LEARNER.key, on_match)
        ),
    )


def add_to_learners(new_registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Incrementally upsert learners from registrations not yet counted, without reading their history."""
    on_match = {
        "first_seen_date": F.least,
        "latest_cohort_id": F.greatest,
        "registration_count": lambda existing_count, incoming_count: existing_count
        + incoming_count,
    }
    existing = pack_digests(warehouse.read(DIM_LEARNER))
    incoming = dimensions.learners(pack_digests(new_registrations))
    return warehouse.upsert(
        DIM_LEARNER,
        unpack_digests(
            get_rows_to_upsert(existing, incoming, DIM_LEARNER.key, on_match)
        ),
    )


def merge_enrollments(registrations: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert new enrollments into the bridge table. The field dimension must be merged first."""
    enrollments = dimensions.enrollments(
        pack_digests(registrations), warehouse.read(DIM_FIELD)
    )
    return warehouse.append(
        BRIDGE,
        unpack_digests(
            get_rows_to_insert(
                pack_digests(warehouse.read(BRIDGE)), enrollments, BRIDGE.key
            )
        ),
    )


def backfill(registrations: DataFrame, warehouse: Warehouse) -> None:
    """Merge all registrations into the six dimensions, then the bridge table. Stops at the first failure."""
    warehouse.create(*STAR_TABLES)
    _merge_insert_only_dimensions(registrations, warehouse)
    merge_learners(registrations, warehouse)
    merge_enrollments(registrations, warehouse)


@dataclass(frozen=True)
class RefreshResult:
    """The learner snapshot before an incremental refresh, and the learner and enrollment rows it wrote."""

    earlier_learners: DataFrame
    changed_learners: DataFrame
    new_enrollments: DataFrame

    def changes(self) -> DataFrame:
        """Return each upserted learner row with its change type (insert or update) and new enrollment count."""
        existing_learners = self.earlier_learners.select(
            "learner_id", F.lit("update").alias("change_type")
        )
        return (
            self.changed_learners.join(existing_learners, "learner_id", "left")
            .join(
                self.new_enrollments.groupBy("learner_id").count(), "learner_id", "left"
            )
            .select(
                "learner_id",
                F.coalesce("change_type", F.lit("insert")).alias("change_type"),
                "first_seen_date",
                "latest_cohort_id",
                "registration_count",
                F.zeroifnull("count").alias("new_enrollments"),
            )
        )


def refresh(
    registrations: DataFrame, warehouse: Warehouse, until: datetime | None = None
) -> RefreshResult:
    """Merge unprocessed registrations into Gold, up to and including those ingested at ``until``.

    Normally only rows past the high-water mark are merged. If the row count reveals late-arriving data,
    or a previous refresh was interrupted, all learners are recomputed.
    """
    ingestion_time = F.col("ingestion_time")
    if until is not None:
        registrations = registrations.filter(
            ingestion_time <= utc_timestamp_literal(until)
        )
    return _refresh(
        registrations,
        lambda cutoff: registrations.filter(
            ingestion_time > utc_timestamp_literal(cutoff)
        ),
        warehouse,
    )


def refresh_stored(warehouse: Warehouse) -> RefreshResult:
    """Like ``refresh``, but read from the warehouse's Silver table, pruning to the latest monthly partitions."""
    return _refresh(
        warehouse.read(REGISTRATIONS),
        lambda cutoff: warehouse.read(REGISTRATIONS, cutoff),
        warehouse,
    )


def rebuild_learners(warehouse: Warehouse) -> None:
    """Rebuild learners and enrollments from Silver after registrations have been updated or deleted."""
    registrations = warehouse.read(REGISTRATIONS)
    _merge_insert_only_dimensions(registrations, warehouse)
    warehouse.replace(DIM_LEARNER, dimensions.learners(registrations))
    from_other_sources = warehouse.read(BRIDGE).filter(
        F.col("source") != dimensions.SOURCE_REGISTRATION
    )
    warehouse.replace(
        BRIDGE,
        deduplicate_enrollments(
            dimensions.enrollments(registrations).unionByName(from_other_sources)
        ),
    )
    warehouse.replace(REFRESHES, _compute_refresh_state(warehouse))


def deduplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Deduplicate enrollments by bridge key, preferring registrations over score sheets as the source."""
    return enrollments.groupBy(*BRIDGE.key).agg(F.min("source").alias("source"))


def _refresh(
    all_rows: DataFrame,
    loaded_after: Callable[[datetime], DataFrame],
    warehouse: Warehouse,
) -> RefreshResult:
    rows_to_merge, merge_fn = all_rows, merge_learners
    saved_state = warehouse.read(REFRESHES).toArrow().to_pylist()
    if (
        saved_state
        and saved_state == _compute_refresh_state(warehouse).toArrow().to_pylist()
    ):
        # Materialize the new rows so Silver is scanned once and the merges get accurate size estimates.
        new_rows = materialize(
            loaded_after(saved_state[0]["loaded_until"]).select(
                *dimensions.SOURCE_COLUMNS
            ),
            COMPRESSION,
        )
        if saved_state[0]["registrations"] + new_rows.count() == all_rows.count():
            rows_to_merge = new_rows
            merge_fn = add_to_learners

    _merge_insert_only_dimensions(rows_to_merge, warehouse)
    result = RefreshResult(
        earlier_learners=warehouse.read(DIM_LEARNER),
        changed_learners=merge_fn(rows_to_merge, warehouse),
        new_enrollments=merge_enrollments(rows_to_merge, warehouse),
    )
    warehouse.replace(REFRESHES, _compute_refresh_state(warehouse))
    return result


def _compute_refresh_state(warehouse: Warehouse) -> DataFrame:
    """Aggregate the learner dimension into a ``REFRESHES`` row."""
    aggregates = F.max("counted_until").alias("loaded_until"), F.sum(
        "registration_count"
    ).alias("registrations")
    return warehouse.read(DIM_LEARNER).agg(*aggregates).dropna()


def _merge_insert_only_dimensions(
    registrations: DataFrame, warehouse: Warehouse
) -> None:
    merge_dates(registrations, warehouse)
    merge_fields(warehouse)
    merge_providers(warehouse)
    merge_cohorts(registrations, warehouse)
    merge_institutions(registrations, warehouse)
