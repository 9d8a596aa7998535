"""Migrate learner ids to email-derived pseudonyms across the identity map, Silver and Gold."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import pseudonym, strip
from rollbook.gold import facts, star
from rollbook.operators.joins import lookup_join
from rollbook.sources.tables import (
    BRIDGE,
    DIM_LEARNER,
    IDENTITY_MAP,
    REGISTRATIONS,
    SECURE,
    Table,
)
from rollbook.sources.warehouse import Warehouse

ID_MAPPING = Table(
    SECURE,
    "learner_id_mapping",
    "old_learner_id STRING NOT NULL, learner_id STRING NOT NULL",
)


def merged_identities(identity_map: DataFrame) -> DataFrame:
    """Deduplicate by normalized email, keeping the most recently updated row with the earliest ``created_at``."""
    latest = F.struct(
        -F.unix_micros("updated_at"),
        "learner_id",
        "full_name_raw",
        "updated_at",
        "source_file",
    )
    return (
        identity_map.groupBy(F.lower(strip("email_canonical")).alias("email_canonical"))
        .agg(F.min("created_at").alias("created_at"), F.min(latest).alias("latest"))
        .select("email_canonical", "created_at", "latest.*")
        .withColumn("learner_id", pseudonym("email_canonical"))
        .select(*IDENTITY_MAP.columns)
    )


def migrate_ids(warehouse: Warehouse) -> None:
    """Write the old-to-new id mapping and apply it exactly once to every table with learner ids.

    The identity map is replaced last, and its version is the idempotency key for the other writes. A rerun
    resumes an interrupted migration without remapping any id twice, and is a no-op if nothing needs migrating.
    """
    identity_map = warehouse.read(IDENTITY_MAP)
    email = F.col("email_canonical")
    is_canonical = (F.col("learner_id") == pseudonym(email)) & (
        email == F.lower(strip(email))
    )
    if warehouse.labels(ID_MAPPING) and identity_map.filter(~is_canonical).isEmpty():
        return
    label = (
        "migration-"
        + hashlib.sha256(
            repr(sorted(warehouse.labels(IDENTITY_MAP))).encode()
        ).hexdigest()
    )
    mapping = identity_map.select(
        F.col("learner_id").alias("old_learner_id"),
        pseudonym(email).alias("learner_id"),
    )
    changed_ids = warehouse.replace(ID_MAPPING, mapping, label).filter(
        "old_learner_id <> learner_id"
    )

    for table in (REGISTRATIONS, BRIDGE):
        remapped = lookup_join(
            warehouse.read(table),
            changed_ids.toDF("learner_id", "new_id"),
            ["learner_id"],
            "left",
        )
        remapped = remapped.withColumn("learner_id", F.coalesce("new_id", "learner_id"))
        warehouse.replace(
            table,
            star.deduplicate_enrollments(remapped) if table == BRIDGE else remapped,
            label,
        )
    star.rebuild_learners(warehouse)
    merged = merged_identities(identity_map)
    if warehouse.labels(facts.FACT_SCORES) | warehouse.labels(facts.FACT_ENGAGEMENT):
        facts.rebuild_facts(warehouse, identity_map=merged)
    warehouse.replace(IDENTITY_MAP, merged, label)


def build_migration_report(warehouse: Warehouse) -> DataFrame:
    """Report the new id, merged row count and stored learner metrics for each old id in the last migration."""
    mapping = warehouse.read(ID_MAPPING)
    learners = (
        mapping.groupBy("learner_id")
        .agg(F.count("*").alias("merged_rows"))
        .join(
            warehouse.read(IDENTITY_MAP).drop("email_canonical", "full_name_raw"),
            "learner_id",
        )
        .join(
            warehouse.read(DIM_LEARNER).drop("latest_cohort_id", "counted_until"),
            "learner_id",
            "left",
        )
        .fillna(0, "registration_count")
    )
    report = lookup_join(mapping, learners, ["learner_id"], sized_like=mapping)
    return report.select("old_learner_id", *learners.columns)
