"""Jobs that build the star schema dimensions, fact tables and scores.

Dimensions are built in two runs to simulate incremental loading: first from the rows ingested before
``first_run``, then from all rows. This order determines how surrogate keys are assigned.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from rollbook.gold import attributes, dimensions, facts, migration, scoring, star
from rollbook.matching.aliases import ALIAS_MAP, build_alias_groups, alias_map
from rollbook.plans import (
    FIRST_GOLD_RUN,
    RUN_TIME,
    get_run_snapshots,
    open_job,
    seed_history,
)
from rollbook.reports.dashboards import publish_view
from rollbook.reports.enrollment import compute_enrollment_growth, with_dimension_names
from rollbook.reports.operations import count_table_rows, count_table_changes
from rollbook.session import materialize
from rollbook.silver.load import load_exports
from rollbook.silver.registrations import REGISTRATIONS_LOADER
from rollbook.sources import tables
from rollbook.sources.dataset import Dataset

LAST_GOLD_RUN = datetime(2026, 1, 1, tzinfo=timezone.utc)


def dim_date(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Extend the date dimension through the latest ingestion date."""
    data, warehouse = open_job(spark, data_dir, output_root)
    star.merge_dates(data.registrations, warehouse)
    return warehouse.read(tables.DIM_DATE)


def dim_cohort(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Insert new cohorts into the cohort dimension."""
    data, warehouse = open_job(spark, data_dir, output_root)
    star.merge_cohorts(data.registrations, warehouse)
    return warehouse.read(tables.DIM_COHORT)


def dim_institution(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_run: datetime = FIRST_GOLD_RUN,
) -> DataFrame:
    """Assign each institution name a surrogate key that is stable across runs."""
    data, warehouse = open_job(spark, data_dir, output_root)
    for registrations in get_run_snapshots(data.registrations, first_run):
        star.merge_institutions(registrations, warehouse)
    return warehouse.read(tables.DIM_INSTITUTION)


def dim_learner(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_run: datetime = FIRST_GOLD_RUN,
) -> DataFrame:
    """Upsert each learner's first-seen date, latest cohort and registration count."""
    data, warehouse = open_job(spark, data_dir, output_root)
    for registrations in get_run_snapshots(data.registrations, first_run):
        star.merge_learners(registrations, warehouse)
    return warehouse.read(tables.DIM_LEARNER).drop("counted_until")


def bridge_learner_field(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Insert new enrollments into the bridge table."""
    data, warehouse = open_job(spark, data_dir, output_root)
    warehouse.insert_new(tables.BRIDGE, dimensions.enrollments(data.registrations))
    return warehouse.read(tables.BRIDGE)


def expand_both(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Add enrollments found only in score sheets to the bridge table, expanding "Both" to two fields."""
    data, warehouse = open_job(spark, data_dir, output_root)
    warehouse.insert_new(tables.BRIDGE, dimensions.enrollments(data.registrations))
    warehouse.insert_new(
        tables.BRIDGE, facts.build_score_enrollments(data.scores, data.identity_map)
    )
    return warehouse.read(tables.BRIDGE)


def backfill_gold(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_run: datetime = FIRST_GOLD_RUN,
) -> DataFrame:
    """Backfill the star schema, then repeat the last run to check idempotency.

    Returns each table's row count after each of the two runs, and the number of rows the rerun changed.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    initial_df, full_df = get_run_snapshots(data.registrations, first_run)

    def run_backfill(registrations: DataFrame) -> dict[str, DataFrame]:
        star.backfill(registrations, warehouse)
        return {table.name: warehouse.read(table) for table in tables.STAR_TABLES}

    first = run_backfill(initial_df)
    final = run_backfill(full_df)
    rerun = run_backfill(full_df)
    changes = count_table_changes(final, rerun).toDF(
        "table_name", "final_rows", "repeat_changes"
    )
    return (
        count_table_rows(first)
        .toDF("table_name", "first_rows")
        .join(changes, "table_name")
    )


def incremental_gold(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    last_run: datetime = LAST_GOLD_RUN,
) -> DataFrame:
    """Load Gold up to ``last_run``, refresh it incrementally from later rows, and return the changes."""
    data, warehouse = open_job(spark, data_dir, output_root)
    registrations = data.registrations
    star.refresh(registrations, warehouse, until=last_run)
    return star.refresh(registrations, warehouse).changes()


def exports_to_enrollment(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load pending registration forms into Silver and Gold.

    Returns learner counts per cohort and field before and after the load.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    seed_history(
        warehouse, data, tables.REGISTRATIONS, tables.IDENTITY_MAP, tables.RUN_LOG
    )
    star.merge_fields(warehouse)

    def update_bridge(registrations: DataFrame) -> DataFrame:
        star.merge_cohorts(registrations, warehouse)
        star.merge_enrollments(registrations, warehouse)
        return warehouse.read(tables.BRIDGE)

    previous_bridge = update_bridge(warehouse.read(tables.REGISTRATIONS))
    load = load_exports(
        data.exports, warehouse, run_time, loaders=[REGISTRATIONS_LOADER]
    )
    growth = compute_enrollment_growth(
        previous_bridge, update_bridge(load.rows[REGISTRATIONS_LOADER])
    )
    enriched = with_dimension_names(
        growth, warehouse.read(tables.DIM_FIELD), warehouse.read(tables.DIM_COHORT)
    )
    return enriched.select(
        "cohort_id", "field_name", "cohort_name", "learners_before", "learners_after"
    )


def fact_scores(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the score fact table with each learner's latest measures per cohort and field.

    Also stores ranks when ``output_root`` is set.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    data = data
    fact_df = warehouse.replace(
        facts.FACT_SCORES, facts.build_score_facts(data.scores, data.identity_map)
    )
    if output_root:
        scoring.store_ranks(fact_df, warehouse)
    return fact_df


def fact_engagement(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the engagement fact table with each learner's minutes and skills per cohort and provider.

    Also stores engagement scores when ``output_root`` is set.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    data = data
    fact_df = warehouse.replace(
        facts.FACT_ENGAGEMENT,
        facts.build_engagement_facts(data.activity, data.identity_map),
    )
    if output_root:
        scoring.store_engagement_scores(fact_df, warehouse)
    return fact_df


def fact_feedback(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the feedback fact table with each response's learner, cohort, field and sentiment."""
    data, warehouse = open_job(spark, data_dir, output_root)
    data = data
    fact_df = facts.build_feedback_facts(data.feedback, data.identity_map)
    return warehouse.replace(facts.FACT_FEEDBACK, fact_df)


def aliases_to_facts(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Write v2 score and engagement facts, which also match learners by username and secondary email.

    Returns the v2 score rows and activity minutes compared with v1.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    scores = data.scores
    activity = data.activity
    identity_map = data.identity_map
    aliases = warehouse.replace(
        ALIAS_MAP, alias_map(build_alias_groups(data.exports, identity_map))
    )
    return facts.compare_fact_versions(
        warehouse.replace(
            facts.FACT_SCORES_V2, facts.build_score_facts(scores, identity_map, aliases)
        ),
        warehouse.replace(
            facts.FACT_ENGAGEMENT_V2,
            facts.build_engagement_facts(activity, identity_map, aliases),
        ),
        facts.build_score_facts(scores, identity_map),
        facts.build_engagement_facts(activity, identity_map),
    )


def migrate_learner_ids(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Recompute IDs from normalized emails, merge duplicate identities, and return the old-to-new mapping."""
    data, warehouse = open_job(spark, data_dir, output_root)
    migration.migrate_ids(
        seed_history(warehouse, data, tables.IDENTITY_MAP, tables.REGISTRATIONS)
    )
    return migration.build_migration_report(warehouse)


def standardize_learner_attributes(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    min_learners: int = attributes.MIN_TERM_LEARNERS,
) -> DataFrame:
    """Write the citizenship vocabulary and each learner's standardized citizenship and grade band."""
    data, warehouse = open_job(spark, data_dir, output_root)
    spellings = attributes.build_citizenship_vocabulary(
        data.registrations, min_learners
    )
    vocabulary = warehouse.replace(attributes.CITIZENSHIP_SPELLINGS, spellings)
    learners = attributes.learner_attributes(data.registrations, vocabulary)
    return warehouse.replace(attributes.LEARNER_ATTRIBUTES, learners)


def scores_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute points and ranks per cohort and field, and publish them as the view ``v_scores_v1``."""
    version = scoring.SCORES_V1
    return publish_view(
        version.ranked(materialize_score_facts(Dataset(spark, data_dir))), version.view
    )


def compare_score_versions(
    spark: SparkSession,
    data_dir: str,
    minutes_weight: float = scoring.SCORES_V2.minutes_weight,
) -> DataFrame:
    """Compare ranks and points with and without learning minutes, and publish both versions as views."""
    old = scoring.SCORES_V1
    new = replace(scoring.SCORES_V2, minutes_weight=minutes_weight)
    ranked_scores = scoring.rank_scores_by_version(
        materialize_score_facts(Dataset(spark, data_dir)), old, new
    )
    for version in (old, new):
        publish_view(version.taken_from(ranked_scores), version.view)
    return scoring.compare_scoring_versions(ranked_scores, old, new)


def engagement_v1(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] = scoring.EQUAL_WEIGHTS,
) -> DataFrame:
    """Publish engagement scores per learner, cohort and provider as the view ``v_engagement_v1``."""
    data = Dataset(spark, data_dir)
    engagement = materialize(
        facts.build_engagement_facts(data.activity, data.identity_map).drop("exports")
    )
    return publish_view(
        scoring.engagement_scores(engagement, weights), scoring.ENGAGEMENT_VIEW
    )


def materialize_score_facts(data: Dataset) -> DataFrame:
    """Materialize the score facts, since scoring reads them twice: for the maximum, then for each row."""
    return materialize(
        facts.build_score_facts(data.scores, data.identity_map).drop("source_file")
    )
