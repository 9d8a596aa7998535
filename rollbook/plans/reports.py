"""Reports and dashboards computed directly from Silver. Dashboards are also published as views."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rollbook.gold import dimensions, facts, star
from rollbook.gold.scoring import SCORES_V1
from rollbook.marketing import reach
from rollbook.marketing.load import METRICS, load_marketing, refresh_marketing
from rollbook.plans import (
    FIRST_GOLD_RUN,
    RUN_TIME,
    get_run_snapshots,
    open_job,
    seed_history,
)
from rollbook.plans.star import materialize_score_facts
from rollbook.reports import dashboards, enrollment, opinions, sketches, views
from rollbook.reports.dashboards import publish_view
from rollbook.session import run_concurrently
from rollbook.silver.load import load_exports
from rollbook.sources.dataset import Dataset
from rollbook.sources.tables import IDENTITY_MAP, RUN_LOG, SILVER_TABLES


def enrollment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all enrollments with their field and cohort names."""
    registrations_df = Dataset(spark, data_dir).registrations
    enrollments_df = enrollment.with_dimension_names(
        dimensions.enrollments(registrations_df),
        dimensions.build_field_dimension(spark),
        dimensions.cohorts(registrations_df),
    )
    return enrollments_df.select("learner_id", "field_name", "cohort_name", "source")


def learner_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registered learners who were active, were scored or gave feedback, per cohort and field."""
    data = Dataset(spark, data_dir)
    return enrollment.compute_funnel(
        dimensions.enrollments(data.registrations),
        facts.build_engagement_facts(data.activity, data.identity_map),
        facts.build_score_facts(data.scores, data.identity_map),
        facts.build_feedback_facts(data.feedback, data.identity_map),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count returning learners and those who enroll in a new field, by their first cohort."""
    return enrollment.retention(
        dimensions.enrollments(Dataset(spark, data_dir).registrations)
    )


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the registration-to-enrollment conversion rate per cohort and training type."""
    return enrollment.compute_conversion_rates(Dataset(spark, data_dir).exports)


def registration_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate registrations by cohort, school grade and referral source, with all subtotals."""
    return enrollment.summarize_demographics(Dataset(spark, data_dir).registrations)


def institution_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize learner counts and scores per institution."""
    data = Dataset(spark, data_dir)
    ranked_scores_df = SCORES_V1.ranked(materialize_score_facts(data))
    return enrollment.summarize_institution_performance(
        data.registrations, ranked_scores_df
    )


def expert_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of experts' experience and likelihood-to-recommend ratings per cohort."""
    return opinions.compute_rating_distribution(Dataset(spark, data_dir).feedback)


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net sentiment trend across cohorts, per field and respondent type."""
    return opinions.compute_sentiment_by_cohort(
        facts.responses(Dataset(spark, data_dir).feedback)
    )


def approx_distinct_learners(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Store a sketch per cohort and programme, and estimate distinct learner counts from the sketches."""
    data, warehouse = open_job(spark, data_dir, output_root)
    sketches_df = sketches.learner_sketches(data.registrations)
    stored_sketches_df = warehouse.replace(sketches.LEARNER_SKETCHES, sketches_df)
    return sketches.estimate_distinct_learners(stored_sketches_df)


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of each score measure per cohort."""
    return sketches.compute_score_percentiles(Dataset(spark, data_dir).scores)


def dash_admin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per learner, with email and name. The ``dash_admin`` view omits both columns."""
    data = Dataset(spark, data_dir)
    dashboard_df = dashboards.build_admin_dashboard(
        dimensions.learners(data.registrations),
        dimensions.enrollments(data.registrations),
        SCORES_V1.ranked(materialize_score_facts(data)),
        facts.build_engagement_facts(data.activity, data.identity_map),
    )
    publish_view(dashboard_df, "dash_admin")
    return publish_view(
        dashboards.with_identity(dashboard_df, data.identity_map),
        "dash_admin_authorised",
    )


def dash_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish monthly reach, engagement and follower growth per account and channel."""
    dashboard_df = dashboards.build_marketing_dashboard(
        Dataset(spark, data_dir).marketing_metrics
    )
    return publish_view(dashboard_df, "dash_marketing")


def dash_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish KPIs and trends per cohort."""
    data = Dataset(spark, data_dir)
    points_df = SCORES_V1.points(materialize_score_facts(data))
    dashboard_df = dashboards.build_board_dashboard(
        data.registrations, points_df, facts.responses(data.feedback)
    )
    return publish_view(dashboard_df, "dash_board")


def dash_public(
    spark: SparkSession, data_dir: str, min_group: int = dashboards.MIN_PUBLIC_GROUP
) -> DataFrame:
    """Publish anonymous learner counts for the website, suppressing groups smaller than ``min_group``."""
    dashboard_df = dashboards.build_public_dashboard(
        Dataset(spark, data_dir).registrations, min_group
    )
    return publish_view(dashboard_df, "dash_public")


def exports_to_dashboards(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run the end-to-end pipeline: load all pending exports, refresh Gold and publish the views.

    A new warehouse first bootstraps Gold from historical data only. Returns each view's row count and control total.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    seed_history(warehouse, data, IDENTITY_MAP, *SILVER_TABLES, RUN_LOG, METRICS)

    def refresh_training() -> None:
        star.refresh_stored(warehouse)
        facts.rebuild_facts(warehouse)

    if not warehouse.labels(star.REFRESHES):
        reach.merge_dimensions(
            get_run_snapshots(warehouse.read(METRICS), FIRST_GOLD_RUN)[0], warehouse
        )
        run_concurrently(
            spark, [refresh_training, lambda: refresh_marketing(warehouse)]
        )
    load_exports(data.exports, warehouse, run_time)
    run_concurrently(
        spark,
        [refresh_training, lambda: load_marketing(data.exports, warehouse, run_time)],
    )

    view_names = {*views.CONTROL_COLUMNS, "dash_admin_authorised"}
    views.publish_views(warehouse, restricted=True, now=run_time, only=view_names)
    return views.compute_control_totals(spark)
