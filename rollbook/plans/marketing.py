"""Jobs that load marketing channel exports and analyze reach against registrations."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.marketing import impact, linkedin, reach, web, youtube
from rollbook.marketing.feeds import REPORT_COLUMNS, Feed, load_feeds
from rollbook.marketing.load import load_marketing
from rollbook.operators.frames import union_labelled
from rollbook.plans import FIRST_GOLD_RUN, RUN_TIME, get_run_snapshots, open_job
from rollbook.session import materialize
from rollbook.sources.dataset import Dataset
from rollbook.sources.warehouse import Warehouse


def youtube_summary(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load YouTube views, watch time and subscribers per account and report."""
    data, warehouse = open_job(spark, data_dir, output_root)
    return _load_feed(youtube.SUMMARY, data.exports, warehouse, run_time)


def youtube_top_content(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load each video's views and rank per report."""
    data, warehouse = open_job(spark, data_dir, output_root)
    return _load_feed(youtube.TOP_CONTENT, data.exports, warehouse, run_time).drop(
        "source_file"
    )


def youtube_breakdowns(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load YouTube views by search term and by device."""
    data, warehouse = open_job(spark, data_dir, output_root)
    feeds = {"search": youtube.SEARCH_TERMS, "device": youtube.DEVICES}
    load_feeds(list(feeds.values()), data.exports, warehouse, run_time)
    breakdown_dfs = {name: feed.content(warehouse) for name, feed in feeds.items()}
    breakdown_columns = ("label", "device", "views", "is_upper_bound", "share_pct")
    return union_labelled(breakdown_dfs, "breakdown").select(
        "source_file", "row_idx", *REPORT_COLUMNS, "breakdown", *breakdown_columns
    )


def linkedin_daily(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load LinkedIn followers, visitors and engagement as one row per account, day and metric."""
    data, warehouse = open_job(spark, data_dir, output_root)
    return _load_feed(linkedin.DAILY, data.exports, warehouse, run_time)


def competitor_metrics(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load competitor exports, unpivoted to one row per account, competitor, metric and day."""
    data, warehouse = open_job(spark, data_dir, output_root)
    metrics_df = _load_feed(linkedin.COMPETITORS, data.exports, warehouse, run_time)
    return linkedin.merge_competitors(metrics_df, warehouse).select(
        "account_id",
        "competitor_name",
        "metric",
        "metric_date",
        "competitor_id",
        "metric_value",
    )


def web_traffic(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load the web traffic fact table with request counts and shares per country and report."""
    data, warehouse = open_job(spark, data_dir, output_root)
    return _load_feed(web.TRAFFIC, data.exports, warehouse, run_time).drop(
        "source_file"
    )


def exports_to_reach(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Load pending channel exports into Silver and Gold, and return the stored reach fact table."""
    data, warehouse = open_job(spark, data_dir, output_root)
    load_marketing(data.exports, warehouse, run_time)
    return warehouse.read(reach.FACT_REACH)


def marketing_dims(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    first_run: datetime = FIRST_GOLD_RUN,
) -> DataFrame:
    """Update the channel and content dimensions, and return the members of both."""
    data, warehouse = open_job(spark, data_dir, output_root)
    for snapshot_df in get_run_snapshots(data.marketing_metrics, first_run):
        reach.merge_dimensions(snapshot_df, warehouse)
    return reach.dimension_members(warehouse)


def marketing_reach(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Rebuild the fact table of daily and weekly reach per channel."""
    data, warehouse = open_job(spark, data_dir, output_root)
    # The fact table is partitioned by day, so reading it all back costs more than materializing it.
    reach_df = materialize(reach.build_reach_facts(data.marketing_metrics))
    warehouse.replace(reach.FACT_REACH, reach_df)
    return reach_df


def marketing_conversion(
    spark: SparkSession, data_dir: str, lead_days: int = impact.LEAD_DAYS
) -> DataFrame:
    """Compare each channel's reach before a cohort starts with the cohort's registered learner count."""
    data = Dataset(spark, data_dir)
    daily_reach_df = reach.daily_reach(data.marketing_metrics)
    return impact.cohort_conversion(daily_reach_df, data.registrations, lead_days)


def marketing_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reach spikes per channel, with registration counts just before and after each spike."""
    data = Dataset(spark, data_dir)
    spikes_df = impact.detect_spikes(reach.daily_reach(data.marketing_metrics))
    return impact.with_spike_response(spikes_df, data.registrations)


def campaign_roi(
    spark: SparkSession,
    data_dir: str,
    campaigns: DataFrame | None = None,
    learner_value: float | None = None,
) -> DataFrame:
    """Compute each campaign's reach, attributed new learners and ROI.

    Registrations do not reference a campaign, so attribution is split across concurrent campaigns by daily reach.
    ``campaigns`` overrides the dataset's campaigns. ``learner_value`` is the default for campaigns without one.
    """
    data = Dataset(spark, data_dir)
    reach_df = impact.with_campaign_reach(
        data.campaigns if campaigns is None else campaigns, data.marketing_metrics
    )
    value_per_learner = F.coalesce("learner_value", F.lit(learner_value))
    reach_per_day = F.try_divide("reach", F.datediff("last_day", "first_day") + 1)
    return impact.compute_campaign_roi(
        reach_df, data.registrations, value_per_learner, reach_per_day
    )


def _load_feed(
    feed: Feed, exports: Exports, warehouse: Warehouse, run_time: datetime
) -> DataFrame:
    load_feeds([feed], exports, warehouse, run_time)
    return feed.content(warehouse)
