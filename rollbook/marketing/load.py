"""Load all channel exports into the marketing star schema."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import with_clean_header
from rollbook.functions.numbers import whole
from rollbook.functions.text import lookup_value
from rollbook.marketing import linkedin, reach, web, youtube
from rollbook.marketing.feeds import (
    SILVER_MARKETING,
    Feed,
    FeedResult,
    load_feeds,
    single_kind,
)
from rollbook.operators.frames import union_labelled
from rollbook.session import run_concurrently
from rollbook.silver.run_log import FAILED, SKIPPED, log_rows, pending
from rollbook.sources.tables import RUN_LOG, Table
from rollbook.sources.warehouse import Warehouse

FEEDS = (
    youtube.SUMMARY,
    youtube.TOP_CONTENT,
    youtube.SEARCH_TERMS,
    youtube.DEVICES,
    linkedin.DAILY,
    linkedin.COMPETITORS,
    web.TRAFFIC,
)

UNKNOWN_LAYOUT = "unsupported_marketing_schema"

# Maps the LinkedIn daily metrics that are compared across channels to their standard names.
LINKEDIN_METRICS = {
    "impressions_total": "impressions",
    "clicks_total": "clicks",
    "reactions_total": "reactions",
    "total_followers": "new_followers",
}

# The loader column identifies each metric's source feed. It is null for migrated historical rows.
METRICS = Table(
    SILVER_MARKETING,
    "marketing_metrics",
    """account_id BIGINT NOT NULL, channel STRING NOT NULL, metric_date DATE, item STRING,
    metric STRING NOT NULL, metric_value BIGINT, source_file STRING NOT NULL,
    ingestion_time TIMESTAMP NOT NULL, loader STRING""",
)


def is_channel_export() -> Column:
    return reduce(or_, (feed.layout.has_path() for feed in FEEDS))


def load_marketing(
    exports: Exports, warehouse: Warehouse, run_time: datetime, *, dry_run: bool = False
) -> FeedResult:
    """Merge pending files into each feed's table and refresh the downstream tables."""
    result = load_feeds(FEEDS, exports, warehouse, run_time, dry_run=dry_run)
    unmatched_df = pending(
        _get_unmatched_file_outcomes(exports), warehouse.read(RUN_LOG)
    )
    if not dry_run:
        unmatched_df = warehouse.append(RUN_LOG, log_rows(unmatched_df, run_time))
        history_df = warehouse.read(METRICS).filter(F.col("loader").isNull())
        warehouse.replace(
            METRICS,
            history_df.unionByName(METRICS.conform(_build_unified_metrics(warehouse))),
        )
        refresh_marketing(warehouse)
    return FeedResult(result.rows, result.files.unionByName(unmatched_df))


def refresh_marketing(warehouse: Warehouse) -> None:
    """Merge the dimensions and rebuild the reach fact table from the stored metrics."""
    metrics = warehouse.read(METRICS)
    run_concurrently(
        warehouse.spark,
        [
            lambda: linkedin.merge_competitors(
                warehouse.read(linkedin.COMPETITORS.table), warehouse
            ),
            lambda: reach.merge_dimensions(metrics, warehouse),
            lambda: warehouse.replace(
                reach.FACT_REACH, reach.build_reach_facts(metrics)
            ),
        ],
    )


def _get_unmatched_file_outcomes(exports: Exports) -> DataFrame:
    """Return load outcomes for channel exports that are unreadable or whose header matches no feed."""
    matches_feed = reduce(
        or_, (feed.layout.has_path() & feed.layout.accepts_header() for feed in FEEDS)
    )
    is_unreadable = F.isnull("header")
    zero = F.lit(0).cast("long")
    return (
        with_clean_header(exports.files.filter(is_channel_export()))
        .filter(is_unreadable | ~matches_feed)
        .select(
            "source_file",
            F.lit("marketing").alias("loader"),
            F.when(is_unreadable, FAILED).otherwise(SKIPPED).alias("status"),
            zero.alias("row_count"),
            zero.alias("error_count"),
            F.when(is_unreadable, exports.failure())
            .otherwise(UNKNOWN_LAYOUT)
            .alias("message"),
        )
    )


def _build_unified_metrics(warehouse: Warehouse) -> DataFrame:
    """Union the metrics of all channels.

    YouTube and web reports have no daily breakdown, so their metrics use the report date.
    """

    def read_feed(feed: Feed) -> DataFrame:
        return warehouse.read(feed.table).withColumn("loader", F.lit(feed.table.name))

    youtube_df = read_feed(youtube.TOP_CONTENT).filter(
        F.col("report_kind") == single_kind()
    )
    linkedin_df = read_feed(linkedin.DAILY).withColumn(
        "metric", lookup_value(F.col("metric"), LINKEDIN_METRICS)
    )
    metrics_by_channel = {
        "YouTube": _to_metric_rows(youtube_df, item="content", metric="views"),
        "LinkedIn": linkedin_df.dropna(subset="metric").withColumn(
            "metric_value", whole(F.col("metric_value"))
        ),
        "Web": _to_metric_rows(
            read_feed(web.TRAFFIC), item="country", metric="requests"
        ),
    }
    return union_labelled(metrics_by_channel, "channel")


def _to_metric_rows(df: DataFrame, item: str, metric: str) -> DataFrame:
    return df.select(
        "account_id",
        F.col("report_date").alias("metric_date"),
        F.col(item).alias("item"),
        F.lit(metric).alias("metric"),
        F.col(metric).alias("metric_value"),
        "source_file",
        "ingestion_time",
        "loader",
    )
