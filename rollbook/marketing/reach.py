"""Aggregate cross-channel reach, deduplicating metrics that later reports restate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import total
from rollbook.functions.text import filled
from rollbook.functions.times import week_start
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.frames import union_labelled
from rollbook.operators.merge import get_new_dimension_members
from rollbook.sources.tables import Table
from rollbook.sources.warehouse import Warehouse

GOLD_MARKETING = "gold_marketing"

# Channel names by id, and the metric that measures each channel's reach.
CHANNELS = {1: "YouTube", 2: "LinkedIn", 3: "Web"}
REACH_METRICS = {"YouTube": "views", "LinkedIn": "impressions", "Web": "requests"}

METRIC_KEY = ("account_id", "channel", "metric_date", "item", "metric")

DIM_CHANNEL = Table(
    GOLD_MARKETING,
    "dim_channel",
    "channel_id BIGINT NOT NULL, channel_name STRING NOT NULL",
    key=("channel_id",),
)
DIM_CONTENT = Table(
    GOLD_MARKETING,
    "dim_content",
    "content_id BIGINT NOT NULL, content_name STRING NOT NULL",
    key=("content_id",),
)
FACT_REACH = Table(
    GOLD_MARKETING,
    "fact_marketing_reach",
    """grain STRING NOT NULL, period_start DATE NOT NULL, channel STRING NOT NULL,
    reach BIGINT NOT NULL, accounts BIGINT NOT NULL""",
    partition_by=("grain", "period_start"),
)


def is_reach_metric() -> Column:
    """Return a filter for each channel's reach metric that supports Parquet predicate pushdown."""
    predicates = (
        f"channel = '{name}' AND metric = '{metric}'"
        for name, metric in REACH_METRICS.items()
    )
    return F.expr(" OR ".join(predicates))


def get_latest_metrics(metrics: DataFrame) -> DataFrame:
    """Return the latest value of each dated metric, even if it is null. Supports streaming input."""
    order_cols = ["ingestion_time", "metric_value"]
    dated_df = metrics.filter(F.col("metric_date").isNotNull())
    return deduplicate_by_max(
        dated_df.select(*METRIC_KEY, *order_cols), METRIC_KEY, order_cols
    )


def reach_figures(metrics: DataFrame) -> DataFrame:
    return get_latest_metrics(metrics.filter(is_reach_metric()))


def daily_reach(metrics: DataFrame) -> DataFrame:
    """Sum ``reach`` across all accounts by channel and ``metric_date``."""
    grouped = reach_figures(metrics).groupBy("channel", "metric_date")
    return grouped.agg(total("metric_value").alias("reach"))


def build_reach_facts(metrics: DataFrame) -> DataFrame:
    """Aggregate each channel's reach and reporting account count at daily and weekly grain."""
    periods = F.create_map(
        F.lit("day"), "metric_date", F.lit("week"), week_start("metric_date")
    )
    return (
        reach_figures(metrics)
        .select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start", "channel")
        .agg(
            total("metric_value").alias("reach"),
            F.count_distinct("account_id").alias("accounts"),
        )
    )


def merge_dimensions(metrics: DataFrame, warehouse: Warehouse) -> None:
    """Add the channels and any new video titles to their dimensions. Existing ids never change."""
    warehouse.seed(DIM_CHANNEL, CHANNELS.items())
    youtube_df = metrics.filter(F.col("channel") == "YouTube")
    titles_df = youtube_df.select(filled("item").alias("content_name")).dropna()
    new_df = get_new_dimension_members(
        warehouse.read(DIM_CONTENT), titles_df, "content_name", "content_id"
    )
    warehouse.append(DIM_CONTENT, new_df)


def dimension_members(warehouse: Warehouse) -> DataFrame:
    """Union the members of the channel and content dimensions."""
    tables = {"channel": DIM_CHANNEL, "content": DIM_CONTENT}
    members = {
        name: warehouse.read(table).toDF("member_id", "member_name")
        for name, table in tables.items()
    }
    return union_labelled(members, "dimension")
