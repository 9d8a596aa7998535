"""Measure how reach and campaigns relate to registrations.

Date ranges are exploded into one row per day, which turns each range join into an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.numbers import total
from rollbook.functions.text import fold
from rollbook.functions.times import month_start, utc_date
from rollbook.marketing.reach import REACH_METRICS, reach_figures
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize

LEAD_DAYS = 28
BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
SPIKE_FACTOR = 2
RESPONSE_DAYS = 3


def cohort_conversion(
    daily_reach: DataFrame, registrations: DataFrame, lead_days: int = LEAD_DAYS
) -> DataFrame:
    """Compare each channel's reach in the ``lead_days`` before a cohort starts with the cohort's learner count."""
    via_social_media = F.col("where_heard_category") == "social_media"
    cohorts = (
        registrations.groupBy(F.col("cohort_name").alias("cohort_id"), "learner_id")
        .agg(F.bool_or(via_social_media).alias("via_social_media"))
        .groupBy("cohort_id")
        .agg(
            F.count("*").alias("learners"),
            F.count_if("via_social_media").alias("social_media_learners"),
        )
        .withColumn("start_date", month_start(F.col("cohort_id")))
        .dropna(subset="start_date")
    )
    return (
        cohorts.withColumn("channel", F.explode(F.lit(list(REACH_METRICS))))
        .withColumn(
            "metric_date",
            _explode_date_range("start_date", -lead_days, "start_date", -1),
        )
        .join(daily_reach, ["channel", "metric_date"], "left")
        .groupBy("cohort_id", "channel", "learners", "social_media_learners")
        .agg(total("reach").alias("reach_before"))
        .select(
            "cohort_id",
            "channel",
            "reach_before",
            "learners",
            "social_media_learners",
            F.try_divide(1000 * F.col("learners"), "reach_before").alias(
                "learners_per_thousand"
            ),
        )
    )


def detect_spikes(
    daily_reach: DataFrame, series_columns: Sequence[str] = ("channel",)
) -> DataFrame:
    """Return the days on which a series' reach exceeds twice its trailing average over reported days."""
    # Each series has one row per calendar day, so window partitions stay small.
    baseline_window = (
        Window.partitionBy(*series_columns)
        .orderBy(F.unix_date("metric_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    baseline = F.col("baseline")
    return (
        daily_reach.select(
            *series_columns,
            F.col("metric_date").alias("spike_date"),
            "reach",
            F.avg("reach").over(baseline_window).alias("baseline"),
            F.count("*").over(baseline_window).alias("days"),
        )
        .filter(F.col("days") >= MIN_BASELINE_DAYS)
        .filter((baseline > 0) & (F.col("reach") > SPIKE_FACTOR * baseline))
        .drop("days")
    )


def with_spike_response(spike_days: DataFrame, registrations: DataFrame) -> DataFrame:
    """Add counts of learners who registered in the window before each spike and the window starting on it."""
    # Safe to broadcast: at most a few rows per calendar day, regardless of data volume.
    windows = F.broadcast(
        spike_days.select("spike_date")
        .distinct()
        .withColumn(
            "day",
            _explode_date_range(
                "spike_date", -RESPONSE_DAYS, "spike_date", RESPONSE_DAYS - 1
            ),
        )
    )
    is_after = F.col("day") >= F.col("spike_date")
    learner_counts = (
        registrations.select("learner_id", utc_date("start_time").alias("day"))
        .join(windows, "day")
        .select("spike_date", "learner_id", is_after.alias("is_after"))
        .distinct()
        .groupBy("spike_date")
        .agg(
            F.count_if(~F.col("is_after")).alias("learners_before"),
            F.count_if("is_after").alias("learners_after"),
        )
    )
    count_columns = ["learners_before", "learners_after"]
    joined = spike_days.join(learner_counts, "spike_date", "left").fillna(
        0, count_columns
    )
    return joined.select(*spike_days.columns, *count_columns)


def with_campaign_reach(campaigns: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add each campaign's ``reach``: the total for its account and channel from its first to its last day.

    Overlapping campaigns on an account and channel split each day's reach equally. Channels match case-insensitively.
    """
    join_keys = ["account_id", "channel", "metric_date"]
    campaign_days = campaigns.select(
        "campaign_id",
        "account_id",
        fold("channel").alias("channel"),
        _explode_date_range("first_day", 0, "last_day", 0).alias("metric_date"),
    ).dropna()
    daily_metrics = (
        reach_figures(metrics)
        .withColumn("channel", F.lower("channel"))
        .groupBy(*join_keys)
    )
    shares = (
        campaign_days.groupBy(*join_keys)
        .count()
        .join(daily_metrics.agg(total("metric_value").alias("reach")), join_keys)
        .select(
            *join_keys, (F.greatest("reach", F.lit(0)) / F.col("count")).alias("share")
        )
    )
    by_campaign = lookup_join(
        campaign_days, shares, join_keys, sized_like=metrics
    ).groupBy("campaign_id")
    return campaigns.join(
        by_campaign.agg(F.sum("share").alias("reach")), "campaign_id", "left"
    ).fillna(0.0, "reach")


def compute_campaign_roi(
    campaigns: DataFrame,
    registrations: DataFrame,
    learner_value: Column | float,
    weight: Column | float = 1.0,
    response_days: int = RESPONSE_DAYS,
) -> DataFrame:
    """Attribute new learners to campaigns, and compute each campaign's cost per learner and return on spend.

    ``campaigns`` has one row per ``campaign_id`` with ``first_day``, ``last_day`` and ``spend``. Each learner
    is counted once, on their first registration date, with credit split by ``weight`` among the campaigns
    that ran on that day or ended at most ``response_days`` before it. Campaigns with missing or
    reversed dates get no learners, and negative spend is treated as null.
    """
    campaigns = materialize(campaigns)
    daily_new_learners = (
        registrations.groupBy("learner_id")
        .agg(utc_date(F.min("start_time")).alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("newcomers"))
    )
    campaign_days = campaigns.filter("first_day <= last_day").select(
        "campaign_id",
        F.lit(weight).alias("weight"),
        _explode_date_range("first_day", 0, "last_day", response_days).alias("day"),
    )
    credit_per_day = (
        campaign_days.groupBy("day")
        .agg(F.sum("weight").alias("weights"))
        .join(daily_new_learners, "day")
        .select("day", F.try_divide("newcomers", "weights").alias("credit"))
    )
    attributed = (
        lookup_join(
            campaign_days, credit_per_day, ["day"], sized_like=daily_new_learners
        )
        .groupBy("campaign_id")
        .agg(F.sum(F.col("weight") * F.col("credit")).alias("attributed_learners"))
    )
    learners = F.col("attributed_learners")
    spend = F.when(F.col("spend") >= 0, F.col("spend"))
    return (
        campaigns.join(attributed, "campaign_id", "left")
        .fillna(0.0, "attributed_learners")
        .withColumns(
            {
                "cost_per_learner": F.try_divide(spend, learners),
                "return_on_spend": F.try_divide(
                    learners * learner_value - spend, spend
                ),
            }
        )
    )


def _explode_date_range(
    start_column: str, start_offset: int, end_column: str, end_offset: int
) -> Column:
    """Explode the inclusive range between two offset dates into one row per day, or a single null if it is empty."""
    start = F.date_add(start_column, start_offset)
    end = F.date_add(end_column, end_offset)
    return F.explode_outer(F.when(start <= end, F.sequence(start, end)))
