"""Unpivot LinkedIn company page exports into one row per metric and day.

Reports overlap, so values are never summed. The latest non-null value is kept for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Sheets, cells_at
from rollbook.bronze.layouts import match_ignore_case
from rollbook.functions.numbers import parse_number
from rollbook.functions.sharing import transform_elements
from rollbook.functions.text import filled, fold, strip
from rollbook.functions.times import parse_time, utc_date
from rollbook.marketing.feeds import (
    PRECEDENCE_COLUMNS,
    PRECEDENCE_DDL,
    REPORT_COLUMNS,
    SILVER_MARKETING,
    Feed,
    channel_layout,
)
from rollbook.marketing.reach import GOLD_MARKETING
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.joins import lookup_join
from rollbook.operators.merge import get_new_dimension_members
from rollbook.sources.tables import Table
from rollbook.sources.warehouse import Warehouse

DIM_COMPETITOR = Table(
    GOLD_MARKETING,
    "dim_competitor",
    "competitor_id BIGINT NOT NULL, competitor_name STRING NOT NULL",
    key=("competitor_id",),
)


def _parse_daily_metrics(sheets: Sheets) -> DataFrame:
    """Parse follower, visitor and engagement exports, which have a row per day and a column per metric."""
    metric_names = transform_elements(
        F.col("lower_header"),
        lambda name: F.btrim(F.regexp_replace(name, "[^a-z0-9]+", "_"), F.lit("_")),
        lambda name: F.when(~name.isin("", "date"), name),
    ).alias("meanings")
    daily_df = sheets.read(
        *REPORT_COLUMNS, "arrived_at", metric_names, clean=filled
    ).withColumn("metric_date", utc_date(parse_time(F.col("date"))))
    return _get_latest_values(daily_df, "metric", DAILY.table.key)


def _parse_competitor_metrics(sheets: Sheets) -> DataFrame:
    """Parse the competitor matrix, which has a row per competitor and metric, and a column per day."""
    metric_dates = F.transform("header", lambda name: utc_date(parse_time(name))).alias(
        "meanings"
    )
    competitor_df = sheets.read(*REPORT_COLUMNS, "arrived_at", metric_dates, clean=fold)
    return _get_latest_values(competitor_df, "metric_date", COMPETITORS.table.key)


def _get_latest_values(
    df: DataFrame, variable_col: str, keys: Sequence[str]
) -> DataFrame:
    """Unpivot the cells and return the latest non-null value per key.

    The ``meanings`` array holds the ``variable_col`` value for each source column, or null to skip it.
    """
    values = transform_elements(
        cells_at("sequence(0, size(meanings) - 1)"), strip, parse_number
    )
    # Parse before exploding so that the null filter does not parse the cells again.
    unpivoted_df = (
        df.select("*", F.posexplode(values).alias("position", "metric_value"))
        .withColumn(variable_col, F.get("meanings", "position"))
        .dropna(subset=[*keys, "metric_value"])
    )
    order_cols = [*PRECEDENCE_COLUMNS, "row_idx"]
    candidates_df = unpivoted_df.select(*keys, *order_cols, "position", "metric_value")
    return deduplicate_by_max(candidates_df, keys, [*order_cols, -F.col("position")])


def merge_competitors(competitor_metrics: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append new competitors to the dimension with the next surrogate keys, and join the keys to the metrics."""
    existing_df = warehouse.read(DIM_COMPETITOR)
    new_df = get_new_dimension_members(
        existing_df, competitor_metrics, "competitor_name", "competitor_id"
    )
    warehouse.append(DIM_COMPETITOR, new_df)
    return lookup_join(
        competitor_metrics, warehouse.read(DIM_COMPETITOR), ["competitor_name"]
    )


DAILY = Feed(
    channel_layout("linkedin", {"date": match_ignore_case("Date")}),
    Table(
        SILVER_MARKETING,
        "linkedin_daily",
        f"""account_id BIGINT NOT NULL, metric_date DATE NOT NULL, metric STRING NOT NULL,
        metric_value DOUBLE NOT NULL, {PRECEDENCE_DDL}""",
        key=("account_id", "metric_date", "metric"),
    ),
    _parse_daily_metrics,
)

COMPETITORS = Feed(
    channel_layout(
        "linkedin",
        {
            "competitor_name": match_ignore_case("Competitor"),
            "metric": match_ignore_case("Metric"),
        },
    ),
    Table(
        SILVER_MARKETING,
        "linkedin_competitors",
        f"""account_id BIGINT NOT NULL, competitor_name STRING NOT NULL, metric STRING NOT NULL,
        metric_date DATE NOT NULL, metric_value DOUBLE NOT NULL, {PRECEDENCE_DDL}""",
        key=("account_id", "competitor_name", "metric", "metric_date"),
    ),
    _parse_competitor_metrics,
)
