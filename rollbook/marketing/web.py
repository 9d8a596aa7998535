"""Parse web analytics exports into request counts per country."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Sheets
from rollbook.bronze.layouts import match_ignore_case
from rollbook.functions.numbers import parse_number, whole
from rollbook.functions.text import filled
from rollbook.gold.dimensions import date_attributes
from rollbook.marketing.feeds import (
    LINEAGE_DDL,
    REPORT_COLUMNS,
    REPORT_DDL,
    Feed,
    channel_layout,
    single_kind,
)
from rollbook.marketing.reach import GOLD_MARKETING
from rollbook.operators.joins import with_group_aggregates
from rollbook.sources.tables import Table


def _parse_traffic(sheets: Sheets) -> DataFrame:
    country = F.coalesce(F.lower("country"), F.lit("unknown"))
    traffic_df = (
        sheets.read(*REPORT_COLUMNS, clean=filled)
        .groupBy("source_file", *REPORT_COLUMNS, country.alias("country"))
        .agg(F.sum(whole(parse_number("requests"))).alias("requests"))
        .dropna(subset="requests")
    )
    report_total = F.sum("requests").alias("in_report")
    return (
        with_group_aggregates(
            traffic_df, ["source_file"], report_total, sized_like=sheets.listing
        )
        .withColumn("request_share", F.try_divide("requests", "in_report"))
        .withColumns(date_attributes("report_date"))
    )


TRAFFIC = Feed(
    channel_layout(
        "analytics",
        {
            "country": match_ignore_case("name"),
            "requests": match_ignore_case("requests"),
        },
    ),
    Table(
        GOLD_MARKETING,
        "fact_web_traffic",
        f"""{REPORT_DDL}, country STRING NOT NULL, requests BIGINT NOT NULL, request_share DOUBLE,
        year BIGINT NOT NULL, month BIGINT NOT NULL, week BIGINT NOT NULL, {LINEAGE_DDL}""",
        partition_by=("report_date",),
        cluster_by=("account_id",),
    ),
    _parse_traffic,
    report_kind=single_kind,
)
