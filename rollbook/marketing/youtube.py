"""Parse YouTube channel exports: summary, top content, search terms and devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.bronze.exports import Sheets
from rollbook.bronze.layouts import match_ignore_case
from rollbook.functions.numbers import (
    DECIMAL_PATTERN,
    parse_decimal,
    parse_number,
    whole,
)
from rollbook.functions.paths import file_name
from rollbook.functions.text import filled, without
from rollbook.marketing.feeds import (
    LINEAGE_DDL,
    REPORT_COLUMNS,
    REPORT_DDL,
    SILVER_MARKETING,
    Feed,
    channel_layout,
    single_kind,
)
from rollbook.operators.frames import union_all
from rollbook.operators.ranking import with_rank
from rollbook.sources.tables import Table

# Matches "23", "<15" or "430(12.5%)" after commas and spaces are removed.
_VIEWS_PATTERN = rf"\A(?:<(?=\d+\z))?(\d+)(?:\(({DECIMAL_PATTERN})%\))?\z"
_PLATFORM_DEVICE_PATTERN = r"(?s)\A(.*) - (.*)\z"

_BREAKDOWN_DDL = f"""{LINEAGE_DDL}, row_idx BIGINT NOT NULL, {REPORT_DDL},
    label STRING, device STRING, views BIGINT, is_upper_bound BOOLEAN NOT NULL, share_pct DOUBLE"""


def _parse_summary(sheets: Sheets) -> DataFrame:
    def get_last_value(metric: str) -> Column:
        return F.max_by(
            "value", F.when(F.lower("metric") == metric.lower(), F.col("row_idx"))
        )

    values_df = sheets.read(*REPORT_COLUMNS, clean=filled).withColumn(
        "value", parse_number("value")
    )
    return (
        union_all([values_df, sheets.files.select(*REPORT_COLUMNS, "source_file")])
        .groupBy(*REPORT_COLUMNS, "source_file")
        .agg(
            whole(get_last_value("Total Views")).alias("total_views"),
            get_last_value("Watch Time (hours)").alias("watch_time_hours"),
            whole(get_last_value("Subscribers")).alias("subscribers"),
        )
    )


def _content_report_kind() -> Column:
    is_recent = F.lower(file_name("source_file")).contains("last 48 hours")
    return F.when(is_recent, "last_48_hours").otherwise(single_kind())


def _parse_top_content(sheets: Sheets) -> DataFrame:
    views_df = (
        sheets.read(*REPORT_COLUMNS, "report_kind", clean=filled)
        .dropna(subset="content")
        .groupBy("source_file", *REPORT_COLUMNS, "report_kind", "content")
        .agg(F.sum(whole(parse_number("views"))).alias("views"))
    )
    return with_rank(views_df, ["source_file"], "views", "view_rank")


def _parse_breakdown(sheets: Sheets) -> DataFrame:
    """Parse view counts and optional percentages, flagging small counts reported only as an upper bound."""
    views_text = F.col("views_text")
    return (
        sheets.read(*REPORT_COLUMNS, clean=filled)
        .withColumn("views_text", without("views", ", "))
        .withColumns(
            {
                "views": F.regexp_extract(views_text, _VIEWS_PATTERN, 1).try_cast(
                    "long"
                ),
                "share_pct": parse_decimal(
                    F.regexp_extract(views_text, _VIEWS_PATTERN, 2)
                ),
                "is_upper_bound": F.coalesce(
                    views_text.rlike(r"\A<\d+\z"), F.lit(False)
                ),
            }
        )
    )


def _parse_device_breakdown(sheets: Sheets) -> DataFrame:
    label = F.col("label")
    platform, device = (
        filled(F.regexp_extract(label, _PLATFORM_DEVICE_PATTERN, group))
        for group in (1, 2)
    )
    return _parse_breakdown(sheets).withColumns(
        {
            "label": F.when(label.contains(" - "), platform).otherwise(label),
            "device": device,
        }
    )


SUMMARY = Feed(
    channel_layout(
        "youtube",
        {"metric": match_ignore_case("Metric"), "value": match_ignore_case("Value")},
    ),
    Table(
        SILVER_MARKETING,
        "youtube_summary",
        f"{REPORT_DDL}, total_views BIGINT, watch_time_hours DOUBLE, subscribers BIGINT, {LINEAGE_DDL}",
    ),
    _parse_summary,
    report_kind=single_kind,
)

TOP_CONTENT = Feed(
    channel_layout(
        "youtube",
        {"content": match_ignore_case("Content"), "views": match_ignore_case("Views")},
    ),
    Table(
        SILVER_MARKETING,
        "youtube_top_content",
        f"""{REPORT_DDL}, report_kind STRING NOT NULL, content STRING NOT NULL, views BIGINT,
        view_rank BIGINT NOT NULL, {LINEAGE_DDL}""",
    ),
    _parse_top_content,
    report_kind=_content_report_kind,
)

SEARCH_TERMS = Feed(
    channel_layout(
        "youtube",
        {
            "label": match_ignore_case("Search Term"),
            "views": match_ignore_case("Views"),
        },
    ),
    Table(SILVER_MARKETING, "youtube_search_terms", _BREAKDOWN_DDL),
    _parse_breakdown,
)

DEVICES = Feed(
    channel_layout(
        "youtube",
        {
            "label": match_ignore_case("Platform & Device"),
            "views": match_ignore_case("Views (%)"),
        },
        unless=list(SEARCH_TERMS.layout.roles.values()),
    ),
    Table(SILVER_MARKETING, "youtube_devices", _BREAKDOWN_DDL),
    _parse_device_breakdown,
)
