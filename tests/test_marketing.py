"""Tests for channel export logging, stable competitor IDs and campaign attribution."""

from __future__ import annotations

from datetime import date, timedelta
from random import Random

from rollbook.marketing import impact, linkedin, reach, web
from rollbook.marketing.feeds import SUPERSEDED, load_feeds
from rollbook.marketing.load import FEEDS, METRICS, UNKNOWN_LAYOUT, load_marketing
from rollbook.plans.marketing import campaign_roi
from rollbook.reports.reconciliation import reconcile_warehouse
from rollbook.sources.dataset import CAMPAIGNS_DDL
from rollbook.sources.tables import REGISTRATIONS, RUN_LOG
from rollbook.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_exports,
    make_df,
    collect_sorted,
    utc,
    write_dataset,
)


def test_feed_files_are_logged_only_when_stored(spark, warehouse, tmp_path):
    header = ["name", "requests"]
    sheets = {
        "analytics/7/2026-01-05/first.csv": [header, ["Norland", "5"]],
        "analytics/7/2026-01-05/again.csv": [
            header,
            ["Norland", "6"],
            ["Sudland", "2"],
        ],
        "analytics/7/2026-01-12/empty.csv": [header],
    }
    expected = [("SKIPPED", 0, SUPERSEDED), ("SUCCESS", 0, None), ("SUCCESS", 2, None)]
    load_args = (
        [web.TRAFFIC],
        make_exports(spark, sheets),
        warehouse,
        utc("2026-07-01"),
    )

    assert (
        collect_sorted(
            load_feeds(*load_args, dry_run=True).files, "status", "row_count", "message"
        )
        == expected
    )
    assert not list(tmp_path.iterdir())
    load_feeds(*load_args)
    assert (
        collect_sorted(warehouse.read(RUN_LOG), "status", "row_count", "message")
        == expected
    )


def test_channel_files_without_matching_feed_are_reported(spark, warehouse):
    sheets = {
        "youtube/7/2026-01-05/broken.csv": None,
        "youtube/7/2026-01-05/new layout.csv": [["Likes"], ["3"]],
        "youtube/7/2026-01-05/summary.csv": [["Metric", "Value"]],
    }
    preview = load_marketing(
        make_exports(spark, sheets), warehouse, utc("2026-07-01"), dry_run=True
    )
    assert collect_sorted(preview.files, "status", "message") == [
        ("FAILED", "parse_error"),
        ("SKIPPED", UNKNOWN_LAYOUT),
        ("SUCCESS", None),
    ]


def test_incremental_loads_match_full_load_and_are_idempotent(
    spark, warehouse, tmp_path
):
    web_header = ["name", "requests"]
    daily_header = ["Date", "Impressions (total)"]
    search_header = ["Search Term", "Views"]
    first_week = {
        "analytics/7/2026-01-05/a.csv": [
            web_header,
            ["Norland", "5"],
            ["Sudland", "2"],
        ],
        "analytics/8/2026-01-05/a.csv": [web_header, ["Norland", "1"]],
        "linkedin/7/2026-01-05/a.csv": [
            daily_header,
            ["1/3/2026", "30"],
            ["1/4/2026", "40"],
        ],
        "youtube/7/2026-01-05/a.csv": [search_header, ["law", "3"]],
    }
    second_week = {
        "analytics/7/2026-01-05/corrected.csv": [web_header, ["Norland", "4"]],
        "linkedin/7/2026-01-12/a.csv": [
            daily_header,
            ["1/4/2026", "35"],
            ["1/6/2026", "60"],
        ],
        "linkedin/7/2026-01-04/late.csv": [
            daily_header,
            ["1/2/2026", "20"],
            ["1/3/2026", "99"],
        ],
        "youtube/7/2026-01-12/a.csv": [search_header, ["law", "4"]],
    }
    exports = make_exports(spark, first_week | second_week)
    run_time = utc("2026-07-01")
    full_load_warehouse = Warehouse(spark, str(tmp_path / "at once"))
    load_marketing(exports, full_load_warehouse, run_time)
    for week in (first_week, second_week):
        load_marketing(
            exports.with_files(
                exports.files.filter(exports.files.source_file.isin(*week))
            ),
            warehouse,
            run_time,
        )
    assert load_feeds(FEEDS, exports, warehouse, run_time).files.isEmpty()

    for table in (*(feed.table for feed in FEEDS), METRICS, reach.FACT_REACH):
        assert collect_sorted(warehouse.read(table)) == collect_sorted(
            full_load_warehouse.read(table)
        ), table.name
    daily_reach = collect_sorted(
        warehouse.read(reach.FACT_REACH).filter("grain = 'day'"),
        "period_start",
        "reach",
    )
    assert [(day.day, count) for day, count in daily_reach] == [
        (2, 20),
        (3, 30),
        (4, 35),
        (5, 5),
        (6, 60),
    ]
    assert (
        collect_sorted(
            reconcile_warehouse(full_load_warehouse).filter("loads > 0"), "verdict"
        )
        == [("ok",)] * 7
    )
    assert (
        collect_sorted(reconcile_warehouse(warehouse), "verdict")
        == [("ok",)] * 6 + [("restated",)] * 2
    )


def test_overlapping_campaigns_split_reach_equally_and_attribute_learners_by_daily_reach(
    spark, tmp_path
):
    may_1, may_2 = date(2025, 5, 1), date(2025, 5, 2)
    campaigns = [
        (1, 7, "Web", may_1, may_2, 10.0, 30.0),
        (2, 7, " WEB", may_2, may_2, -5.0, None),
        (3, 8, "Web", may_1, may_2, 10.0, None),
        (4, 7, "Web", may_2, may_1, 10.0, 30.0),
    ]
    metrics = [
        (7, "Web", may_1, None, "requests", 50),
        (7, "Web", may_2, None, "requests", 20),
    ]
    registrations = [
        {"learner_id": learner_id, "start_time": utc("2025-05-03")}
        for learner_id in "abcd"
    ]
    dataset_dir = write_dataset(
        tmp_path, {METRICS: metrics, REGISTRATIONS: registrations}
    )
    roi_df = campaign_roi(
        spark, dataset_dir, make_df(spark, CAMPAIGNS_DDL, campaigns), learner_value=1.0
    )
    assert_same_rows(
        collect_sorted(
            roi_df, "campaign_id", "reach", "attributed_learners", "return_on_spend"
        ),
        [
            (1, 60.0, 3.0, 8.0),
            (2, 10.0, 1.0, None),
            (3, 0.0, 0.0, -1.0),
            (4, 0.0, 0.0, -1.0),
        ],
    )


def test_merging_new_competitors_preserves_existing_ids(spark, warehouse):
    linkedin.merge_competitors(
        make_df(spark, "competitor_name STRING", [("m",), ("z",)]), warehouse
    )
    merged_df = linkedin.merge_competitors(
        make_df(spark, "competitor_name STRING", [("a",), ("z",)]), warehouse
    )
    assert collect_sorted(merged_df) == [("a", 3), ("z", 2)]


def test_campaign_roi_matches_python_reference(spark):
    rng, base_date = Random(1), date(2025, 5, 1)
    campaign_specs = [
        (0, 2, 100.0),
        (1, 1, 40.0),
        (10, 12, 0.0),
        (60, 61, 10.0),
        (20, 5, 10.0),
        (25, 25, None),
    ]
    campaigns = [
        (
            campaign_id,
            base_date + timedelta(start_offset),
            base_date + timedelta(end_offset),
            spend,
        )
        for campaign_id, (start_offset, end_offset, spend) in enumerate(campaign_specs)
    ]
    timestamps = [utc("2025-05-01") + timedelta(hours=7 * step) for step in range(120)]
    registrations = [
        (f"id{rng.randrange(80)}", rng.choice([*timestamps, None])) for _ in range(200)
    ]

    attributed_learners = [0.0] * len(campaigns)
    for learner_id in {
        learner_id for learner_id, start_time in registrations if start_time
    }:
        day = min(
            start_time
            for other_id, start_time in registrations
            if other_id == learner_id and start_time
        ).date()
        eligible_ids = [
            campaign_id
            for campaign_id, start, end, _ in campaigns
            if start <= day <= end + timedelta(3)
        ]
        for campaign_id in eligible_ids:
            attributed_learners[campaign_id] += 1 / len(eligible_ids)
    expected = [
        (
            campaign_id,
            learner_count,
            spend / learner_count if learner_count and spend is not None else None,
            (learner_count * 20 - spend) / spend if spend else None,
        )
        for (campaign_id, _, _, spend), learner_count in zip(
            campaigns, attributed_learners
        )
    ]

    roi_df = impact.compute_campaign_roi(
        make_df(
            spark,
            "campaign_id INT, first_day DATE, last_day DATE, spend DOUBLE",
            campaigns,
        ),
        make_df(spark, "learner_id STRING, start_time TIMESTAMP", registrations),
        learner_value=20.0,
    )
    assert_same_rows(
        collect_sorted(roi_df.drop("first_day", "last_day", "spend")), expected
    )
