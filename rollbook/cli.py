"""The commands that a scheduler runs, with ``python -m rollbook`` or through ``spark-submit``."""

from __future__ import annotations

import argparse
import re
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.gold import facts, migration, star
from rollbook.marketing.feeds import filter_pending_files
from rollbook.marketing.load import is_channel_export, load_marketing
from rollbook.reports.operations import summarize_area_health, count_table_rows
from rollbook.reports.reconciliation import reconcile_warehouse
from rollbook.reports.views import publish_views
from rollbook.session import build_session, materialize
from rollbook.silver.duplicates import rewrite_deduplicated
from rollbook.silver.load import load_uploads
from rollbook.silver.loader import Loader
from rollbook.silver.registrations import FORMS_PREFIX, build_registrations_loader
from rollbook.silver.resent import replace_resent, find_resent_files
from rollbook.silver.routing import is_routed, override_loader
from rollbook.sources import tables
from rollbook.sources.landing import read_landing_folder
from rollbook.sources.uploads import RECORDS, to_exports, decode_uploads
from rollbook.sources.warehouse import Warehouse
from rollbook.streaming.jobs import watch_folder
from rollbook.streaming.sinks import Sink


def create(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    """Create the core tables that are missing."""
    warehouse.create(*tables.CORE_TABLES)
    return _count_table_rows(warehouse, tables.CORE_TABLES)


def ingest(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the pending registration, score, activity and feedback files of a landing folder."""
    uploads = read_landing_folder(warehouse.spark, options.landing, since=options.since)
    loaders = _build_loaders(options)
    load_result = load_uploads(
        uploads, warehouse, options.run_time, loaders=loaders, dry_run=options.dry_run
    )
    return _summarize_by_status(load_result.files)


def watch(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load each file once as it lands, keeping progress in a checkpoint."""
    sink = Sink(warehouse, options.checkpoint, options.every)
    watch_folder(
        options.landing, sink, loaders=_build_loaders(options)
    ).awaitTermination()
    return _count_table_rows(warehouse, tables.SILVER_TABLES)


def marketing(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the pending channel exports of a landing folder into the marketing tables."""
    uploads = read_landing_folder(warehouse.spark, options.landing).filter(
        is_channel_export()
    )
    exports = to_exports(
        materialize(
            decode_uploads(
                filter_pending_files(uploads, warehouse.read(tables.RUN_LOG))
            )
        )
    )
    load_result = load_marketing(
        exports, warehouse, options.run_time, dry_run=options.dry_run
    )
    return _summarize_by_status(load_result.files)


def replace(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Load the files that changed since they were loaded, in place of their earlier rows."""
    loaders = _build_loaders(options)
    uploads = read_landing_folder(warehouse.spark, options.landing).filter(
        is_routed(loaders)
    )
    records = warehouse.append(
        RECORDS,
        decode_uploads(find_resent_files(uploads, warehouse.read(tables.RUN_LOG))),
    )
    replaced = replace_resent(to_exports(records), warehouse, options.run_time, loaders)
    star.rebuild_learners(warehouse)
    return replaced


def gold(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Merge new registrations into the dimensions, and rebuild the facts and scores."""
    (star.rebuild_learners if options.full else star.refresh_stored)(warehouse)
    facts.rebuild_facts(warehouse, fill_sentiment=options.fill_sentiment)
    return _count_table_rows(warehouse, tables.STAR_TABLES)


def migrate(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    """Recompute learner ids from cleaned emails in all tables, and show those that changed."""
    migration.migrate_ids(warehouse)
    return migration.build_migration_report(warehouse).filter(
        "old_learner_id <> learner_id"
    )


def compact(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    """Rewrite each core table into one folder, and Silver without the copies of repeated loads."""
    for table in tables.CORE_TABLES:
        if table not in tables.SILVER_TABLES:
            warehouse.replace(table, warehouse.read(table))
    silver_dfs = {table: warehouse.read(table) for table in tables.SILVER_TABLES}
    dedup_stats = rewrite_deduplicated(silver_dfs, warehouse)
    return dedup_stats.groupBy("table_name").sum("rows_before", "rows_after")


def health(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Show the freshness and the errors of each landing area."""
    return summarize_area_health(
        warehouse.read(tables.RUN_LOG), options.run_time
    ).orderBy("area")


def reconcile(warehouse: Warehouse, _options: argparse.Namespace) -> DataFrame:
    """Compare each file's stored rows and rejects with what the log claims."""
    return reconcile_warehouse(warehouse)


def sql(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    """Run a query on the Gold and marketing tables, the scores and the reports."""
    query_tokens = set(re.findall(r"\w+", options.query.lower()))
    view_filter = None if "show" in query_tokens else query_tokens
    publish_views(
        warehouse, restricted=options.restricted, now=options.run_time, only=view_filter
    )
    return warehouse.spark.sql(options.query)


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    warehouse = Warehouse(
        build_session(), options.warehouse, options.secure_root, sole_writer=True
    )
    result = options.command(warehouse, options)
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollbook", description=__doc__)
    parser.add_argument("--warehouse", required=True, help="root folder of the tables")
    parser.add_argument(
        "--secure-root", help="root of the identity map (default: WAREHOUSE-secure)"
    )
    parser.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(timezone.utc),
        help="the time of this run in ISO format, UTC unless it names a zone (default: now)",
    )
    parser.add_argument(
        "--show", type=int, default=50, help="how many result rows to print"
    )

    subparsers = parser.add_subparsers(required=True)
    command_parsers = {}
    for command in (
        create,
        ingest,
        watch,
        marketing,
        replace,
        gold,
        migrate,
        compact,
        health,
        reconcile,
        sql,
    ):
        command_parsers[command] = subparsers.add_parser(
            command.__name__, help=command.__doc__
        )
        command_parsers[command].set_defaults(command=command)
        command_parsers[command].add_argument(
            "--output", help="write the whole result to this new folder"
        )
        command_parsers[command].add_argument(
            "--format", default="parquet", choices=["parquet", "csv", "json"]
        )
    for command in (ingest, watch, marketing, replace):
        command_parsers[command].add_argument(
            "landing", help="the folder that exports are uploaded to"
        )
    for command in (ingest, watch, replace):
        command_parsers[command].add_argument(
            "--source-zone", default="UTC", help="the time zone of the forms"
        )
        command_parsers[command].add_argument(
            "--forms-prefix", default=FORMS_PREFIX, help="where forms land"
        )
    for command in (ingest, marketing):
        command_parsers[command].add_argument(
            "--dry-run", action="store_true", help="store nothing"
        )
    command_parsers[ingest].add_argument(
        "--since", type=datetime.fromisoformat, help="leave older files unread"
    )
    command_parsers[watch].add_argument(
        "--checkpoint", required=True, help="folder for saved progress"
    )
    command_parsers[watch].add_argument(
        "--every", help="keep running and look this often, e.g. '1 minute'"
    )
    command_parsers[gold].add_argument(
        "--full", action="store_true", help="merge all registrations"
    )
    command_parsers[gold].add_argument(
        "--fill-sentiment", action="store_true", help="predict missing labels"
    )
    command_parsers[sql].add_argument("query")
    command_parsers[sql].add_argument(
        "--restricted", action="store_true", help="add Silver and the identities"
    )
    return parser


def _build_loaders(options: argparse.Namespace) -> Sequence[Loader]:
    return override_loader(
        build_registrations_loader(options.source_zone, options.forms_prefix)
    )


def _count_table_rows(
    warehouse: Warehouse, table_defs: Sequence[tables.Table]
) -> DataFrame:
    return count_table_rows(
        {table.name: warehouse.read(table) for table in table_defs}
    ).orderBy("table_name")


def _summarize_by_status(file_results: DataFrame) -> DataFrame:
    return (
        file_results.groupBy("loader", "status")
        .agg(
            F.count("*").alias("files"),
            F.sum("row_count").alias("rows"),
            F.sum("error_count").alias("errors"),
        )
        .orderBy("loader", "status")
    )
