"""SQL views over a stored warehouse."""

from __future__ import annotations

from collections.abc import Callable, Container, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.gold import dimensions, scoring
from rollbook.gold.attributes import CITIZENSHIP_SPELLINGS, LEARNER_ATTRIBUTES
from rollbook.gold.facts import (
    FACT_ENGAGEMENT,
    FACT_ENGAGEMENT_V2,
    FACT_FEEDBACK,
    FACT_SCORES,
    FACT_SCORES_V2,
)
from rollbook.marketing import linkedin, reach, web
from rollbook.marketing.load import FEEDS, METRICS
from rollbook.operators.frames import union_labelled
from rollbook.reports import dashboards, operations, opinions
from rollbook.sources import tables
from rollbook.sources.warehouse import Warehouse

_UNRESTRICTED_TABLES = (
    *tables.STAR_TABLES,
    *(FACT_SCORES, FACT_ENGAGEMENT, FACT_FEEDBACK, FACT_SCORES_V2, FACT_ENGAGEMENT_V2),
    *(CITIZENSHIP_SPELLINGS, LEARNER_ATTRIBUTES),
    *(
        reach.DIM_CHANNEL,
        reach.DIM_CONTENT,
        linkedin.DIM_COMPETITOR,
        reach.FACT_REACH,
        METRICS,
    ),
    *(feed.table for feed in FEEDS),
)

# For each view that backs a dashboard, the column summed as a control total to detect changes.
CONTROL_COLUMNS = {
    "dim_learner": "registration_count",
    "scores_v1": "total_points",
    "engagement_v1": "engagement_score",
    "dash_admin": "learning_minutes",
    "dash_board": "positive_share",
    "dash_public": "learners",
    "expert_ratings": "responses",
    "load_health": "files",
    "dash_marketing": "clicks",
    "marketing_reach": "reach",
    "marketing_dims": "member_id",
    "web_traffic": "requests",
}


def publish_views(
    warehouse: Warehouse,
    *,
    restricted: bool = False,
    now: datetime | None = None,
    only: Container[str] | None = None,
) -> dict[str, DataFrame]:
    """Publish the Gold and marketing tables, scores and reports as session-scoped views.

    ``restricted`` adds the views that contain PII: the Silver tables, rejects, run log, identity map and
    ``dash_admin_authorised``. Without it the identity map is not read. ``only`` limits publishing to the
    named views.
    """
    read = warehouse.read

    def read_scores(version: scoring.ScoringVersion = scoring.SCORES_V1) -> DataFrame:
        return version.taken_from(read(scoring.SCORE_RANKS))

    def build_admin_view() -> DataFrame:
        registered_df = read(tables.BRIDGE).filter(
            F.col("source") == dimensions.SOURCE_REGISTRATION
        )
        return dashboards.build_admin_dashboard(
            read(tables.DIM_LEARNER),
            registered_df,
            read_scores(),
            read(FACT_ENGAGEMENT),
        )

    stored_tables = (*_UNRESTRICTED_TABLES, *(tables.CORE_TABLES if restricted else ()))
    builders: dict[str, Callable[[], DataFrame]] = {
        **{table.name: partial(read, table) for table in stored_tables},
        **{version.view: partial(read_scores, version) for version in scoring.VERSIONS},
        **dict.fromkeys(
            (scoring.ENGAGEMENT_VIEW, "engagement_v1"),
            partial(read, scoring.ENGAGEMENT_SCORES),
        ),
        "scores_v1": read_scores,
        "dim_learner": lambda: read(tables.DIM_LEARNER).drop("counted_until"),
        "dash_admin": build_admin_view,
        "dash_marketing": lambda: dashboards.build_marketing_dashboard(read(METRICS)),
        "dash_board": lambda: dashboards.build_board_dashboard(
            read(tables.REGISTRATIONS), read_scores(), read(FACT_FEEDBACK)
        ),
        "dash_public": lambda: dashboards.build_public_dashboard(
            read(tables.REGISTRATIONS)
        ),
        "expert_ratings": lambda: opinions.compute_rating_distribution(
            read(tables.FEEDBACK)
        ),
        "load_health": lambda: operations.summarize_area_health(
            read(tables.RUN_LOG), now or datetime.now(timezone.utc)
        ),
        "marketing_reach": partial(read, reach.FACT_REACH),
        "marketing_dims": partial(reach.dimension_members, warehouse),
        "web_traffic": lambda: web.TRAFFIC.content(warehouse).drop("source_file"),
    }
    if restricted:
        builders["dash_admin_authorised"] = lambda: dashboards.with_identity(
            build_admin_view(), read(tables.IDENTITY_MAP)
        )
    return {
        name: dashboards.publish_view(build(), name)
        for name, build in builders.items()
        if only is None or name in only
    }


def compute_control_totals(
    spark: SparkSession, columns: Mapping[str, str] = CONTROL_COLUMNS
) -> DataFrame:
    """Return the row count and control column sum for each published view."""

    def compute_view_totals(view: str) -> DataFrame:
        control_total = F.zeroifnull(F.sum(columns[view])).cast("double")
        return spark.table(view).agg(
            F.count("*").alias("row_count"), control_total.alias("control_total")
        )

    return union_labelled(
        {view: compute_view_totals(view) for view in columns}, "view_name"
    )
