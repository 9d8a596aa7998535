"""Score, engagement and feedback fact tables by learner id. They contain no emails, names or free text.

A fact's cohort is the month of its source file's upload folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import total
from rollbook.functions.paths import folder_cohort, program_of
from rollbook.functions.text import strip, replace_literal, lookup_value
from rollbook.gold.dimensions import FIELDS, SOURCE_SCORES, OTHER_FIELD_ID, PROVIDERS
from rollbook.gold.scoring import store_engagement_scores, store_ranks
from rollbook.gold.star import deduplicate_enrollments
from rollbook.matching.learners import build_learner_lookup, with_learner_id
from rollbook.models.sentiment import normalize_label, write_enriched_feedback
from rollbook.operators.dedup import deduplicate_by_max
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.session import cached, map_concurrently
from rollbook.silver.duplicates import (
    LATEST_SCORE_ORDER,
    content,
    deduplicate_by_content,
    has_measure,
)
from rollbook.silver.registrations import UNKNOWN_COHORT
from rollbook.silver.scores import BOTH_FIELDS
from rollbook.sources.tables import (
    ACTIVITY,
    BRIDGE,
    COUNTERS,
    COUNTERS_DDL,
    FEEDBACK,
    GOLD,
    IDENTITY_MAP,
    MEASURES_DDL,
    SCORES,
    Table,
)
from rollbook.sources.warehouse import Warehouse

# Maps score sheet field names to field ids. "Both" covers engineering and medicine.
SCORE_FIELD_IDS = {
    "Engineering": [1],
    "SE": [2],
    "Medicine": [3],
    "Law": [4],
    BOTH_FIELDS: [1, 3],
}


def _define_fact_table(name: str, ddl: str) -> Table:
    return Table(
        GOLD, name, ddl, partition_by=("cohort_id",), cluster_by=("learner_id",)
    )


FACT_SCORES = _define_fact_table(
    "fact_scores",
    f"""learner_id STRING NOT NULL, cohort_id STRING NOT NULL, field_id BIGINT NOT NULL,
    {MEASURES_DDL}, source_file STRING NOT NULL""",
)
FACT_ENGAGEMENT = _define_fact_table(
    "fact_engagement",
    f"""learner_id STRING NOT NULL, cohort_id STRING NOT NULL, provider_id STRING NOT NULL,
    provider_key BIGINT, {COUNTERS_DDL}, exports BIGINT NOT NULL""",
)
FACT_FEEDBACK = _define_fact_table(
    "fact_feedback",
    """source_file STRING NOT NULL, feedback_id STRING NOT NULL, learner_id STRING, cohort_id STRING,
    field_id BIGINT NOT NULL, feedback_type STRING NOT NULL, sentiment_label STRING,
    sentiment_score DOUBLE, model_version STRING""",
)

# The v2 tables also include rows that resolve to a learner only through an alias.
FACT_SCORES_V2 = _define_fact_table("fact_scores_v2", FACT_SCORES.ddl)
FACT_ENGAGEMENT_V2 = _define_fact_table("fact_engagement_v2", FACT_ENGAGEMENT.ddl)


def build_score_facts(
    scores: DataFrame, identity_map: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return the latest measures per learner, cohort and field, regardless of which identifier a sheet used."""
    return unpack_digests(
        _get_latest_measures(_resolve_score_keys(scores, identity_map, aliases))
    )


def build_score_enrollments(scores: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Return bridge rows for the enrollments inferred from score sheets."""
    return unpack_digests(
        _to_bridge_rows(_resolve_score_keys(scores, identity_map)).distinct()
    )


def build_engagement_facts(
    activity: DataFrame, identity_map: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Sum activity counters per learner, cohort and provider across exports of different periods."""
    provider_keys = {
        name.lower().replace(" ", "_"): key for key, name in PROVIDERS.items()
    }
    return unpack_digests(
        _with_packed_id(content(activity), identity_map, aliases=aliases, distinct=True)
        .groupBy(
            "learner_id",
            F.coalesce(folder_cohort("source_file"), F.lit(UNKNOWN_COHORT)).alias(
                "cohort_id"
            ),
            replace_literal(F.lower(strip("provider_id")), " ", "_").alias(
                "provider_id"
            ),
        )
        .agg(
            *(total(name).alias(name) for name in COUNTERS),
            F.count_distinct("source_file").alias("exports"),
        )
        .withColumn(
            "provider_key",
            lookup_value(F.col("provider_id"), provider_keys).cast("long"),
        )
        .select(*FACT_ENGAGEMENT.columns)
    )


def responses(feedback: DataFrame) -> DataFrame:
    """Deduplicate feedback responses, add cohort and field ids, and normalize the sentiment label."""
    return _enrich_feedback(deduplicate_by_content(feedback))


def build_feedback_facts(feedback: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Return one row per distinct response. Anonymous and unresolved responses have a null ``learner_id``."""
    resolved = _with_packed_id(content(feedback), identity_map, "left", distinct=True)
    return unpack_digests(_enrich_feedback(resolved)).select(*FACT_FEEDBACK.columns)


def rebuild_facts(
    warehouse: Warehouse,
    *,
    fill_sentiment: bool = False,
    identity_map: DataFrame | None = None,
) -> None:
    """Rebuild the three fact tables, their derived scores and the score sheet enrollments from Silver.

    A full rebuild is needed because a new learner can resolve any earlier row or make its match ambiguous.
    If ``fill_sentiment`` is set, missing sentiment labels are predicted. If given, ``identity_map``
    overrides the stored identity map.
    """
    identity_map = (
        warehouse.read(IDENTITY_MAP) if identity_map is None else identity_map
    )
    scores = warehouse.read(SCORES)
    feedback = warehouse.read(FEEDBACK)
    if fill_sentiment:
        feedback = write_enriched_feedback(feedback, warehouse)
    registered = pack_digests(
        warehouse.read(BRIDGE).filter(F.col("source") != SOURCE_SCORES)
    )
    lookup = build_learner_lookup(pack_digests(identity_map))
    # Cache the lookup instead of staging it in scratch storage because it contains PII (emails and names).
    with cached(lookup):
        # Materialize the cache so Spark knows its partitioning and avoids another shuffle.
        lookup.count()
        resolved_scores = _resolve_score_keys(scores, identity_map)
        with cached(resolved_scores):
            facts = {
                FACT_SCORES: unpack_digests(_get_latest_measures(resolved_scores)),
                FACT_ENGAGEMENT: build_engagement_facts(
                    warehouse.read(ACTIVITY), identity_map
                ),
                FACT_FEEDBACK: build_feedback_facts(feedback, identity_map),
                BRIDGE: unpack_digests(
                    deduplicate_enrollments(
                        registered.unionByName(_to_bridge_rows(resolved_scores))
                    )
                ),
            }
            stored = map_concurrently(
                warehouse.spark,
                lambda table: warehouse.replace(table, facts[table]),
                facts,
            )
    score_writers = {FACT_SCORES: store_ranks, FACT_ENGAGEMENT: store_engagement_scores}
    map_concurrently(
        warehouse.spark,
        lambda table: score_writers[table](stored[table], warehouse),
        score_writers,
    )


def compare_fact_versions(
    scores: DataFrame,
    engagement: DataFrame,
    previous_scores: DataFrame,
    previous_engagement: DataFrame,
) -> DataFrame:
    """Flag score facts added since a previous version and attach the activity minutes from both versions.

    A learner and cohort with activity but no score gets one row with a null ``field_id``.
    """
    activity_keys = ["learner_id", "cohort_id"]
    score_keys = ["learner_id", "cohort_id", "field_id"]

    def sum_minutes(facts: DataFrame, output_col: str) -> DataFrame:
        return facts.groupBy(*activity_keys).agg(
            F.sum("total_learning_minutes").alias(output_col)
        )

    existing_scores = previous_scores.select(
        *score_keys, F.lit(False).alias("score_added")
    )
    return (
        scores.join(existing_scores, score_keys, "left")
        .fillna(True, "score_added")
        .join(sum_minutes(engagement, "activity_minutes"), activity_keys, "full")
        .fillna(False, "score_added")
        .join(
            sum_minutes(previous_engagement, "activity_minutes_before"),
            activity_keys,
            "left",
        )
    )


def _with_packed_id(
    df: DataFrame,
    identity_map: DataFrame,
    how: str = "inner",
    aliases: DataFrame | None = None,
    distinct: bool = False,
) -> DataFrame:
    aliases = None if aliases is None else pack_digests(aliases)
    return with_learner_id(
        df, pack_digests(identity_map), how, aliases, distinct=distinct
    )


def _enrich_feedback(feedback: DataFrame) -> DataFrame:
    field_ids = {name.replace(" ", "_"): field_id for field_id, name in FIELDS.items()}
    return feedback.withColumns(
        {
            "cohort_id": folder_cohort("source_file"),
            "field_id": lookup_value(program_of("source_file"), field_ids).cast("long"),
            "sentiment_label": normalize_label("sentiment_label"),
        }
    )


def _get_latest_measures(resolved_scores: DataFrame) -> DataFrame:
    grain = ["learner_id", "cohort_id", "field_id"]
    scores_with_measures = resolved_scores.filter(has_measure()).select(
        *grain, *LATEST_SCORE_ORDER
    )
    return deduplicate_by_max(scores_with_measures, grain, LATEST_SCORE_ORDER).select(
        *FACT_SCORES.columns
    )


def _to_bridge_rows(resolved_scores: DataFrame) -> DataFrame:
    return resolved_scores.select(*BRIDGE.key, F.lit(SOURCE_SCORES).alias("source"))


def _resolve_score_keys(
    scores: DataFrame, identity_map: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return scores that resolve to a learner and cohort, exploded by field. ``learner_id`` is a packed digest."""
    field_ids = F.coalesce(
        lookup_value(F.col("field"), SCORE_FIELD_IDS), F.lit([OTHER_FIELD_ID])
    )
    scores_with_cohort = scores.select(
        "learner_identifier",
        "field",
        *LATEST_SCORE_ORDER,
        folder_cohort("source_file").alias("cohort_id"),
    ).dropna(subset="cohort_id")
    return _with_packed_id(
        scores_with_cohort, identity_map, aliases=aliases
    ).withColumn("field_id", F.explode(field_ids.cast("array<long>")))
