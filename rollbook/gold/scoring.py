"""Scores derived from the fact tables. Published versions are immutable; new logic requires a new version."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.numbers import finite, divide_if_positive
from rollbook.operators.digests import pack_digests, unpack_digests
from rollbook.operators.frames import union_labelled
from rollbook.operators.joins import with_group_aggregates
from rollbook.operators.ranking import with_rank
from rollbook.sources.tables import GOLD, Table
from rollbook.sources.warehouse import Warehouse

PEER_GROUP = ["cohort_id", "field_id"]

ENGAGEMENT_VIEW = "v_engagement_v1"
EQUAL_WEIGHTS = {"completion": 1.0, "improvement": 1.0, "efficiency": 1.0}

SCORE_RANKS = Table(
    GOLD,
    "score_ranks",
    """version STRING NOT NULL, learner_id STRING NOT NULL, cohort_id STRING NOT NULL, field_id BIGINT NOT NULL,
    ka_relative_to_top DOUBLE, total_points DOUBLE, score_rank BIGINT NOT NULL""",
)
ENGAGEMENT_SCORES = Table(
    GOLD,
    "engagement_scores",
    """learner_id STRING NOT NULL, cohort_id STRING NOT NULL, provider_id STRING NOT NULL, completion DOUBLE,
    improvement DOUBLE, efficiency DOUBLE, engagement_score DOUBLE""",
)


@dataclass(frozen=True)
class ScoringVersion:
    """A scoring formula that averages the quiz percentage and the platform score relative to the peer group maximum.

    ``minutes_weight`` is the number of platform points added per learning minute.
    """

    view: str
    minutes_weight: float = 0.0

    def points(self, score_facts: DataFrame) -> DataFrame:
        """Compute the relative platform score and total points for each fact row."""
        platform_score = F.col("ka_score") + self.minutes_weight * F.zeroifnull(
            "learning_minutes"
        )
        # Safe to broadcast: cohorts are calendar months and there are only five fields.
        max_scores = F.broadcast(
            score_facts.groupBy(*PEER_GROUP).agg(F.max(platform_score).alias("best"))
        )
        relative_score = finite(F.try_divide(100 * platform_score, F.col("best")))
        return (
            score_facts.join(max_scores, PEER_GROUP, "left")
            .withColumn("ka_relative_to_top", relative_score)
            .withColumn(
                "total_points", (F.col("ka_relative_to_top") + F.col("quiz_pct")) / 2
            )
            .select("learner_id", *PEER_GROUP, "ka_relative_to_top", "total_points")
        )

    def ranked(self, score_facts: DataFrame) -> DataFrame:
        """Compute points and rank learners within each cohort and field."""
        return with_rank(
            self.points(score_facts), PEER_GROUP, "total_points", "score_rank"
        )

    def taken_from(self, versioned_ranks: DataFrame) -> DataFrame:
        """Filter the output of ``rank_scores_by_version`` to this version."""
        return versioned_ranks.filter(F.col("version") == self.view).drop("version")


SCORES_V1 = ScoringVersion("v_scores_v1")
SCORES_V2 = ScoringVersion("v_scores_v2", minutes_weight=0.5)
VERSIONS = (SCORES_V1, SCORES_V2)


def rank_scores_by_version(
    score_facts: DataFrame, *versions: ScoringVersion, stored: bool = False
) -> DataFrame:
    """Rank points for multiple scoring versions in a single sort, labelling each row with its ``version``.

    If the facts are already ``stored``, group sizes are read from them directly to avoid staging the points.
    """
    points = union_labelled(
        {version.view: version.points(score_facts) for version in versions}, "version"
    )
    facts = (
        union_labelled({version.view: score_facts for version in versions}, "version")
        if stored
        else None
    )
    return unpack_digests(
        with_rank(
            pack_digests(points),
            ["version", *PEER_GROUP],
            "total_points",
            "score_rank",
            sized_like=facts,
        )
    )


def compare_scoring_versions(
    versioned_ranks: DataFrame, old: ScoringVersion, new: ScoringVersion
) -> DataFrame:
    """Summarize rank and point changes between two scoring versions, per cohort and field."""

    def compute_delta(column: str) -> Column:
        before, after = (
            F.max(F.when(F.col("version") == version.view, F.col(column)))
            for version in (old, new)
        )
        return after - before

    return (
        versioned_ranks.groupBy("learner_id", *PEER_GROUP)
        .agg(
            F.abs(compute_delta("score_rank")).alias("shift"),
            compute_delta("total_points").alias("gain"),
        )
        .groupBy(*PEER_GROUP)
        .agg(
            F.count("*").alias("learners"),
            F.count_if(F.col("shift") > 0).alias("rank_changes"),
            F.max("shift").alias("max_rank_shift"),
            F.avg("gain").alias("mean_points_change"),
        )
    )


def engagement_scores(
    engagement_facts: DataFrame, weights: Mapping[str, float] = EQUAL_WEIGHTS
) -> DataFrame:
    """Compute completion, improvement, efficiency and their weighted mean, ignoring null metrics.

    Efficiency is skills leveled up per minute, relative to the maximum for the cohort and provider.
    """
    worked_on = F.col("skills_worked_on")
    leveled_up = F.col("skills_leveled_up")
    completed = F.col("proficient").cast("double") + F.col("mastered")
    ratios = engagement_facts.select(
        "learner_id",
        "cohort_id",
        "provider_id",
        divide_if_positive(completed, worked_on).alias("completion"),
        divide_if_positive(leveled_up, worked_on).alias("improvement"),
        divide_if_positive(leveled_up, F.col("total_learning_minutes")).alias("pace"),
    )
    weighted_sum = sum(
        F.zeroifnull(F.col(metric) * weight) for metric, weight in weights.items()
    )
    total_weight = sum(
        F.nvl2(metric, F.lit(weight), F.lit(0.0)) for metric, weight in weights.items()
    )
    return (
        with_group_aggregates(
            ratios, ["cohort_id", "provider_id"], F.max("pace").alias("best_pace")
        )
        .withColumn("efficiency", divide_if_positive(F.col("pace"), F.col("best_pace")))
        .select(
            "learner_id",
            "cohort_id",
            "provider_id",
            *EQUAL_WEIGHTS,
            divide_if_positive(weighted_sum, total_weight).alias("engagement_score"),
        )
    )


def store_ranks(score_facts: DataFrame, warehouse: Warehouse) -> None:
    """Write precomputed points and ranks for all scoring versions to avoid ranking at query time."""
    warehouse.replace(
        SCORE_RANKS, rank_scores_by_version(score_facts, *VERSIONS, stored=True)
    )


def store_engagement_scores(engagement_facts: DataFrame, warehouse: Warehouse) -> None:
    warehouse.replace(ENGAGEMENT_SCORES, engagement_scores(engagement_facts))
