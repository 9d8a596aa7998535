"""Dashboard datasets, each limited to the personal data its audience is authorized to see."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.answers import valid_gpa_or_null
from rollbook.functions.numbers import total
from rollbook.functions.text import filled, fold, replace_literal
from rollbook.gold.dimensions import filter_known_cohorts
from rollbook.marketing.reach import get_latest_metrics, is_reach_metric
from rollbook.models.sentiment import POSITIVE
from rollbook.operators.digests import pack_digests, unpack_digests

MIN_PUBLIC_GROUP = 5


def publish_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as the session-scoped temporary view ``view_name`` and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def build_admin_dashboard(
    dim_learner: DataFrame,
    bridge: DataFrame,
    ranked_scores: DataFrame,
    engagement_facts: DataFrame,
) -> DataFrame:
    """One pseudonymous row per learner, with enrollments, best results and learning minutes."""
    enrollment_counts = (
        pack_digests(bridge)
        .groupBy("learner_id")
        .agg(F.count("*").alias("enrollments"))
    )
    best_scores = (
        pack_digests(ranked_scores.dropna(subset="total_points"))
        .groupBy("learner_id")
        .agg(
            F.max("total_points").alias("best_total_points"),
            F.min("score_rank").alias("best_rank"),
        )
    )
    learning_minutes = (
        pack_digests(engagement_facts)
        .groupBy("learner_id")
        .agg(F.sum("total_learning_minutes").alias("learning_minutes"))
    )
    return unpack_digests(
        pack_digests(
            dim_learner.select("learner_id", "first_seen_date", "latest_cohort_id")
        )
        .join(enrollment_counts, "learner_id", "left")
        .join(best_scores, "learner_id", "left")
        .join(learning_minutes, "learner_id", "left")
        .fillna(0, ["enrollments", "learning_minutes"])
    )


def with_identity(learners: DataFrame, identity_map: DataFrame) -> DataFrame:
    """Add each learner's email and name (PII). Only for users authorized to read the identity map."""
    identities = identity_map.select("learner_id", "email_canonical", "full_name_raw")
    return learners.join(identities, "learner_id", "left")


def build_marketing_dashboard(metrics: DataFrame) -> DataFrame:
    """Compute monthly reach, engagement and follower growth per account and channel."""

    def sum_where(condition: Column) -> Column:
        return total(F.when(condition, F.col("metric_value")))

    metric_names = ("clicks", "reactions", "new_followers")
    monthly_metrics = (
        get_latest_metrics(metrics)
        .groupBy(
            "account_id",
            "channel",
            F.trunc("metric_date", "month").alias("month_start"),
        )
        .agg(
            sum_where(is_reach_metric()).alias("reach"),
            *(sum_where(F.col("metric") == name).alias(name) for name in metric_names),
        )
    )
    # Each window partition has one row per month, regardless of account size.
    month_window = Window.partitionBy("account_id", "channel").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    previous_reach = F.when(is_consecutive, F.lag("reach").over(month_window))
    return monthly_metrics.withColumns(
        {
            "engagement_rate": F.try_divide(
                F.col("clicks") + F.col("reactions"), "reach"
            ),
            "followers_to_date": F.sum("new_followers").over(month_window),
            "reach_growth": F.try_divide("reach", previous_reach) - 1,
        }
    )


def build_board_dashboard(
    registrations: DataFrame, points: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compute KPIs per cohort, including learner growth over the previous cohort."""
    cohort_registrations = filter_known_cohorts(pack_digests(registrations))
    first_cohort = F.min("cohort_id").over(Window.partitionBy("learner_id"))
    learner_counts = (
        cohort_registrations.select("learner_id", "cohort_id")
        .distinct()
        .withColumn("is_new", F.col("cohort_id") == first_cohort)
        .groupBy("cohort_id")
        .agg(F.count("*").alias("learners"), F.count_if("is_new").alias("new_learners"))
    )
    institution_counts = cohort_registrations.groupBy("cohort_id").agg(
        F.count_distinct(filled("highschool_name")).alias("institutions")
    )
    mean_points = points.groupBy("cohort_id").agg(
        F.avg("total_points").alias("mean_total_points")
    )
    sentiment = responses.groupBy("cohort_id").agg(
        F.avg((F.col("sentiment_label") == POSITIVE).cast("double")).alias(
            "positive_share"
        )
    )
    # An unpartitioned window is safe here because the input has only one row per cohort.
    previous_learner_count = F.lag("learners").over(Window.orderBy("cohort_id"))
    return (
        learner_counts.join(institution_counts, "cohort_id")
        .withColumn("learner_growth", F.col("learners") / previous_learner_count - 1)
        .join(mean_points, "cohort_id", "left")
        .join(sentiment, "cohort_id", "left")
    )


def build_public_dashboard(
    registrations: DataFrame, min_group_size: int = MIN_PUBLIC_GROUP
) -> DataFrame:
    """Compute learner counts and mean GPA per cohort, programme and citizenship.

    Aggregates based on fewer than ``min_group_size`` learners are suppressed.
    """
    group_cols = ["cohort_id", "program", "citizenship"]
    return (
        filter_known_cohorts(pack_digests(registrations))
        .withColumns(
            {
                "program": replace_literal("program_selection", "_", " "),
                "citizenship": F.coalesce(fold("citizenship"), F.lit("not given")),
            }
        )
        .groupBy(*group_cols, "learner_id")
        .agg(F.max(valid_gpa_or_null(F.col("gpa_4_scale"))).alias("gpa"))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("learners"),
            F.when(F.count("gpa") >= min_group_size, F.avg("gpa")).alias("mean_gpa"),
        )
        .filter(F.col("learners") >= min_group_size)
    )
