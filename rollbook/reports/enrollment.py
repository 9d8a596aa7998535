"""Enrollment reports: growth, funnel, retention, conversion, demographics and institution performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.bronze.exports import Exports
from rollbook.bronze.layouts import Layout, match_ignore_case
from rollbook.functions.answers import (
    YES_NO_CODES,
    answer_code,
    grade_band,
    valid_gpa_or_null,
)
from rollbook.functions.numbers import parse_number, whole
from rollbook.functions.text import filled
from rollbook.operators.frames import union_labelled
from rollbook.operators.joins import lookup_join, with_group_aggregates
from rollbook.operators.sizes import materialize_for_size_stats
from rollbook.silver.duplicates import submitted_at
from rollbook.silver.registrations import UNKNOWN_COHORT

TOP_RANKS = 10

COHORT_TOTALS = Layout(
    at_path="source_file LIKE 'cohort/%'",
    roles={
        "cohort": match_ignore_case("Cohort"),
        "training_type": match_ignore_case("Training Type"),
        "total_registrations": match_ignore_case("Total Registrations"),
        "total_enrolled": match_ignore_case("Total Enrolled"),
    },
)


def with_dimension_names(
    df: DataFrame, dim_field: DataFrame, dim_cohort: DataFrame
) -> DataFrame:
    """Add field and cohort names by joining the dimensions on ``field_id`` and ``cohort_id``."""
    # dim_field has five rows and is safe to broadcast; the size of dim_cohort depends on the data.
    enriched = df.join(F.broadcast(dim_field), "field_id")
    return lookup_join(
        enriched,
        materialize_for_size_stats(dim_cohort.select("cohort_id", "cohort_name")),
        ["cohort_id"],
    )


def compute_enrollment_growth(
    previous_bridge: DataFrame, bridge: DataFrame
) -> DataFrame:
    """Count learners per cohort and field in two snapshots of the bridge table."""
    return (
        union_labelled({"before": previous_bridge, "after": bridge}, "state")
        .groupBy("cohort_id", "field_id")
        .agg(
            F.count_if(F.col("state") == "before").alias("learners_before"),
            F.count_if(F.col("state") == "after").alias("learners_after"),
        )
    )


def compute_funnel(
    bridge: DataFrame,
    engagement_facts: DataFrame,
    score_facts: DataFrame,
    feedback_facts: DataFrame,
) -> DataFrame:
    """Count the registered learners per cohort and field who were active, were scored and gave feedback."""
    key_cols = ["learner_id", "cohort_id"]
    steps = union_labelled(
        {
            "registered": bridge.select(*key_cols, "field_id"),
            "active": engagement_facts.filter(
                F.col("total_learning_minutes") > 0
            ).select(*key_cols),
            "scored": score_facts.select(*key_cols, "field_id"),
            "gave_feedback": feedback_facts.select(*key_cols).dropna(),
        },
        "step",
    )
    step, field_id = F.col("step"), F.col("field_id")
    # Aggregating the union takes one shuffle instead of three joins. Set sizes are bounded by the number of fields.
    progress = (
        steps.groupBy(*key_cols)
        .agg(
            F.collect_set(F.when(step == "registered", field_id)).alias(
                "registered_fields"
            ),
            F.collect_set(F.when(step == "scored", field_id)).alias("scored_fields"),
            F.bool_or(step == "active").alias("active"),
            F.bool_or(step == "gave_feedback").alias("gave_feedback"),
        )
        .withColumn("field_id", F.explode("registered_fields"))
    )
    is_scored = F.array_contains("scored_fields", field_id)
    return (
        progress.groupBy("cohort_id", "field_id")
        .agg(
            F.count("*").alias("registered"),
            F.count_if("active").alias("active"),
            F.count_if(is_scored).alias("scored"),
            F.count_if(F.col("active") & is_scored).alias("active_and_scored"),
            F.count_if("gave_feedback").alias("gave_feedback"),
        )
        .withColumn("scored_rate", F.col("scored") / F.col("registered"))
    )


def retention(bridge: DataFrame) -> DataFrame:
    """Compute retention in each cohort by learners' first cohort, and count learners in a new field."""
    # A learner has at most one bridge row per cohort and field, so these window partitions stay small.
    first_cohort = F.min("cohort_id").over(Window.partitionBy("learner_id"))
    first_cohort_in_field = F.min("cohort_id").over(
        Window.partitionBy("learner_id", "field_id")
    )
    counts = (
        bridge.select(
            "learner_id",
            "cohort_id",
            first_cohort.alias("first_cohort_id"),
            (first_cohort_in_field > first_cohort).alias("new_field"),
        )
        .groupBy("learner_id", "first_cohort_id", "cohort_id")
        .agg(F.bool_or("new_field").alias("new_field"))
        .groupBy("first_cohort_id", "cohort_id")
        .agg(
            F.count("*").alias("learners"),
            F.count_if("new_field").alias("new_field_learners"),
        )
    )
    initial_cohort_size = F.max("learners").over(Window.partitionBy("first_cohort_id"))
    return counts.withColumn("retention", F.col("learners") / initial_cohort_size)


def compute_conversion_rates(exports: Exports) -> DataFrame:
    """Compute registration-to-enrollment conversion rates per training type and per cohort.

    Counts come from the cohort totals sheets. The sheets' own rates are broken formulas and are ignored.
    """
    count_cols = ("total_registrations", "total_enrolled")
    totals = (
        exports.of(COHORT_TOTALS)
        .read(clean=filled)
        .select(
            F.upper("cohort").alias("cohort"),
            F.upper("training_type").alias("training_type"),
            *(whole(parse_number(name)).alias(name) for name in count_cols),
        )
        .dropna()
        .groupBy("cohort", "training_type")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumn(
            "conversion_rate", F.try_divide("total_enrolled", "total_registrations")
        )
    )
    cohort_rate = F.try_divide(F.sum("total_enrolled"), F.sum("total_registrations"))
    return with_group_aggregates(
        totals,
        ["cohort"],
        cohort_rate.alias("cohort_conversion_rate"),
        sized_like=exports.rows,
    )


def summarize_demographics(registrations: DataFrame) -> DataFrame:
    """Aggregate registrations by cohort, grade band and referral source, with all cube subtotals."""
    demographics = registrations.select(
        F.coalesce("cohort_name", F.lit(UNKNOWN_COHORT)).alias("cohort_id"),
        grade_band("grade").alias("grade_band"),
        F.coalesce("where_heard_category", F.lit("other")).alias("heard"),
        "learner_id",
        valid_gpa_or_null(F.col("gpa_4_scale")).alias("gpa"),
        answer_code("linkedin_follow", YES_NO_CODES).alias("follows"),
    )
    return demographics.cube("cohort_id", "grade_band", "heard").agg(
        F.count("*").alias("submissions"),
        F.count_distinct("learner_id").alias("learners"),
        F.avg("gpa").alias("mean_gpa"),
        F.avg("follows").alias("follow_rate"),
    )


def summarize_institution_performance(
    registrations: DataFrame, ranked_scores: DataFrame
) -> DataFrame:
    """Aggregate learner counts and scores by each learner's most recently reported institution."""
    recency_key = F.struct(-F.unix_micros(submitted_at()), "institution_name")
    latest_institutions = (
        registrations.withColumn("institution_name", filled("highschool_name"))
        .dropna(subset="institution_name")
        .groupBy("learner_id")
        .agg(F.min(recency_key)["institution_name"].alias("institution_name"))
    )
    learner_scores = (
        ranked_scores.dropna(subset="total_points")
        .groupBy("learner_id")
        .agg(
            F.count("*").alias("results"),
            F.sum("total_points").alias("points"),
            F.min("score_rank").alias("best_rank"),
        )
    )
    return (
        latest_institutions.join(learner_scores, "learner_id", "left")
        .groupBy("institution_name")
        .agg(
            F.count("*").alias("learners"),
            F.count("results").alias("scored_learners"),
            F.count_if(F.col("best_rank") <= TOP_RANKS).alias("top_ten_learners"),
            (F.sum("points") / F.sum("results")).alias("mean_total_points"),
        )
    )
