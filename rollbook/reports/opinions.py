"""Rating and sentiment reports on programme feedback from experts, mentors and trainees."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.paths import folder_cohort
from rollbook.functions.text import fold
from rollbook.models.sentiment import LABELS
from rollbook.operators.joins import with_group_aggregates
from rollbook.silver.duplicates import deduplicate_by_content
from rollbook.silver.registrations import UNKNOWN_COHORT

_QUESTIONS = ["rating", "rating2"]


def compute_rating_distribution(
    feedback: DataFrame, feedback_type: str = "expert"
) -> DataFrame:
    """Compute each cohort's answer distribution for the experience and recommendation questions."""
    counts_df = (
        deduplicate_by_content(feedback.filter(F.col("feedback_type") == feedback_type))
        .select(
            F.coalesce(folder_cohort("source_file"), F.lit(UNKNOWN_COHORT)).alias(
                "cohort_id"
            ),
            *(fold(question).alias(question) for question in _QUESTIONS),
        )
        .unpivot("cohort_id", _QUESTIONS, "question", "answer")
        .dropna(subset="answer")
        .groupBy("cohort_id", "question", "answer")
        .agg(F.count("*").alias("responses"))
    )
    total_responses = F.sum("responses").alias("answered")
    return (
        with_group_aggregates(counts_df, ["cohort_id", "question"], total_responses)
        .withColumn("response_share", F.col("responses") / F.col("answered"))
        .drop("answered")
    )


def compute_sentiment_by_cohort(responses: DataFrame) -> DataFrame:
    """Compute net sentiment per cohort, field and feedback type, with the previous cohort's value."""
    partition_keys = ["field_id", "feedback_type"]
    positive, neutral, negative = (F.col(label.lower()) for label in LABELS)
    previous_sentiment = F.lag("net_sentiment").over(
        Window.partitionBy(*partition_keys).orderBy("cohort_id")
    )
    return (
        responses.dropna(subset="cohort_id")
        .groupBy("cohort_id", *partition_keys)
        .agg(
            F.count("*").alias("responses"),
            *(
                F.count_if(F.col("sentiment_label") == label).alias(label.lower())
                for label in LABELS
            ),
        )
        .withColumn(
            "net_sentiment",
            F.try_divide(positive - negative, positive + neutral + negative),
        )
        .withColumn("previous_net_sentiment", previous_sentiment)
    )
