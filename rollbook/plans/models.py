"""Model training, evaluation and inference jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import score_blend, sentiment
from rollbook.plans import open_job
from rollbook.silver.feedback import extract_open_answers


def enrich_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scorer: sentiment.Scorer | None = None,
) -> DataFrame:
    """Write the feedback with missing sentiment filled in, and return each row's sentiment.

    If no ``scorer`` is provided, one is trained on the labelled rows and saved.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    return sentiment.write_enriched_feedback(data.feedback, warehouse, scorer).select(
        "source_file",
        "feedback_id",
        "rating",
        "enriched",
        "sentiment_label",
        "sentiment_score",
        "model_version",
    )


def question_sentiment(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    scorer: sentiment.Scorer | None = None,
) -> DataFrame:
    """Write the sentiment of each open-ended answer, predicting it if the source file has none.

    If no ``scorer`` is provided, one is trained on the labelled feedback and saved.
    """
    data, warehouse = open_job(spark, data_dir, output_root)
    scorer = scorer or sentiment.train_scorer(
        sentiment.get_labelled_examples(data.feedback), warehouse
    )
    labelled_df = sentiment.label_answers(extract_open_answers(data.exports), scorer)
    return warehouse.replace(sentiment.QUESTION_SENTIMENT, labelled_df)


def evaluate_sentiment_model(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Return predicted and true sentiment labels for the holdout set."""
    data, warehouse = open_job(spark, data_dir, output_root)
    feedback_df = data.feedback
    return sentiment.predict_holdout(feedback_df, warehouse)


def fit_score_blend(
    spark: SparkSession, data_dir: str, output_root: str | None = None
) -> DataFrame:
    """Fit and save the weights that score sheets use to combine platform score and minutes."""
    data, warehouse = open_job(spark, data_dir, output_root)
    weights_df = score_blend.fit_blend(
        score_blend.extract_blend_observations(data.exports)
    )
    return warehouse.replace(score_blend.BLEND_WEIGHTS, weights_df)
