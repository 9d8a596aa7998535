"""Predict sentiment for unlabelled feedback using a scorer trained on labelled feedback.

The built-in scorer is naive Bayes over hashed tokens, where a negation and the following word form a
single token. Training is one aggregation and scoring one join, so both scale like any other query.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import cut, fold, is_blank, lookup_value
from rollbook.operators.joins import lookup_join
from rollbook.session import materialize
from rollbook.sources.tables import FEEDBACK, SILVER, Table
from rollbook.sources.warehouse import Warehouse

POSITIVE, NEUTRAL, NEGATIVE = LABELS = ("Positive", "Neutral", "Negative")

# Text is truncated to this length before scoring, to keep new scores comparable with stored ones.
MAX_SCORED_CHARS = 5_000
# Scores in [-NEUTRAL_BAND, NEUTRAL_BAND] are neutral.
NEUTRAL_BAND = 0.25

MODEL_VERSION = "naive_bayes_v1"

ENRICHED_FEEDBACK = Table(
    SILVER, "feedback_enriched", f"{FEEDBACK.ddl}, enriched BOOLEAN NOT NULL"
)
QUESTION_SENTIMENT = Table(
    SILVER,
    "question_sentiment",
    """source_file STRING NOT NULL, row_idx BIGINT NOT NULL, question STRING NOT NULL, answer STRING NOT NULL,
    rating STRING, supplied BOOLEAN NOT NULL, sentiment_label STRING, sentiment_score DOUBLE,
    model_version STRING""",
    key=("source_file", "row_idx", "question"),
)

# Number of feature hashing buckets, which limits the model size to a few megabytes.
NUM_FEATURES = 2**18

# Additive smoothing pseudocount per feature, which limits the influence of rare tokens.
_SMOOTHING = 10.0
# Log weights are fixed-point integers, so that their sums do not depend on the order of addition.
_WEIGHT_SCALE = 1_000_000
# Bias feature added to every text. Its weights are the class priors.
_BIAS_FEATURE = -1

_TOKEN_PATTERN = r"(?U)(?:\b(?:not|no|never) +|\w++['’]t +)?\w++|\p{So}"
_CLASSES = [label.lower() for label in LABELS]


@dataclass(frozen=True)
class Scorer:
    """A versioned model whose ``score`` maps ``(text_hash, text)`` rows to ``(text_hash, sentiment_score)``."""

    model_version: str
    score: Callable[[DataFrame], DataFrame]

    @classmethod
    def from_function(
        cls, model_version: str, score_fn: Callable[[Column], Column]
    ) -> Scorer:
        """Create a scorer from a function of the text column, such as a pandas UDF wrapping another model."""
        score = score_fn(F.col("text")).cast("double").alias("sentiment_score")
        return cls(model_version, lambda texts: texts.select("text_hash", score))


def normalize_label(label: Column | str) -> Column:
    """Return the canonical spelling of a sentiment label, or null if it is not recognized."""
    return lookup_value(fold(label), dict(zip(_CLASSES, LABELS)))


def score_to_label(score: Column) -> Column:
    return (
        F.when(score > NEUTRAL_BAND, POSITIVE)
        .when(score < -NEUTRAL_BAND, NEGATIVE)
        .when(score.isNotNull(), NEUTRAL)
    )


def get_labelled_examples(feedback: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``text`` and ``true_label`` in the labelled feedback."""
    return (
        feedback.where(~is_blank("feedback_text"))
        .select(
            _truncate_feedback_text().alias("text"),
            normalize_label("sentiment_label").alias("true_label"),
        )
        .dropna()
        .distinct()
        .withColumn("text_hash", F.sha2("text", 256))
    )


def train_scorer(
    training_df: DataFrame, warehouse: Warehouse, model_version: str = MODEL_VERSION
) -> Scorer:
    """Train a scorer by counting features per label, and store the counts under ``model_version``."""
    counts_df = (
        training_df.select("true_label", _explode_features())
        .groupBy("feature")
        .agg(
            *(
                F.count_if(F.col("true_label") == label).alias(label.lower())
                for label in LABELS
            )
        )
    )
    warehouse.replace(_model_table(model_version), counts_df)
    return load_scorer(warehouse, model_version)


def load_scorer(warehouse: Warehouse, model_version: str = MODEL_VERSION) -> Scorer:
    """Load a stored scorer. Its score is P(Positive) - P(Negative)."""
    table = _model_table(model_version)
    if not warehouse.exists(table):
        raise LookupError(f"No sentiment scorer is stored as {model_version!r}.")
    return Scorer(
        model_version,
        partial(_score_texts, weights=_compute_log_weights(warehouse.read(table))),
    )


def enrich_feedback(feedback: DataFrame, scorer: Scorer) -> DataFrame:
    """Fill in the sentiment of the rows that have text but no label, and flag them as ``enriched``.

    Each distinct text is scored once, and labelled rows are never passed to the scorer.
    """
    needs_label = is_blank("sentiment_label") & ~is_blank("feedback_text")
    scored_df = _with_sentiment(
        feedback.where(needs_label), "feedback_text", scorer, feedback
    )
    unchanged_df = feedback.where(~needs_label).withColumn("enriched", F.lit(False))
    return unchanged_df.unionByName(scored_df.withColumn("enriched", F.lit(True)))


def label_answers(answers: DataFrame, scorer: Scorer) -> DataFrame:
    """Label each ``answer`` with its ``given_label`` if valid, falling back to the scorer's prediction."""
    labelled_df = answers.withColumn(
        "sentiment_label", normalize_label("given_label")
    ).drop("given_label")
    labelled_df = materialize(
        labelled_df.withColumn("supplied", F.col("sentiment_label").isNotNull())
    )
    scored_df = _with_sentiment(
        labelled_df.where(~F.col("supplied")), "answer", scorer, labelled_df
    )
    return labelled_df.where("supplied").unionByName(
        scored_df, allowMissingColumns=True
    )


def write_enriched_feedback(
    feedback: DataFrame, warehouse: Warehouse, scorer: Scorer | None = None
) -> DataFrame:
    """Write the enriched feedback. If no ``scorer`` is given, train one on the labelled rows and store it."""
    scorer = scorer or train_scorer(get_labelled_examples(feedback), warehouse)
    return warehouse.replace(ENRICHED_FEEDBACK, enrich_feedback(feedback, scorer))


def predict_holdout(feedback: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Train on 75% of the labelled texts, and predict labels for the remaining holdout set.

    Splitting by text hash is deterministic and prevents any text from appearing in both sets.
    """
    labelled_df = get_labelled_examples(feedback)
    is_holdout = F.col("text_hash") < "4"
    scorer = train_scorer(
        labelled_df.where(~is_holdout), warehouse, f"{MODEL_VERSION}_trial"
    )
    holdout_df = labelled_df.where(is_holdout)
    scores_df = scorer.score(holdout_df.select("text_hash", "text").distinct())
    return holdout_df.join(scores_df, "text_hash").select(
        "text_hash",
        "true_label",
        score_to_label(F.col("sentiment_score")).alias("predicted_label"),
        "sentiment_score",
    )


def _with_sentiment(
    df: DataFrame, text_col: str, scorer: Scorer, sized_like: DataFrame
) -> DataFrame:
    text = cut(text_col, MAX_SCORED_CHARS)
    hashed_df = df.drop("sentiment_score").withColumn("text_hash", F.sha2(text, 256))
    scores_df = scorer.score(
        hashed_df.select("text_hash", text.alias("text")).distinct()
    )
    joined_df = lookup_join(
        hashed_df, scores_df, ["text_hash"], "left", sized_like=sized_like
    ).drop("text_hash")
    return joined_df.withColumns(
        {
            "sentiment_label": score_to_label(F.col("sentiment_score")),
            "model_version": F.lit(scorer.model_version),
        }
    )


def _model_table(model_version: str) -> Table:
    counts_ddl = ", ".join(f"{name} BIGINT NOT NULL" for name in _CLASSES)
    return Table(
        "models", f"sentiment_{model_version}", f"feature INT NOT NULL, {counts_ddl}"
    )


def _truncate_feedback_text() -> Column:
    return cut("feedback_text", MAX_SCORED_CHARS)


def _explode_features() -> Column:
    normalized = F.lower(F.regexp_replace("text", "_x[0-9A-Fa-f]{4}_", "'"))
    tokens = F.regexp_extract_all(normalized, F.lit(_TOKEN_PATTERN), 0)
    features = F.transform(
        tokens, lambda token: F.pmod(F.hash(token), F.lit(NUM_FEATURES))
    )
    return F.explode(F.array_append(features, _BIAS_FEATURE)).alias("feature")


def _compute_log_weights(counts_df: DataFrame) -> DataFrame:
    """Compute the smoothed relative log-likelihood of each feature under each label."""
    is_prior = F.col("feature") == _BIAS_FEATURE
    token_counts = (
        counts_df.where(~is_prior)
        .agg(*(F.sum(name).alias(name) for name in _CLASSES))
        .first()
    )
    class_totals = {name: (token_counts[name] or 0) + 1 for name in _CLASSES}

    def compute_weight(name: str) -> Column:
        class_share = class_totals[name] / sum(class_totals.values())
        odds = F.when(is_prior, F.col(name) + 1.0).otherwise(
            F.col(name) / class_share + _SMOOTHING
        )
        return F.round(F.log(odds) * _WEIGHT_SCALE).cast("long").alias(name)

    return counts_df.select("feature", *map(compute_weight, _CLASSES))


def _score_texts(texts: DataFrame, weights: DataFrame) -> DataFrame:
    # The weights are safe to broadcast: at most NUM_FEATURES rows, plus one for the priors.
    logits_df = (
        texts.select("text_hash", _explode_features())
        .join(F.broadcast(weights), "feature", "left")
        .groupBy("text_hash")
        .agg(*(F.sum(F.zeroifnull(name)).alias(name) for name in _CLASSES))
    )
    positive, neutral, negative = (
        F.exp((F.col(name) - F.greatest(*_CLASSES)) / _WEIGHT_SCALE)
        for name in _CLASSES
    )
    score = (positive - negative) / (positive + neutral + negative)
    return logits_df.select("text_hash", score.alias("sentiment_score"))
