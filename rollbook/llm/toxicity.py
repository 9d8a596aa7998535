"""Toxicity scoring with a string-kernel support vector machine (SVM).

The SVM scores terms: the unigrams and space-joined bigrams of each sentence.
Subsequences span the space, so it can learn toxic phrases made of benign words and detect split insults.

A sentence is as toxic as its highest-scoring term, making this a latent SVM (Andrews et al., NIPS 2002): each
labelled sentence is represented by its witness, the term the current model scores highest. Labels may also apply
to longer texts. All sentences of a clean text are negative, and the top-scoring ones of a toxic text are positive.

Punctuation within a word is ignored and spaced-out letters are collapsed. The kernel treats other
inserted characters as gaps.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm import string_kernel
from rollbook.llm.string_kernel import KernelSVM
from rollbook.llm.tasks import map_text_column
from rollbook.llm.words import TokenizedTexts, concat_ranges
from rollbook.session import materialize

_SENTENCE_END = r"[.!?]\s+|\n"
_SPACED_OUT_HINT = r"(?:^|\s)\pL \pL \pL \pL(?:$|\PL)"
_SPACED_LETTERS_PATTERN = re.compile(r"(?<!\S)(?:[^\W\d_] ){3,}[^\W\d_](?!\w)")
_NON_ALPHANUMERIC_PATTERN = r"[^\pL\pM\pN]+"

# A text's score is based on its top-k term margins, clipped to these bounds.
_TOP_K_TERMS = 3
_MARGIN_BOUNDS = (-1.0, 1.0)

_TOXIC_SENTENCE_SHARE = 0.1
# Longer words are still scored, but are excluded from training.
_MAX_EXAMPLE_LENGTH = 64
_STEM_LENGTHS = (4, 5, 6, 7, 8, _MAX_EXAMPLE_LENGTH)
_TRAINING_PASSES = 4
_COST = 4.0


@dataclass(frozen=True)
class ToxicityModel:
    """A term-level SVM and logistic calibration weights for a text's top margins (intercept last)."""

    machine: KernelSVM
    calibration: np.ndarray


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 20_000,
    max_bytes: int = 6 * 1024**2,
) -> pa.Table:
    """Sample full texts with their ``toxic`` label (0 or 1), up to ``max_texts`` and ``max_bytes`` per class.

    Sampling uses a hash of ``doc_id``. Null labels, null texts and texts larger than a quarter of
    ``max_bytes`` are dropped. Texts are deduplicated and labelled toxic if any duplicate is.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2.0**53
    labels = labels.select(
        "doc_id", F.col("toxic").cast("int"), sample_key.alias("lot")
    ).filter("toxic IN (0, 1)")
    class_counts = dict(labels.groupBy("toxic").count().collect())

    def sample_class(label: int) -> DataFrame:
        # Pre-filter to keep the sort small regardless of the number of labels.
        is_candidate = F.col("lot") < 2 * max_texts / class_counts.get(label, 1)
        return (
            labels.filter(is_candidate & (F.col("toxic") == label))
            .distinct()
            .orderBy("lot")
            .limit(max_texts)
        )

    eligible_docs = docs.select(
        "doc_id", "text", F.octet_length("text").alias("size")
    ).filter(F.col("size") <= max_bytes / 4)
    candidates = materialize(
        eligible_docs.join(
            F.broadcast(sample_class(0).union(sample_class(1))), "doc_id"
        )
    )
    cumulative_bytes = F.sum("size").over(Window.partitionBy("toxic").orderBy("lot"))
    selected = (
        candidates.drop("text")
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    sample = candidates.join(
        F.broadcast(selected), ["doc_id", "size", "toxic"], "left_semi"
    )
    return (
        sample.groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .toArrow()
        .sort_by("text")
    )


def fit(
    sample: pa.Table,
    n_landmarks: int = 600,
    seed: int = 0,
    negatives_per_pass: int = 1000,
) -> ToxicityModel:
    """Train on a bounded table of ``text`` and ``toxic``, such as the output of ``sample_labelled_texts``.

    Every witness of a toxic sentence is a positive example, however rare. The initial negatives are the
    ``negatives_per_pass`` most frequent terms in clean texts. Each pass adds that many hard negatives,
    or as many as there are positives if that is more. Each example uses 8 bytes of memory per landmark.

    If either class has no words, the model gives every text the same score: the smoothed toxic label rate.
    """
    texts = sample["text"].combine_chunks()
    is_toxic = sample["toxic"].to_numpy() == 1
    sentences = _Sentences(texts, is_toxic)
    if sentences.of_toxic_text.all() or not sentences.of_toxic_text.any():
        prior_odds = (is_toxic.sum() + 0.5) / ((~is_toxic).sum() + 1)
        constant_svm = KernelSVM(pa.array([""]), np.zeros(1), _MARGIN_BOUNDS[0])
        return ToxicityModel(
            constant_svm, np.append(np.zeros(_TOP_K_TERMS), np.log(prior_odds))
        )

    rng = np.random.default_rng(seed)
    margins = sentences.first_suspicion()
    negatives = _top_k_indices(sentences.clean_uses, negatives_per_pass)
    for _ in range(_TRAINING_PASSES):
        witness_counts, hard_negatives = sentences.witnesses(margins)
        negatives = np.union1d(
            negatives,
            hard_negatives[: max(negatives_per_pass, np.count_nonzero(witness_counts))],
        )
        svm = _train_term_classifier(
            sentences, witness_counts, negatives, margins, n_landmarks, rng
        )
        margins = svm.margins(sentences.words.distinct)
    return ToxicityModel(
        svm,
        _fit_logistic_regression(
            _top_margin_features(sentences.by_text(), margins), is_toxic
        ),
    )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` in [0, 1] based only on ``text``, and ``predicted``, which is 1 if the score is at least 0.5.

    Every term is scored, and benign sentences never lower a text's score. Null or blank texts score the
    same as texts with no suspicious terms. Rows are scored independently, including duplicates and rows with
    other nulls. Empty input gives empty output. Existing columns with these two names are replaced; others are kept.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        terms, _ = _extract_terms(texts)
        return pa.array(
            _sigmoid(
                _top_margin_features(terms, model.machine.margins(terms.distinct))
                @ model.calibration
            )
        )

    scored = docs.withColumn(
        "score", map_text_column(docs.sparkSession, "text", score_texts, "DOUBLE")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


class _Sentences:
    """The non-empty sentences of the training texts. ``words`` holds their terms."""

    def __init__(self, texts: pa.Array, is_toxic: np.ndarray):
        terms, sentence_starts = _extract_terms(texts, _MAX_EXAMPLE_LENGTH)
        self.words = TokenizedTexts(terms.distinct, terms.codes, sentence_starts)
        self._text_starts = terms.starts
        self._texts = np.searchsorted(terms.starts, sentence_starts[:-1], "right") - 1
        self.of_toxic_text = is_toxic[self._texts]

        vocab_size = len(self.words.distinct)
        pairs = np.sort(self._texts[self.words.owners] * vocab_size + self.words.codes)
        text_ids, term_ids = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], max(vocab_size, 1)
        )
        self.toxic_uses = np.bincount(
            term_ids[is_toxic[text_ids]], minlength=vocab_size
        )
        self.clean_uses = np.bincount(
            term_ids[~is_toxic[text_ids]], minlength=vocab_size
        )

    def by_text(self) -> TokenizedTexts:
        return TokenizedTexts(self.words.distinct, self.words.codes, self._text_starts)

    def first_suspicion(self) -> np.ndarray:
        """Return initial scores: the highest smoothed toxicity odds of each term or, for unigrams, its stems."""
        class_ratio = self.toxic_uses.sum() / self.clean_uses.sum()

        def smoothed_odds(
            toxic_counts: np.ndarray, clean_counts: np.ndarray
        ) -> np.ndarray:
            return toxic_counts / (
                class_ratio * clean_counts + 2 + np.sqrt(toxic_counts)
            )

        scores = smoothed_odds(self.toxic_uses, self.clean_uses)
        unigram_ids = np.flatnonzero(
            pc.find_substring(self.words.distinct, " ").to_numpy() < 0
        )
        words = self.words.distinct.take(unigram_ids)
        toxic_counts = self.toxic_uses[unigram_ids]
        clean_counts = self.clean_uses[unigram_ids]
        for length in _STEM_LENGTHS:
            stem_ids = (
                pc.utf8_slice_codeunits(words, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            stem_odds = smoothed_odds(
                np.bincount(stem_ids, toxic_counts), np.bincount(stem_ids, clean_counts)
            )
            scores[unigram_ids] = np.maximum(scores[unigram_ids], stem_odds[stem_ids])
        return scores

    @cached_property
    def _may_witness(self) -> np.ndarray:
        """Mask of unigrams and bigrams that outscore both their words. Other bigrams would penalise words next to an insult."""
        scores = self.first_suspicion()[self.words.codes]
        is_eligible = np.ones(scores.size, bool)
        is_eligible[1:-1:2] = scores[1:-1:2] > np.maximum(scores[:-2:2], scores[2::2])
        return is_eligible

    def witnesses(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of toxic sentences each term represents, and hard negatives (top terms of clean sentences)."""
        top_terms = self.words.codes[
            _segment_argmax(margins[self.words.codes], self.words.starts[:-1])
        ]
        masked_margins = np.where(self._may_witness, margins[self.words.codes], -np.inf)
        candidates = self.words.codes[
            _segment_argmax(masked_margins, self.words.starts[:-1])
        ][self.of_toxic_text]
        text_ids = self._texts[self.of_toxic_text]
        sentence_counts = np.bincount(text_ids)
        quotas = np.minimum(
            np.maximum(_TOXIC_SENTENCE_SHARE * sentence_counts, 1).astype(int),
            sentence_counts,
        )
        positives = candidates[np.lexsort((-margins[candidates], text_ids))][
            concat_ranges(np.cumsum(sentence_counts) - sentence_counts, quotas)
        ]
        negatives = np.unique(top_terms[~self.of_toxic_text])
        hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
        return np.bincount(positives, minlength=margins.size), hard_negatives


def _train_term_classifier(
    sentences: _Sentences,
    witness_counts: np.ndarray,
    negatives: np.ndarray,
    margins: np.ndarray,
    n_landmarks: int,
    rng: np.random.Generator,
) -> KernelSVM:
    """Train the term SVM. Landmarks are the most frequent positives, a sample of the rest, and the hardest negatives."""
    vocab = sentences.words.distinct
    positives = _top_k_indices(witness_counts, witness_counts.size)
    hard_negatives = negatives[np.argsort(-margins[negatives], kind="stable")]
    frequent, rare = np.split(positives, [n_landmarks // 4])
    rare_sample = rare[
        np.linspace(0, rare.size - 1, min(rare.size, n_landmarks // 4)).astype(int)
    ]
    landmarks = vocab.take(
        np.concatenate([frequent, rare_sample, hard_negatives])[:n_landmarks]
    )

    positive_terms = vocab.take(positives).to_pylist()
    # A space in the middle breaks the most subsequences.
    split_terms = [
        f"{term[: len(term) // 2]} {term[len(term) // 2 :]}" for term in positive_terms
    ]
    augmented = pa.array(
        [_insert_random_char(term, rng) for term in positive_terms] + split_terms,
        vocab.type,
    )
    examples = pa.concat_arrays(
        [vocab.take(positives), augmented, vocab.take(negatives)]
    )
    labels = np.repeat([1.0, -1.0], [3 * positives.size, negatives.size])
    frequencies = np.concatenate(
        [
            witness_counts[positives],
            np.tile(witness_counts[positives] / 10, 2),
            sentences.clean_uses[negatives],
        ]
    )
    return string_kernel.train(
        examples, labels, _COST * np.sqrt(frequencies), landmarks
    )


def _insert_random_char(word: str, rng: np.random.Generator) -> str:
    position = rng.integers(len(word) + 1)
    return (
        word[:position]
        + rng.choice(list(string.ascii_lowercase + string.digits))
        + word[position:]
    )


def _top_k_indices(counts: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` largest positive counts, in descending order of count."""
    return np.argsort(-counts, kind="stable")[: min(k, np.count_nonzero(counts))]


def _segment_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the index of the first maximum in each segment. Segments begin at ``starts`` and must be non-empty."""
    segment_max = np.repeat(
        np.maximum.reduceat(values, starts), np.diff(starts, append=values.size)
    )
    max_indices = np.flatnonzero(values == segment_max)
    return max_indices[np.searchsorted(max_indices, starts)]


def _top_margin_features(terms: TokenizedTexts, margins: np.ndarray) -> np.ndarray:
    """Return the margins of each text's top non-overlapping terms relative to the lower bound, plus an intercept column."""
    scores = (np.clip(margins, *_MARGIN_BOUNDS) - _MARGIN_BOUNDS[0])[terms.codes]
    features = np.zeros((terms.counts.size, _TOP_K_TERMS + 1))
    non_empty = terms.counts > 0
    first = terms.starts[:-1][non_empty]
    last = terms.starts[1:][non_empty] - 1
    for rank in range(_TOP_K_TERMS):
        top_indices = _segment_argmax(scores, first)
        features[non_empty, rank], overlap_radius = (
            scores[top_indices],
            1 + top_indices % 2,
        )
        for offset in (-overlap_radius, -1, 0, 1, overlap_radius):
            scores[np.clip(top_indices + offset, first, last)] = 0
    features[:, -1] = 1
    return features


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression, refitting without any margin feature that gets a negative weight."""
    ridge = np.diag(np.append(np.ones(_TOP_K_TERMS), 1e-3))
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probs = _sigmoid(features @ weights)
        hessian = (features.T * (probs * (1 - probs))) @ features + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) + ridge @ weights
        )
    feature_mask = np.append(weights[:-1] >= 0, True)
    return (
        weights
        if feature_mask.all()
        else _fit_logistic_regression(features * feature_mask, labels)
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _extract_terms(
    texts: pa.Array, max_word_length: float = np.inf
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return each text's terms and the sentence offsets into them. Words over ``max_word_length`` are dropped.

    Each unigram is followed by its bigram with the next word, or is repeated at the end of a sentence.
    """
    sentences = pc.split_pattern_regex(_collapse_spaced_letters(texts), _SENTENCE_END)
    raw_tokens = TokenizedTexts.of(sentences.flatten())
    normalized = _normalize_words(raw_tokens.distinct).dictionary_encode()
    words = normalized.dictionary
    codes = normalized.indices.to_numpy()[raw_tokens.codes]
    lengths = pc.utf8_length(words).to_numpy()
    valid_indices = np.flatnonzero(
        ((lengths > 0) & (lengths <= max_word_length))[codes]
    )
    codes = codes[valid_indices]
    starts = np.searchsorted(valid_indices, raw_tokens.starts)

    sentence_offsets = np.unique(starts)
    bigram_starts = np.delete(np.arange(codes.size), sentence_offsets[1:] - 1)
    pairs = pa.array(
        codes[bigram_starts].astype(np.int64) * len(words) + codes[bigram_starts + 1]
    ).dictionary_encode()
    first, second = np.divmod(pairs.dictionary.to_numpy(), max(len(words), 1))
    bigrams = pc.binary_join_element_wise(
        words.take(first), words.take(second), pa.scalar(" ", words.type)
    )
    term_codes = np.repeat(codes, 2)
    term_codes[2 * bigram_starts + 1] = len(words) + pairs.indices.to_numpy()
    return (
        TokenizedTexts(
            pa.concat_arrays([words, bigrams]),
            term_codes,
            2 * starts[sentences.offsets.to_numpy()],
        ),
        2 * sentence_offsets,
    )


def _collapse_spaced_letters(texts: pa.Array) -> pa.Array:
    is_spaced = pc.match_substring_regex(texts, _SPACED_OUT_HINT).fill_null(False)
    collapsed = [
        _SPACED_LETTERS_PATTERN.sub(lambda match: match[0].replace(" ", ""), text)
        for text in texts.filter(is_spaced).to_pylist()
    ]
    return (
        pc.replace_with_mask(texts, is_spaced, pa.array(collapsed, texts.type))
        if collapsed
        else texts
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(
        pc.utf8_lower(words), _NON_ALPHANUMERIC_PATTERN, ""
    )
