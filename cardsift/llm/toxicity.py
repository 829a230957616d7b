"""Toxicity classification with multiple-instance learning.

A logistic model scores each sentence from its words and word prefixes. A document is toxic if any sentence is, so
its score is the noisy-OR of the sentence scores: 1 - (1 - leak) * prod(1 - p). Only documents are labeled.
Maximizing the likelihood of those labels trains the sentence model, which can then identify the toxic sentences
(Raykar et al., 2008).

The leak is the probability that a document is toxic for a reason the features do not capture. It is applied once per
document, and sentences without evidence score 0, so length alone cannot make a document toxic.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from cardsift.llm.training_sample import (
    collect_texts,
    count_labels,
    downsample_by_label,
)
from cardsift.llm.workers import MemoCache, fields, map_column_values, sanitize_text

# Matches from a word character to a newline, or to terminal punctuation followed by whitespace or end of text.
_SENTENCE = re.compile(r"\w[^.!?\n]*(?:[.!?]+[^.!?\s][^.!?\n]*)*[.!?]*")
_WORD = re.compile(r"\w+")
_STEM_LENGTHS = range(3, 9)
_CACHED_WORDS = 300_000
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 3.0
# Evidence (summed feature weights) at which a sentence has about a 50% probability of being toxic.
_EVIDENCE_MIDPOINT = 6.0
_LOG_LEAK_RANGE = (-10.0, 2.0)
_SCORE_SCHEMA = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)


@dataclass(frozen=True)
class ToxicityModel:
    """The `leak` probability and feature `weights`. A sentence's evidence sums the weights over its distinct words."""

    leak: float
    weights: Mapping[str, float]


def _hazards(evidence: np.ndarray) -> np.ndarray:
    """Convert sentence evidence to hazards, -log(1 - p), which are additive under noisy-OR."""
    return np.logaddexp(0, evidence - _EVIDENCE_MIDPOINT) - np.logaddexp(
        0, -_EVIDENCE_MIDPOINT
    )


def _extract_words(text: str) -> set[str]:
    return set(_WORD.findall(text.casefold()))


def _extract_features(word: str) -> set[str]:
    """Return the space-terminated word and its prefixes, which also match its inflected forms."""
    padded = f"{word} "
    return {padded, *(padded[:length] for length in _STEM_LENGTHS)}


def _select_candidate_features(
    toxic: Sequence[str], clean: Sequence[str]
) -> dict[str, float]:
    """Return features that occur in multiple toxic texts and are comparatively rare in clean ones, with their lift."""

    def extract_text_features(text: str) -> set[str]:
        padded_words = [f"{word} " for word in _extract_words(text)]
        return {
            padded[:length] for length in _STEM_LENGTHS for padded in padded_words
        }.union(padded_words)

    toxic_counts, clean_counts = Counter(), Counter()
    for text in toxic:
        toxic_counts.update(extract_text_features(text))
    candidates = {
        feature for feature, count in toxic_counts.items() if count >= _MIN_TOXIC_TEXTS
    }
    for text in clean:
        clean_counts.update(extract_text_features(text) & candidates)
    scale = len(toxic) / max(len(clean), 1)
    lifts = {
        feature: toxic_counts[feature] / (clean_counts[feature] * scale + 0.5)
        for feature in sorted(candidates)
    }
    return {feature: lift for feature, lift in lifts.items() if lift >= _MIN_LIFT}


class _SentenceFeatureMatrix:
    """Sparse sentence-feature matrix in coordinate format, with one (`sentence`, `feature`) pair per occurrence."""

    def __init__(self, texts: Sequence[str], features: Sequence[str]):
        feature_index = {feature: index for index, feature in enumerate(features)}
        ids_by_word = MemoCache(
            lambda word: [
                feature_index[name]
                for name in _extract_features(word)
                if name in feature_index
            ],
            _CACHED_WORDS,
        )
        doc_indices = array("q")
        feature_counts = array("q")
        occurrences = array("q")
        for doc_index, text in enumerate(texts):
            for sentence in _SENTENCE.findall(text):
                if feature_ids := sorted(
                    index
                    for word in _extract_words(sentence)
                    for index in ids_by_word[word]
                ):
                    doc_indices.append(doc_index)
                    feature_counts.append(len(feature_ids))
                    occurrences.extend(feature_ids)
        self.owner = np.array(doc_indices)
        self.sentence = np.repeat(np.arange(len(doc_indices)), np.array(feature_counts))
        self.feature = np.array(occurrences)

    def gradient(
        self, parameters: np.ndarray, is_toxic: np.ndarray, sample_weights: np.ndarray
    ) -> np.ndarray:
        """Return the noisy-OR negative log-likelihood gradient w.r.t. the weights, then the leak's log hazard."""
        weights = parameters[:-1]
        leak_hazard = math.exp(parameters[-1])
        evidence = np.bincount(self.sentence, weights[self.feature], len(self.owner))
        doc_hazards = leak_hazard + np.bincount(
            self.owner, _hazards(evidence), len(is_toxic)
        )
        hazard_grad = sample_weights * np.where(
            is_toxic, -1 / np.expm1(doc_hazards.clip(max=50)), 1
        )
        evidence_grad = hazard_grad[self.owner] / (
            1 + np.exp(_EVIDENCE_MIDPOINT - evidence)
        )
        return np.append(
            np.bincount(self.feature, evidence_grad[self.sentence], len(weights)),
            leak_hazard * hazard_grad.sum(),
        )


def _fit(
    toxic: Sequence[str],
    clean: Sequence[str],
    clean_weight: float,
    penalty: float,
    steps: int,
) -> ToxicityModel:
    """Fit the model using projected gradient descent with momentum and per-feature adaptive step sizes."""
    lifts = _select_candidate_features(toxic, clean)
    feature_matrix = _SentenceFeatureMatrix([*toxic, *clean], list(lifts))
    is_toxic = np.arange(len(toxic) + len(clean)) < len(toxic)
    sample_weights = np.where(is_toxic, 1.0, clean_weight)

    # At zero, the noisy-OR gradient is too small for any weight to grow, so initialize high and prune during training.
    parameters = np.append(np.log(list(lifts.values())), np.mean(_LOG_LEAK_RANGE))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(steps):
        gradient = feature_matrix.gradient(parameters, is_toxic, sample_weights)
        gradient[:-1] += penalty
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += max(0.1, 1 / (step + 1)) * (gradient**2 - second_moment)
        parameters -= (
            0.5 * (1 - step / steps) * first_moment / (np.sqrt(second_moment) + 1e-9)
        )
        parameters = np.append(
            parameters[:-1].clip(min=0), parameters[-1].clip(*_LOG_LEAK_RANGE)
        )
    *weights, log_hazard = parameters.tolist()
    nonzero_weights = {
        feature: weight for feature, weight in zip(lifts, weights) if weight
    }
    return ToxicityModel(-math.expm1(-math.exp(log_hazard)), nonzero_weights)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 4_000,
    max_chars: int = 8_000_000,
    penalty: float = 0.3,
    steps: int = 200,
) -> ToxicityModel:
    """Train a sentence-level model on `docs.text` and the binary `labels.toxic` column, joined on `doc_id`.

    Training uses a sample of untruncated texts, capped per class at about `max_texts` texts and at `max_chars`
    characters. Weights are non-negative, so benign words cannot offset toxic ones. The L1 `penalty` keeps them sparse.

    Rows with a null ID, label or text are ignored. An ID is toxic if any of its labels is, and its lexicographically
    smallest text is used. Duplicate texts count once. With no toxic examples, the model scores every text 0.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int") == 1).alias("label")
    )
    counts = count_labels(doc_labels)
    sampled = docs.select("doc_id", "text").join(
        broadcast(downsample_by_label(doc_labels, counts, max_texts)), "doc_id"
    )
    texts = collect_texts(
        sampled.groupBy("doc_id", "label").agg(
            sanitize_text(F.min("text")).alias("text")
        ),
        max_chars,
    )

    toxic = texts.get(True, [])
    clean = texts.get(False, [])
    if not toxic:
        return ToxicityModel(0.0, {})
    # The classes were sampled at different rates, so reweight to restore the original class ratio.
    clean_weight = (
        counts.get(False, 0) / max(len(clean), 1) / (counts[True] / len(toxic))
    )
    return _fit(toxic, clean, clean_weight, penalty, steps)


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel, threshold: float):
        self.model, self.threshold = model, threshold
        self.weight_of = MemoCache(self._weigh, _CACHED_WORDS)
        self.stems = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for feature in model.weights:
            self.stems.add_word(feature.rstrip())
        self.stems.make_automaton()

    def _weigh(self, word: str) -> float:
        return math.fsum(
            self.model.weights.get(feature, 0.0) for feature in _extract_features(word)
        )

    def _may_have_evidence(self, text: str) -> bool:
        """Check whether any feature occurs as a substring. The model is sparse, so most texts skip tokenization."""
        return bool(self.model.weights) and any(self.stems.iter(text.casefold()))

    def __call__(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        if not self._may_have_evidence(text):
            return self.model.leak if _WORD.search(text) else 0.0, []
        sentences = [
            sentence
            for sentence in _SENTENCE.finditer(text)
            if self._may_have_evidence(sentence[0])
        ]
        evidence = [
            math.fsum(map(self.weight_of.__getitem__, _extract_words(sentence[0])))
            for sentence in sentences
        ]
        hazards = _hazards(np.array(evidence))
        doc_score = 1 - (1 - self.model.leak) * math.exp(-math.fsum(hazards))
        if doc_score < self.threshold or not hazards.any():
            return doc_score, []
        scores = (-np.expm1(-hazards)).tolist()
        cutoff = min(self.threshold, max(scores))
        return doc_score, [
            (*sentence.span(), score)
            for sentence, score in zip(sentences, scores)
            if score >= cutoff
        ]


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each full `text` for toxicity in a single pass without a shuffle, adding these columns:

    - `score`: the probability that at least one sentence is toxic.
    - `rejected`: whether the score is at least `threshold`.
    - `toxic_sentences`: for rejected texts, the `start`, `end` (code points, exclusive) and `score` of each sentence
      that meets the threshold on its own or, if none does, of those tied for the highest score.

    Null texts and texts without words score 0. All rows are preserved, including duplicates. Existing columns with
    these three names are overwritten; other columns pass through.
    """
    result = map_column_values(
        partial(_ToxicityScorer, model, threshold), sanitize_text("text"), _SCORE_SCHEMA
    )
    return docs.withColumns(
        {
            **fields(result, ["score", "toxic_sentences"]),
            "rejected": result["score"] >= threshold,
        }
    )
