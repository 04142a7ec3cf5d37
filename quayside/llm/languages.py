"""Language identification that models each document as a mixture of languages.

A text is split into short segments of character trigrams, each assumed to come from one language.
Expectation-maximisation estimates the mixture weights. The set of languages is then selected by
penalised likelihood, so that a few outlier segments don't add a language. An extra background
component, uniform over all trigrams, absorbs text in languages the model was not trained on.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.letters import LetterNormaliser, count_ngrams
from quayside.llm.tasks import make_text_udf
from quayside.plans.bounded import collect_metadata

UNDETERMINED = "und"
MAX_LANGUAGES = 200

_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_NGRAM_ORDER = 3
_NGRAMS_PER_SEGMENT = 24
_SEGMENT_BATCH_SIZE = 2048
_MAX_ITERATIONS = 100
_TOLERANCE = 1e-3
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


def _hash_trigrams(letters: LetterNormaliser, text: str) -> np.ndarray:
    """Hash the character trigrams of a text's words. Empty if and only if it has no letters."""
    codes = letters.words(text)
    multiplier = np.uint32(0x9E3779B1)
    return (
        (codes[:-2] * multiplier + codes[1:-1]) * multiplier + codes[2:]
    ) * multiplier >> (32 - _NGRAM_HASH_BITS)


def _fit_mixture_weights(likelihoods: np.ndarray) -> tuple[np.ndarray, float]:
    """Run EM on a segment-by-component matrix and return the mixture weights and log-likelihood."""
    n_segments, n_components = likelihoods.shape
    weights = np.full(n_components, 1 / n_components)
    for _ in range(_MAX_ITERATIONS if n_components > 1 else 0):
        previous = weights
        weights = weights * (1 / (likelihoods @ weights) @ likelihoods) / n_segments
        if np.abs(weights - previous).max() < _TOLERANCE:
            break
    return weights, float(np.log(likelihoods @ weights).sum())


class LanguageModel:
    """Trigram probabilities for up to ``MAX_LANGUAGES`` languages, at half a megabyte each.

    An additional language is included in a text's mixture only if it raises the log-likelihood by
    more than ``penalty`` times the logarithm of the text's trigram count.
    """

    def __init__(
        self,
        names: Sequence[str],
        counts: np.ndarray,
        letters: LetterNormaliser,
        penalty: float,
    ):
        self.names = list(names)
        self._letters = letters
        self._penalty = penalty
        # Witten-Bell smoothing: the mass for unseen trigrams is the rate of new ones in training.
        n_types = np.count_nonzero(counts, axis=1, keepdims=True) + 1
        probs = (counts + n_types / _NGRAM_BUCKETS) / (
            counts.sum(axis=1, keepdims=True) + n_types
        )
        # The last row pads short segments. Trigrams overlap, so log-probabilities are divided by 3.
        self._table = np.zeros((_NGRAM_BUCKETS + 1, len(names) + 1), np.float32)
        self._table[:-1, :-1] = np.log(probs).T / _NGRAM_ORDER
        self._table[:-1, -1] = -math.log(_NGRAM_BUCKETS) / _NGRAM_ORDER

    def identify(self, text: str) -> tuple[str, float, list[tuple[str, float]]]:
        ngrams = _hash_trigrams(self._letters, text)
        if not len(ngrams) or not self.names:
            return UNDETERMINED, 0.0, []
        log_likelihoods = self._segment_logs(ngrams)
        weights, scores = self._shares_and_scores(log_likelihoods, len(ngrams))
        if not scores:
            return self.names[log_likelihoods[:, :-1].sum(axis=0).argmax()], 0.0, []
        mixture = sorted(weights.items(), key=lambda item: -item[1])
        top_language, _ = mixture[0]
        return top_language, scores[top_language], mixture

    def score_in(self, languages: Collection[str], text: str) -> float:
        """Return the total score of the given languages in a text's mixture."""
        ngrams = _hash_trigrams(self._letters, text)
        if not len(ngrams):
            return 0.0
        _, scores = self._shares_and_scores(self._segment_logs(ngrams), len(ngrams))
        return math.fsum(score for name, score in scores.items() if name in languages)

    def _shares_and_scores(
        self, log_likelihoods: np.ndarray, ngram_count: int
    ) -> tuple[dict[str, float], dict[str, float]]:
        """Return the mixture weight and score of each selected language.

        The score is the weight times the probability that the segments assigned to the language
        are in that language.
        """
        likelihoods = np.exp(log_likelihoods)
        mixture = self._best_mixture(
            likelihoods, self._penalty * math.log(ngram_count + 1)
        )
        weights, scores = {}, {}
        for i in np.flatnonzero(mixture[:-1]):
            name, weight = self.names[i], float(mixture[i])
            evidence = (
                likelihoods[:, i] * weight / (likelihoods @ mixture)
            ) @ log_likelihoods
            odds = np.exp(evidence - evidence.max())
            weights[name], scores[name] = weight, min(
                1.0, weight * odds[i] / odds.sum()
            )
        return weights, scores

    def _segment_logs(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each segment's log-likelihood per component, relative to the segment's maximum."""
        padding = np.full(-len(ngrams) % _NGRAMS_PER_SEGMENT, _NGRAM_BUCKETS)
        segments = np.concatenate([ngrams, padding]).reshape(-1, _NGRAMS_PER_SEGMENT)
        batches = [
            self._table.take(
                segments[start : start + _SEGMENT_BATCH_SIZE].T, axis=0
            ).sum(axis=0)
            for start in range(0, len(segments), _SEGMENT_BATCH_SIZE)
        ]
        log_likelihoods = np.concatenate(batches, dtype=np.float64)
        return log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)

    @staticmethod
    def _best_mixture(likelihoods: np.ndarray, penalty: float) -> np.ndarray:
        """Select mixture weights by penalised log-likelihood.

        Refits with the top 1, 2, ... components by weight, until no larger set could score higher.
        """
        full_weights, upper_bound = _fit_mixture_weights(likelihoods)
        ranking = np.argsort(-full_weights, kind="stable")
        best_weights, best_score = full_weights, -math.inf
        for size in range(1, len(ranking) + 1):
            if upper_bound - size * penalty <= best_score:
                break
            weights, log_likelihood = _fit_mixture_weights(
                likelihoods[:, ranking[:size]]
            )
            if log_likelihood - size * penalty > best_score:
                best_weights = np.zeros(len(ranking))
                best_score = log_likelihood - size * penalty
                best_weights[ranking[:size]] = weights
        return best_weights


def train_language_model(docs: DataFrame, *, penalty: float = 1.0) -> LanguageModel:
    """Train on trigram counts of ``text`` per ``lang``, ignoring rows where either is null."""
    labelled = docs.select("text", F.col("lang").cast("string")).dropna()
    lang_rows = collect_metadata(
        labelled.select("lang").distinct(), "languages", MAX_LANGUAGES
    )
    names = sorted(row.lang for row in lang_rows)
    normaliser = LetterNormaliser()
    lang_index = F.array_position(F.lit(names).cast("array<string>"), F.col("lang")) - 1
    counts = count_ngrams(
        labelled,
        lang_index,
        partial(_hash_trigrams, normaliser),
        (len(names), _NGRAM_BUCKETS),
    )
    return LanguageModel(names, counts, normaliser, penalty)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    return make_text_udf(docs.sparkSession, model.identify, _PREDICTION_SCHEMA)(
        F.col("text")
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` per row, including duplicates.

    The prediction is the language with the largest mixture weight over the whole text, with ties
    broken by name. The score is that weight times the probability that the segments assigned to the
    language are in that language. Text that matches no known language gets the closest one, with
    score 0. Null text, text with no letters, or a model with no languages yields ``und`` and 0.
    """
    predictions = docs.select("doc_id", _predict_language(docs, model).alias("verdict"))
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows that score at least ``min_score`` in ``languages`` (default: all in the model).

    Scores are summed over the target languages, so a text may mix any number of them. Null text,
    text with no letters and text in no target language score 0. Rows are returned unchanged, and
    duplicates are kept or dropped together.
    """
    target_languages = {*(model.names if languages is None else languages)} - {
        UNDETERMINED
    }
    score_udf = make_text_udf(
        docs.sparkSession, partial(model.score_in, target_languages), "double"
    )
    return docs.filter(score_udf(F.col("text")) >= min_score)
