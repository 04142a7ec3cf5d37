"""Toxicity scoring that is robust to obfuscated spelling.

Texts are first restored by ``deobfuscation``, then scored by a noisy-OR model over learned cues
(words and their stems of 3 to 7 letters). Each cue present has an independent probability of making
the text toxic, so an insult isn't diluted by a long text and length alone doesn't raise the score.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.deobfuscation import Deobfuscator, train_deobfuscator
from quayside.llm.letters import LetterNormaliser
from quayside.llm.tables import ScratchSpace
from quayside.llm.tasks import make_text_udf

_STEM_ENDS = range(4, 9)
# A stem yields an extra recurrence cue if it prefixes several distinct words in a passage, at least
# one per _WORDS_PER_RECURRENCE words.
_RECURRENCE_MARKER = "+"
_WORDS_PER_RECURRENCE = 250
_PASSAGE_WORDS = 1000
_MIN_TOXIC_EXAMPLES = 2
_MIN_EVIDENCE = 6.0
_EM_ITERATIONS = 15
# Subtracted from each cue's expected count so that spurious cues decay to zero.
_DISCOUNT = 0.25


def _extract_cues(words: Mapping[int, str], n_words: int) -> list[str]:
    """Extract cues from ``words``, keyed by ascending position in a text of ``n_words`` words.

    A space marks a word boundary. A passage is a sliding window of ``_PASSAGE_WORDS`` words, or the
    whole text if it is shorter.
    """
    stems_by_word = {
        word: [f" {word}"[:end] for end in _STEM_ENDS if end <= len(word) + 1]
        for word in set(words.values())
    }
    n_forms = Counter(stem for stems in stems_by_word.values() for stem in stems)
    min_forms = max(2, math.ceil(min(n_words, _PASSAGE_WORDS) / _WORDS_PER_RECURRENCE))
    # Track the positions of each stem's most recent word forms, oldest first.
    recent_forms, recurring = defaultdict(dict), set()
    for pos, word in words.items():
        for stem in stems_by_word[word]:
            if n_forms[stem] >= min_forms and stem not in recurring:
                forms = recent_forms[stem]
                forms.pop(word, None)
                forms[word] = pos
                if (
                    len(forms) == min_forms
                    and pos - forms.pop(next(iter(forms))) < _PASSAGE_WORDS
                ):
                    recurring.add(stem)
    word_cues = (f" {word} " for word in stems_by_word)
    return [*word_cues, *n_forms, *(stem + _RECURRENCE_MARKER for stem in recurring)]


def _extract_all_cues(words: str) -> list[str]:
    return _extract_cues(dict(enumerate(words.split())), words.count(" "))


class _CueFinder:
    """Finds known cues in single-spaced text using Aho-Corasick, without stemming every word."""

    def __init__(self, cues: Sequence[str]):
        self._numbers = {cue: index for index, cue in enumerate(cues)}
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for cue in cues:
            self._automaton.add_word(cue.removesuffix(_RECURRENCE_MARKER))
        self._automaton.make_automaton()

    def find(self, words: str) -> list[int]:
        if not self._numbers:
            return []
        matched_words, pos, prev_start = {}, 0, 0
        for end, length in self._automaton.iter(words):
            start = end - length + 2
            pos = pos + words.count(" ", prev_start, start)
            prev_start = start
            matched_words[pos] = words[start : words.index(" ", end)]
        cues = _extract_cues(matched_words, words.count(" "))
        return sorted(self._numbers[cue] for cue in cues if cue in self._numbers)


class ToxicityModel:
    """A noisy-OR classifier with a deobfuscator, per-cue toxicity probabilities and a base rate."""

    def __init__(
        self, decoder: Deobfuscator, cue_probs: Mapping[str, float], base_rate: float
    ):
        self.decoder = decoder
        self.chances = dict(cue_probs)
        self.base_rate = base_rate
        self._cues = list(cue_probs)
        self._finder = _CueFinder(self._cues)
        self._letters = LetterNormaliser()

    def judge(self, text: str) -> tuple[float, list[str], bool]:
        restored = self.decoder.restore(text)
        cues = [
            self._cues[i] for i in self._finder.find(self._letters.word_text(restored))
        ]
        non_toxic_prob = (1 - self.base_rate) * math.prod(
            1 - self.chances[cue] for cue in cues
        )
        return (
            1 - non_toxic_prob,
            sorted({cue.strip() for cue in cues}),
            restored != text,
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_cues: int = 2_000,
    seed: int = 0,
) -> ToxicityModel:
    """Train the character model on all texts and the classifier on ``labels`` (doc_id, toxic).

    The classifier is fitted on a seeded sample of at most ``max_examples`` labelled ids and keeps
    at most ``max_cues`` cues. Null labels and ids are ignored. Duplicate texts count as one
    example, which is toxic if any of its labels is. Without toxic examples every text scores 0.
    """
    spark = docs.sparkSession
    decoder = train_deobfuscator(docs)
    normaliser = LetterNormaliser()
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    sample = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(
        max_examples
    )
    normalise_udf = make_text_udf(
        spark, lambda text: normaliser.word_text(decoder.restore(text)), "string"
    )
    restored = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .select(normalise_udf(F.col("text")).alias("words"), "toxic")
    )
    with ScratchSpace() as scratch:
        examples = scratch.store(
            restored.groupBy("words").agg(F.max("toxic").alias("toxic"))
        )
        cues = _select_candidate_cues(examples, max_cues)
        find_cues_udf = make_text_udf(spark, _CueFinder(cues).find, "array<int>")
        table = examples.select(
            "toxic", find_cues_udf(F.col("words")).alias("cues")
        ).toArrow()
    matched_cues = table["cues"].combine_chunks()
    cue_probs, base_rate = _fit_noisy_or(
        table["toxic"].to_numpy().astype(bool),
        pc.list_parent_indices(matched_cues).to_numpy(),
        matched_cues.flatten().to_numpy(),
        len(cues),
    )
    retained_probs = {
        cue: prob for cue, prob in zip(cues, cue_probs.tolist()) if prob >= 0.01
    }
    return ToxicityModel(decoder, retained_probs, base_rate)


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Return the cues most associated with toxicity by log-likelihood ratio, longest first."""
    prior = examples.agg(F.avg(F.col("toxic").cast("int"))).first()[0]
    if not prior or prior == 1:
        return []

    def compute_llr_term(observed: Column, expected: Column) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)

    extract_cues_udf = make_text_udf(
        examples.sparkSession, _extract_all_cues, "array<string>"
    )
    exploded_cues = F.explode(extract_cues_udf(F.col("words"))).alias("cue")
    counts = examples.select(exploded_cues, "toxic").groupBy("cue")
    counts = counts.agg(F.count("*").alias("n"), F.count_if("toxic").alias("n_toxic"))
    n, n_toxic = F.col("n"), F.col("n_toxic")
    llr = compute_llr_term(n_toxic, n * prior) + compute_llr_term(
        n - n_toxic, n * (1 - prior)
    )
    # The second condition requires that the cue alone would make at least half of its texts toxic.
    candidates = counts.filter(
        (n_toxic >= _MIN_TOXIC_EXAMPLES) & (n_toxic >= n * (1 + prior) / 2)
    )
    top_cues = (
        candidates.filter(llr >= _MIN_EVIDENCE)
        .orderBy(llr.desc(), "cue")
        .limit(max_cues)
    )
    return sorted(
        (row.cue for row in top_cues.collect()), key=lambda cue: (-len(cue), cue)
    )


def _fit_noisy_or(
    labels: np.ndarray, example_ids: np.ndarray, cue_ids: np.ndarray, n_cues: int
) -> tuple[np.ndarray, float]:
    """Fit the cue probabilities and base rate by expectation-maximisation.

    Example ``example_ids[i]`` contains cue ``cue_ids[i]``.
    """
    # Deduplicate cues that occur in exactly the same examples, keeping the first.
    example_hashes = np.random.default_rng(0).integers(1 << 32, size=len(labels))
    _, distinct = np.unique(
        np.bincount(cue_ids, example_hashes[example_ids], n_cues), return_index=True
    )
    cue_probs = np.zeros(n_cues)
    cue_probs[distinct] = 0.99
    base_rate = labels.sum() / (len(labels) + 1)
    n_examples = np.bincount(cue_ids, minlength=n_cues)
    for _ in range(_EM_ITERATIONS if labels.any() else 0):
        inactive_prob = np.exp(
            np.bincount(example_ids, np.log1p(-cue_probs[cue_ids]), len(labels))
        )
        weights = labels / (1 - (1 - base_rate) * inactive_prob)
        expected_counts = cue_probs * np.bincount(cue_ids, weights[example_ids], n_cues)
        cue_probs = np.maximum(expected_counts - _DISCOUNT, 0) / n_examples
        base_rate = (base_rate * weights.sum() + 0.5) / (len(labels) + 1)
    # Round away floating-point differences caused by the order in which examples are summed.
    return cue_probs.round(6), round(float(base_rate), 6)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), matched ``cues`` and ``was_restored`` for every row.

    The whole text is scored, and identical texts get the same score. A null or empty text gets the
    base rate.
    """
    result_schema = "score double, cues array<string>, was_restored boolean"
    score_udf = make_text_udf(docs.sparkSession, model.judge, result_schema)
    scored = docs.select("doc_id", score_udf(F.col("text")).alias("verdict"))
    return scored.select("doc_id", "verdict.*")
