"""Noisy-channel decoding of leetspeak, spaced-out letters and elongated words.

Each observed character may decode to itself, to a letter it resembles, or to nothing. These
candidates form a lattice, and the Viterbi algorithm finds the minimum-cost path through it. A
path's cost is the channel cost of its edits plus the cost of its output under a character language
model.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.letters import SPACE, LetterNormaliser, code_points, count_ngrams
from quayside.llm.tasks import make_text_udf

# Leetspeak characters mapped to the letters they can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "il",
    "+": "t",
}
SEPARATORS = " .-_*"

# Costs are negative log-probabilities (natural logarithm).
_LOOKALIKE_COST = 1.5
_SYMBOL_IN_WORD_COST = 5.0
_DIGIT_COST = math.log(10)
_SPACING_COST = 1.5
_WIDENING_COST = 0.1
_STRETCH_COST = 0.7
_DOUBLING_COST = 4.0
_SURPRISE = 16.0

# Model alphabet: a word boundary, a to z, and five buckets for all other letters.
_SYMBOL_BITS = 5
_SYMBOLS = 1 << _SYMBOL_BITS
_NGRAM_ORDER = 4
_CONTEXTS = _SYMBOLS ** (_NGRAM_ORDER - 1)
_CACHE_SIZE = 100_000
_MAX_CACHED_LENGTH = 40


def _build_symbol_table(normaliser: LetterNormaliser) -> np.ndarray:
    folded = normaliser.fold(np.arange(0x110000))
    is_ascii_letter = (folded >= ord("a")) & (folded <= ord("z"))
    symbols = np.where(is_ascii_letter, folded - ord("a") + 1, 27 + folded % 5)
    return np.where(folded == SPACE, 0, symbols).astype(np.uint8)


def _encode_ngrams(symbols: np.ndarray) -> np.ndarray:
    """Pack each symbol and up to three preceding symbols of the same word into one integer."""
    ngrams = unigrams = symbols.astype(np.uint32)
    for _ in range(_NGRAM_ORDER - 1):
        context = ngrams[:-1] * (symbols[:-1] != 0)
        ngrams = unigrams.copy()
        ngrams[1:] |= context << _SYMBOL_BITS
    return ngrams


def _extract_text_ngrams(table: np.ndarray, text: str) -> np.ndarray:
    return _encode_ngrams(table.take(code_points(f"{text} ")))


def _compute_smoothed_costs(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's cost per context, using Witten-Bell interpolation over all orders."""
    counts = counts.astype(np.float64)
    counts[0] = 0
    probs = np.full((1, _SYMBOLS), 1 / _SYMBOLS)
    for order in range(1, _NGRAM_ORDER + 1):
        order_counts = (
            counts.reshape(-1, _SYMBOLS**order).sum(axis=0).reshape(-1, _SYMBOLS)
        )
        backoff = np.tile(probs, (len(order_counts) // len(probs), 1))
        n_types = np.count_nonzero(order_counts, axis=1, keepdims=True) + 1
        probs = (order_counts + n_types * backoff) / (
            order_counts.sum(axis=1, keepdims=True) + n_types
        )
    costs = -np.log(probs).ravel().astype(np.float32)
    # Consecutive word boundaries count as one.
    costs[0] = 0
    return costs


def _ascii_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(129), code_points(characters))


def _literal_cost(span: str) -> float:
    """Return the cost of interpreting a span with no letters as literal numbers and symbols.

    Small and round numbers are common in ordinary text, so their digits cost less than other
    characters.
    """
    cost = 0.0
    for token in re.findall(f"[^{re.escape(SEPARATORS)}]+", span):
        is_common_number = re.fullmatch(r"[$+]?[0-9]{0,2}0*[$+]?", token)
        n_chars = len(re.sub(r"(.)\1{2,}", r"\1", token))
        cost += n_chars * (_DIGIT_COST if is_common_number else _SYMBOL_IN_WORD_COST)
        cost += (len(token) - n_chars) * _STRETCH_COST
    return cost


class Deobfuscator:
    """Restores obfuscated text using a character 4-gram model of fixed size (a few megabytes)."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray):
        self._symbols = symbols.tobytes()
        self._costs = array("f", _compute_smoothed_costs(counts).tobytes())
        self._is_lookalike = _ascii_mask("".join(LOOKALIKES))
        self._is_separator = _ascii_mask(SEPARATORS)
        self._memo: dict[str, str] = {}

    def restore(self, text: str) -> str:
        parts, prev_end = [], 0
        for start, end in self._suspect_spans(text):
            span = text[start:end]
            if (decoded := self._memo.get(span)) is None:
                decoded = self.decode(span)
                if len(self._memo) < _CACHE_SIZE and len(span) <= _MAX_CACHED_LENGTH:
                    self._memo[span] = decoded
            parts += [text[prev_end:start], decoded]
            prev_end = end
        return "".join([*parts, text[prev_end:]])

    def decode(self, span: str) -> str:
        """Return the minimum-cost decoding of a span between two word boundaries.

        A span with no letters is either decoded in full or returned unchanged.
        """
        lattice = (self.readings(span, i) for i in range(len(span)))
        if any(map(str.isalpha, span)):
            return self._cheapest_path(lattice)[1]
        letter_lattice = (
            [c for c in candidates if c[0] not in LOOKALIKES] for candidates in lattice
        )
        cost, decoded = self._cheapest_path(letter_lattice)
        return decoded if cost < _literal_cost(span) else span

    def _cheapest_path(
        self, lattice: Iterable[list[tuple[str, float]]]
    ) -> tuple[float, str]:
        costs, symbols = self._costs, self._symbols
        # Best path ending in each context, stored as (cost, output as a linked list).
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for candidates in lattice:
            next_paths = {}
            for output, channel_cost in candidates:
                symbol = symbols[ord(output)] if output else None
                for context, (cost, backpointer) in paths.items():
                    cost += channel_cost
                    if output:
                        ngram = context << _SYMBOL_BITS | symbol
                        cost += costs[ngram]
                        context = ngram % _CONTEXTS if symbol else 0
                        backpointer = (output, backpointer)
                    if context not in next_paths or cost < next_paths[context][0]:
                        next_paths[context] = (cost, backpointer)
            paths = next_paths
        totals = {
            end: cost + costs[end << _SYMBOL_BITS] for end, (cost, _) in paths.items()
        }
        best_context = min(totals, key=totals.get)
        backpointer = paths[best_context][1]
        reversed_chars = []
        while backpointer:
            output, backpointer = backpointer
            reversed_chars.append(output)
        return totals[best_context], "".join(reversed(reversed_chars))

    def cost_of(self, text: str) -> float:
        """Return the negative log-probability of a text under the character model."""
        ngrams = _extract_text_ngrams(np.frombuffer(self._symbols, np.uint8), text)
        return float(
            np.frombuffer(self._costs, np.float32).take(ngrams).sum(dtype=np.float64)
        )

    @staticmethod
    def readings(span: str, index: int) -> list[tuple[str, float]]:
        """Return the candidate decodings of the character at ``index`` with their channel costs."""
        char = span[index]
        if char in SEPARATORS:
            follows_separator = index > 0 and span[index - 1] in SEPARATORS
            return [
                (char, 0.0),
                ("", _WIDENING_COST if follows_separator else _SPACING_COST),
            ]
        is_repeat = index > 0 and span[index - 1].lower() == char.lower()
        if char in LOOKALIKES:
            candidates = [(char, _STRETCH_COST if is_repeat else _SYMBOL_IN_WORD_COST)]
            candidates += [(letter, _LOOKALIKE_COST) for letter in LOOKALIKES[char]]
        else:
            candidates = [(char, 0.0)]
        if is_repeat:
            is_elongated = (
                char.lower() * 3 in span[max(index - 2, 0) : index + 2].lower()
            )
            candidates.append(("", _STRETCH_COST if is_elongated else _DOUBLING_COST))
        return candidates

    def _suspect_spans(self, text: str) -> list[tuple[int, int]]:
        """Return the (start, end) offsets of words that look obfuscated; only these are decoded.

        The indicators are a lookalike character, the same letter three times in a row, three
        isolated characters in a row, punctuation inside a word, and a doubled letter or a space
        with high surprisal under the model. A run of separators of any length counts as one space.
        """
        padding = 4
        codes = code_points(f"{' ' * padding}{text}{' ' * padding}").copy()
        separator = self._is_separator.take(codes, mode="clip")
        separator[:padding] = separator[-padding:] = False
        repeated_separator = separator[:-1] & separator[1:]
        codes[:-1][repeated_separator] = SPACE
        positions = np.flatnonzero(np.concatenate([[True], ~repeated_separator]))
        codes = codes.take(positions)
        symbols = np.frombuffer(self._symbols, np.uint8).take(codes)
        costs = np.frombuffer(self._costs, np.float32).take(_encode_ngrams(symbols))

        def view(values: np.ndarray, offset: int = 0) -> np.ndarray:
            return values[padding + offset : len(values) - padding + offset]

        letter = symbols != 0
        lookalike = self._is_lookalike.take(codes, mode="clip")
        exclamation = codes == ord("!")
        view(lookalike)[:] &= (
            ~view(exclamation)
            | view(letter, 1)
            | (view(lookalike, 1) & ~view(exclamation, 1))
        )
        word_char = letter | lookalike
        isolated = np.zeros_like(word_char)
        view(isolated)[:] = view(word_char) & ~view(word_char, -1) & ~view(word_char, 1)

        high_surprisal = view(costs) + view(costs, 1) + view(costs, 2) > _SURPRISE
        spaced_out = (
            view(isolated, -1)
            & view(isolated, 1)
            & (view(isolated, -3) | view(isolated, 3))
        )
        infix = (
            view(self._is_separator.take(codes, mode="clip"))
            & view(word_char, -1)
            & view(word_char, 1)
        )
        infix &= spaced_out | high_surprisal | (view(codes) != SPACE)
        caseless = codes | 0x20
        doubled = view(letter) & (view(caseless) == view(caseless, -1))
        doubled &= high_surprisal | (view(caseless) == view(caseless, -2))
        suspect = doubled | infix | view(lookalike)
        if not suspect.any():
            return []
        view(word_char)[:] |= infix
        boundaries = np.flatnonzero(word_char[1:] != word_char[:-1]) + 1
        ends = np.unique(
            np.searchsorted(boundaries, np.flatnonzero(suspect) + padding, side="right")
        )
        boundaries = positions.take(boundaries) - padding
        return list(zip(boundaries[ends - 1].tolist(), boundaries[ends].tolist()))


def train_deobfuscator(docs: DataFrame) -> Deobfuscator:
    """Train a decoder's character model on the full ``text`` of every document."""
    symbols = _build_symbol_table(LetterNormaliser())
    counts = count_ngrams(
        docs,
        F.lit(0),
        partial(_extract_text_ngrams, symbols),
        (1, _SYMBOLS**_NGRAM_ORDER),
    )
    return Deobfuscator(symbols, counts[0])


def deobfuscate_texts(docs: DataFrame, decoder: Deobfuscator) -> DataFrame:
    """Return ``doc_id`` and the ``restored`` text for every row. Null text becomes empty."""
    restore_udf = make_text_udf(docs.sparkSession, decoder.restore, "string")
    return docs.select("doc_id", restore_udf(F.col("text")).alias("restored"))
