"""Licence scanning with a generalised suffix automaton over the words of licence texts.

The automaton accepts every contiguous word sequence that occurs in any template. Streaming a file
through it gives the matching statistics: for each word, the longest match that ends there. Long
matches that appear in the same order in the file and a template are chained into a span, so a
notice is detected even with names filled in, words changed or lines commented out. Phrases are
templates that must match in full.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import InvalidConfiguration
from quayside.llm.licence_texts import NOTICES, PHRASES
from quayside.llm.tasks import make_text_udf

MAX_TEMPLATE_WORDS = 200_000

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
_NORMALISATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()


def tokenize_licence_text(text: str) -> list[bytes]:
    """Split text into words of ASCII alphanumerics and non-ASCII characters, lower-casing A-Z."""
    return text.encode().translate(_NORMALISATION_TABLE).split()


class SuffixAutomaton:
    """Generalised suffix automaton that matches any contiguous word sequence in the templates."""

    def __init__(self, templates: Sequence[Sequence[bytes]]):
        self._moves: list[dict[bytes, int]] = [{}]
        self._shorter = [-1]
        self._longest = [0]
        for words in templates:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # End positions (endpos) of each state, as (template index, exclusive word offset).
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for template_id, words in enumerate(templates):
            for end, state, _ in self.matching_statistics(words):
                for suffix in self.suffixes(state):
                    self.ends[suffix].append((template_id, end))

    def suffixes(self, state: int) -> Iterator[int]:
        """Yield the state and its suffix-link ancestors, excluding the root."""
        while state:
            yield state
            state = self._shorter[state]

    def matching_statistics(
        self, words: Sequence[bytes]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, state, length) for the longest match ending at each in-vocabulary word."""
        transitions = self._moves
        vocabulary = self._moves[0]
        state = length = prev_end = 0
        for end, word in [
            pair for pair in enumerate(words, 1) if pair[1] in vocabulary
        ]:
            if end != prev_end + 1:
                state = length = 0
            while word not in transitions[state]:
                state = self._shorter[state]
                length = self._longest[state]
            state = transitions[state][word]
            length = length + 1
            prev_end = end
            yield end, state, length

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._shorter.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._moves[state]:
            return self._exact_target(state, word)
        new_state = self._add_state({}, 0, self._longest[state] + 1)
        while state >= 0 and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._shorter[state]
        if state >= 0:
            self._shorter[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the transition's target, cloned unless its maximum length is this state's + 1."""
        target = self._moves[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._shorter[target], length
        )
        self._shorter[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._shorter[state]
        return clone


class _MatchChain(NamedTuple):
    """A chain of matches: its matched word count, span in the file and end in the template."""

    covered: int
    first: int
    end: int
    template_end: int


class LicenceScanner:
    """Finds licence phrases and notices in texts.

    ``phrases`` maps text to label, and ``notices`` maps label to text. Matches of at least
    ``min_match`` words are chained across gaps of up to ``max_gap`` words. A chain qualifies if it
    covers at least ``min_coverage`` of its notice. When chains mostly overlap, as they do for
    related licences, only the best-scoring one is kept.
    """

    def __init__(
        self,
        phrases: Mapping[str, str] = PHRASES,
        notices: Mapping[str, str] = NOTICES,
        *,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.4,
    ):
        self._phrases = [*phrases]
        self._labels = [*phrases.values(), *notices]
        templates = [
            tokenize_licence_text(text) for text in [*phrases, *notices.values()]
        ]
        self._lengths = [len(words) for words in templates]
        if not all(templates) or sum(self._lengths) > MAX_TEMPLATE_WORDS:
            raise InvalidConfiguration(
                f"templates need words, at most {MAX_TEMPLATE_WORDS} in all"
            )
        self._automaton = SuffixAutomaton(templates)
        phrases_by_state = defaultdict(list)
        for idx, words in enumerate(templates[: len(phrases)]):
            *_, (_, state, _) = self._automaton.matching_statistics(words)
            phrases_by_state[state].append(idx)
        self._phrases_ending = [
            [
                idx
                for suffix in self._automaton.suffixes(state)
                for idx in phrases_by_state[suffix]
            ]
            for state in range(len(self._automaton.ends))
        ]
        self._min_match = min_match
        self._max_gap = max_gap
        self._min_coverage = min_coverage

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        words = tokenize_licence_text(text)
        spans = []
        maximal_matches = {}
        for end, state, length in self._automaton.matching_statistics(words):
            for template_id in self._phrases_ending[state]:
                if length >= self._lengths[template_id]:
                    start = end - self._lengths[template_id]
                    phrase = self._phrases[template_id]
                    spans.append((start, end, self._labels[template_id], 1.0, phrase))
            if length >= self._min_match:
                maximal_matches[end - length] = (end, state)
        if maximal_matches:
            spans += self._notices(maximal_matches)
        return len(words), sorted(spans, key=lambda span: span[:3])

    def _notices(self, matches: Mapping[int, tuple[int, int]]) -> list[tuple]:
        candidates = [
            (chain.covered / self._lengths[template_id], template_id, chain)
            for template_id, chain in self._chains(matches)
            if chain.covered >= self._min_coverage * self._lengths[template_id]
        ]
        used_positions, spans = set(), []
        candidates.sort(key=lambda candidate: -candidate[0] * candidate[2].covered)
        for coverage, template_id, chain in candidates:
            positions = range(chain.first, chain.end)
            if 2 * len(used_positions.intersection(positions)) < len(positions):
                used_positions.update(positions)
                spans.append(
                    (chain.first, chain.end, self._labels[template_id], coverage, None)
                )
        return spans

    def _chains(
        self, matches: Mapping[int, tuple[int, int]]
    ) -> Iterator[tuple[int, _MatchChain]]:
        """Yield the best chain ending at each occurrence of each match in a notice."""
        open_chains: dict[int, list[_MatchChain]] = defaultdict(list)
        for start, (end, state) in matches.items():
            length = end - start
            for template_id, template_end in self._automaton.ends[state]:
                if template_id < len(self._phrases):
                    continue
                nearby = [
                    c
                    for c in open_chains[template_id]
                    if start - c.end <= self._max_gap
                ]
                best = _MatchChain(length, start, end, template_end)
                for chain in nearby:
                    advance = template_end - chain.template_end
                    n_added = min(length, end - chain.end, advance)
                    can_extend = n_added > 0 and advance - length <= self._max_gap
                    if can_extend and chain.covered + n_added > best.covered:
                        best = _MatchChain(
                            chain.covered + n_added, chain.first, end, template_end
                        )
                open_chains[template_id] = [*nearby, best]
                yield template_id, best


def scan_licences(docs: DataFrame, scanner: LicenceScanner | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the licence ``spans`` for every row, including duplicates.

    A span has ``first_word`` and ``end_word`` (zero-based, end exclusive), a ``label``, the
    ``coverage`` of its template, and the ``phrase`` for phrase matches. Spans are sorted by
    position, then label. Full texts are scanned in one pass without a shuffle; null text is treated
    as empty.
    """
    span_ddl = "first_word: long, end_word: long, label: string, coverage: double, phrase: string"
    schema = f"n_words long, spans array<struct<{span_ddl}>>"
    scan_udf = make_text_udf(
        docs.sparkSession, (scanner or LicenceScanner()).scan, schema
    )
    return docs.select("doc_id", scan_udf(F.col("text")).alias("scan")).select(
        "doc_id", "scan.*"
    )
