import random
import re

from quayside.llm import queries
from quayside.llm.licence_texts import NOTICES
from quayside.llm.licences import (
    LicenceScanner,
    SuffixAutomaton,
    tokenize_licence_text,
    scan_licences,
)
from tests.helpers import to_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, generate_text, collect_dicts


def reference_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)


def places(words, phrase):
    phrase_words = phrase.split()
    return [
        pos
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]


def find_notices(text):
    return [span[:4] for span in LicenceScanner().scan(text)[1] if span[4] is None]


def test_matching_statistics_and_phrases_equal_brute_force():
    for seed in range(200):
        rng = random.Random(seed)
        templates = sorted(
            {"".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(4)}
        )
        text = "".join(rng.choices("aabbccd", k=40))
        automaton = SuffixAutomaton(templates)
        statistics = automaton.matching_statistics(text)
        matches_by_end = {
            end: (length, automaton.ends[state]) for end, state, length in statistics
        }
        for end in range(1, len(text) + 1):
            suffix = next(
                text[pos:end]
                for pos in range(end + 1)
                if text[pos:end] in " ".join(templates)
            )
            expected_ends = [
                (template_id, pos)
                for template_id, template in enumerate(templates)
                for pos in range(len(template) + 1)
                if suffix and template[:pos].endswith(suffix)
            ]
            assert matches_by_end.get(end, (0, [])) == (len(suffix), expected_ends)
        phrases = {" ".join(template): template for template in templates}
        spans = LicenceScanner(phrases, {}).scan(" ".join(text))[1]
        assert to_multiset((span[0], span[4]) for span in spans) == to_multiset(
            (pos, phrase) for phrase in phrases for pos in places([*text], phrase)
        )


def test_edited_notice_yields_one_span_per_occurrence():
    edited = (
        NOTICES["mit"]
        .replace("any person", "Example Corp and friends")
        .replace("merge,", "")
    )
    header = "\n".join(f" * {line.upper()}" for line in edited.splitlines())
    n_words = len(tokenize_licence_text(header))
    first, second = find_notices(
        f"{generate_text(50, 1)} /* {header} */ {generate_text(100, 2)} {header}"
    )
    assert first[:3] == (50, 50 + n_words, "mit") and 0.9 < first[3] < 1
    assert second[0] == 150 + n_words


def test_distinguishes_similar_notices_and_ignores_common_phrases():
    for label, text in NOTICES.items():
        assert [span[2:] for span in find_notices(text)] == [(label, 1.0)]
    assert (
        find_notices(
            "It is free of charge to any person, in the hope that it will be fun."
        )
        == []
    )


def test_scan_handles_edge_case_docs_and_empty_input(odd_docs, no_docs):
    expected = [
        (doc_id, len(reference_words(text)), []) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert to_multiset(scan_licences(odd_docs)) == to_multiset(expected)
    assert scan_licences(no_docs).isEmpty()


def test_sample_phrases_equal_brute_force(spark, sample_dir, sample_docs):
    labels = dict(zip(queries.BASE_PHRASES, ("cc-by", "gpl", "reserved")))
    rows = collect_dicts(queries.licence_labels(spark, sample_dir))
    assert len(rows) == len(sample_docs) and any("mit" in row["labels"] for row in rows)
    for row in rows:
        words = reference_words(sample_docs[row["doc_id"]]["text"])
        starts = [pos for phrase in labels for pos in places(words, phrase)]
        expected_labels = [
            label for phrase, label in labels.items() if places(words, phrase)
        ]
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert [*row.values()][1:6] == [
            len(words),
            len(starts),
            *start_bounds,
            ",".join(expected_labels),
        ]
        assert set(expected_labels) <= set(row["labels"].split(","))
        assert bool(row["score"]) == bool(row["labels"])
