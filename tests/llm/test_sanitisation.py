"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.identifiers import extract_identifiers
from quayside.llm.sanitisation import find_personal_data, sanitise
from tests.helpers import to_multiset, make_df, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(kind, match[0])
    ]


def test_extracted_identifiers_match_reference_patterns(spark):
    fragments = [*"ab_.@+-( )😀é\n0", "255", "256", "007"]
    fragments += ["1.2.3.4", "x@y.z", "4111 1111 1111 1111", "+49 30"]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(600)
    ]
    spans_col = F.transform(
        extract_identifiers(F.col("text")),
        lambda x: F.struct(x.kind, x.match.start, x.match.end),
    )
    actual = make_df(spark, "text string", texts).select(spans_col).collect()
    expected = [reference_spans(text) for text in texts]
    assert [[*map(tuple, row[0])] for row in actual] == expected
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)


def test_generalises_or_removes_identifying_terms_and_preserves_clean_text(spark):
    clean_texts = [
        f"please write to the station at {generate_text(5, n)}" for n in range(40)
    ]
    pii_texts = [
        "please write to Zyxwick at ada@example.org Stavorden",
        "😀 Stavorden: write to ADA@example.org, zyxwick",
    ]
    extra_cases = {
        "please write to Quorble at bob@example.org": "please write to [REMOVED] at [EMAIL]",
        "a10.0.0.1@x.io or +1 (202) 555-0100!": "[EMAIL] [REMOVED] [PHONE]!",
        "ü 10.0.0.2;" * 3000: "[REMOVED] [IP];" * 3000,
        "1" * 100_000 + " @": "1" * 100_000 + " @",
    }
    texts = [*pii_texts, *extra_cases, *extra_cases, *clean_texts]
    result = find_personal_data(documents(spark, enumerate(texts)))
    actual = {row["doc_id"]: row["sanitised"] for row in collect_dicts(result)}
    assert [actual[doc_id] for doc_id in range(len(texts))] == [
        "please write to [REMOVED] at [EMAIL] sta*",
        "😀 sta*: write to [EMAIL], [REMOVED]",
        *extra_cases.values(),
        *extra_cases.values(),
        *clean_texts,
    ]
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result))


def sanitise_texts(spark, texts):
    rows = collect_dicts(find_personal_data(documents(spark, enumerate(texts))))
    return [row["sanitised"] for row in sorted(rows, key=lambda row: row["doc_id"])]


def test_removes_identifying_terms_at_any_distance_from_entity(spark):
    body = "please write to the station " * 400
    pii_texts = [
        f"Quorble Zyxwick {body} ada@example.org",
        f"ada@example.org {body} Quorble",
        "Zyxwick ada@example.org",
        "ada@example.org Zyxwick",
    ]
    clean_texts = [f"please write to the station {n}" for n in range(40)]
    masked = [text.replace("ada@example.org", "[EMAIL]") for text in pii_texts]
    expected = [re.sub("Quorble|Zyxwick", "[REMOVED]", text) for text in masked]
    assert sanitise_texts(spark, [*pii_texts, *clean_texts]) == [
        *expected,
        *clean_texts,
    ]


def test_redacts_names_next_to_unique_email_despite_duplicate_texts(spark):
    clean_texts = [f"write to the station {n}" for n in range(6000)]
    duplicates = ["write to Stavorden"] * 30
    actual = sanitise_texts(
        spark, ["write to Quorble Stavorden bob@example.org", *duplicates, *clean_texts]
    )
    assert actual == ["write to [REMOVED] sta* [EMAIL]", *duplicates, *clean_texts]


def test_replaced_terms_match_brute_force_pair_scoring(spark):
    addresses = [
        [f"10.0.0.{n % 7}", f"10.0.1.{n}", "10.0.2.0"][: n % 4] for n in range(60)
    ]
    entities_by_text = {
        generate_text(40, n): addresses[n] if n < 60 else [] for n in range(400)
    }
    terms = {
        text: {*text.split(), *(f"{word[:3]}*" for word in text.split())}
        for text in entities_by_text
    }
    term_counts = Counter(term for text in entities_by_text for term in terms[text])
    entity_counts = Counter(
        entity for text in entities_by_text for entity in entities_by_text[text]
    )
    pair_counts = Counter(
        pair
        for text in entities_by_text
        for pair in product(entities_by_text[text], terms[text])
    )

    def compute_disclosure(entity, term):
        prior = entity_counts[entity] / len(entities_by_text)
        posterior = (pair_counts[entity, term] + prior / 3) / (
            term_counts[term] + 1 / 3
        )
        return math.log(posterior / prior, 1 / prior)

    def reference_sanitise(text):
        def choose_replacement(match):
            for candidate in (match[0], f"{match[0][:3]}*"):
                if all(
                    compute_disclosure(entity, candidate) <= 0.9
                    for entity in entities_by_text[text]
                ):
                    return candidate
            return "[REMOVED]"

        return ", ".join(
            [
                re.sub(r"\w+", choose_replacement, text),
                *["[IP]"] * len(entities_by_text[text]),
            ]
        )

    texts = [*entities_by_text, *[*entities_by_text][::3]]
    actual = sanitise_texts(
        spark, [", ".join([text, *entities_by_text[text]]) for text in texts]
    )
    assert actual == [*map(reference_sanitise, texts)] and any(
        "*" in text for text in actual
    )


def test_sanitise_preserves_all_columns_of_edge_case_rows(spark):
    def make_docs(text):
        return with_clashing_columns(
            documents(spark, [*EDGE_CASE_ROWS, (None, text), (None, text)])
        )

    sanitised_df = sanitise(make_docs("card 4111-1111-1111-1111"))
    assert sanitised_df.columns == make_docs("").columns
    assert to_multiset(sanitised_df) == to_multiset(make_docs("card [CARD]"))


def test_find_personal_data_handles_empty_input(no_docs):
    assert find_personal_data(no_docs).isEmpty()


def test_sample_spans_match_reference(spark, sample_dir, sample_docs):
    rows = collect_dicts(queries.personal_data(spark, sample_dir))
    assert len(rows) == len(sample_docs)
    for row in rows:
        spans = sorted(
            reference_spans(sample_docs[row["doc_id"]]["text"]),
            key=lambda span: span[1],
        )
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert all(row[f"n_{kind}"] == kind_counts[kind] for kind in REFERENCE_PATTERNS)
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(span_strings).encode()).hexdigest()
        )
        assert set(span_strings) <= set(row["spans"].split(",")) and bool(
            row["spans"]
        ) == bool(spans)
