import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.quality import fit_beta_prior, evaluate_quality
from tests.helpers import to_multiset, make_df, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_dicts,
    with_clashing_columns,
    split_into_words,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_metrics(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = [*zip(words, words[1:], words[2:])]
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_on_edge_case_and_random_rows(spark):
    fragments = ["a ", "a ", "b\n", "é#", " ", "\n", "😀\t"]
    texts = ["".join(random.Random(n).choices(fragments, k=n)) for n in range(150)]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 100)]
    quality_df = evaluate_quality(with_clashing_columns(documents(spark, rows)))
    expected = [(doc_id, *reference_metrics(text)) for doc_id, text, *_ in rows]
    assert to_multiset(quality_df.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        expected
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(quality_df))


def test_rejects_host_only_with_sufficient_evidence(spark):
    hosts = {"farm": (40, 10), "unlucky": (3, 2), None: (9, 1)} | dict.fromkeys(
        "abcdefgh", (3, 47)
    )
    rows = [
        (len(text), text, None, host and f"https://{host}/page")
        for host, (n_bad, n_good) in hosts.items()
        for text in ["too short"] * n_bad + [generate_text(60, host)] * n_good
    ]
    quality_df = evaluate_quality(
        documents(spark, rows), host=F.parse_url("source", F.lit("HOST"))
    )
    kept_by_host = Counter(
        row["host"] for row in collect_dicts(quality_df) if row["kept"]
    )
    assert kept_by_host == {
        host: n_good for host, (_, n_good) in hosts.items() if host != "farm"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(1)
    n_docs = rng.integers(1, 200, 5000)
    n_failed = rng.binomial(n_docs, rng.beta(3, 12, 5000))
    hosts_df = make_df(
        spark, "n_docs long, n_failed long", zip(n_docs.tolist(), n_failed.tolist())
    )
    assert fit_beta_prior(hosts_df) == pytest.approx((0.2, 15), rel=0.08)


def test_evaluate_quality_handles_empty_input(no_docs):
    assert evaluate_quality(no_docs).isEmpty()


def test_sample_verdicts_match_reference(spark, sample_dir, sample_docs):
    metrics = {
        doc_id: reference_metrics(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    actual_df = queries.quality_verdicts(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *values, not values[-1]) for doc_id, values in metrics.items()
    )
