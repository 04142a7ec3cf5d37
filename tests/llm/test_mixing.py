import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.mixing import (
    assign_cyclic_weights,
    fit_budget,
    mix_sources,
    plan_mix,
    allocate_source_budgets,
)
from tests.helpers import to_multiset
from tests.llm.corpora import collect_dicts, split_into_words


def test_fit_budget_matches_brute_force_optimum():
    for seed in range(60):
        rng = random.Random(seed)
        lengths = np.array(rng.sample(range(60), 4))
        counts = np.array(rng.choices(range(1, 7), k=4))
        budget = rng.randrange(int(lengths @ counts))
        selected_counts = fit_budget(lengths, counts, budget, seed)
        subset_sums = {
            int(lengths @ choice) for choice in product(*(range(n + 1) for n in counts))
        }
        assert ((selected_counts >= 0) & (selected_counts <= counts)).all()
        assert abs(lengths @ selected_counts - budget) == min(
            abs(total - budget) for total in subset_sums
        )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 5000)
    counts = 10**9 // lengths
    budget = int(lengths @ counts) * 3 // 10 + 17
    selected_counts = fit_budget(lengths, counts, budget, 0)
    assert lengths @ selected_counts == budget
    assert np.allclose(selected_counts / counts, 0.3, atol=0.001)


def test_excess_budget_of_capped_sources_is_redistributed_by_weight():
    sizes = {
        "small": 10,
        "middle": 60,
        "large": 1000,
        None: 1000,
        "unwanted": 5,
        "empty": 0,
    }
    weights = {"small": 4, "middle": 1, "large": 1, None: 3, "empty": 1}
    assert allocate_source_budgets(sizes, weights, Fraction(940), 2) == {
        "small": 20,
        "middle": 120,
        "large": 200,
        None: 600,
        "unwanted": 0,
        "empty": 0,
    }


def test_edge_case_mix_matches_plan_regardless_of_partitioning(odd_docs):
    weights = assign_cyclic_weights(odd_docs, (3, 1, 2))
    assert [*weights.items()] == [("a", 3), ("b", 1), ("é", 2), (None, 3)]
    plan = collect_dicts(plan_mix(odd_docs.repartition(3), weights, budget_share=0.004))
    assert Counter(row["size"] for row in plan) == Counter(
        len(split_into_words(text))
        for text in to_multiset(odd_docs.select("text")).elements()
    )
    mixed_df = mix_sources(odd_docs, weights, budget_share=0.004)
    rows = to_multiset(mixed_df)
    assert mixed_df.columns == odd_docs.columns and set(rows) <= set(
        to_multiset(odd_docs)
    )
    assert Counter(row[0] for row in rows.elements()) == Counter(
        row["doc_id"] for row in plan for _ in range(row["copies"])
    )


def test_empty_input_returns_empty_plan(no_docs):
    assert plan_mix(no_docs, {"a": 1}).isEmpty()


def test_every_sample_source_meets_its_target(spark, sample_dir, sample_docs):
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    assert {row["doc_id"]: row["size"] for row in rows} == {
        doc_id: len(split_into_words(doc["text"]))
        for doc_id, doc in sample_docs.items()
    }
    targets = {row["source"]: row["target"] for row in rows}
    selected_totals = Counter()
    for row in rows:
        selected_totals[row["source"]] += row["taken"]
        assert (
            row["taken"] <= 2 * row["size"] and row["target"] <= 2 * row["source_size"]
        )
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert selected_totals == pytest.approx(targets, rel=0.002)
