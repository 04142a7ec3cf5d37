"""Mixing sources to target weights by fitting whole documents to each source's budget.

Each source is repeated for as many full epochs as its target allows. The remainder is a subset-sum
problem over the document counts for each exact length. Most of it is filled proportionally, which
preserves the source's length distribution, and a bounded knapsack fills the remaining budget.
Seeded sampling then selects that many documents of each length.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import InvalidConfiguration
from quayside.llm.ranks import with_rank
from quayside.llm.tables import (
    NARROW_ROW_BYTES,
    WORD,
    join_materialised,
    row_key,
    materialise,
    resample_by_key,
)
from quayside.plans.bounded import collect_metadata, create_metadata_df

KNAPSACK_TOKENS = 32_768

type Weights = Mapping[str | None, float]


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> Weights:
    """Assign weights by cycling ``pattern`` over the sources in code point order, nulls last."""
    rows = collect_metadata(
        docs.select(F.col("source").cast("string")).distinct(), "sources"
    )
    names = sorted((row.source for row in rows), key=lambda name: (name is None, name))
    return dict(zip(names, cycle(pattern)))


def allocate_source_budgets(
    sizes: Mapping[str | None, int], weights: Weights, budget: Fraction, max_epochs: int
) -> dict[str | None, Fraction]:
    """Split a budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    targets = dict.fromkeys(sizes, Fraction(0))
    shares = {name: Fraction(weights[name]) for name in sizes if weights.get(name)}
    weight_left = sum(shares.values())
    for name in sorted(shares, key=lambda name: sizes[name] / shares[name]):
        targets[name] = min(
            budget * shares[name] / weight_left, Fraction(max_epochs * sizes[name])
        )
        budget -= targets[name]
        weight_left -= shares[name]
    return targets


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each distinct length to select to approximate the budget."""
    quotas = np.zeros_like(counts)
    longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    bulk_budget = max(0, budget - KNAPSACK_TOKENS)
    total_size = int(lengths @ counts)
    cumulative_size = filled = 0
    for idx in longest_first:
        length = int(lengths[idx])
        count = int(counts[idx])
        cumulative_size += length * count
        quotas[idx] = min(
            count, (cumulative_size * bulk_budget // total_size - filled) // length
        )
        filled += length * int(quotas[idx])
    order = np.random.default_rng(seed).permutation(longest_first)
    quotas[order] += _solve_knapsack(
        lengths[order], (counts - quotas)[order], budget - filled
    )
    return quotas


def _solve_knapsack(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Return the counts, bounded by ``counts``, whose total length is closest to the budget.

    Ties go to the lower total. Each count is split into bundles of 1, 2, 4, ... documents, which
    reduces this to a 0/1 knapsack. The DP table stops at twice the budget, because no larger sum is
    closer than selecting nothing.
    """
    reachable = np.zeros(2 * budget + 1, bool)
    reachable[0] = True
    last_bundle = np.zeros((len(reachable), 2), np.int32)
    for idx, (length, count) in enumerate(zip(lengths.tolist(), counts.tolist())):
        bundle_size = min(1, count)
        while (
            bundle_size
            and bundle_size * length < len(reachable)
            and not reachable[budget]
        ):
            step = bundle_size * length
            new_sums = np.flatnonzero(reachable[:-step] & ~reachable[step:]) + step
            reachable[new_sums], last_bundle[new_sums] = True, (idx, bundle_size)
            count -= bundle_size
            bundle_size = min(2 * bundle_size, count)
    sums = np.flatnonzero(reachable)
    remaining = sums[np.abs(sums - budget).argmin()]
    quotas = np.zeros_like(counts)
    while remaining:
        idx, bundle_size = last_bundle[remaining]
        quotas[idx] += bundle_size
        remaining -= bundle_size * lengths[idx]
    return quotas


def _compute_quotas(doc_sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """Return, per source and length, the source budget and how many documents get an extra copy."""

    def add_quotas(table: pa.Table) -> pa.Table:
        budget = table["rest"][0].as_py()
        quotas = fit_budget(
            table["size"].to_numpy(), table["count"].to_numpy(), budget, seed
        )
        return table.append_column("quota", pa.array(quotas))

    counts = doc_sizes.groupBy("origin", "size").count().join(budgets, "origin")
    schema = counts.withColumn("quota", F.col("count")).schema
    return counts.groupBy("origin").applyInArrow(add_quotas, schema)


def _plan_copies(
    docs: DataFrame, weights: Weights, budget_share: float, max_epochs: int, seed: int
) -> DataFrame:
    if (
        budget_share < 0
        or max_epochs < 0
        or any(weight < 0 for weight in weights.values())
    ):
        raise InvalidConfiguration(
            "weights, the budget and the epochs can't be negative"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    doc_sizes = materialise(
        docs.select(row_key("text", "source").alias("key"), source_key, size)
    )

    sizes = dict(
        collect_metadata(
            doc_sizes.groupBy("origin.source").agg(F.sum("size")), "sources"
        )
    )
    budget = Fraction(budget_share) * sum(sizes.values())
    budgets = create_metadata_df(
        docs.sparkSession,
        [
            (
                {"source": name},
                sizes[name],
                float(target),
                *divmod(round(target), sizes[name] or 1),
            )
            for name, target in allocate_source_budgets(
                sizes, weights, budget, max_epochs
            ).items()
        ],
        "origin struct<source: string>, source_size long, target double, epochs long, rest long",
        for_lookup=True,
    )
    row_bytes = F.coalesce(F.octet_length("origin.source"), F.lit(0)) + NARROW_ROW_BYTES
    quotas = materialise(_compute_quotas(doc_sizes, budgets, seed))
    group_keys = ["origin", "size"]
    ranked = with_rank(
        doc_sizes, "rank", draw=F.xxhash64("key", F.lit(seed)), within=group_keys
    )
    copies = F.col("epochs") + (F.col("rank") < F.col("quota")).cast("long")
    plan = join_materialised(ranked, quotas, *group_keys, row_bytes=row_bytes)
    return plan.withColumn("copies", copies)


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are in words, and the total budget is ``budget_share`` times the corpus word count. Null
    is treated as a regular source, and sources without a weight contribute nothing. Null and empty
    texts have size 0 and are included once per full epoch of their source. Duplicate rows count as
    separate documents. Documents are never truncated, and the plan is deterministic for the same
    rows and seed.
    """
    plan = _plan_copies(docs, weights, budget_share, max_epochs, seed)
    return plan.select(
        "key.doc_id", "origin.source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    budget_share: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Build the mixed dataset, emitting each row unchanged as often as ``plan_mix`` specifies."""
    counts = _plan_copies(docs, weights, budget_share, max_epochs, seed).groupBy("key")
    counts = counts.agg(F.count("*").alias("n_rows"), F.sum("copies").alias("copies"))
    return resample_by_key(docs, row_key("text", "source"), counts)
