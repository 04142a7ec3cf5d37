from __future__ import annotations

import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from quayside import list_partition, range_partition
from quayside.operators.layout import compute_balanced_bounds, find_heavy_hitters
from quayside.plans.routing import MAX_INLINE_VALUES, route_to_partitions
from tests.helpers import to_multiset, make_df, get_query_plan

VALUE_COUNTS = [0, 1, 5, MAX_INLINE_VALUES * 2, 1000]


@pytest.mark.parametrize("n_partitions", VALUE_COUNTS)
def test_range_routing_matches_brute_force(spark, n_partitions):
    bounds = random.Random(1).choices(range(-700, 700), k=n_partitions)
    partitions = [range_partition(f"p{i}", bound) for i, bound in enumerate(bounds)]
    values = range(-710, 710)

    def get_expected_partition(value):
        candidates = [(bound, i) for i, bound in enumerate(bounds) if bound > value]
        return f"p{min(candidates)[1]}" if candidates else "rest"

    df = make_df(spark, "value int", [*values, None])
    routed_df = route_to_partitions(
        df, "value", "range", partitions, into="name", otherwise="rest"
    )
    assert to_multiset(routed_df) == to_multiset(
        [*zip(values, map(get_expected_partition, values)), (None, "rest")]
    )


@pytest.mark.parametrize("n_partitions", VALUE_COUNTS)
def test_list_routing_matches_brute_force(spark, n_partitions):
    rng = random.Random(2)
    value_lists = [rng.choices(range(2000), k=3) for _ in range(n_partitions)]
    partitions = [
        list_partition(f"p{i}", members) for i, members in enumerate(value_lists)
    ]
    values = [*range(2000), None]

    def get_expected_partition(value):
        return next(
            (f"p{i}" for i, members in enumerate(value_lists) if value in members), None
        )

    routed_df = route_to_partitions(
        make_df(spark, "value int", values), "value", "list", partitions, into="name"
    )
    assert to_multiset(routed_df) == to_multiset(
        zip(values, map(get_expected_partition, values))
    )


def test_bounds_compare_as_column_type_and_ties_use_first_partition(spark):
    bounds = {
        "hundred": "100",
        "twenty": "20.00",
        "twenty_again": "20",
        "unreadable": "max",
    }
    df = make_df(spark, "value decimal(12,2)", map(Decimal, ["19.99", "20", "100"]))
    partitions = [*map(range_partition, bounds, bounds.values())]
    routed_df = route_to_partitions(df, "value", "range", partitions, into="to")
    assert [row.to for row in routed_df.collect()] == ["twenty", "hundred", None]


def test_string_bounds_compare_by_code_point(spark):
    partitions = [range_partition("astral", "🌱"), range_partition("basic", "￿")]
    df = make_df(spark, "value string", ["z", "￿", "🌱"])
    routed_df = route_to_partitions(df, "value", "range", partitions, into="name")
    assert [row.name for row in routed_df.collect()] == ["basic", "astral", None]


@pytest.mark.parametrize("n_partitions", [5, 1000])
def test_routing_never_shuffles(spark, n_partitions):
    partitions = [range_partition(f"r{i}", i) for i in range(n_partitions)]
    partitions += [list_partition(f"l{i}", [i]) for i in range(n_partitions)]
    for kind in ("range", "list"):
        plan = get_query_plan(
            route_to_partitions(
                spark.range(10**12), "id", kind, partitions, into="name"
            )
        )
        assert "hashpartitioning" not in plan
        assert "NestedLoop" not in plan


def test_balanced_bounds_preserve_values_beyond_double_precision(spark):
    ids = [2**60 + 1001 * step for step in range(100)]
    bounds = compute_balanced_bounds(make_df(spark, "id bigint", [*ids, None]), "id", 4)
    assert bounds == [str(ids[24]), str(ids[49]), str(ids[74])]


def test_skewed_value_produces_duplicate_bounds(spark):
    df = spark.range(900).select(
        F.when(F.col("id") < 600, 0).otherwise(F.col("id")).alias("v")
    )
    assert compute_balanced_bounds(df, "v", 4) == ["0", "0", "674"]
    assert compute_balanced_bounds(df, "v", 1) == []


def test_heavy_hitters_count_nulls_in_total_but_exclude_them_from_result(spark):
    df = make_df(spark, "tid string", [*"aaab", *"cc", *[None] * 4])
    assert list(find_heavy_hitters(df, "tid", Fraction(1, 5)).items()) == [
        ("a", 3),
        ("c", 2),
    ]
