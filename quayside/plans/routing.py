"""Route rows to range or list partitions without a shuffle.

A small rule set compiles to a ``CASE`` expression inside whole-stage code generation. Larger sets
use a binary search for ranges and a hash lookup for lists, so the per-row cost stays flat as a
table gains partitions. None of these strategies is affected by skew in the partition field.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from quayside.catalog.partitions import LIST, RANGE, Partition
from quayside.functions.literals import value_sql, values_sql
from quayside.naming import quote_identifier
from quayside.plans.bounded import create_metadata_df

MAX_INLINE_VALUES = 64


class RoutingRule(NamedTuple):
    """A declared upper bound or list value and the name of its target partition."""

    value: str
    name: str


def rank_values(
    spark: SparkSession, values: Sequence[str], data_type: DataType
) -> dict[str, int]:
    """Dense-rank strings in the sort order of ``data_type``, omitting those that can't be cast.

    Spark casts and sorts them, so they compare exactly as row values do. This triggers no job.
    """
    if data_type == StringType() or not values:
        return {value: rank for rank, value in enumerate(sorted(set(values)))}
    array_sql = f"from_json({value_sql(json.dumps([*values]))}, 'array<string>')"
    pairs_sql = f"transform({array_sql}, (text, at) -> (try_cast(text AS {data_type.simpleString()}), at))"
    sort_query = f"SELECT sort_array({pairs_sql})::array<struct<value: string, at: int>> FROM VALUES (0)"
    ranks: dict[str, int] = {}
    return {
        values[index]: ranks.setdefault(normalized_value, len(ranks))
        for normalized_value, index in spark.sql(sort_query).collect()[0][0]
        if normalized_value is not None
    }


def build_sorted_rules(
    spark: SparkSession, partitions: Sequence[Partition], kind: str, data_type: DataType
) -> list[RoutingRule]:
    """Return one rule per distinct value declared for a partition kind, sorted by value.

    If several partitions declare the same value, the first takes precedence.
    """
    matching_partitions = [
        partition for partition in partitions if partition.kind == kind
    ]
    rules = [
        RoutingRule(value, partition.name)
        for partition in matching_partitions
        for value in partition.values
    ]
    ranks = rank_values(spark, [rule.value for rule in rules], data_type)
    rule_by_rank = {
        ranks[rule.value]: rule for rule in reversed(rules) if rule.value in ranks
    }
    return [rule_by_rank[rank] for rank in sorted(rule_by_rank)]


def route_to_partitions(
    df: DataFrame,
    field: str,
    kind: str,
    partitions: Sequence[Partition],
    *,
    into: str,
    otherwise: str | None = None,
) -> DataFrame:
    """Add the column ``into`` with the name of the partition that matches ``field``.

    Range partitioning picks the smallest exclusive upper bound above the value. List partitioning
    requires an exact match. Ties go to the earlier entry in ``partitions``. Nulls and unmatched
    values get ``otherwise``.
    """
    data_type = df.schema[field].dataType
    rules = build_sorted_rules(df.sparkSession, partitions, kind, data_type)
    if not rules:
        name_sql = "string(NULL)"
    elif len(rules) <= MAX_INLINE_VALUES:
        build_case_sql = {RANGE: _build_range_case_sql, LIST: _build_list_case_sql}[
            kind
        ]
        name_sql = build_case_sql(quote_identifier(field), data_type, rules)
    elif kind == RANGE:
        name_sql = _build_binary_search_sql(quote_identifier(field), data_type, rules)
    else:
        schema = "_member string, _name string"
        lookup_df = create_metadata_df(df.sparkSession, rules, schema, for_lookup=True)
        df = df.join(lookup_df, df[field] == F.col("_member").cast(data_type), "left")
        name_sql = "_name"
    routed_df = df.withColumn(into, F.coalesce(F.expr(name_sql), F.lit(otherwise)))
    return routed_df.drop("_member", "_name")


def _build_range_case_sql(
    field: str, data_type: DataType, claims: list[RoutingRule]
) -> str:
    cases = (
        f"WHEN {field} < {value_sql(bound, data_type)} THEN {value_sql(name)}"
        for bound, name in claims
    )
    return f"CASE {' '.join(cases)} END"


def _build_list_case_sql(
    field: str, data_type: DataType, claims: list[RoutingRule]
) -> str:
    values_by_partition = defaultdict(list)
    for value, name in claims:
        values_by_partition[name].append(value)
    cases = (
        f"WHEN {field} IN ({values_sql(values, data_type)}) THEN {value_sql(name)}"
        for name, values in values_by_partition.items()
    )
    return f"CASE {' '.join(cases)} END"


def _build_binary_search_sql(
    field: str, data_type: DataType, claims: list[RoutingRule]
) -> str:
    """Build SQL that binary-searches for the partition with the first bound above the value."""
    bounds, names = zip(*claims)
    steps = ", ".join(
        str(1 << bit) for bit in reversed(range(len(claims).bit_length()))
    )
    probe_sql = f"get(array({values_sql(bounds, data_type)}), _passed + _step - 1)"
    advance_sql = (
        f"(_passed, _step) -> if({probe_sql} <= {field}, _passed + _step, _passed)"
    )
    name_sql = (
        f"get(array({values_sql(names)}), aggregate(array({steps}), 0, {advance_sql}))"
    )
    return f"if({field} IS NULL, NULL, {name_sql})"
