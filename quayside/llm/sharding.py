"""Size-balanced sharding that co-locates linked documents using balanced label propagation.

Linked documents are first distributed evenly. In each round, every document counts its neighbours
per shard and requests a move to the best one. Requests are accepted in descending order of gain
until the target shard's byte quota is reached. Small unlinked documents are assigned last to even
out the shard sizes. Groups are treated as cliques, using per-shard counts instead of all pairs.

Rows are processed only with DataFrame operations. Edges to high-degree nodes are spread across all
tasks, and only a few aggregates per shard and per task are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.errors import InvalidConfiguration
from quayside.llm.arrays import bound, bisect_bounds, make_struct, prefix_scan
from quayside.llm.ranks import with_group_minimum, with_rank, with_prefix_sum
from quayside.llm.tables import ScratchSpace, materialise
from quayside.plans.fences import with_columns_once
from quayside.plans.skew import HotKeys

# Documents above this fraction of a shard are too large for final balancing and are assigned first.
_COARSE_SHARE = 1 / 16
_MOVE_DIRECTIONS = ("follows_smaller", "follows_larger")


def build_group_edges(docs: DataFrame, group_col: str) -> DataFrame:
    """Build edges ``a``-``b`` from each document to the smallest id in its group.

    A null in ``group_col`` means no group. The edges include a ``group`` column, so
    ``assign_shards`` treats each member as linked to all the others.
    """
    members = docs.select(F.col("doc_id").alias("a"), F.col(group_col).alias("group"))
    edges = with_group_minimum(members, "b", "a", group="group")
    return edges.filter("a != b").select("a", "b", "group")


def _water_fill_shards(
    df: DataFrame, total_bytes: int, loads: Sequence[int]
) -> DataFrame:
    """Assign each row a ``shard``, using ``total_bytes`` to equalise the least loaded shards."""
    levels = [
        (total_bytes + cum_load) / n
        for n, cum_load in enumerate(accumulate(sorted(loads)), 1)
    ]
    level = min(levels)
    bounds = [*accumulate(max(0.0, level - load) for load in loads)][:-1]
    with_offsets = with_prefix_sum(df, "before", F.col("size"), draw=F.col("draw"))
    shard = bisect_bounds(F.col("before") + F.col("size") / 2, bounds)
    return with_offsets.withColumn("shard", shard).drop("before")


def _plan_group_colocation(members: DataFrame, free_bytes: list[float]) -> DataFrame:
    """Compute ``cells`` for each ``group``: the current and target member counts per shard.

    The shard that can hold most of the group is filled first, and the overflow goes to the next
    best. ``leaving`` and ``arriving`` are running totals of the required moves.
    """
    counts = members.groupBy("group", "shard").agg(
        F.count("*").cast("int").alias("n"), F.sum("size").alias("size")
    )
    groups = counts.groupBy("group").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "n"))).alias("counts"),
        F.map_from_entries(F.collect_list(F.struct("shard", "size"))).alias("sizes"),
        F.sum("n").cast("int").alias("n_members"),
        (F.sum("size") / F.sum("n")).alias("mean_size"),
    )
    n_members = F.col("n_members")

    def estimate_capacity(n_bytes: Column) -> Column:
        return F.least(F.floor(F.try_divide(n_bytes, "mean_size")), n_members)

    def build_candidate(free: Column, shard: Column) -> Column:
        n, size = (
            F.coalesce(F.try_element_at(name, shard), F.lit(0))
            for name in ("counts", "sizes")
        )
        free = F.greatest(free, F.lit(0))
        # The group's own moves do not change this value, which keeps the ranking stable.
        capacity = estimate_capacity(size + free)
        limit = F.least(
            F.when(capacity < n_members, n + estimate_capacity(free)), n_members
        ).cast("int")
        return make_struct(
            space=capacity,
            n=n,
            luck=F.xxhash64("group", shard),
            shard=shard,
            holds=limit,
        )

    def allocate_members(candidates: Column) -> Column:
        def build_cell(x: Column, offset: Column) -> Column:
            return make_struct(
                shard=x.shard, n=x.n, wanted=F.least(x.holds, n_members - offset)
            )

        offsets = prefix_scan(
            candidates.holds, lambda acc, n: acc + F.least(n, n_members - acc)
        )
        cells = F.zip_with(candidates, F.slice(offsets, 1, len(free_bytes)), build_cell)
        return F.filter(cells, lambda cell: (cell.n > 0) | (cell.wanted > 0))

    def sum_moves(sign: int) -> Column:
        moves = F.transform(
            "cells", lambda cell: F.greatest(sign * (cell.wanted - cell.n), F.lit(0))
        )
        return prefix_scan(moves, lambda acc, n: acc + n)

    ranked = F.sort_array(F.transform(F.lit(free_bytes), build_candidate), asc=False)
    single_shard = F.array(
        make_struct(shard=F.map_keys("counts")[0], n=n_members, wanted=n_members)
    )
    cells = F.when(F.size("counts") > 1, bound(ranked, allocate_members)).otherwise(
        single_shard
    )
    groups = with_columns_once(groups, cells=cells)
    return groups.select(
        "group", "cells", sum_moves(-1).alias("leaving"), sum_moves(1).alias("arriving")
    )


@dataclass(frozen=True)
class _LabelPropagation:
    """Reassigns nodes (``doc_id``, ``size``, ``draw``, ``shard``) based on ``edges`` and groups."""

    edges: DataFrame
    hubs: HotKeys
    members: DataFrame
    large_groups: HotKeys | None
    n_shards: int
    floor: float
    capacity: float
    scratch: ScratchSpace
    n_rows: int

    def bytes_by(self, df: DataFrame, shard_col: str) -> list[int]:
        totals = dict(df.groupBy(shard_col).agg(F.sum("size")).collect())
        return [totals.get(shard_id, 0) for shard_id in range(self.n_shards)]

    def moved(self, nodes: DataFrame, loads: Sequence[int]) -> DataFrame | None:
        """Run one round and return the updated nodes, or None if no move has a positive gain."""
        quotas = {
            "target": [float(self.capacity - load) for load in loads],
            "shard": [float(load - self.floor) for load in loads],
        }
        requests = self.scratch.store(self._requests(nodes, quotas), self.n_rows)
        # Neighbours that move simultaneously could swap shards forever, so each round only allows
        # moves towards smaller ids or towards larger ids, whichever has the higher total gain.
        gains = (
            F.sum(F.when(F.col(direction), F.col("gain")))
            for direction in _MOVE_DIRECTIONS
        )
        gain_down, gain_up = requests.agg(*gains).first()
        if not gain_down and not gain_up:
            return None
        accepted = requests.filter(_MOVE_DIRECTIONS[(gain_up or 0) > (gain_down or 0)])
        for shard_col, quota in quotas.items():
            accepted = self._within_quota(accepted, shard_col, quota)
        joined = nodes.join(accepted.select("doc_id", "target"), "doc_id", "left")
        updated = joined.withColumn("shard", F.coalesce("target", "shard")).drop(
            "target"
        )
        return self.scratch.store(updated, self.n_rows)

    def _requests(self, nodes: DataFrame, quotas: dict[str, list[float]]) -> DataFrame:
        """Return each node's best move within quota, if it increases its co-located neighbours."""
        neighbours = nodes.select(
            F.col("doc_id").alias("neighbour"), F.col("shard").alias("target")
        )
        votes = self.hubs.join(self.edges, neighbours, spread_by=F.col("doc_id"))
        votes = votes.groupBy("doc_id", "target").agg(
            F.count("*").alias("n"),
            (F.min("neighbour") < F.col("doc_id")).alias(_MOVE_DIRECTIONS[0]),
            (F.max("neighbour") > F.col("doc_id")).alias(_MOVE_DIRECTIONS[1]),
        )
        if self.large_groups is not None:
            votes = votes.unionByName(self._group_votes(nodes, quotas["target"]))
            votes = votes.groupBy("doc_id", "target").agg(
                F.sum("n").alias("n"),
                *(F.max(name).alias(name) for name in _MOVE_DIRECTIONS),
            )
        is_current_shard = F.col("target") == F.col("shard")
        fits_quota = F.col("size") <= F.least(
            *(_lookup_by_shard(quotas[name], name) for name in quotas)
        )
        candidate = F.struct(
            "n", F.xxhash64("draw", "target").alias("luck"), "target", *_MOVE_DIRECTIONS
        )
        best_moves = votes.join(nodes, "doc_id").groupBy(*nodes.columns)
        best_moves = best_moves.agg(
            F.max(F.when(~is_current_shard & fits_quota, candidate)).alias("best"),
            F.sum(F.when(is_current_shard, F.col("n")).otherwise(0)).alias("n_at_home"),
        )
        gain = (F.col("best.n") - F.col("n_at_home")).alias("gain")
        return best_moves.select(*nodes.columns, "best.*", gain).filter("gain > 0")

    def _group_votes(self, nodes: DataFrame, free_bytes: list[float]) -> DataFrame:
        """Count each member's group neighbours after co-location, on its current and target shard.

        All moves in a group follow the same shard ranking, so they are allowed in any round.
        """
        members = self.scratch.store(self.members.join(nodes, "doc_id"), self.n_rows)
        group_plans = self.scratch.store(
            _plan_group_colocation(members, free_bytes), self.n_rows
        )
        ranked = with_rank(
            members, "place", draw=F.xxhash64("draw"), within=["group", "shard"]
        )
        joined = self.large_groups.join(ranked, group_plans, spread_by=F.col("doc_id"))
        cells = F.col("cells")
        src_idx = (F.array_position(cells.shard, F.col("shard")) - 1).cast("int")
        surplus = F.col("place") - cells[src_idx].wanted
        move_rank = F.col("leaving")[src_idx] + surplus
        dst_idx = bound(
            move_rank,
            lambda rank: F.size(F.filter("arriving", lambda n: n <= rank)) - 1,
        )
        src_vote = make_struct(
            target=F.col("shard"), n=cells[src_idx].wanted - (surplus < 0).cast("int")
        )
        dst_vote = make_struct(
            target=F.get(cells, dst_idx).shard, n=F.get(cells, dst_idx).wanted
        )
        votes = F.when(surplus < 0, F.array(src_vote)).otherwise(
            F.array(src_vote, dst_vote)
        )
        return joined.select(
            "doc_id",
            F.inline(votes),
            *(F.lit(True).alias(name) for name in _MOVE_DIRECTIONS),
        )

    def _within_quota(
        self, requests: DataFrame, shard_col: str, quota: list[float]
    ) -> DataFrame:
        requested_bytes = self.bytes_by(requests, shard_col)
        if all(
            n_bytes <= max(limit, 0) for n_bytes, limit in zip(requested_bytes, quota)
        ):
            return requests
        size = F.col("size")
        queued = with_prefix_sum(
            requests,
            "ahead",
            size,
            draw=F.col("luck"),
            within=[shard_col],
            priority=-F.col("gain"),
        )
        accepted = queued.filter(
            F.col("ahead") + size <= _lookup_by_shard(quota, shard_col)
        )
        return self.scratch.store(accepted, self.n_rows)


def _lookup_by_shard(values: list[float], shard_col: str) -> Column:
    return F.lit(values)[F.col(shard_col)]


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    *,
    slack: float = 0.05,
    max_rounds: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Assign each row (``doc_id``, ``size``) a ``shard`` and a contiguous 0-based ``slot`` in it.

    ``links`` holds id pairs ``a``-``b``; pairs with null or unknown ids are ignored. If it has a
    ``group`` column, all ids in the same group are linked to each other. Balance takes priority:
    no move takes a shard above the mean shard size, so a group larger than that is split. Only if
    nearly all documents are linked may moves take shards up to ``slack`` above or below the mean.

    Other columns are preserved, but existing ``shard`` and ``slot`` columns are replaced. A null
    size counts as 0. Duplicate rows and rows with a null id each get a slot, and linked rows with
    the same id move together. A seeded hash breaks ties. ``docs`` is read several times, so it
    should be materialised.
    """
    if n_shards < 1 or slack < 0:
        raise InvalidConfiguration(
            "there must be at least one shard, and no negative slack"
        )
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    seeded_hash = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    rows = docs.drop("shard", "slot").select(
        F.struct("*").alias("row"), "doc_id", size, seeded_hash
    )
    n_rows, total_bytes = rows.agg(
        F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
    ).first()
    mean_load = total_bytes / n_shards

    with ScratchSpace() as scratch:
        both_directions = [
            make_struct(doc_id=F.col(src), neighbour=F.col(dst))
            for src, dst in ("ab", "ba")
        ]
        group = F.col("group") if "group" in links.columns else F.lit(None).cast("int")
        edges = links.filter("a != b").select(
            F.inline(F.array(*both_directions)), group.alias("group")
        )
        edges = scratch.store(edges)
        linked = edges.select(
            "doc_id", F.lit(None).alias("size"), F.lit(True).alias("linked")
        )
        priority_docs = (
            rows.filter("doc_id IS NOT NULL")
            .select("doc_id", "size", F.lit(False).alias("linked"))
            .union(linked)
            .groupBy("doc_id")
            .agg(F.sum("size").alias("size"), F.max("linked").alias("linked"))
            .filter(
                F.isnotnull("size")
                & (F.col("linked") | (F.col("size") > mean_load * _COARSE_SHARE))
            )
        )
        priority_docs = scratch.store(
            priority_docs.select("doc_id", "size", seeded_hash), n_rows
        )
        priority_bytes = priority_docs.agg(F.sum("size")).first()[0] or 0
        nodes = scratch.store(
            _water_fill_shards(priority_docs, priority_bytes, [0] * n_shards), n_rows
        )

        min_load, max_load = (
            priority_bytes / n_shards * (1 + sign * slack) for sign in (-1, 1)
        )
        if max_load <= mean_load:
            min_load, max_load = 0, mean_load
        members = edges.filter("group IS NOT NULL").select("doc_id", "group").distinct()
        members, pairs = scratch.store(members, n_rows), edges.filter("group IS NULL")
        hot_neighbours = HotKeys(pairs, "neighbour")
        large_groups = None if members.isEmpty() else HotKeys(members, "group")
        propagation = _LabelPropagation(
            pairs,
            hot_neighbours,
            members,
            large_groups,
            n_shards,
            min_load,
            max_load,
            scratch,
            n_rows,
        )
        loads = propagation.bytes_by(nodes, "shard")
        for _ in range(max_rounds):
            if (updated := propagation.moved(nodes, loads)) is None:
                break
            nodes, loads = updated, propagation.bytes_by(updated, "shard")

        rows = scratch.store(
            rows.join(nodes.select("doc_id", "shard"), "doc_id", "left"), n_rows
        )
        remaining = _water_fill_shards(
            rows.filter("shard IS NULL"), total_bytes - priority_bytes, loads
        )
        assigned = materialise(
            rows.filter("shard IS NOT NULL").unionByName(remaining), n_rows
        )
    # Each shard is filled from one hash range, so rehash to spread slot ranking across all tasks.
    ranked = with_rank(
        assigned, "slot", draw=F.xxhash64("draw", "size"), within=["shard"]
    )
    return ranked.select("row.*", "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` and sorted by ``slot``."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
