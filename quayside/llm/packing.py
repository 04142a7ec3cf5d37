"""Bulk-synchronous best-fit bin packing of pieces into fixed-capacity sequences.

Pieces are sorted by length and ranked within each length, then run-length encoded: pieces of equal
length with consecutive ranks form one *run*, as do equal gaps in consecutive sequences. The number
of runs is bounded by a small multiple of the capacity, regardless of corpus size.

Each round partitions the runs of pending pieces and open gaps by size range and packs every range
independently. Pieces are assigned, longest first, to the smallest gap that fits them, and lower
ranks take priority. The remaining gaps and unassigned pieces carry over to the next round, which
uses wider ranges, so tight fits are made first. Pieces longer than half the capacity open new
sequences in the first round; all others can do so only in the last.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.errors import InvalidConfiguration
from quayside.llm.ranks import with_rank
from quayside.llm.tables import ScratchSpace, broadcast_if_small, materialise
from quayside.plans.bounded import create_metadata_df

_RANGE_GROWTH_FACTOR = 16
_WAITING, _GAP, _PLACED = range(3)
# ``first`` is a rank for pieces and a sequence id for gaps. Placed pieces fill consecutive
# sequences starting at ``sequence``, with ``each`` pieces per sequence starting at ``offset``.
_RUN_COLUMNS = ("kind", "size", "first", "count", "sequence", "each", "offset")
_RUN_SCHEMA = pa.schema([(name, pa.int64()) for name in _RUN_COLUMNS])


def _pack_size_range(runs: pa.Table, capacity: int) -> pa.Table:
    """Apply best-fit decreasing within one size range, one run at a time."""
    sorted_runs = sorted(zip(*(runs[name].to_pylist() for name in _RUN_COLUMNS[:4])))
    gaps = [run[1:] for run in sorted_runs if run[0] == _GAP]
    result = []
    for length, rank, count in (
        run[1:] for run in reversed(sorted_runs) if run[0] == _WAITING
    ):
        while count and (gap_idx := bisect_left(gaps, (length,))) < len(gaps):
            gap_size, seq_id, n_gaps = gaps.pop(gap_idx)
            per_gap = min(gap_size // length, count)
            n_used = min(n_gaps, count // per_gap)
            result.append(
                (
                    _PLACED,
                    length,
                    rank,
                    n_used * per_gap,
                    seq_id,
                    per_gap,
                    capacity - gap_size,
                )
            )
            if n_used < n_gaps:
                insort(gaps, (gap_size, seq_id + n_used, n_gaps - n_used))
            if per_gap * length < gap_size:
                insort(gaps, (gap_size - per_gap * length, seq_id, n_used))
            rank = rank + n_used * per_gap
            count = count - n_used * per_gap
        if count:
            result.append((_WAITING, length, rank, count))
    result += [(_GAP, *gap) for gap in gaps]
    return pa.Table.from_pylist(
        [dict(zip(_RUN_COLUMNS, run)) for run in result], _RUN_SCHEMA
    )


def _place_runs(pieces: DataFrame, n_pieces: int, capacity: int) -> DataFrame:
    size = F.col("size")
    pending = pieces.groupBy(F.col("length").cast("long").alias("size")).count()
    empty_sequences = create_metadata_df(
        pieces.sparkSession,
        [(_GAP, capacity, 0, n_pieces)],
        "kind long, size long, first long, count long",
    )
    runs = empty_sequences.union(
        pending.select(F.lit(_WAITING), size, F.lit(0), "count")
    )
    ranges, width = [], 1
    while 2 * width <= capacity:
        ranges.append(F.when(2 * size <= capacity, F.floor(size / width)).otherwise(-1))
        width *= _RANGE_GROWTH_FACTOR
    placed = None
    with ScratchSpace() as scratch:
        for size_range in [*ranges, F.floor(size / (capacity + 1))]:
            packed = (
                runs.withColumn("range", size_range)
                .groupBy("range")
                .applyInArrow(
                    lambda table: _pack_size_range(table, capacity),
                    from_arrow_schema(_RUN_SCHEMA),
                )
            )
            packed, is_placed = (
                scratch.store(packed, capacity),
                F.col("kind") == _PLACED,
            )
            runs, newly_placed = packed.where(~is_placed), packed.where(is_placed)
            placed = newly_placed if placed is None else placed.union(newly_placed)
        return materialise(placed.drop("kind"), capacity)


def pack_best_fit(pieces: DataFrame, capacity: int, *, seed: int = 0) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Sequences are numbered from 0 and filled contiguously from offset 0. Existing ``sequence_id``
    and ``offset`` columns are replaced, and all others are preserved. Duplicate rows and rows with
    a null id each get their own position; ties in length are broken by a seeded hash of id and
    piece. Raises ``InvalidConfiguration`` if a length is null, below 1 or above the capacity.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    length = F.col("length")
    n_pieces, n_valid = pieces.agg(
        F.count("*"), F.count_if(length.between(1, capacity))
    ).first()
    if n_valid < n_pieces:
        raise InvalidConfiguration(f"every piece must have from 1 to {capacity} tokens")
    runs = broadcast_if_small(_place_runs(pieces, n_pieces, capacity))

    rows = pieces.select(F.struct("*").alias("row"), length)
    sort_hash = F.xxhash64("row.doc_id", "row.piece", F.lit(seed))
    ranked = with_rank(rows, "rank", draw=sort_hash, within=["length"])
    pos = F.col("rank") - F.col("first")
    matched = ranked.join(
        runs, (length == F.col("size")) & (pos >= 0) & (pos < F.col("count"))
    )
    return matched.select(
        "row.*",
        F.expr("sequence + (rank - first) div each").alias("sequence_id"),
        (F.col("offset") + pos % F.col("each") * length).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ordered ``doc_ids``, ``lengths`` and concatenated ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    token_ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
        token_ids.alias("ids"),
    )
