"""Near-duplicate detection using SimHash fingerprints and meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance d if and only if some variant is within d/2 bits of
both. Each distinct fingerprint therefore emits all variants within half the distance, and
fingerprints that share a variant are verified and linked.

Variants are shuffled by bit prefix. A fingerprint's variants with the same prefix are shuffled as
a single entry and expanded afterwards, so at distance 4 the shuffle has 56 entries per fingerprint
(with a 10-bit prefix) instead of 2,081. The prefix length is chosen from the data so that every
bucket fits in a task, regardless of skew.
"""

from __future__ import annotations

import math
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.errors import InvalidConfiguration
from quayside.llm.arrays import make_struct
from quayside.llm.components import find_connected_components
from quayside.llm.ranks import with_group_minimum
from quayside.llm.tables import ScratchSpace, row_key, materialise, resample_by_key
from quayside.llm.tasks import make_text_udf
from quayside.plans.lookup import Lookup

HASH_SEED = 42
MAX_DISTANCE = 6
MAX_BUCKET_VARIANTS = 4_000_000

_MIN_LEADING_BITS = 10
_SHINGLES_AT_ONCE = 65_535
_SIEVE_SIZE = 1 << 18


def simhash(text: str, shingle_words: int) -> int:
    """Return the text's fingerprint as a signed 64-bit integer, or 0 if it has no words.

    Words are split on ASCII whitespace and A to Z are lowercased. A bit is set if it is set in the
    XXH64 of over half of the shingles. A text with too few words is treated as one shingle.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def _generate_flip_masks(n_bits: int, radius: int) -> np.ndarray:
    """Return all masks with at most ``radius`` of the lowest ``n_bits`` bits set."""
    bits = [1 << bit for bit in range(n_bits)]
    masks = [sum(subset) for n in range(radius + 1) for subset in combinations(bits, n)]
    return np.array(masks, np.uint64)


def _choose_prefix_bits(fingerprints: DataFrame, radius: int, max_variants: int) -> int:
    """Choose a prefix length so that no bucket has more than ``max_variants`` variants.

    Bucket size is bounded by the Hamming ball size times the maximum fingerprint count per prefix.
    """
    max_per_prefix = max(
        1, max_variants // sum(math.comb(64, n) for n in range(radius + 1))
    )
    prefix_bits = _MIN_LEADING_BITS
    while prefix_bits < 64:
        counts = fingerprints.groupBy(
            F.shiftrightunsigned("fingerprint", 64 - prefix_bits)
        ).count()
        largest_count = counts.agg(F.max("count")).first()[0] or 0
        if largest_count <= max_per_prefix:
            return prefix_bits
        prefix_bits += math.ceil(math.log2(largest_count / max_per_prefix)) + 1
    return 64


def _find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node in each node's component, given edges ``src[i]``-``dst[i]``."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, ancestors := roots[roots]):
            roots = ancestors
    return roots


class _BucketMatcher:
    """Finds matching variants within a prefix bucket."""

    def __init__(self, suffix_bits: int, max_distance: int):
        self._max_distance = max_distance
        self._radius = math.ceil(max_distance / 2)
        self._trailing = np.uint64((1 << suffix_bits) - 1)
        self._masks = [
            _generate_flip_masks(suffix_bits, n_flips)
            for n_flips in range(self._radius + 1)
        ]

    def links(self, entries: pa.Table) -> pa.Table:
        hash_lists = entries["fingerprints"].combine_chunks()
        hashes = hash_lists.flatten().to_numpy().view(np.uint64)
        flips_left = entries["flips_left"].to_numpy()[
            pc.list_parent_indices(hash_lists).to_numpy()
        ]
        order = np.argsort(flips_left, kind="stable")
        hashes = hashes[order]
        flips_left = flips_left[order]

        src_idx, variants = self._collisions(hashes & self._trailing, flips_left)
        # Only verify against the fingerprint nearest to each variant: if any fingerprint is within
        # the maximum distance of all that share the variant, the nearest one is.
        flips = (
            np.bitwise_count(hashes[src_idx] & self._trailing ^ variants)
            - flips_left[src_idx]
        )
        order = np.lexsort((flips, variants))
        src_idx = src_idx[order]
        variants = variants[order]
        nearest_idx = src_idx[np.searchsorted(variants, variants)]
        verified = (
            np.bitwise_count(hashes[src_idx] ^ hashes[nearest_idx])
            <= self._max_distance
        )

        roots = _find_component_roots(
            src_idx[verified], nearest_idx[verified], len(hashes)
        )
        signed = hashes.view(np.int64)
        component_min = np.full(len(hashes), np.iinfo(np.int64).max)
        np.minimum.at(component_min, roots, signed)
        has_edge = signed != component_min[roots]
        return pa.table({"a": signed[has_edge], "b": component_min[roots][has_edge]})

    def _collisions(
        self, suffixes: np.ndarray, left: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return source indices and values of all repeated variants, plus a few false positives."""
        variants = np.concatenate(
            [
                (suffixes[left == n, None] ^ masks).ravel()
                for n, masks in enumerate(self._masks)
            ]
        )
        ordered = np.sort(variants).view(np.int64)
        bitmap = np.zeros(_SIEVE_SIZE, bool)
        bitmap[ordered[1:][ordered[1:] == ordered[:-1]] & (_SIEVE_SIZE - 1)] = True
        indices = np.flatnonzero(bitmap[variants.view(np.int64) & (_SIEVE_SIZE - 1)])
        end_offsets = np.cumsum(np.array([len(masks) for masks in self._masks])[left])
        return np.searchsorted(end_offsets, indices, side="right"), variants[indices]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_variants: int = MAX_BUCKET_VARIANTS
) -> DataFrame:
    """Return edges ``a``-``b`` that connect distinct near-duplicate ``fingerprint`` values.

    The connected components are the same as for the full set of near-duplicate pairs. Each bucket
    reduces its verified pairs to a spanning forest, so the edge count is linear rather than
    quadratic in the size of a cluster.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise InvalidConfiguration(
            f"the distance must be from 0 to {MAX_DISTANCE} bits"
        )
    radius = math.ceil(max_distance / 2)
    prefix_bits = _choose_prefix_bits(fingerprints, radius, max_variants)
    prefix = F.shiftrightunsigned("fingerprint", 64 - prefix_bits).alias("lead")
    grouped = fingerprints.groupBy(prefix).agg(
        F.collect_list("fingerprint").alias("fingerprints")
    )
    flipped = grouped.withColumn(
        "flip",
        F.explode(F.lit(_generate_flip_masks(prefix_bits, radius).view(np.int64))),
    )
    entries = flipped.select(
        F.col("lead").bitwiseXOR(F.col("flip")).alias("variant_lead"),
        (radius - F.bit_count("flip")).alias("flips_left"),
        "fingerprints",
    )
    matcher = _BucketMatcher(64 - prefix_bits, max_distance)
    # An explicit partition count prevents AQE coalescing: entries are small but costly to process.
    n_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    buckets = entries.repartition(n_partitions, "variant_lead").groupBy("variant_lead")
    return buckets.applyInArrow(lambda table: matcher.links(table), "a long, b long")


def _group_by_fingerprint(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint``, and the key of its group's ``first`` row."""
    if shingle_words < 1:
        raise InvalidConfiguration("a shingle has at least one word")
    simhash_udf = make_text_udf(
        docs.sparkSession, lambda text: simhash(text, shingle_words), "long"
    )
    keyed = docs.select(
        row_key("text").alias("key"), simhash_udf(F.col("text")).alias("fingerprint")
    )
    rows = materialise(keyed)
    n_rows = rows.count()
    sort_key = make_struct(lacks_id=F.isnull("key.doc_id"), key=F.col("key"))
    with ScratchSpace() as scratch:
        distinct = rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
        distinct = scratch.store(distinct, n_rows)
        roots = find_connected_components(
            find_near_duplicate_edges(distinct, max_distance), scratch
        )
        members = distinct.join(
            roots, distinct.fingerprint == roots.node, "left"
        ).select(
            "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
        )
        members = scratch.store(members, n_rows)
        with_min = with_group_minimum(members, "least", "first", group="root")
        groups = Lookup(
            with_min.select("fingerprint", F.col("least.key").alias("first")),
            "fingerprint",
        )
    return groups.left_join(rows, spread_by=F.col("key"))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, signed ``fingerprint`` and ``component_id`` per row, including duplicates.

    The component id is the smallest id reachable through fingerprints at most ``max_distance`` bits
    apart, or null if no reachable row has an id. Null texts and texts without words have
    fingerprint 0 and are linked like any other. Fingerprints are deduplicated before the search.
    """
    return _group_by_fingerprint(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per group: the one with the smallest id, nulls last."""
    keep_count = F.max((F.col("key") == F.col("first")).cast("long"))
    target_counts = _group_by_fingerprint(docs, shingle_words, max_distance).groupBy(
        "key"
    )
    target_counts = target_counts.agg(
        F.count("*").alias("n_rows"), keep_count.alias("copies")
    )
    return resample_by_key(docs, row_key("text"), target_counts)
