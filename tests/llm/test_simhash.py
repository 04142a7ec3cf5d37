import random
import re
from itertools import combinations

import pytest
import xxhash

from quayside.llm import queries
from quayside.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
    simhash,
)
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, split_into_words


def reference_simhash(text):
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [
        sum(shingle_hash >> bit & 1 for shingle_hash in hashes) for bit in range(64)
    ]
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(hashes))


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference():
    for text in [
        "One",
        "a b c",
        "a B c d e",
        *(row[1] or "" for row in EDGE_CASE_ROWS),
    ]:
        assert simhash(text, 4) % 2**64 == reference_simhash(text)
    assert simhash("same " * 140_000, 4) == simhash("same " * 4, 4)


@pytest.mark.parametrize(
    ("distance", "max_variants"), [(4, 10**7), (3, 20_000), (1, 1)]
)
def test_edges_yield_same_components_as_all_pairs_search(spark, distance, max_variants):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(20 * distance):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(0, distance + 2))
            )
            fingerprints.add(((centre ^ flip_mask) + 2**63) % 2**64 - 2**63)
    edges = find_near_duplicate_edges(
        make_df(spark, "fingerprint long", fingerprints), distance, max_variants
    ).collect()
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert near_pairs and reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_deduplicates_edge_case_rows_to_one_per_group(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        row for row in to_multiset(odd_docs) if row[0] not in (2, 3)
    )


def test_near_duplicate_groups_handles_empty_input(no_docs):
    assert near_duplicate_groups(no_docs).isEmpty()


def test_sample_groups_match_reference(spark, sample_dir, sample_docs):
    fingerprints = {
        doc_id: reference_simhash(doc["text"]) for doc_id, doc in sample_docs.items()
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4
    ]
    component_ids = reference_connected_components(fingerprints, near_pairs)
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    )
