import random
import struct
import zlib
from bisect import bisect_left, insort
from collections import Counter

import pytest
from tokenizers import Tokenizer

from quayside.errors import InvalidConfiguration
from quayside.llm import queries
from quayside.llm.packing import assemble_sequences, pack_best_fit
from quayside.llm.tokens import tokenize_into_pieces
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, collect_dicts

PIECES_SCHEMA = "doc_id long, piece int, length long"


def reference_pieces(tokenizer_path, docs, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text, *_ in docs:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), struct.pack(
                f"<{len(chunk)}I", *chunk
            )


def count_best_fit_bins(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


def assert_well_packed(rows, capacity):
    seq_lengths = Counter()
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(seq_lengths) == [*range(len(seq_lengths))]
        and max(seq_lengths.values()) <= capacity
    )
    assert len(seq_lengths) <= 1.005 * count_best_fit_bins(
        [row["length"] for row in rows], capacity
    )


def test_duplicate_lengths_pack_as_tightly_as_sequential_best_fit(spark):
    lengths = [
        *random.Random(1).choices(range(1, 601), k=4000),
        *[300] * 2000,
        *[1] * 3000,
        600,
    ]
    pieces_df = make_df(
        spark,
        PIECES_SCHEMA,
        [(n % 5000, 0, length) for n, length in enumerate(lengths)],
    )
    rows = collect_dicts(
        pack_best_fit(
            pieces_df.selectExpr("*", "'own' AS offset", "'own' AS rank"), 600
        )
    )
    assert Counter(row["length"] for row in rows if row["rank"] == "own") == Counter(
        lengths
    )
    assert_well_packed(rows, 600)


@pytest.mark.parametrize("by_word", [False, True])
def test_token_ids_match_reference_tokenizer_on_random_unicode(
    spark, tokenizer_dir, by_word
):
    chars = [*map(chr, range(0x260)), *" \n" * 60, *"aA.'s\u0301Σ" * 20, "中", "😀"]
    rows = [(n, "".join(random.Random(n).choices(chars, k=300))) for n in range(500)]
    path = f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    pieces_df = tokenize_into_pieces(
        documents(spark, rows), path, max_tokens=99, end_id=0, by_word=by_word
    )
    assert to_multiset(pieces_df) == to_multiset(reference_pieces(path, rows, 99))


def test_edge_case_docs_round_trip_through_packed_sequences(odd_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    expected = [*reference_pieces(path, EDGE_CASE_ROWS, 512)]
    pieces_df = tokenize_into_pieces(
        odd_docs, path, max_tokens=512, end_id=0, by_word=True
    )
    assert to_multiset(pieces_df) == to_multiset(expected)
    unpacked = []
    for sequence in collect_dicts(assemble_sequences(pack_best_fit(pieces_df, 512))):
        remaining_bytes = sequence["ids"]
        for doc_id, length in zip(sequence["doc_ids"], sequence["lengths"]):
            unpacked.append((doc_id, remaining_bytes[: 4 * length]))
            remaining_bytes = remaining_bytes[4 * length :]
    assert to_multiset(unpacked) == to_multiset(
        (piece[0], piece[-1]) for piece in expected
    )


def test_handles_empty_input_and_rejects_invalid_lengths_and_tokenizer(
    spark, no_docs, tokenizer_dir
):
    assert pack_best_fit(make_df(spark, PIECES_SCHEMA, []), 1).isEmpty()
    with pytest.raises(InvalidConfiguration):
        pack_best_fit(make_df(spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, None)]), 8)
    space_preserving_bpe_path = f"{tokenizer_dir}/byte_bpe_50k.json"
    with pytest.raises(InvalidConfiguration):
        tokenize_into_pieces(
            no_docs, space_preserving_bpe_path, max_tokens=8, end_id=0, by_word=True
        )


def test_sample_docs_are_tokenized_exactly_and_packed(
    spark, sample_dir, sample_docs, tokenizer_dir
):
    rows = collect_dicts(queries.packed_pieces(spark, sample_dir))
    docs = [(doc_id, doc["text"]) for doc_id, doc in sample_docs.items()]
    expected = reference_pieces(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}", docs, 2048)
    assert to_multiset([*row.values()][:5] for row in rows) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert_well_packed(rows, 2048)
