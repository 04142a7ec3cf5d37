"""Tokenize documents and split their token ids into pieces of bounded length."""

from __future__ import annotations

import re
import string
import struct
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.errors import InvalidConfiguration
from quayside.llm.tasks import make_chunk_udf

ID_BYTES = 4

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_LENGTH = 32
_SPACING_PROBE = " Two  words,\tit's\n\n42 Été! "
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _TextEncoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> list[bytes]:
        return [self._encode_text(text) for text in texts.to_pylist()]

    def _encode_text(self, text: str) -> bytes:
        # This setting is lost when the tokenizer is serialised for the executors.
        self._tokenizer.encode_special_tokens = True
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)


class _WordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` while encoding each distinct word only once.

    Normalisation and pre-tokenization take longer than the model itself. The encoder therefore
    precomputes how the tokenizer normalises each Latin letter and which punctuation it splits off,
    and passes words made up of only those characters directly to the model.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._memo: dict[str, bytes] = {}
        normalised_letters = (
            (letter, "".join(self._split(letter))) for letter in _LATIN_LETTERS
        )
        self._spelling = {
            ord(letter): normalised
            for letter, normalised in normalised_letters
            if self._split(f"a{letter}a") == [f"a{normalised}a"]
        }
        letters = "".join(map(chr, self._spelling))
        punct = "".join(
            char for char in string.punctuation if self._split(f"a{char}")[0] == "a"
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        use_fast_path = (
            letters and punct and all(token.special for token in added_tokens)
        )
        self._plain_word = (
            re.compile(f"([{letters}]+)([{re.escape(punct)}]*)")
            if use_fast_path
            else None
        )

        probe_ids = b"".join(map(self._encode_word, _SPACING_PROBE.split()))
        if probe_ids != self._encode_text(_SPACING_PROBE):
            raise InvalidConfiguration(
                "by_word needs a tokenizer that drops white space"
            )

    def encode(self, texts: pa.Array) -> list[bytes]:
        if len(self._memo) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            for word in [*islice(self._memo, _MAX_CACHED_WORDS * 3 // 4, None)]:
                del self._memo[word]
        words = pc.ascii_split_whitespace(texts)
        dict_encoded = words.flatten().dictionary_encode()
        get_cached = self._memo.get
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = pa.array(
            [get_cached(word) or self._encode_word(word) for word in distinct],
            pa.binary(),
        )
        ids_by_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_by_text, b"").to_pylist()

    def _encode_word(self, word: str) -> bytes:
        if word_match := self._plain_word and self._plain_word.fullmatch(word):
            letters, punct = word_match.groups()
            tokens = self._tokenizer.model.tokenize(letters.translate(self._spelling))
            ids = _pack_ids([token.id for token in tokens])
            if punct:
                ids += self._memo.get(punct) or self._encode_word(punct)
        else:
            ids = self._encode_text(word)
        if len(word) <= _MAX_CACHED_LENGTH:
            self._memo[word] = ids
        return ids

    def _split(self, text: str) -> list[str]:
        """Normalise and pre-tokenize a text into the parts passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        splitter = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [text]
            if splitter is None
            else [part for part, _ in splitter.pre_tokenize_str(text)]
        )


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each tokenized piece.

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one piece of
    length 1. Only documents over ``max_tokens`` are split, into full pieces and a remainder.
    ``ids`` holds little-endian unsigned 32-bit integers. Special token strings in the input are
    encoded as ordinary text.

    ``by_word`` encodes each distinct word once, which is several times faster. It requires a
    tokenizer that splits on whitespace and discards it.
    """
    encoder = (_WordEncoder if by_word else _TextEncoder)(tokenizer_file)
    end_token = _pack_ids([end_id])
    piece_bytes = max_tokens * ID_BYTES

    def encode_and_split(texts: pa.Array) -> list[list[bytes]]:
        encoded = (ids + end_token for ids in encoder.encode(texts))
        return [
            [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
            for ids in encoded
        ]

    tokenize_udf = make_chunk_udf(docs.sparkSession, encode_and_split, "array<binary>")
    pieces = docs.select(
        "doc_id", F.posexplode(tokenize_udf(F.col("text"))).alias("piece", "ids")
    )
    return pieces.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * max_tokens).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "ids",
    )
