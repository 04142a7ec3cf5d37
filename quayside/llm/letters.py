"""Text normalisation to code point arrays, and corpus-wide character n-gram counting."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tasks import iter_chunks, limit_arrow_batch_size

SPACE = ord(" ")
# Unicode has no letters beyond its first four planes.
_LETTERS_END = 0x40000


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class LetterNormaliser:
    """Lowercases letters of any script and replaces all other characters with spaces."""

    def __init__(self):
        characters = map(chr, range(_LETTERS_END))
        self._folded = np.array(
            [ord(char.lower()[0]) if char.isalpha() else SPACE for char in characters],
            "<u4",
        )

    def fold(self, codes: np.ndarray) -> np.ndarray:
        return self._folded.take(codes, mode="clip")

    def words(self, text: str) -> np.ndarray:
        """Return the code points of a text's words, separated and surrounded by single spaces."""
        codes = self.fold(code_points(f" {text} "))
        keep_mask = codes != SPACE
        keep_mask[1:] |= keep_mask[:-1]
        keep_mask[0] = True
        return codes.compress(keep_mask)

    def word_text(self, text: str) -> str:
        return self.words(text).tobytes().decode("utf-32-le")


def count_ngrams(
    docs: DataFrame,
    group: Column,
    extract_ngrams: Callable[[str], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Count n-grams over all texts in each group, returning a matrix of the given shape.

    Group and n-gram ids must be valid row and column indices for ``shape``, which therefore bounds
    both per-task memory and the data collected to the driver.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = defaultdict(lambda: np.zeros(shape[1], np.int64))
        for batch in batches:
            for group_id in pc.unique(batch["group"]).to_pylist():
                for chunk in iter_chunks(
                    batch["text"].filter(pc.equal(batch["group"], group_id))
                ):
                    ngrams = np.concatenate(
                        [extract_ngrams(text) for text in chunk.to_pylist()]
                    )
                    counts[group_id] += np.bincount(ngrams, minlength=shape[1])
        for group_id, row in counts.items():
            ngram_ids = np.flatnonzero(row)
            yield pa.record_batch(
                {"cell": group_id * shape[1] + ngram_ids, "n": row[ngram_ids]}
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(group.alias("group"), F.col("text").cast("string"))
    partial_counts = texts.mapInArrow(count_partition, "cell long, n long")
    total_counts = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    matrix = np.zeros(shape, np.int64)
    matrix.flat[total_counts["cell"].to_numpy()] = total_counts["n"].to_numpy()
    return matrix
