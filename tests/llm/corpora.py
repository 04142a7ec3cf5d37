"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = "row key size count score spans rank first copies fingerprint verdict host a.b".split()

SYLLABLES = {
    "en": "the and ing er tion st wh ea ou ly".split(),
    "de": "sch ein ung ver ach keit ü pf tz ö".split(),
    "fr": "eau que ment é è oi aux elle ç ier".split(),
}


def generate_text(
    n_words: int, seed: object, lang: str = "en", words_per_line: int = 12
) -> str:
    """Generate lines of synthetic words from a language's syllables."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    ]
    lines = (
        words[start : start + words_per_line]
        for start in range(0, n_words, words_per_line)
    )
    return "\n".join(map(" ".join, lines))


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# doc_id, text, lang, source
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "a"),
    (3, " \t\n\x0b\r ", "en", "a"),
    (4, "12 + 34", None, "b"),
    (5, generate_text(80, 5), "en", "a"),
    (5, generate_text(80, 5), "en", "a"),
    (6, generate_text(70, 6, "de"), "de", None),
    (6, generate_text(90, 7, "fr"), "fr", "b"),
    (None, generate_text(60, 8), "en", "b"),
    (None, generate_text(60, 9), "en", "b"),
    (-7, "😀 İstanbul ǅ \x00 ÄÖ é ONE", "en", "é"),
    (2**62 + 1, generate_text(60_000, 10), "en", "a"),
    (9, "x" * 50_000, None, "a"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples; the last two default to null."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return make_df(
        spark, "doc_id long, text string, lang string, source string", padded_rows
    )


def with_clashing_columns(docs_df: DataFrame) -> DataFrame:
    return docs_df.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CLASHING_COLUMNS)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_rows_by_doc_id(data_dir: str, table_name: str) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    }
