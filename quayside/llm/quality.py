"""Rule-based quality filtering for documents and their hosts.

Rule failures are counted per host. A beta prior, estimated from all hosts, shrinks each host's
failure rate so that a host isn't rejected based on only a few documents. Only built-in functions
are used, and the texts are read once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import bound, make_struct, total
from quayside.llm.tables import WORD, materialise
from quayside.plans.lookup import Lookup

SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 3

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two reject a document; the first four count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_duplicate_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once, comparing n-grams by hash."""

    def hash_ngram(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return make_struct(hashed=ngram_hash, start=start)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.hashed.isin(
                F.get(sorted_ngrams, i - 1).hashed, F.get(sorted_ngrams, i + 1).hashed
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return total(F.transform(starts, count_newly_covered))

    ngrams = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), hash_ngram)
    count = bound(
        bound(F.sort_array(ngrams), find_duplicate_starts), count_covered_words
    )
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the counts used by the quality rules. Null text is treated as empty."""
    text = F.coalesce(text, F.lit(""))

    def build_metrics(parts: Column) -> Column:
        counts = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_lines": F.size(parts.lines),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
        }
        return make_struct(
            **{name: count.cast("long") for name, count in counts.items()}
        )

    words = F.regexp_extract_all(text, F.lit(WORD), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bound(make_struct(words=words, lines=lines), build_metrics)


def fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) from per-host failure counts.

    ``hosts`` must have ``n_failed`` and ``n_docs``. The strength is estimated by the method of
    moments from the overdispersion of the failure rates. If it can't be estimated, the minimum
    strength is used.
    """
    n = F.col("n_docs").cast("double")
    failed = F.col("n_failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_docs, weighted_sq_rates = hosts.agg(
        F.count("*"), F.sum(n), F.sum(failed), F.sum(n * n), F.sum(failed * failed / n)
    ).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
        return mean, min_strength
    chi_square = (weighted_sq_rates - n_docs * mean**2) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - sum_sq_docs / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, round(min(max(strength, min_strength), max_strength), 6)


def evaluate_hosts(df: DataFrame, max_failure_rate: float) -> DataFrame:
    """Compute each host's smoothed failure rate and rejection flag.

    ``df`` must have ``host`` and ``any_failed``. A host is rejected only if both its smoothed and
    observed rates exceed the limit, so a high corpus-wide failure rate alone never rejects a host.
    """
    hosts = df.filter("host IS NOT NULL").groupBy("host")
    hosts = hosts.agg(
        F.count("*").alias("n_docs"), F.count_if("any_failed").alias("n_failed")
    )
    mean, strength = fit_beta_prior(hosts)
    n, failed = F.col("n_docs"), F.col("n_failed")
    smoothed = (failed + mean * strength) / (n + strength)
    rejected = F.least(smoothed, failed / n) > max_failure_rate
    return hosts.select(
        "host", smoothed.alias("host_failure_rate"), rejected.alias("host_rejected")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    *,
    host: Column | str = "source",
) -> DataFrame:
    """Return ``doc_id``, ``host``, the text metrics, the host's result and ``kept`` for every row.

    ``host`` may be any expression, such as the host of a URL. A row is kept unless it is too short
    or repetitive (``base_failed``) or its host is rejected. Null and empty texts are too short.
    Rows with a null host have no host failure rate and are evaluated individually. Duplicate rows
    are counted separately.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = docs.select(
        "doc_id",
        host.cast("string").alias("host"),
        F.inline(F.array(compute_text_metrics(F.col("text")))),
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    excess_symbols = (
        100 * F.col("n_symbols") > rules.max_symbols_per_100_words * n_words
    )
    excess_dup_lines = 100 * F.col(
        "n_dup_lines"
    ) > rules.max_duplicate_line_percent * F.col("n_lines")
    base_failed = (n_words < rules.min_words) | is_repetitive
    df = materialise(metrics).withColumns(
        {
            "base_failed": base_failed,
            "any_failed": base_failed | excess_symbols | excess_dup_lines,
        }
    )
    host_lookup = Lookup(evaluate_hosts(df, rules.max_host_failure_rate), "host")
    joined = host_lookup.left_join(df, spread_by=F.col("doc_id")).fillna(
        {"host_rejected": False}
    )
    is_kept = ~F.col("base_failed") & ~F.col("host_rejected")
    return joined.select(
        *df.columns, "host_failure_rate", "host_rejected", is_kept.alias("kept")
    )
