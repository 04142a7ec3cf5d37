"""Queries that run each operator with production settings on a directory of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.identifiers import KINDS
from quayside.llm.languages import identify_languages, train_language_model
from quayside.llm.licences import scan_licences
from quayside.llm.mixing import assign_cyclic_weights, plan_mix
from quayside.llm.packing import pack_best_fit
from quayside.llm.quality import evaluate_quality
from quayside.llm.sanitisation import find_personal_data
from quayside.llm.sharding import assign_shards, build_group_edges
from quayside.llm.simhash import near_duplicate_groups
from quayside.llm.tables import materialise
from quayside.llm.tokens import tokenize_into_pieces
from quayside.llm.toxicity import train_toxicity_model, score_toxicity
from quayside.queries.workspace import source

SOURCE_WEIGHTS = (3, 1, 2)
MIX_PARAMS = {"budget_share": 1.5, "max_epochs": 2}
NEAR_DUPLICATE_PARAMS = {"shingle_words": 4, "max_distance": 4}
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 0
N_SHARDS = 40
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check if the CRC-32 of the id string modulo ``n_folds`` is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the mix."""
    docs = source(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind and all spans that sanitisation replaces."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return find_personal_data(source(spark, data_dir, "documents")).select(
        "doc_id",
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(filter_spans(*KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = source(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    model = train_toxicity_model(
        docs, source(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "was_restored"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify every document's language, holding out a quarter of the documents from training."""
    docs = source(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    return identify_languages(
        docs, train_language_model(docs.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        F.size("mixture").alias("n_languages"),
    )


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, and checksum their token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = tokenize_into_pieces(
        docs, path, max_tokens=SEQUENCE_TOKENS, end_id=END_ID, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece a sequence and offset using best-fit packing."""
    pieces = tokenize_with_checksums(source(spark, data_dir, "documents"))
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        source(spark, data_dir, "documents"), **NEAR_DUPLICATE_PARAMS
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions or quotes, and the positions of base phrases."""

    def format_labels(spans: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(spans.label)))

    spans = F.col("spans")
    base_spans = F.filter(spans, lambda span: span.phrase.isin(*BASE_PHRASES))
    return scan_licences(source(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans.first_word).alias("first_word"),
        F.array_max(base_spans.first_word).alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(spans).alias("labels"),
        F.coalesce(F.array_max(spans.coverage), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards balanced by bytes, co-locating identical texts where they fit."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = source(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.md5("text")).alias("digest"),
    )
    docs = materialise(docs)
    return assign_shards(
        docs.drop("digest"), build_group_edges(docs, "digest"), N_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and whether it and its source pass the quality rules."""
    return evaluate_quality(source(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "host_failure_rate",
    )
