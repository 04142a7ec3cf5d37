"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their
input columns, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.languages import filter_by_language, train_language_model
from quayside.llm.mixing import assign_cyclic_weights, mix_sources
from quayside.llm.packing import pack_best_fit
from quayside.llm.queries import (
    MIX_PARAMS,
    NEAR_DUPLICATE_PARAMS,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    tokenize_with_checksums,
)
from quayside.llm.sanitisation import sanitise
from quayside.llm.simhash import drop_near_duplicates
from quayside.llm.tables import ScratchSpace, materialise
from quayside.queries.workspace import source


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or aren't mostly in the corpus's languages."""
    return filter_by_language(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id per group."""
    return drop_near_duplicates(docs, **NEAR_DUPLICATE_PARAMS)


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask PII and the terms that reveal it, keeping all rows and updating ``n_chars``."""
    sanitised_df = sanitise(docs)
    if "n_chars" not in docs.columns:
        return sanitised_df
    return sanitised_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row 0, 1 or 2 times so that every source, including null, meets its target."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), **MIX_PARAMS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into sequences; a document sampled twice is packed twice.

    Chunks carry the ``ids`` of their sanitised text, so ``assemble_sequences`` needs no other input.
    """
    return pack_best_fit(tokenize_with_checksums(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("pii", remove_personal_data),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, staging Parquet on shared storage in between."""
    docs = source(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace() as scratch:
        for stage in upstream_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialise(final_stage(spark, docs, sf_dir))
