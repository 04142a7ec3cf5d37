"""Information-theoretic sanitisation of personal data.

Masking an identifier is not enough if it can be inferred from context. The protected entities are
the e-mail addresses, IP addresses, card numbers and phone numbers in the corpus. A term discloses
the fraction PMI(entity; term) / IC(entity) of an entity's information: 0 if they are independent,
and 1 if the term only occurs with that entity. Both are estimated from counts of distinct texts
over the whole corpus, and a term co-occurs with an entity if it appears anywhere in the same text.
In a document that mentions the entity, a term above the disclosure threshold is generalised to a
prefix, or redacted if the prefix also exceeds the threshold.

Only built-in functions are used. Counts are aggregated before the shuffle, and joins distribute
the rows of a frequent entity or term across all tasks to avoid skew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import bound, make_struct
from quayside.llm.identifiers import (
    KINDS,
    extract_identifiers,
    find_matches,
    replace_spans,
)
from quayside.llm.tables import (
    NARROW_ROW_BYTES,
    ScratchSpace,
    join_materialised,
    materialise,
    resample_by_key,
)
from quayside.plans.fences import with_columns_once
from quayside.plans.skew import HotKeys

TERM_PATTERN = r"\p{L}+"
TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term reveals an entity.

    Every entity is scored, even if only one text mentions it. To limit false positives, each term
    gets a pseudocount of ``smoothing`` extra texts, which mention the entity at its base rate.
    """

    max_disclosure: float = 0.9
    smoothing: float = 1 / 3
    stem_letters: int = 3


def _text_key() -> Column:
    return F.xxhash64("text", F.isnull("text")).alias("key")


def _stem(term: Column, policy: DisclosurePolicy) -> Column:
    return F.concat(F.substring(term, 1, policy.stem_letters), F.lit("*"))


def _extract_terms(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return one (``key``, ``term``) row per distinct term in each text, including stems."""

    def with_stems(terms: Column) -> Column:
        return F.array_union(
            terms, F.transform(terms, lambda term: _stem(term, policy))
        )

    raw_terms = F.array_distinct(F.regexp_extract_all("text", F.lit(TERM_PATTERN), 0))
    terms = bound(F.transform(raw_terms, lambda term: F.lower(term)), with_stems)
    return texts.select("key", F.explode(terms).alias("term"))


def _with_entities(texts: DataFrame) -> DataFrame:
    """Return the distinct texts that contain an identifier, with their ``entities``."""
    annotated = with_columns_once(
        texts, entities=F.array_distinct(extract_identifiers(F.col("text")).entity)
    )
    return annotated.filter(F.size("entities") > 0).dropDuplicates(["key"])


def _extract_mentions(pii_texts: DataFrame) -> DataFrame:
    """Return one (``key``, ``entity``) row per entity in each text, with its count ``n_entity``.

    Entities mentioned in exactly the same texts are revealed by the same terms, so they share one
    id. For a text that lists many addresses, this avoids a cross product of addresses and terms.
    """
    mentions = pii_texts.select("key", F.explode("entities").alias("name"))
    entities = mentions.groupBy("name").agg(
        F.bit_xor("key").alias("entity"), F.count("*").alias("n_entity")
    )
    joined = HotKeys(mentions, "name").join(mentions, entities, spread_by=F.col("key"))
    return joined.drop("name").distinct()


def _is_disclosure(n_both: Column, n_texts: int, policy: DisclosurePolicy) -> Column:
    """Check whether a term exceeds the disclosure threshold for an entity.

    The term occurs in ``n_term`` texts, the entity in ``n_entity``, and both in ``n_both``.
    """
    prior = F.col("n_entity") / n_texts
    posterior = (n_both + policy.smoothing * prior) / (
        F.col("n_term") + policy.smoothing
    )
    return F.try_divide(F.log(posterior / prior), -F.log(prior)) > policy.max_disclosure


def _find_candidate_pairs(
    pii_texts: DataFrame,
    deduped: DataFrame,
    n_texts: int,
    policy: DisclosurePolicy,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return each text's ``key`` with its (``entity``, ``term``) pairs and their frequencies.

    A pair is pruned only if it stays within the threshold at its maximum possible co-occurrence.
    """
    doc_freqs = (
        _extract_terms(deduped, policy)
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    terms = scratch.store(_extract_terms(pii_texts, policy))
    joined = HotKeys(terms, "term").join(
        terms, doc_freqs.hint("merge"), spread_by=F.col("key")
    )
    pairs = joined.join(scratch.store(_extract_mentions(pii_texts)), "key")
    return pairs.filter(_is_disclosure(F.least("n_entity", "n_term"), n_texts, policy))


def _find_revealing_terms(
    candidates: DataFrame, n_texts: int, policy: DisclosurePolicy, scratch: ScratchSpace
) -> DataFrame:
    """Return ``entity``, ``term`` and ``replacement`` for pairs above the disclosure threshold."""
    cooccurrences = candidates.groupBy("entity", "term", "n_entity", "n_term").count()
    is_revealing = _is_disclosure(F.col("count"), n_texts, policy)
    revealing = scratch.store(
        cooccurrences.filter(is_revealing).select("entity", "term")
    )
    is_stem = F.col("term").endswith("*")
    unsafe_stems = (
        revealing.filter(is_stem)
        .toDF("entity", "stem")
        .withColumn("tells", F.lit(True))
    )
    terms = revealing.filter(~is_stem).withColumn("stem", _stem(F.col("term"), policy))
    can_shorten = F.isnull("tells") & (F.length("term") > policy.stem_letters)
    return terms.join(unsafe_stems, ["entity", "stem"], "left").select(
        "entity",
        "term",
        F.when(can_shorten, F.col("stem"))
        .otherwise(REDACTION_MARKER)
        .alias("replacement"),
    )


def _build_replacement_maps(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Build a term-to-replacement map for each text that contains revealing terms."""
    texts = docs.select(_text_key(), "text")
    with ScratchSpace() as scratch:
        key_counts = scratch.store(
            texts.groupBy("key").agg(F.count("*").alias("n_rows"))
        )
        n_texts = key_counts.count()
        deduped = resample_by_key(
            texts, F.col("key"), key_counts.withColumn("copies", F.lit(1))
        )
        pii_texts = scratch.store(_with_entities(texts))
        candidates = scratch.store(
            _find_candidate_pairs(pii_texts, deduped, n_texts, policy, scratch)
        )
        revealing = scratch.store(
            _find_revealing_terms(candidates, n_texts, policy, scratch)
        )
        row_bytes = F.octet_length(F.concat("term", "replacement")) + NARROW_ROW_BYTES
        strictest_replacement = F.max_by(
            "replacement", F.col("replacement") == REDACTION_MARKER
        )
        entries = F.collect_list(F.struct("term", "replacement"))
        return materialise(
            join_materialised(
                candidates, revealing, "entity", "term", row_bytes=row_bytes
            )
            .groupBy("key", "term")
            .agg(strictest_replacement.alias("replacement"))
            .groupBy("key")
            .agg(F.map_from_entries(entries).alias("replacements"))
        )


def _with_spans(docs: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return each ``row`` as a struct with its ``doc_id``, ``text`` and ``spans`` to replace."""

    def make_span(match: Column, kind: Column, replacement: Column) -> Column:
        order = F.array_position(F.lit([*KINDS, TERM_KIND]), kind)
        return make_struct(
            start=match.start,
            order=order,
            end=match.end,
            kind=kind,
            replacement=replacement,
        )

    def mask_identifier(pii: Column) -> Column:
        return make_span(
            pii.match, pii.kind, F.concat(F.lit("["), F.upper(pii.kind), F.lit("]"))
        )

    def generalise_term(match: Column) -> Column:
        return make_span(
            match,
            F.lit(TERM_KIND),
            F.try_element_at(replacements, F.lower(match.value)),
        )

    text = F.col("text")
    replacements = F.col("replacements")
    term_spans = F.transform(find_matches(text, TERM_PATTERN), generalise_term)
    revealing_spans = F.filter(term_spans, lambda span: span.replacement.isNotNull())
    spans = F.concat(
        F.transform(extract_identifiers(text), mask_identifier),
        F.when(replacements.isNotNull(), revealing_spans).otherwise(F.array()),
    )
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("order")
    )
    df = docs.select(F.struct("*").alias("row"), "doc_id", "text", _text_key())
    overhead = NARROW_ROW_BYTES * (1 + F.size(replacements))
    row_bytes = F.octet_length(replacements.cast("string")) + overhead
    df = join_materialised(
        df,
        _build_replacement_maps(docs, policy),
        "key",
        how="left",
        row_bytes=row_bytes,
    )
    return with_columns_once(df, spans=sorted_spans)


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, ``spans`` and the ``sanitised`` text for every row, including duplicates.

    A span has ``start``, ``end`` (in code points, end exclusive), ``kind`` and ``replacement``.
    Spans with the same start follow the order of ``KINDS``, with terms last. Every occurrence of a
    revealing term in the document is replaced. A document without an identifier has no spans and
    its text is unchanged, even if null or empty.
    """
    sanitised = replace_spans(F.col("text"), F.col("spans"))
    return _with_spans(docs, policy).select(
        "doc_id", "spans", sanitised.alias("sanitised")
    )


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return all rows and columns, with ``text`` sanitised as in ``find_personal_data``."""
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = replace_spans(F.col("text"), F.col("spans"))
    return _with_spans(docs, policy).select(
        *(col.alias(name) for name, col in columns.items())
    )
