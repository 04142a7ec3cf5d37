"""Direct identifier (PII) detection and span replacement, using only Spark built-in functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.llm.arrays import bound, make_struct, prefix_scan, total

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
# Regex for each kind of identifier. The lookbehinds and possessive quantifiers don't change what
# matches. They keep matching linear and avoid stack overflows on long runs of letters or digits.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

_PREFILTER_PATTERN = "[0-9@]"
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BLOCK_CHARS = 1024


def find_matches(text: Column, pattern: Column | str) -> Column:
    """Return the leftmost non-overlapping matches with their code point offsets.

    Each match has ``start``, ``end``, ``value``, and the text ``before`` and ``after`` it up to the
    adjacent matches.
    """

    def with_offsets(parts: Column) -> Column:
        def build_match(ends: Column, value: Column, i: Column) -> Column:
            return make_struct(
                start=ends[i + 1] - F.length(value),
                end=ends[i + 1],
                value=value,
                before=parts.gaps[i],
                after=parts.gaps[i + 1],
            )

        lengths = F.transform(
            parts.found, lambda value, i: F.length(parts.gaps[i]) + F.length(value)
        )
        return bound(
            prefix_scan(lengths, lambda acc, length: acc + length),
            lambda ends: F.transform(
                parts.found, lambda value, i: build_match(ends, value, i)
            ),
        )

    def with_gaps(matches: Column) -> Column:
        return make_struct(
            found=matches, gaps=F.when(F.size(matches) > 0, F.split(text, pattern))
        )

    return bound(
        bound(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps), with_offsets
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        value = digit.cast("int") * (1 + i % 2)
        return F.when(value > 9, value - 9).otherwise(value)

    return total(F.transform(F.split(F.reverse(digits), ""), weight_digit)) % 10 == 0


def _normalise_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form of a matched value, or null if it fails validation for its kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n_digits = F.length(digits)
    return (
        F.when(kind == "email", F.lower(value))
        .when(
            kind == "ip",
            F.when(
                value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$"), value
            ),
        )
        .when(
            kind == "phone",
            F.when(n_digits.between(9, 15), F.concat(F.lit("+"), digits)),
        )
        .when(n_digits.between(12, 19), F.when(_passes_luhn(digits), digits))
    )


def extract_identifiers(text: Column) -> Column:
    """Extract the valid identifiers in a text as structs of ``kind``, ``entity`` and ``match``.

    Each kind is matched independently, so matches may overlap. Null text yields an empty array.
    """

    def find_candidates(kind: Column, pattern: Column) -> Column:
        return F.transform(
            find_matches(text, pattern),
            lambda match: make_struct(
                kind=kind, entity=_normalise_entity(kind, match.value), match=match
            ),
        )

    candidates = F.flatten(
        F.zip_with(F.lit([*PATTERNS]), F.lit([*PATTERNS.values()]), find_candidates)
    )
    valid = F.filter(candidates, lambda candidate: candidate.entity.isNotNull())
    return F.when(text.rlike(_PREFILTER_PATTERN), valid).otherwise(F.array())


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span (``start``, ``end``, ``replacement``) in a text.

    Spans must be sorted by start. Every character covered by a span is removed. A span fully
    covered by earlier spans emits no replacement.
    """

    def apply_replacements(parts: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # Code point indexing scans from the start, so concatenate only the blocks needed.
            first, last = (
                F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
            )
            block_text = F.concat_ws(
                "", F.slice(parts.blocks, first + 1, last - first + 1)
            )
            return F.when(
                start < end, block_text.substr(start % _BLOCK_CHARS + 1, end - start)
            )

        def render_segment(span: Column, i: Column) -> Column:
            replacement = F.when(span.end > parts.covered[i], span.replacement)
            return F.concat_ws(
                "", slice_text(parts.covered[i], span.start), replacement
            )

        suffix = slice_text(F.element_at(parts.covered, -1), F.length(text))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    parts = make_struct(
        blocks=F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0),
        covered=prefix_scan(spans.end, lambda acc, end: F.greatest(acc, end)),
    )
    return F.when(F.size(spans) > 0, bound(parts, apply_replacements)).otherwise(text)
