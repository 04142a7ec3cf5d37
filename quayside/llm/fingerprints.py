"""Subtractable document fingerprints: invertible Bloom lookup table (IBLT) sketches of paragraphs.

Each paragraph digest is inserted into three cells, each of which stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels the shared paragraphs. The
difference is decoded by peeling: a digest is recovered from a pure cell (one holding a single
digest) and removed, which may make other cells pure, until the sketch is empty. If peeling fails,
both sketches are rebuilt at four times the width.

Sketches are sparse arrays of non-empty cells, so a wide one costs no more than a narrow one. All
computation is per row and uses built-in functions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.arrays import bound, make_struct
from quayside.llm.tables import WORD
from quayside.plans.fences import with_columns_once

BASE_WIDTH = 16

_SUBTABLES = 3
_WIDTHS = [BASE_WIDTH * 4**attempt for attempt in range(16)]
_PEELING_ROUNDS = 24


def paragraph_digests(text: Column) -> Column:
    """Return a positive 62-bit digest per distinct line containing a word (none for null text)."""
    lines = F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD)
    )
    hashes = F.transform(
        lines, lambda line: F.shiftrightunsigned(F.xxhash64(line), 2) + 1
    )
    return F.array_distinct(hashes)


def _build_cells(digests: Column, width: Column | int) -> Column:
    """Build one cell per digest and subtable. A negated digest represents a deletion."""
    width = F.lit(width).cast("long")

    def build_digest_cells(signed_digest: Column) -> Column:
        digest = F.abs(signed_digest)
        fields = {
            "n": F.signum(signed_digest).cast("int"),
            "digests": digest,
            "checks": F.hash(digest),
        }
        indices = (
            F.pmod(F.xxhash64(digest, width + subtable), width) + subtable * width
            for subtable in range(_SUBTABLES)
        )
        return F.array(*(make_struct(place=index, **fields) for index in indices))

    return F.flatten(F.transform(digests, build_digest_cells))


def _merge_cells(entries: Column) -> Column:
    """Merge cells that share an index and return them sorted, dropping any that cancel out."""

    def add(cell: Column, other: Column) -> Column:
        return make_struct(
            place=cell.place,
            n=cell.n + other.n,
            digests=cell.digests.bitwiseXOR(other.digests),
            checks=cell.checks.bitwiseXOR(other.checks),
        )

    def merge_by_index(ordered: Column) -> Column:
        def merge_run(start: Column, end: Column) -> Column:
            tail_indices = F.sequence(start + 1, end - 1)
            merged = F.aggregate(
                tail_indices, ordered[start], lambda acc, i: add(acc, ordered[i])
            )
            return F.when(end == start + 1, ordered[start]).when(
                end.isNotNull(), merged
            )

        boundaries = F.filter(
            F.sequence(F.lit(0), F.size(ordered)),
            lambda i: ~F.get(ordered, i).place.eqNullSafe(F.get(ordered, i - 1).place),
        )
        return bound(
            boundaries,
            lambda starts: F.transform(
                starts, lambda start, i: merge_run(start, F.get(starts, i + 1))
            ),
        )

    cells = bound(F.sort_array(entries), merge_by_index)
    return F.filter(
        cells, lambda cell: (cell.digests != 0) | (cell.n != 0) | (cell.checks != 0)
    )


def build_sketch(digests: Column, width: Column | int = BASE_WIDTH) -> Column:
    """Build the sketch of a set of digests, using three subtables of ``width`` cells each."""
    return _merge_cells(_build_cells(digests, width))


def format_sketch(cells: Column) -> Column:
    """Format a sketch as ``[place:count:digests:checksums,...]`` in hexadecimal."""

    def format_cell(cell: Column) -> Column:
        fields = (cell.place, cell.n, cell.digests, cell.checks.bitwiseAND(0xFFFFFFFF))
        return F.concat_ws(":", *map(F.hex, fields))

    return F.concat(
        F.lit("["), F.concat_ws(",", F.transform(cells, format_cell)), F.lit("]")
    )


def subtract_sketches(cells: Column, other_cells: Column) -> Column:
    """Subtract two sketches of equal width, giving a sketch of their symmetric difference."""
    negated = F.transform(other_cells, lambda cell: cell.withField("n", -cell.n))
    return _merge_cells(F.concat(cells, negated))


def peel_sketch(cells: Column, width: Column | int = BASE_WIDTH) -> Column:
    """Decode the digests in a difference sketch, or return null if peeling fails.

    Digests that came from the second sketch are negated.
    """

    def build_state(remaining: Column, decoded: Column) -> Column:
        def is_pure(cell: Column) -> Column:
            return (F.abs(cell.n) == 1) & (cell.checks == F.hash(cell.digests))

        def with_pure_digests(sketch: Column) -> Column:
            pure = F.transform(
                F.filter(sketch, is_pure), lambda cell: cell.n * cell.digests
            )
            return make_struct(left=sketch, pure=F.array_distinct(pure), found=decoded)

        return bound(remaining, with_pure_digests)

    def peel_once(state: Column, _: Column) -> Column:
        removals = _build_cells(F.transform(state.pure, lambda digest: -digest), width)
        remaining = _merge_cells(F.concat(state.left, removals))
        decoded = F.concat(state.found, state.pure)
        return F.when(F.size(state.pure) == 0, state).otherwise(
            build_state(remaining, decoded)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELING_ROUNDS)),
        build_state(cells, F.array().cast("array<long>")),
        peel_once,
        lambda state: F.when(F.size(state.left) == 0, state.found),
    )


def fingerprint(text: Column) -> Column:
    """Return a text's base-width sketch (``cells``) and the ``digests`` for building wider ones."""
    return bound(
        paragraph_digests(text),
        lambda digests: make_struct(digests=digests, cells=build_sketch(digests)),
    )


def difference(old: Column, new: Column) -> Column:
    """Diff two fingerprints into a struct of ``removed``, ``added``, ``likeness`` and ``width``.

    ``likeness`` is the Jaccard similarity of the two paragraph sets, or 1 if both are empty.
    """

    def try_decode(result: Column, width: Column) -> Column:
        def get_sketch(side: Column) -> Column:
            return F.when(width == BASE_WIDTH, side.cells).otherwise(
                build_sketch(side.digests, width)
            )

        sketches = F.transform(F.array(old, new), get_sketch)
        decoded = peel_sketch(
            bound(sketches, lambda pair: subtract_sketches(pair[0], pair[1])), width
        )
        return F.when(
            result.found.isNull(), make_struct(found=decoded, width=width)
        ).otherwise(result)

    def build_diff(result: Column) -> Column:
        removed = F.filter(result.found, lambda digest: digest > 0)
        added = F.transform(
            F.array_except(result.found, removed), lambda digest: -digest
        )
        n_old = F.size(old.digests)
        similarity = F.try_divide(n_old - F.size(removed), n_old + F.size(added))
        return make_struct(
            removed=F.sort_array(removed),
            added=F.sort_array(added),
            likeness=F.when(F.size(result.found) == 0, 1.0).otherwise(similarity),
            width=result.width,
        )

    initial_result = F.lit(None).cast("struct<found: array<long>, width: long>")
    return F.aggregate(
        F.lit(_WIDTHS).cast("array<long>"), initial_result, try_decode, build_diff
    )


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the text in each of ``version_cols``.

    The result has ``doc_id``, ``text`` and its formatted ``fingerprint``. Each version column
    becomes a struct of that version's ``text``, ``fingerprint`` and ``difference``. Null text is
    treated as empty. Rows are processed independently, so null or duplicate ids are allowed.
    Fingerprints are unaffected by paragraph order and duplicate paragraphs.
    """
    version_texts = F.array(*(F.col(name).cast("string") for name in version_cols))
    texts = docs.select("doc_id", "text", version_texts.alias("others"))
    fingerprinted = with_columns_once(texts, own=fingerprint(F.col("text")))

    def compare_version(text: Column) -> Column:
        return bound(
            fingerprint(text),
            lambda other: make_struct(
                text=text,
                fingerprint=format_sketch(other.cells),
                difference=difference(F.col("own"), other),
            ),
        )

    results = with_columns_once(
        fingerprinted, results=F.transform("others", compare_version)
    )
    return results.select(
        "doc_id",
        "text",
        format_sketch(F.col("own.cells")).alias("fingerprint"),
        *(F.col("results")[i].alias(name) for i, name in enumerate(version_cols)),
    )
