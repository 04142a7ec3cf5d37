"""Jobs that convert between table types and quarantine the rows that fail conversion.

For targets partitioned by name, the input supplies partition names in ``pri_part`` and
``sub_part``. A quarantine table has the same named partition levels as its main table, or fewer.
Every job fully overwrites its targets, so it is safe to rerun.

Valid and invalid rows are computed separately from the input. At scale, reading it twice is
cheaper than persisting the entire converted dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.catalog.table import Table
from quayside.functions.delimited import is_text_file_safe
from quayside.functions.line_format import GOOD, STATUS_COLUMN, LineFormat
from quayside.functions.wire_format import WireField, decode_records, encode_record
from quayside.parallel import run_concurrently
from quayside.sources.addresses import store_frame
from quayside.sources.frames import save_frame
from quayside.sources.names import declare_names
from quayside.sources.records import PAYLOAD
from quayside.sources.rows import LINE


def lines_to_typed(
    lines: DataFrame, line_format: LineFormat, typed_table: Table, quarantine: Table
) -> None:
    """Parse delimited lines into a typed table, quarantining failures with ``status`` and ``line``."""
    parsed_df = line_format.parse(lines, LINE)
    is_valid = F.col(STATUS_COLUMN) == GOOD
    _overwrite_table_and_quarantine(
        lines,
        parsed_df.filter(is_valid),
        typed_table,
        parsed_df.filter(~is_valid),
        quarantine,
    )


def typed_to_lines(
    rows: DataFrame, line_format: LineFormat, row_table: Table, quarantine: Table
) -> None:
    """Export rows as delimited lines. Rows containing the delimiter are quarantined unchanged."""
    has_delimiter = line_format.holds_delimiter()
    lines = rows.filter(~has_delimiter).withColumn(LINE, line_format.line())
    _overwrite_table_and_quarantine(
        rows, lines, row_table, rows.filter(has_delimiter), quarantine
    )


def lines_to_text_files(lines: DataFrame, path: str, quarantine: Table) -> None:
    """Export lines as text files for external tools, quarantining unsafe lines in a row table."""
    is_valid = is_text_file_safe(F.col(LINE))
    declare_names(lines, quarantine)
    export = partial(
        store_frame, lines.filter(is_valid).select(LINE), path, file_format="text"
    )
    run_concurrently(
        lines.sparkSession,
        [export, partial(_replace, lines.filter(~is_valid), quarantine)],
    )


def records_to_typed(
    records: DataFrame,
    fields: Sequence[WireField],
    typed_table: Table,
    quarantine: Table,
) -> None:
    """Deserialize records into a typed table, quarantining corrupt ones in a record table."""
    valid_df = decode_records(records, PAYLOAD, fields).filter("is_good")
    # Only string values can invalidate a record, so skip other fields when finding corrupt ones.
    string_fields = [field for field in fields if field.type == "string"]
    invalid_df = decode_records(records, PAYLOAD, string_fields).filter("NOT is_good")
    _overwrite_table_and_quarantine(
        records, valid_df, typed_table, invalid_df, quarantine
    )


def typed_to_records(
    rows: DataFrame, fields: Sequence[WireField], record_table: Table
) -> None:
    """Serialize rows into a record table."""
    declared = declare_names(rows, record_table)
    _replace(
        rows.withColumn(PAYLOAD, encode_record(fields)),
        record_table,
        declared.is_scattered,
    )


def _overwrite_table_and_quarantine(
    source_df: DataFrame,
    valid_df: DataFrame,
    table: Table,
    invalid_df: DataFrame,
    quarantine: Table,
) -> None:
    """Overwrite both tables. Partition names come from the source to avoid an extra conversion."""
    declared = declare_names(source_df, table)
    depth = len(quarantine.description.levels)
    quarantine.declare(
        *(p for p in declared.partitions if p.level < depth), if_missing=True
    )
    jobs = [
        partial(_replace, valid_df, table, declared.is_scattered),
        partial(_replace, invalid_df, quarantine),
    ]
    run_concurrently(source_df.sparkSession, jobs)


def _replace(rows: DataFrame, table: Table, gather: bool = True) -> None:
    name_columns = [
        column for column in table.description.name_columns if column in rows.columns
    ]
    save_frame(rows.select(*table.schema.names, *name_columns), table, gather=gather)
