"""Queries that show the per-row results of joining fields, encoding values and decoding bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.delimited import count_fields, join_fields, join_status
from quayside.functions.text import decode_utf8, encode_utf8, is_utf8
from quayside.queries.workspace import source
from quayside.sources.rows import FIELDS

JOINED_FIELDS_SQL = """
SELECT row_id,
       CASE WHEN field_values IS NULL OR list_count(field_values) < len(field_values) THEN 'refused'
            WHEN field_values = [] OR len([1 FOR f IN field_values IF contains(f, chr(1))]) > 0
                THEN 'lossy'
            ELSE 'ok' END AS status,
       CASE WHEN status <> 'refused'
            THEN coalesce(list_aggregate(field_values, 'string_agg', chr(1)), '') END AS line,
       len(string_split(line, chr(1))) AS n_fields_back
FROM field_rows
"""


def joined_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build delimited lines, flagging rows that would be rejected on save or not round-trip."""
    fields = F.col(FIELDS)
    return (
        source(spark, data_dir, "field_rows")
        .select(
            "row_id",
            join_status(fields).alias("status"),
            join_fields(fields).alias("line"),
        )
        .withColumn("n_fields_back", count_fields("line"))
    )


ENCODED_VALUES_SQL = """
SELECT record_id, hex(encode(coalesce(COLUMNS('_hex$'), 'None')))
FROM (
    SELECT record_id, account_id::VARCHAR AS account_hex, amount::VARCHAR AS amount_hex,
           CASE is_test WHEN true THEN 'True' WHEN false THEN 'False' END AS flag_hex,
           replace(strftime(event_time, '%x %X.%f'), '.000000', '') AS time_hex,
           note AS note_hex, duration_s::VARCHAR AS duration_hex
    FROM activity_log
)
"""


def encoded_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, as hex, the text payloads sent for numbers, booleans, timestamps, text and nulls."""
    activity_df = source(spark, data_dir, "activity_log")
    columns_by_alias = {
        "account_hex": "account_id",
        "amount_hex": "amount",
        "flag_hex": "is_test",
        "time_hex": "event_time",
        "note_hex": "note",
        "duration_hex": "duration_s",
    }
    return activity_df.select(
        "record_id",
        *(
            F.hex(
                encode_utf8(F.col(column), activity_df.schema[column].dataType)
            ).alias(alias)
            for alias, column in columns_by_alias.items()
        ),
    )


DECODED_BODIES_SQL = """
SELECT seq, text IS NOT NULL AS is_valid, text AS body_text, length(text) AS n_chars,
       hex(body) AS raw_hex
FROM (SELECT seq, body, try(decode(body)) AS text FROM bus_messages)
"""


def decoded_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message body as text and as hex. The text is null for invalid UTF-8."""
    body = F.col("body")
    return source(spark, data_dir, "bus_messages").select(
        "seq",
        is_utf8(body).alias("is_valid"),
        decode_utf8(body).alias("body_text"),
        F.length(decode_utf8(body)).cast("bigint").alias("n_chars"),
        F.hex(body).alias("raw_hex"),
    )
