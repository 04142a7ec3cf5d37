"""Read-only audit queries for catalogs and message buses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.partition_text import parse_partition_text
from quayside.operators.bus_audits import compute_consumer_lag, reconcile_mirrors
from quayside.operators.retention import find_expired_partitions
from quayside.operators.table_audits import detect_partition_drift
from quayside.queries.workspace import source

PARSED_PARTITION_TEXTS_SQL = r"""
SELECT tbl_name, part_text, len(p) = 3 AND p[1] SIMILAR TO ' *[-+]?\d{1,9} *' AS is_valid,
       CASE WHEN is_valid THEN p[1]::INT END AS part_level,
       CASE WHEN is_valid THEN p[2] END AS part_name,
       CASE WHEN is_valid THEN if(p[3] = '', [], string_split(p[3], ',')) END AS part_values
FROM (SELECT *, string_split(part_text, ':') AS p FROM partition_texts)
"""


def parsed_partition_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a catalog dump's partitions into level, name and values, flagging malformed ones."""
    return (
        source(spark, data_dir, "partition_texts")
        .withColumn("parsed", parse_partition_text(F.col("part_text")))
        .select(
            "tbl_name", "part_text", F.isnotnull("parsed").alias("is_valid"), "parsed.*"
        )
    )


PARTITIONS_PAST_RETENTION_SQL = r"""
SELECT tbl_name, split_part(part_text, ':', 2) AS part_name,
       max(TRY_CAST(split_part(part_text, ':', 3) AS DATE)) AS upper_bound
FROM partition_texts
WHERE part_text SIMILAR TO '0:[^:]+:\d{4}-\d\d-\d\d' AND split_part(part_text, ':', 3) >= '0001'
GROUP BY 1, 2
QUALIFY upper_bound <= DATE '2025-03-01'
    AND upper_bound < max(upper_bound) OVER (PARTITION BY tbl_name)
"""


def partitions_past_retention(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Find the warehouse's expired daily partitions, which cover only dates before ``cutoff``."""
    return find_expired_partitions(source(spark, data_dir, "partition_texts"), cutoff)


DECLARED_AGAINST_STORED_SQL = """
WITH lines AS (
    SELECT 'row_lines' AS tbl_name, pri_part, sub_part FROM row_lines
    UNION ALL SELECT 'binary_records', pri_part, sub_part FROM binary_records
),
stored AS (
    SELECT *, count(*) AS n_rows
    FROM (SELECT tbl_name, unnest([0, 1]) AS part_level, unnest([pri_part, sub_part]) AS part_name
          FROM lines)
    GROUP BY ALL
),
declared AS (
    SELECT DISTINCT tbl_name, part_level, part_name, true AS is_declared FROM partition_specs
    WHERE tbl_name IN ('row_lines', 'binary_records')
)
SELECT tbl_name, part_level, part_name,
       CASE WHEN n_rows IS NULL THEN 'empty' WHEN is_declared THEN 'ok'
            ELSE 'undeclared' END AS state,
       coalesce(n_rows, 0) AS n_rows
FROM declared FULL JOIN stored USING (tbl_name, part_level, part_name)
"""


def declared_against_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the row table and the record table for undeclared and empty partitions."""
    tables = {
        name: source(spark, data_dir, name) for name in ("row_lines", "binary_records")
    }
    return detect_partition_drift(source(spark, data_dir, "partition_specs"), tables)


MIRROR_FINDINGS_SQL = """
WITH copies AS (
    SELECT 'a' AS bus, msg_id, seq, body, ts FROM bus_messages WHERE topic = 'pay_log'
    UNION ALL SELECT 'b', msg_id, seq, body, ts FROM batch_messages WHERE topic = 'pay_log'
),
ids AS (
    SELECT msg_id, min(ts) AS first_ts,
           count(DISTINCT seq) FILTER (bus = 'a') AS n_attribute,
           count(DISTINCT seq) FILTER (bus = 'b') AS n_batched,
           list_sort(list(DISTINCT body) FILTER (bus = 'a'))
               <> list_sort(list(DISTINCT body) FILTER (bus = 'b')) AS differs
    FROM copies WHERE msg_id IS NOT NULL GROUP BY msg_id
)
SELECT msg_id,
       CASE WHEN n_batched = 0 THEN 'only_attribute' WHEN n_attribute = 0 THEN 'only_batched'
            WHEN differs THEN 'body_differs' END AS finding,
       n_attribute, n_batched, first_ts
FROM ids WHERE finding IS NOT NULL
"""


def mirror_findings(
    spark: SparkSession, data_dir: str, topic: str = "pay_log"
) -> DataFrame:
    """Find messages that were lost or altered while producers dual-wrote a topic to both buses."""
    attribute_df, batched_df = (
        source(spark, data_dir, name).filter(F.col("topic") == topic)
        for name in ("bus_messages", "batch_messages")
    )
    return reconcile_mirrors(attribute_df, batched_df)


UNREAD_MESSAGES_SQL = """
SELECT group_name, g.topic, count(seq) AS n_unread,
       coalesce(sum(octet_length(body)), 0)::BIGINT AS unread_bytes, min(ts) AS oldest_unread_ts
FROM receiver_configs g
LEFT JOIN bus_messages m
  ON m.topic = g.topic
 AND CASE WHEN read_until IS NOT NULL THEN ts > read_until
          WHEN from_max IS FALSE THEN true ELSE ts >= joined_at END
GROUP BY ALL
"""


def unread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each consumer group is behind its topic."""
    consumer_groups_df = source(spark, data_dir, "receiver_configs")
    return compute_consumer_lag(
        source(spark, data_dir, "bus_messages"), consumer_groups_df
    )
