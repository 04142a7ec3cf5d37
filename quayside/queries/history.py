"""Account history queries: point-in-time joins and SCD Type 2 validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators.history import (
    merge_snapshot,
    describe_history_table,
    join_as_of,
    list_snapshot_days,
)
from quayside.queries.layouts import create_table_by_load_day, stored_by_own_names
from quayside.queries.workspace import Workspace
from quayside.sources.frames import read_frame

_KEY, _STATE = "account_id", ("tier", "balance")

_STATES_SQL = r"""
days AS (
    SELECT DISTINCT pri_part AS snapshot_part, try_strptime(pri_part, 'p_%Y%m%d')::DATE AS day
    FROM account_snapshots WHERE pri_part SIMILAR TO 'p_\d{8}' AND day IS NOT NULL
),
states AS (
    SELECT snapshot_part, account_id, tier, balance
    FROM account_snapshots JOIN days ON pri_part = snapshot_part
    QUALIFY row_number() OVER (PARTITION BY snapshot_part, account_id
                               ORDER BY tier DESC NULLS LAST, balance DESC NULLS LAST) = 1
)
"""

ACTIVITY_WITH_ACCOUNTS_SQL = f"""
WITH {_STATES_SQL},
dated AS (
    SELECT *, (SELECT max(snapshot_part) FROM days WHERE day <= event_time::DATE) AS snapshot_part
    FROM activity_log
)
SELECT strftime(loaded_at, 'p_%Y%m%d') AS pri_part, record_id, account_id, event_time, amount,
       snapshot_part, states.account_id IS NOT NULL AS is_matched, tier, balance
FROM dated LEFT JOIN states USING (snapshot_part, account_id)
"""


def activity_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save each event enriched with account tier and balance from the snapshot as of event time."""
    workspace = Workspace(spark, data_dir)
    columns = ["record_id", _KEY, "event_time", "amount"]
    events_df = workspace.source("activity_log").select(*columns, "loaded_at")
    snapshot_table = stored_by_own_names(workspace, "account_snapshots")
    enriched_df = join_as_of(events_df, "event_time", snapshot_table, _KEY, _STATE)
    return read_frame(
        create_table_by_load_day(workspace, enriched_df, "enriched"), with_names=True
    ).select("pri_part", *columns, "snapshot_part", "is_matched", *_STATE)


ACCOUNT_HISTORY_SQL = f"""
WITH {_STATES_SQL},
numbered AS (
    SELECT *, row_number() OVER (ORDER BY day) AS n, lead(day) OVER (ORDER BY day) AS next_day
    FROM days
),
stretches AS (
    SELECT *, n - row_number() OVER (PARTITION BY account_id, tier, balance ORDER BY n) AS stretch
    FROM states JOIN numbered USING (snapshot_part)
)
SELECT account_id, min(day) AS valid_from, arg_max_null(next_day, n) AS valid_to, tier, balance
FROM stretches GROUP BY account_id, tier, balance, stretch
"""


def account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge snapshots into a history table in order, replaying the last to check idempotency."""
    workspace = Workspace(spark, data_dir)
    snapshot_table = stored_by_own_names(workspace, "account_snapshots")
    history_table = workspace.warehouse.create_table(
        describe_history_table("history", snapshot_table, _KEY, _STATE)
    )
    partition_names = list(list_snapshot_days(snapshot_table))
    for partition_name in partition_names + partition_names[-1:]:
        merge_snapshot(history_table, snapshot_table, partition_name)
    return read_frame(history_table)
