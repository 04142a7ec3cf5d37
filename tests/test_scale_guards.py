"""Test the guards that avoid single-task bottlenecks and stage intermediate data on shared storage."""

from __future__ import annotations

import threading
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from quayside import (
    BY_NAME,
    TableDescription,
    by_range,
    columns_of,
    declare_names,
    errors,
    files,
    range_partition,
    row_count,
    row_table,
    save_frame,
    scratch,
)
from quayside.plans import bounded
from quayside.plans.file_spans import split_by_day
from quayside.plans.lookup import Lookup
from quayside.sources.frames import assign_partitions
from tests.events import EVENTS, make_events_df
from tests.helpers import to_multiset, get_query_plan, settings

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        """Return skewed rows: a third share one join key and another third have a null key."""
        key = F.when(F.col("id") < 1000, 7).when(
            F.col("id") >= 2000, F.col("id") - 1950
        )
        return spark.range(3000).select(key.alias("key"), "id")

    @pytest.fixture
    def names(self, spark):
        return spark.range(500).select(
            F.col("id").alias("key"), F.hex("id").alias("name")
        )

    def test_small_lookup_is_broadcast(self, spark, rows, names):
        with settings(spark, NO_BROADCAST_NO_AQE_CONF):
            joined_df = Lookup(names, "key").left_join(rows, F.col("id"))
            assert "BroadcastHashJoin" in get_query_plan(joined_df)
            assert to_multiset(joined_df) == to_multiset(
                rows.join(names, "key", "left")
            )

    def test_large_lookup_avoids_skew_from_hot_and_null_keys(self, spark, rows, names):
        with settings(spark, NO_BROADCAST_NO_AQE_CONF):
            joined_df = Lookup(names, "key", broadcast_bytes=1000).left_join(
                rows, F.col("id")
            )
            assert "Broadcast" not in get_query_plan(joined_df)
            assert to_multiset(joined_df) == to_multiset(
                rows.join(names, "key", "left")
            )
            rows_per_task = to_multiset(joined_df.select(F.spark_partition_id()))
        assert max(rows_per_task.values()) < 1.5 * 3000 / 8


class TestSaves:
    @pytest.mark.parametrize(
        ("name", "tasks", "is_scattered"),
        [
            pytest.param("id DIV 100", 8, False, id="in order"),
            pytest.param("id % 8", 8, True, id="every task meets every partition"),
            pytest.param("id DIV 20", 1, True, id="one task meets very many"),
        ],
    )
    def test_shuffle_required_only_when_tasks_span_many_partitions(
        self, spark, warehouse, name, tasks, is_scattered
    ):
        df = spark.range(0, 800, 1, tasks).select(
            F.expr(name).cast("string").alias("pri_part")
        )
        table = warehouse.create_table(row_table("lines", primary=BY_NAME))
        assert declare_names(df, table).is_scattered == is_scattered

    def test_routed_rows_are_shuffled_when_table_has_many_partitions(
        self, spark, events
    ):
        df = make_events_df(spark, EVENTS)
        assert not declare_names(df, events).is_scattered
        events.declare(*(range_partition(f"below_{day}", day) for day in range(30, 40)))
        assert declare_names(df, events).is_scattered

    def test_many_folders_are_checked_in_parallel(self, spark, warehouse, monkeypatch):
        df = spark.range(70).selectExpr(
            "string(id) AS line", "concat('p', id) AS pri_part"
        )
        table = warehouse.create_table(row_table("lines", primary=BY_NAME))
        thread_ids = set()
        declare_names(df, table)
        save_frame(df, table)

        def record_thread_id(*args, original=files.any_data_file):
            thread_ids.add(threading.get_ident())
            return original(*args)

        monkeypatch.setattr(files, "any_data_file", record_thread_id)
        save_frame(df.filter("line IN ('3', '69')"), table)
        assert sorted(table.folders()) == [("p3",), ("p69",)] and row_count(table) == 2
        assert len(thread_ids) > 1

    def test_routing_rows_with_arrays_avoids_codegen_fallback(self, spark, warehouse):
        df = spark.range(3).withColumn("ids", F.array("id", F.lit(None)))
        description = TableDescription(
            "lists", columns_of(df.schema), primary=by_range("id")
        )
        table = warehouse.create_table(description)
        table.declare(range_partition("all", 9))
        assert "lambdafunction" not in get_query_plan(assign_partitions(df, table))

    @pytest.mark.parametrize("overwrite", [True, False])
    def test_task_retry_does_not_duplicate_rows(self, spark, events, overwrite):
        def fail_on_first_attempt(batches):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")

        df = spark.range(0, 60_000, 1, 2).selectExpr(
            "id", "int(id % 30) AS day", "'a' AS kind"
        )
        flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
        save_frame(flaky_df, events, overwrite=overwrite, gather=False)
        assert row_count(events) == 60_000 + (0 if overwrite else len(EVENTS))


def test_split_by_day_prunes_files(spark, tmp_path):
    for name, days in {"a": [1, 2], "b": [2, 3], "c": [3, 4]}.items():
        times = pa.array([datetime(2025, 3, day, 12) for day in days])
        pq.write_table(pa.table({"time": times}), tmp_path / f"{name}.parquet")
    populated_day = date(2025, 3, 2)
    empty_day = date(2025, 3, 9)
    dfs_by_day = split_by_day(
        spark.read.parquet(str(tmp_path)), "time", [populated_day, empty_day]
    )
    # Truncate this file so the read fails unless it is pruned.
    (tmp_path / "c.parquet").write_bytes(b"")
    assert to_multiset(dfs_by_day[populated_day]) == to_multiset(
        [datetime(2025, 3, 2, 12)] * 2
    )
    assert not to_multiset(dfs_by_day[empty_day])


def test_collect_metadata_raises_instead_of_truncating(spark):
    assert len(bounded.collect_metadata(spark.range(5), "ids", at_most=5)) == 5
    with pytest.raises(errors.TooMuchMetadata):
        bounded.collect_metadata(spark.range(6), "ids", at_most=5)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(1000, True), (1, False)])
def test_metadata_is_broadcast_only_below_size_limit(
    spark, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", limit)
    ids_df = bounded.create_metadata_df(
        spark, [(1,), (2,)], "id bigint", for_lookup=True
    )
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert (
            "Broadcast" in get_query_plan(spark.range(9).join(ids_df, "id"))
        ) == is_broadcast


class TestScratch:
    def test_staged_data_is_written_to_shared_folder_and_deleted_on_exit(self, spark):
        with scratch.staged(spark.range(3)) as staged_df:
            file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
            assert file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert not file.parent.exists()

    def test_staged_data_is_retained_on_failure(self, spark):
        with pytest.raises(ZeroDivisionError) as exc_info, scratch.staged(
            spark.range(3)
        ) as staged_df:
            raise ZeroDivisionError
        assert "kept in" in exc_info.value.__notes__[0]
        assert to_multiset(staged_df) == to_multiset([0, 1, 2])

    def test_cluster_requires_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(errors.InvalidConfiguration, match="spark.checkpoint.dir"):
            scratch.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
