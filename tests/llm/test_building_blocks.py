import random
from bisect import bisect_right
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark.sql import functions as F

from quayside.llm import tables, tasks
from quayside.llm.arrays import bisect_bounds, prefix_scan
from quayside.llm.components import find_connected_components
from quayside.llm.ranks import with_prefix_sum
from quayside.llm.tables import ScratchSpace
from tests.helpers import to_multiset, make_df, get_query_plan, settings


def test_prefix_scan_and_bisect_match_stdlib(spark):
    arrays = [random.Random(n).choices(range(50), k=n) for n in (*range(12), 100)]
    bounds = [0, 2, 2, 5, 9]
    result_df = make_df(spark, "xs array<int>", arrays).select(
        prefix_scan(F.col("xs"), lambda a, b: a + b),
        prefix_scan(F.col("xs"), lambda a, b: F.greatest(a, b)),
        bisect_bounds(F.size("xs"), bounds),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (
            [*accumulate([0, *xs])],
            [*accumulate([0, *xs], max)],
            bisect_right(bounds, len(xs)),
        )
        for xs in arrays
    ]


def test_prefix_sum_is_exact_and_spreads_skewed_group_across_partitions(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 10 = 0, 'few', null) AS kind",
        "id % 7 AS n",
        "id % 3 AS turn",
        "xxhash64(id) AS h",
    )
    summed_df = with_prefix_sum(
        df,
        "before",
        F.col("n"),
        draw=F.col("h"),
        within=["kind"],
        priority=F.col("turn"),
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        rows = summed_df.withColumn("task", F.spark_partition_id()).collect()
    for kind in ("few", None):
        group = [row for row in rows if row.kind == kind]
        group.sort(key=lambda row: (row.turn, row.h))
        assert [row.before for row in group] == [
            *accumulate([0, *(row.n for row in group)])
        ][:-1]
    assert len({row.task for row in group}) == 8


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(-20, 20), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (7000, 7000),
    ]
    with ScratchSpace() as scratch:
        roots = dict(
            find_connected_components(
                make_df(spark, "a long, b long", edges), scratch
            ).collect()
        )
    assert roots == dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )


def test_scratch_tables_are_removed_and_large_tables_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 1000)
    with ScratchSpace() as scratch, settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        scratch_df = scratch.store(spark.range(100))
        files = [Path(uri.removeprefix("file://")) for uri in scratch_df.inputFiles()]
        assert all(
            file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            for file in files
        )
        for row_bytes, expect_broadcast in ((10, True), (11, False)):
            joined_df = spark.range(5).join(
                tables.broadcast_if_small(scratch_df, row_bytes), "id"
            )
            assert ("Broadcast" in get_query_plan(joined_df)) == expect_broadcast
    assert not any(file.exists() for file in files)


def test_arrow_batch_size_is_limited_unless_overridden_by_session(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [batch.nbytes]}) for batch in batches)

    def get_max_batch_bytes():
        tasks.limit_arrow_batch_size(spark)
        texts_df = spark.range(0, 800, 1, 1).selectExpr("lpad(id, 10000) AS text")
        return max(to_multiset(texts_df.mapInArrow(get_batch_sizes, "n long")))

    assert get_max_batch_bytes() <= tasks.CHUNK_BYTES
    with settings(spark, {tasks.BATCH_BYTES_KEY: "16m"}):
        assert get_max_batch_bytes() >= 800 * 10_000
