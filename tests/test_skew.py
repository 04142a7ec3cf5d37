import pytest
from pyspark.sql import functions as F

from quayside.plans.skew import HotKeys
from tests.helpers import to_multiset, get_query_plan, settings

N_ROWS, N_TASKS = 30_000, 24
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(N_TASKS),
}


@pytest.mark.parametrize(
    ("hot", "how"), [("7", "inner"), ("NULL", "left"), ("-1", "left")]
)
def test_skewed_join_distributes_hot_key_across_partitions(spark, hot, how):
    skewed_df = spark.range(N_ROWS).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id) AS a", "struct(1) AS b"
    )
    lookup_df = spark.range(N_ROWS).selectExpr(
        "int(id) AS a", "struct(1) AS b", "-id AS value"
    )
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = HotKeys(skewed_df, "a", "b").join(
            skewed_df, lookup_df, F.col("id"), how
        )
        assert to_multiset(joined_df) == to_multiset(
            skewed_df.join(lookup_df, ["a", "b"], how)
        )
        rows_per_partition = to_multiset(joined_df.select(F.spark_partition_id()))
    assert max(rows_per_partition.values()) < 2 * N_ROWS / N_TASKS


@pytest.mark.parametrize("n_rows", [0, 1000])
def test_join_skips_salting_without_hot_keys(spark, n_rows):
    df = spark.range(n_rows)
    joined_df = HotKeys(df, "id").join(df, spark.range(2000), F.col("id"))
    assert "_salt" not in get_query_plan(joined_df) and joined_df.count() == n_rows
