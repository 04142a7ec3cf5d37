from quayside.queries.partition_commands import partition_names_found
from tests.helpers import to_multiset, make_df

PARTITION_SPECS_SCHEMA = (
    "spec_id long, tbl_name string, part_level int, part_name string, kind string, "
    "upper_bound string, list_values array<string>"
)


def test_has_partition_named_in_matches_has_partition(spark, events):
    names = ["early", "ab", "Early", "a", "", None]
    names_df = make_df(spark, "name string", names)
    result_df = names_df.select("name", events.has_partition_named_in("name"))
    assert to_multiset(result_df) == to_multiset(
        (name, events.has_partition(name)) for name in names
    )


def test_partition_lookup_scales_to_many_names(spark, tmp_path):
    names_df = spark.range(200_001).selectExpr(
        "concat('p', id) AS pri_part", "'p0' AS sub_part"
    )
    specs_df = make_df(
        spark,
        PARTITION_SPECS_SCHEMA,
        [(1, "row_lines", 0, "p7", "default", None, None)],
    )
    for name, df in dict(
        row_lines=names_df, binary_records=names_df, partition_specs=specs_df
    ).items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result_df = partition_names_found(spark, str(tmp_path))
    assert result_df.count() == 2 * 200_001
    assert to_multiset(result_df.filter("part_exists")) == to_multiset(
        [("row_lines", "p7", True)]
    )
