import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.sharding import assign_shards, build_group_edges, write_shards
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import collect_dicts


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous from zero."""
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row["shard"]] += row["size"] or 0
        slots[row["shard"]].append(row["slot"])
    assert all(
        sorted(shard_slots) == [*range(len(shard_slots))]
        for shard_slots in slots.values()
    )
    return sizes


def test_label_propagation_reduces_edge_cut_within_size_limits(spark):
    rng = random.Random(1)
    edges = [(a, a // 8 * 8 + b) for a in range(800) for b in rng.sample(range(8), 4)]
    docs = make_df(spark, "doc_id long, size long", [(n, 10) for n in range(800)])
    edges_df = make_df(spark, "a long, b long", [*edges, (1, None), (1, 12345)])
    rows = collect_dicts(assign_shards(docs, edges_df, 4, slack=0.25, max_rounds=4))
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    random_edge_cut = 0.75 * sum(a != b for a, b in edges)
    assert (
        sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)
        < 0.4 * random_edge_cut
    )
    assert len(rows) == 800 and all(
        1500 <= size <= 2500 for size in get_shard_sizes(rows).values()
    )


def test_splits_skewed_group_to_balance_shard_sizes(spark):
    columns = "id AS doc_id", "10 + id % 7 AS size", "greatest(id, 999) AS g"
    docs = spark.range(3000).selectExpr(*columns)
    sizes = get_shard_sizes(
        collect_dicts(assign_shards(docs, build_group_edges(docs, "g"), 10))
    )
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) <= 2 * 16


def test_colocates_groups_in_minimum_number_of_shards(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id",
        "10 AS size",
        "CASE WHEN id < 1000 THEN 0 WHEN id < 1300 THEN id div 5 END AS g",
    )
    rows = collect_dicts(assign_shards(docs, build_group_edges(docs, "g"), 40))
    shards_by_group = defaultdict(set)
    for row in rows:
        shards_by_group[row["g"]].add(row["shard"])
    assert len(shards_by_group[0]) == 14 and all(
        len(shards_by_group[group]) == 1 for group in range(200, 260)
    )
    assert len(rows) == 3000 and set(get_shard_sizes(rows).values()) == {750}


def test_writes_each_edge_case_row_exactly_once(spark, odd_docs, tmp_path):
    docs = odd_docs.withColumn("size", F.length("text"))
    sharded_df = assign_shards(
        docs.withColumn("slot", F.lit("own")), build_group_edges(docs, "source"), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert set(get_shard_sizes(collect_dicts(written_df))) <= {0, 1, 2}
    assert to_multiset(written_df.drop("shard", "slot")) == to_multiset(docs)


def test_assign_shards_handles_empty_input(no_docs):
    docs = no_docs.withColumn("size", F.lit(1))
    assert assign_shards(docs, build_group_edges(docs, "text"), 1).isEmpty()


def test_sample_shards_are_balanced_and_colocate_duplicates(
    spark, sample_dir, sample_docs
):
    rows = collect_dicts(queries.document_shards(spark, sample_dir))
    sizes = get_shard_sizes(rows)
    shards_by_text = defaultdict(set)
    for row in rows:
        text = sample_docs[row["doc_id"]]["text"]
        assert row["size"] == len(text.encode()) + 16
        shards_by_text[text].add(row["shard"])
    assert len(rows) == len(sample_docs) and sorted(sizes) == [*range(40)]
    assert max(sizes.values()) < 1.15 * sizes.total() / 40
    assert sum(len(shards) - 1 for shards in shards_by_text.values()) <= 0.05 * (
        len(rows) - len(shards_by_text)
    )
