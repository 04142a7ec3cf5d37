import random
import re

from pyspark.sql import functions as F

from quayside.llm.fingerprints import BASE_WIDTH, compare_versions, paragraph_digests
from tests.helpers import to_multiset, make_df, get_query_plan
from tests.llm.corpora import collect_dicts


def test_peeling_recovers_exact_paragraph_diff(spark):
    rng, pairs = random.Random(1), []
    for size in [*range(60), 400, 3000]:
        texts = (
            "\n".join(f"line {rng.randrange(size)}" for _ in range(size))
            for _ in range(2)
        )
        pairs.append((size, *texts))
    shared_text = "\n".join(map(str, range(5000)))
    pairs.append((-1, f"{shared_text}\nold", f"new\n \n{shared_text}"))
    versions_df = make_df(spark, "doc_id long, text string, new string", pairs)
    diff_df = compare_versions(versions_df, ["new"])
    assert not re.search("Python|Arrow|Pandas|Exchange", get_query_plan(diff_df))

    digests = (paragraph_digests(F.col(name)) for name in ("text", "new.text"))
    widths = {}
    for doc_id, diff, old, new in diff_df.select(
        "doc_id", "new.difference", *digests
    ).collect():
        old, new, widths[doc_id] = set(old), set(new), diff.width
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1)
    assert widths[-1] == BASE_WIDTH < widths[400] < widths[3000]


def test_edge_case_docs_match_themselves_and_only_blank_docs_match_null(odd_docs):
    versions_df = odd_docs.withColumns({"own": F.col("text"), "results": F.lit(None)})
    rows = collect_dicts(compare_versions(versions_df, ["own", "results"]))
    assert to_multiset(row["doc_id"] for row in rows) == to_multiset(
        odd_docs.select("doc_id")
    )
    for row in rows:
        is_blank = row["doc_id"] in (1, 2, 3)
        assert row["fingerprint"] == row["own"]["fingerprint"]
        assert (row["fingerprint"] == "[]") == is_blank
        assert row["own"]["difference"]["likeness"] == 1
        assert row["results"]["difference"]["likeness"] == int(is_blank)


def test_empty_input_returns_no_fingerprints(no_docs):
    assert compare_versions(no_docs, ["source"]).isEmpty()
