"""Check that salted joins (large corpora) and broadcast joins (small corpora) give the same results.

The email addresses and names in these tests are synthetic.
"""

from functools import partial

import pytest

from quayside.llm import simhash, tables
from quayside.llm.mixing import mix_sources, plan_mix
from quayside.llm.sanitisation import sanitise
from tests.helpers import to_multiset, get_query_plan, settings
from tests.llm.corpora import documents, generate_text, with_clashing_columns

MIX_OPTIONS = {"weights": {"a": 3, "b": 2, None: 1}, "budget_share": 1.3}
OPERATORS = {
    "plan_mix": partial(plan_mix, **MIX_OPTIONS),
    "mix_sources": partial(mix_sources, **MIX_OPTIONS),
    "sanitise": sanitise,
    "drop_near_duplicates": simhash.drop_near_duplicates,
}


@pytest.fixture(scope="module")
def skewed_docs(spark):
    """Build a corpus where a third of the rows are identical and contain a term identifying an email address."""
    duplicate_rows = [
        (None, "please write to Zyxwick at ada@example.org", "en", "a")
    ] * 50
    distinct_rows = [
        (n, generate_text(5 + n % 7, n), "en", ["a", "b", None][n % 3])
        for n in range(98)
    ]
    rows = [
        *duplicate_rows,
        *distinct_rows,
        (98, "zyxwick: ada@example.org", "en", "b"),
        (99, None),
    ]
    return tables.materialise(with_clashing_columns(documents(spark, rows)))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_salted_joins_match_broadcast_joins(spark, skewed_docs, operator, monkeypatch):
    expected = to_multiset(operator(skewed_docs))
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(simhash, "Lookup", partial(simhash.Lookup, broadcast_bytes=0))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = operator(skewed_docs)
        assert "_salt" in get_query_plan(result) and "Broadcast" not in get_query_plan(
            result
        )
        assert to_multiset(result) == expected != to_multiset(skewed_docs)
