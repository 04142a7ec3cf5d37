"""The insults and their obfuscated spellings in these tests are synthetic."""

import zlib
from itertools import cycle, product

import pytest

from quayside.llm import queries
from quayside.llm.deobfuscation import train_deobfuscator, deobfuscate_texts
from quayside.llm.toxicity import ToxicityModel, train_toxicity_model, score_toxicity
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    generate_text,
    collect_dicts,
    read_rows_by_doc_id,
)

INSULTS = ["idiot", "stupid", "loser"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{generate_text(30, n)} a {INSULTS[n % 3] * (n < 60)} {generate_text(30, -n)}"
        for n in range(400)
    ]
    labels = [
        *((n, int(n < 60)) for n in range(400)),
        (0, 1),
        (None, 1),
        (7, None),
        (999, 1),
    ]
    return train_toxicity_model(
        documents(spark, enumerate(texts)), make_df(spark, LABELS_SCHEMA, labels)
    )


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("1d10t", "idiot"),
        ("1o$3r!!", "loser!!"),
        ("$tup!d", "stupid"),
        ("STUUUUPIIID", "STUPID"),
        ("iddiot", "idiot"),
        ("a l o s e r", "a loser"),
        ("i.d.1.o.t.", "idiot."),
        ("stu pid", "stupid"),
    ],
)
def test_obfuscated_insults_are_restored_and_detected(model, written, meant):
    prefix = generate_text(2000, "before")
    suffix = generate_text(20, "after")
    assert (
        model.decoder.restore(f"{prefix} {written} {suffix}")
        == f"{prefix} {meant} {suffix}"
    )
    assert model.judge(f"{prefix} {written} {suffix}")[0] > 0.7


def test_clean_text_and_numbers_are_unchanged_and_score_low(model):
    text = f"{generate_text(20_000, 'clean')}, 2024 3.14 1 2 3 the-and!"
    assert model.judge(text) == (pytest.approx(0, abs=0.05), [], False)


@pytest.fixture(scope="module")
def french(spark):
    decoder = train_deobfuscator(
        documents(spark, [(1, generate_text(20_000, 1, "fr") + " crétin" * 50)])
    )
    return ToxicityModel(decoder, {" crétin+": 0.9}, 0.01)


@pytest.mark.parametrize(
    ("places", "toxic"),
    [
        (range(0, 20_000, 40), True),
        (range(9_970, 10_040, 20), True),
        (range(19_996, 20_000), True),
        (range(0, 20_000, 1_000), False),
    ],
)
def test_long_french_text_is_toxic_when_stem_repeats_within_a_passage(
    french, places, toxic
):
    words = generate_text(20_000, "long", "fr").split()
    for position, suffix in zip(places, cycle(SYLLABLES["fr"])):
        words[position] = f"crétin{suffix}"
    assert (french.judge(" ".join(words))[0] > 0.7) == toxic


@pytest.mark.parametrize("written", ["1d!10t", "th3 e.r", "$$t-1ng", "l o s 3 rrr"])
def test_viterbi_finds_minimum_cost_decoding(model, written):
    decoder, costs = model.decoder, {}
    for path in product(*(decoder.readings(written, i) for i in range(len(written)))):
        text = "".join(output for output, _ in path)
        cost = decoder.cost_of(text) + sum(cost for _, cost in path)
        costs[text] = min(cost, costs.get(text, cost))
    assert costs[decoder.decode(written)] == pytest.approx(min(costs.values()))


def test_scores_every_edge_case_row(model, odd_docs):
    rows = collect_dicts(score_toxicity(odd_docs, model))
    assert to_multiset(row["doc_id"] for row in rows) == to_multiset(
        odd_docs.select("doc_id")
    )
    assert all(row["score"] == pytest.approx(model.base_rate) for row in rows)
    assert to_multiset(
        deobfuscate_texts(odd_docs.filter("doc_id IN (1, 2)"), model.decoder)
    ) == to_multiset([(1, ""), (2, "")])


def test_training_handles_empty_and_single_class_input(spark, odd_docs, no_docs):
    empty_model = train_toxicity_model(no_docs, make_df(spark, LABELS_SCHEMA, []))
    assert (
        score_toxicity(no_docs, empty_model).isEmpty()
        and empty_model.judge("1d10t")[0] == 0
    )
    single_class_model = train_toxicity_model(
        odd_docs, make_df(spark, LABELS_SCHEMA, [(1, 1), (5, 1), (6, 1)])
    )
    assert 0 < single_class_model.judge("")[0] < 1


def test_f1_on_held_out_sample_exceeds_threshold(spark, sample_dir):
    labels = read_rows_by_doc_id(sample_dir, "labels")
    rows = collect_dicts(queries.toxicity_scores(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1) for row in rows
    )
    confusion = to_multiset(
        (labels[row["doc_id"]]["toxic"], row["predicted"])
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.8
    )
