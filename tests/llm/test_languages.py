import zlib

import pytest

from quayside.llm import queries
from quayside.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.helpers import to_multiset
from tests.llm.corpora import SYLLABLES, documents, generate_text, collect_dicts


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(200, n, lang), lang)
        for lang in SYLLABLES
        for n in range(100, 110)
    ]
    return train_language_model(
        documents(spark, [*rows, (0, "unlabelled"), (1, None, "xx")])
    )


def test_estimates_language_proportions_of_mixed_text(model):
    german = generate_text(700, 1, "de")
    french = generate_text(300, 2, "fr")
    german_share = len(german) / len(german + french)
    lang, score, mixture = model.identify(f"{french[:900]} {german} {french[900:]}")
    assert lang == "de" and score == pytest.approx(german_share, abs=0.02)
    assert dict(mixture) == pytest.approx(
        {"de": german_share, "fr": 1 - german_share}, abs=0.02
    )


def test_filter_uses_combined_share_of_allowed_languages(spark, model):
    text = " ".join(generate_text(200, 1, lang) for lang in SYLLABLES)
    docs_df = documents(spark, [(1, text)])
    assert model.identify(text)[1] < 0.5
    assert to_multiset(filter_by_language(docs_df, model)) == to_multiset(docs_df)
    assert to_multiset(
        filter_by_language(docs_df, model, languages=["de", "fr"])
    ) == to_multiset(docs_df)
    assert filter_by_language(docs_df, model, languages=["en"]).isEmpty()


def test_single_foreign_word_does_not_affect_mixture(model):
    assert model.identify(f"{generate_text(300, 1)} queelle {generate_text(300, 2)}")[
        2
    ] == [("en", 1.0)]


def test_unknown_script_scores_zero(model):
    lang, score, mixture = model.identify("это совсем другой язык " * 10)
    assert lang in model.names and (score, mixture) == (0, [])


def test_identifies_and_filters_edge_case_docs(model, odd_docs):
    rows = collect_dicts(identify_languages(odd_docs, model))
    assert to_multiset(row["doc_id"] for row in rows) == to_multiset(
        odd_docs.select("doc_id")
    )
    assert {row["doc_id"] for row in rows if row["lang_pred"] == "und"} == {1, 2, 3, 4}
    assert all(0 <= row["score"] <= 1 for row in rows)
    prose_df = odd_docs.filter("lang IS NOT NULL AND length(text) > 100")
    assert to_multiset(filter_by_language(odd_docs, model)) == to_multiset(prose_df)
    assert to_multiset(
        filter_by_language(odd_docs, model, languages=["fr"]).select("lang")
    ) == to_multiset(["fr"])


def test_model_without_training_data_predicts_undetermined(no_docs):
    empty_model = train_language_model(no_docs)
    assert empty_model.identify("some text") == ("und", 0, [])
    assert identify_languages(no_docs, empty_model).isEmpty()


def test_held_out_sample_documents_are_identified(spark, sample_dir, sample_docs):
    rows = collect_dicts(queries.document_languages(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2) for row in rows
    )
    held_out = [row for row in rows if row["held_out"]]
    correct = [
        row["lang_pred"] == sample_docs[row["doc_id"]]["lang"] for row in held_out
    ]
    assert sum(correct) > 0.98 * len(correct)
