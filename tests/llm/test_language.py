"""Test language identification on held-out texts."""

import numpy as np
import pytest

from musterline.llm.language import fit_language_model, identify_language, hash_subwords
from musterline.llm.queries import language_id
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    make_dataframe,
    generate_prose,
    with_conflicting_columns,
)
from tests.support.tables import load_rows, records


def make_labelled_documents(spark, examples):
    return make_dataframe(
        spark, "documents", [(None, text, language) for text, language in examples]
    )


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (generate_prose(60, n, language), language)
        for language in SYLLABLES
        for n in range(40)
    ]
    invalid_examples = [(None, "aa"), ("12 34", "dd"), (generate_prose(60, 0), None)]
    return fit_language_model(
        make_labelled_documents(spark, examples + invalid_examples),
        max_examples=100,
        steps_per_language=500,
    )


def test_subwords_respect_word_boundaries_and_ignore_case():
    assert sorted(hash_subwords("Ab, c9")) == sorted(
        [*hash_subwords("ab"), *hash_subwords("c")]
    )
    assert len(hash_subwords("ab")) == len(
        ["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "]
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    predictions = collect_by_id(language_id(spark, sample_dir))
    eval_rows = [
        row | predictions[row["doc_id"]] for row in load_rows(sample_dir, "documents")
    ]
    eval_rows = [row for row in eval_rows if row["held_out"]]
    accuracy = np.mean([row["lang_pred"] == row["lang"] for row in eval_rows])
    assert accuracy > 0.98
    assert np.mean([row["score"] for row in eval_rows]) == pytest.approx(
        accuracy, abs=0.02
    )
    assert np.mean([row["rejected"] for row in eval_rows]) < 0.03


def test_handles_edge_cases_and_unseen_or_mixed_languages(spark, model):
    mixed_text = generate_prose(500, 1, "aa") + generate_prose(5000, 1, "cc")
    texts = [*EDGE_CASE_TEXTS, "καλημέρα σας φίλοι μου", mixed_text]
    docs_df = with_conflicting_columns(
        make_dataframe(spark, "documents", [*enumerate(texts)] * 2), "score"
    )
    predictions = records(identify_language(docs_df, model))
    assert predictions[: len(texts)] == predictions[len(texts) :]
    assert [n for n in range(len(texts)) if predictions[n]["lang_pred"] == "und"] == [
        0,
        1,
        2,
        3,
        5,
    ]
    assert all(0 <= row["score"] <= 1 and row["a.b"] == "extra" for row in predictions)
    assert predictions[-2]["rejected"]
    assert (predictions[-1]["lang_pred"], predictions[-1]["rejected"]) == ("cc", False)


def test_rejects_indistinguishable_languages(spark):
    ambiguous_df = make_labelled_documents(
        spark, [(generate_prose(40, n), "xy"[n % 2]) for n in range(300)]
    )
    model = fit_language_model(ambiguous_df, steps_per_language=1000)
    assert all(model.predict(generate_prose(40, -n), 0.9)[2] for n in range(1, 30))
