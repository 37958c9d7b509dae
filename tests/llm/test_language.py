"""Tests for language identification on synthetic languages: held-out accuracy, rejection, and edge cases."""

from random import Random

import numpy as np
import pytest

from stallbook.llm.language import MAX_CENTROIDS, fit_language_model, identify_languages
from stallbook.llm.plans import language_report
from stallbook.llm.tables import DOCUMENTS
from stallbook.plans.common import read
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    documents,
    make_numbered_documents,
    with_conflicting_columns,
    write_corpus,
)

SYLLABLES = {
    "ka": "ka ki ko ta ti na ni mo ru".split(),
    "sh": "shel dor wen thil mar ion ae".split(),
    "sh in another script": "шел дор вен тил мар ион".split(),
    "unknown": "zu bex qua fy gup vo ka".split(),
}


def generate_language_text(rng, language, n_words=40):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def examples():
    rng = Random(1)
    variants = [variant for variant in SYLLABLES if variant != "unknown"] * 60
    return [
        (
            doc_id,
            generate_language_text(rng, variant, rng.randrange(3, 200)),
            variant[:2],
        )
        for doc_id, variant in enumerate(variants)
    ]


@pytest.fixture(scope="module")
def model(spark, examples):
    invalid_rows = [(1, None, "xx"), (2, "12 34", "xx"), (None, "kaki", None)]
    return fit_language_model(
        with_conflicting_columns(
            documents(spark, examples + examples[:1] * 200 + invalid_rows), "place"
        )
    )


def test_classifies_held_out_documents_accurately(spark, sample_dir):
    rows = (
        language_report(spark, sample_dir)
        .filter("held_out")
        .join(read(spark, sample_dir, DOCUMENTS), "doc_id")
    )
    rows = rows.collect()
    assert np.mean([row.lang_pred == row.lang for row in rows]) >= 0.98
    assert np.mean([row.lang_if_close == "und" for row in rows]) <= 0.05
    assert all(0 <= row.score <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path_factory):
    expected = language_report(
        spark, write_corpus(tmp_path_factory.mktemp("true"), documents=examples)
    ).collect()
    held_out_ids = {row.doc_id for row in expected if row.held_out}
    mislabelled = [
        (doc_id, text, "zz" if doc_id in held_out_ids else language)
        for doc_id, text, language in examples
    ]
    assert held_out_ids
    result_df = language_report(
        spark, write_corpus(tmp_path_factory.mktemp("false"), documents=mislabelled)
    )
    assert_same_rows(result_df, expected)


def test_identifies_each_script_of_a_language_and_rejects_dissimilar_texts(
    spark, model
):
    rng = Random(2)
    texts = [generate_language_text(rng, variant) for variant in SYLLABLES] + [
        "語語 語",
        generate_language_text(rng, "ka", 150_000).upper(),
    ]
    rows = (
        identify_languages(make_numbered_documents(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.language for row in rows] == ["ka", "sh", "sh", "und", "und", "ka"]
    assert min(row.cosine for row in rows[:3]) > 0.8
    assert (
        {row.nearest_language for row in rows} == set(model.languages) == {"ka", "sh"}
    )


def test_prediction_uses_full_text(spark, model):
    rng = Random(3)
    text = f"{generate_language_text(rng, 'ka', 30)} {generate_language_text(rng, 'sh', 5000)}"
    assert (
        identify_languages(make_numbered_documents(spark, [text]), model)
        .first()
        .nearest_language
        == "sh"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, text) for text in (None, None, "", "12 ² 🙂 _")]),
        "language",
        "x",
    )
    result_df = identify_languages(docs_df, model).select(
        "language", "nearest_language", "cosine", "rejected", "x"
    )
    assert_same_rows(result_df, [("und", "und", 0.0, True, "mine")] * 4)


def test_model_is_independent_of_partitioning(spark, examples):
    single_partition_model, multi_partition_model = (
        fit_language_model(
            documents(spark, examples).repartition(n), sample_per_language=20
        )
        for n in (1, 7)
    )
    assert (single_partition_model.centroids == multi_partition_model.centroids).all()


def test_handles_empty_input_ties_and_centroid_limit(spark):
    empty_model = fit_language_model(documents(spark, []))
    assert (
        identify_languages(make_numbered_documents(spark, ["word"]), empty_model)
        .first()
        .nearest_language
        == "und"
    )
    assert identify_languages(documents(spark, []), empty_model).collect() == []
    tied_df = documents(spark, [(1, "word", "b"), (2, "word", "a")])
    assert {
        row.language
        for row in identify_languages(tied_df, fit_language_model(tied_df)).collect()
    } == {"a"}
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(tied_df, centroids_per_language=MAX_CENTROIDS)
