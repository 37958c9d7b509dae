"""Tests for the co-trained quality classifier: held-out accuracy, pseudo-label exchange and edge cases."""

from random import Random

import numpy as np
import pytest

from stallbook.llm.cotraining import cotrain, extract_document_features, score_quality
from stallbook.llm.tables import DOCUMENTS, LABELS
from stallbook.plans.common import read
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
)


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    features_df = extract_document_features(read(spark, sample_dir, DOCUMENTS))
    labels_df = read(spark, sample_dir, LABELS)
    model = cotrain(features_df, labels_df.filter("doc_id % 2 = 0"))
    rows = (
        score_quality(features_df, model)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .collect()
    )
    assert np.mean([row.kept == row.quality for row in rows]) >= 0.97
    assert np.mean([row.score - row.quality for row in rows]) == pytest.approx(
        0, abs=0.03
    )
    assert min(model.n_pseudo_labels.values()) > 50


def test_content_view_learns_unlabelled_spam_pattern_from_metadata_pseudo_labels(spark):
    rng = Random(1)
    transforms = {
        "clean": str,
        "shouted": str.upper,
        "masked": lambda text: text.translate(str.maketrans("aeiou", "#$%&*")),
    }
    groups = [
        ("clean", "library", 300),
        ("shouted", "spam", 100),
        ("masked", "spam", 100),
        ("masked", "library", 5),
    ]
    rows = [
        (transforms[kind](generate_prose(rng, 150)), "en", source)
        for kind, source, size in groups
        for _ in range(size)
    ]
    features_df = extract_document_features(
        documents(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    )
    labels_df = make_df(
        spark, LABELS, [(doc_id, int(doc_id < 300)) for doc_id in range(220, 380)]
    )

    def mean_held_out_content_score(n_exchanges):
        model = cotrain(
            features_df.filter("doc_id < 500"), labels_df, n_exchanges=n_exchanges
        )
        return np.mean(
            [
                row.content_score
                for row in score_quality(
                    features_df.filter("doc_id >= 500"), model
                ).collect()
            ]
        )

    assert mean_held_out_content_score(n_exchanges=0) > 0.5
    assert mean_held_out_content_score(n_exchanges=3) < 0.1


def test_scores_all_edge_case_rows_independently_of_partitioning(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 150_000),
        *(generate_prose(rng, 60) for _ in range(20)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    label_rows = [
        (0, 0),
        (3, 0),
        (7, 1),
        (7, 1),
        (8, 1),
        (9, 0),
        (9, 1),
        (10, None),
        (None, 1),
        (99, 0),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "key", "content", "label"
    )
    labels_df = with_conflicting_columns(make_df(spark, LABELS, label_rows), "label")

    def train_and_score(n_partitions):
        features_df = extract_document_features(docs_df.repartition(n_partitions))
        return score_quality(
            features_df, cotrain(features_df, labels_df, max_labels=3, n_exchanges=1)
        ).collect()

    single_partition_scores = train_and_score(1)
    assert len(single_partition_scores) == len(rows)
    assert all(0 < row.score < 1 for row in single_partition_scores)
    assert_same_rows(train_and_score(5), single_partition_scores)


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0), (2, 0), (2, 1)], 1 / 3)],
)
def test_single_class_labels_predict_class_prior(spark, labels, score):
    features_df = extract_document_features(
        documents(spark, enumerate(["a", "b c", "D!", None]))
    )
    model = cotrain(features_df, make_df(spark, LABELS, labels), n_exchanges=1)
    assert [
        row.score for row in score_quality(features_df, model).collect()
    ] == pytest.approx([score] * 4, abs=0.01)


def test_empty_input_returns_no_rows(spark):
    features_df = extract_document_features(documents(spark, []))
    assert (
        score_quality(
            features_df,
            cotrain(features_df, make_df(spark, LABELS, [(1, 1)]), n_exchanges=1),
        ).collect()
        == []
    )
