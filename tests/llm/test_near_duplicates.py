"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from stallbook.llm import near_duplicates
from stallbook.llm.hashing import splitmix64
from stallbook.llm.minhash import BandedMinHash
from stallbook.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def shingles(text):
    tokens = [word.encode().lower() for word in words(text)]
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def brute_force_near_duplicates(rows, threshold):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    groups = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [entry for entry in shingle_sets if entry[0] is not None and entry[1]], 2
    ):
        if len(left & right) >= Fraction(str(threshold)) * len(left | right):
            merged_group = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged_group, merged_group)
    return [
        (doc_id, len(shingle_set), min(groups[doc_id]), min(groups[doc_id]) == doc_id)
        for doc_id, shingle_set in shingle_sets
    ]


def apply_random_edits(rng, text, n_edits):
    tokens = words(text)
    for _ in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.random()}"
    return " ".join(tokens)


def generate_near_duplicate_clusters(rng):
    """Generate chained and independent edits above and below the threshold, plus texts dominated by one passage."""
    passage, texts = generate_prose(rng, 70), []
    for size in (30, 80, 200):
        base = chained = generate_prose(rng, size)
        for _ in range(14):
            texts += [
                apply_random_edits(rng, base, rng.randrange(4)),
                chained := apply_random_edits(rng, chained, 1),
            ]
    texts += [
        f"{generate_prose(rng, rng.randrange(2, 24))} {passage}" for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.8, 0.85])
def test_groups_match_brute_force(spark, threshold):
    texts = [
        *generate_near_duplicate_clusters(Random(threshold)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two\nwords",
        "été straße 語 🙂",
    ]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (None, texts[0]),
        (1, texts[1]),
        (2, texts[3]),
        (-5, texts[9]),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "bucket", "kept", "component_id", "centre"
    )
    assert_same_rows(
        near_duplicate_groups(docs_df, threshold),
        brute_force_near_duplicates(rows, threshold),
    )


def test_finds_all_groups_when_bucket_centres_match_no_members(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        BandedMinHash,
        "signatures",
        lambda self, sets: np.zeros((len(sets), self.n_bins), np.uint64),
    )
    monkeypatch.setattr(near_duplicates, "CENTRES_PER_PASS", 1)
    rows = list(
        enumerate(
            ["like no other text at all", *generate_near_duplicate_clusters(Random(3))]
        )
    )
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows)),
        brute_force_near_duplicates(rows, 0.8),
    )


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, n_shingles):
        return " ".join(f"{prefix}{i}" for i in range(n_shingles + 4))

    docs_df = make_numbered_documents(
        spark,
        [
            make_text("a", 100),
            make_text("a", 85),
            make_text("b", 100),
            make_text("b", 84),
        ],
    )
    assert [
        row.component_id
        for row in sorted(near_duplicate_groups(docs_df, 0.85).collect())
    ] == [0, 0, 2, 3]


def test_comparisons_per_document_are_bounded_for_large_groups_and_shared_passages(
    spark, monkeypatch
):
    comparison_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges_df, *args):
        comparison_counts.append(edges_df.select("member", "centre").distinct().count())
        return original_confirm(edges_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rng = Random(4)
    duplicate_text, base, passage = (
        generate_prose(rng, size) for size in (50, 200, 60)
    )
    texts = [duplicate_text] * 1000 + [
        apply_random_edits(rng, base, 1) for _ in range(1000)
    ]
    texts += [f"own{i} {generate_prose(rng, 12)} {passage}" for i in range(1000)]
    retained_ids = [
        row.doc_id
        for row in near_duplicate_groups(make_numbered_documents(spark, texts))
        .filter("kept")
        .collect()
    ]
    assert sorted(retained_ids) == [0, 1000, *range(2000, 3000)]
    assert sum(comparison_counts) < 10 * len(texts)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rng = Random(5)
    long_text = generate_prose(rng, 150_000)
    rows = [
        (7, long_text, "en"),
        (3, apply_random_edits(rng, long_text, 100), "de"),
        (1, "same"),
        (1, "same"),
        (None, "same"),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "kept")
    ).select("doc_id", "lang", "kept")
    assert_same_rows(
        deduped_df, [(3, "de", "mine"), (1, None, "mine"), (None, None, "mine")]
    )


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [(1, "one", "fr"), (1, "one", "de"), (2, "two", "de"), (2, "two", "fr")]
    docs_df = (
        documents(spark, rows).coalesce(1).selectExpr("*", "map('k', lang) AS others")
    )
    deduped_rows = sorted(
        (row.doc_id, row.lang, row.others["k"])
        for row in drop_near_duplicates(docs_df).collect()
    )
    assert deduped_rows == [(1, "de", "de"), (2, "de", "de")]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
    assert (
        drop_near_duplicates(documents(spark, []).select("doc_id", "text")).collect()
        == []
    )


@pytest.mark.parametrize("size", [4, 40, 4000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    hashes = splitmix64(np.arange(300 * size)).reshape(300, size)
    full_signatures, subset_signatures = (
        BandedMinHash(0.8).signatures(list(np.sort(hash_sets)))
        for hash_sets in (hashes, hashes[:, size // 4 :])
    )
    assert full_signatures.all()
    assert (full_signatures == subset_signatures).mean() == pytest.approx(
        0.75, abs=0.01
    )


def test_rejects_threshold_too_low_for_banding():
    with pytest.raises(ValueError, match="threshold"):
        BandedMinHash(0.1)
