"""Tests for data mixing: exact quotas, disjoint blocks, balanced shards, and text reconstruction."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from stallbook.llm.mixing import plan_mix, allocate_source_targets
from stallbook.llm.splitting_tree import (
    multivariate_hypergeometric,
    permute_indices,
    allocate_shard_draws,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_conflicting_columns,
    words,
)

WEIGHTS = {"hot": 1, "rare": 3, None: 2, "empty": 1}


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = ["hot"] * 150 + ["rare"] * 5 + [None] * 90 + ["unnamed"] * 10
    generated_rows = [
        (doc_id, generate_prose(rng, rng.randrange(1, 90)), None, source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *generated_rows,
        (900, None, None, "empty"),
        *((1000 + i, text, None, "rare") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]


def mixed(docs_df, **options):
    return plan_mix(
        docs_df, WEIGHTS, total_share=0.9, max_epochs=2, block_words=16, **options
    )


@pytest.mark.parametrize(
    ("sizes", "weights", "targets"),
    [
        pytest.param([100, 100], [1, 1], [150, 150], id="nobody is used up"),
        pytest.param(
            [10, 90, 100],
            [3, 1, 1],
            [20, 140, 140],
            id="the excess is shared by weight",
        ),
        pytest.param(
            [10, 60, 130], [3, 1, 1], [20, 120, 160], id="and may use up another source"
        ),
        pytest.param([10, 90, 0], [1, 0, 5], [20, 0, 0], id="or be left over"),
    ],
)
def test_allocates_source_targets(sizes, weights, targets):
    assert (
        allocate_source_targets(sizes, weights, total_share=1.5, max_epochs=2)
        == targets
    )


@pytest.mark.parametrize("scale", [1, 10**9])
def test_draws_match_hypergeometric_mean_and_variance_at_any_scale(scale):
    counts = np.array([30, 0, 10, 60]) * scale
    rng = np.random.default_rng(1)
    draws = np.array(
        [multivariate_hypergeometric(counts, 40 * scale, rng) for _ in range(300)]
    )
    assert (
        (draws.sum(axis=1) == 40 * scale).all()
        and (0 <= draws).all()
        and (draws <= counts).all()
    )
    assert draws.mean(axis=0) / scale == pytest.approx([12, 0, 4, 24], abs=0.4)
    assert draws[:, 0].var() / scale == pytest.approx(40 * 0.3 * 0.7 * 0.6, rel=0.25)


def test_shards_independently_split_quotas_into_contiguous_ranges():
    quotas = np.array([7000, 1, 0, 3002])
    offsets, counts = map(
        np.array,
        zip(*(allocate_shard_draws(quotas, 13, shard, seed=5) for shard in range(13))),
    )
    assert (offsets == np.cumsum(counts, axis=0) - counts).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert set(counts.sum(axis=1)) == {769, 770}
    assert counts[:, 0] / 770 == pytest.approx(0.7, abs=0.06)


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_each_key_produces_valid_permutation(size):
    permutations = [
        permute_indices(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (10, 20)
    ]
    assert all(sorted(permutation) == list(range(size)) for permutation in permutations)
    assert size < 16 or (permutations[0] != permutations[1]).mean() > 0.5


def test_mix_meets_source_word_targets_and_is_deterministic(spark, as_if_large, rows):
    usage = mixed(documents(spark, rows)).usage().collect()
    assert sorted((row.doc_id, row.size) for row in usage) == [
        (doc_id, len(words(text))) for doc_id, text, *_ in rows
    ]
    assert all(row.taken <= 2 * row.size for row in usage)
    for source in {row.source for row in usage}:
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=0.5
        )
        assert sum(row.size for row in source_rows) == source_rows[0].source_size
    assert sum(row.taken for row in usage) == pytest.approx(
        0.9 * sum(row.size for row in usage), abs=2
    )

    assert_same_rows(
        mixed(documents(spark, rows[::-1]).repartition(3), n_shards=5).usage(), usage
    )
    assert set(mixed(documents(spark, rows), seed=1).usage().collect()) != set(usage)


def test_shards_are_balanced_contiguous_and_match_source_text(spark, rows):
    docs_df = documents(spark, rows)
    texts_by_id = {doc_id: text for doc_id, text, *_ in rows}
    shards = defaultdict(list)
    usage_counts = Counter()
    for chunk in mixed(docs_df, n_shards=4).shards(docs_df).collect():
        word_indices = range(chunk.first_word, chunk.first_word + chunk.n_words)
        assert (
            words(chunk.text)
            == words(texts_by_id[chunk.doc_id])[word_indices.start : word_indices.stop]
        )
        assert chunk.text in texts_by_id[chunk.doc_id]
        assert chunk.position == sum(
            previous.n_words for previous in shards[chunk.shard]
        )
        shards[chunk.shard].append(chunk)
        usage_counts.update(
            (chunk.doc_id, chunk.epoch, word_index) for word_index in word_indices
        )
    shard_sizes = [sum(chunk.n_words for chunk in chunks) for chunks in shards.values()]
    assert set(usage_counts.values()) == {1}
    assert len(shard_sizes) == 4 and max(shard_sizes) - min(shard_sizes) <= 4 * 16
    assert all(
        len({chunk.source for chunk in chunks[:30]}) > 1 for chunks in shards.values()
    )


def test_treats_duplicate_rows_null_ids_and_long_text_as_separate_documents(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (1, "d"),
        (None, "e f"),
        (None, "e f"),
        (2, generate_prose(Random(2), 150_000)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "size", "key", "offset", "pieces", "shard"
    )
    mix = plan_mix(
        docs_df, lambda sources: dict.fromkeys(sources, 1), total_share=2, max_epochs=2
    )
    assert_same_rows(
        mix.usage().select("doc_id", "taken"),
        [(doc_id, 2 * len(words(text))) for doc_id, text in rows],
    )
    assert_same_rows(
        mix.shards(docs_df).groupBy("doc_id").sum("n_words"),
        [(1, 14), (None, 8), (2, 300_000)],
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mixed(docs_df := documents(spark, []))
    assert mix.usage().collect() == mix.shards(docs_df).collect() == []
