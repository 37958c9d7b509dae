"""Tests for substring deduplication against a reference that indexes every window in a dictionary."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stallbook.llm.count_min import COUNTERS_PER_KEY, CountMinShard, SparseSketch
from stallbook.llm.hashing import splitmix64
from stallbook.llm.messages import pack_messages, unpack_messages
from stallbook.llm.substrings import remove_repeated_spans
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def reference_substring_dedup(rows, window_words):
    """Yield the document ID, word count, removed word count, and retained words for each row."""

    def extract_windows(text):
        return list(zip(*(words(text)[offset:] for offset in range(window_words))))

    min_doc_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for window in extract_windows(text):
            min_doc_id_by_window.setdefault(window, doc_id)
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, window in enumerate(extract_windows(text))
            if doc_id is not None and min_doc_id_by_window[window] < doc_id
        ]
        removed_positions = {
            start + offset
            for start in duplicate_starts
            for offset in range(window_words)
        }
        retained_words = [
            word for i, word in enumerate(words(text)) if i not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), retained_words


def summarise_dedup_result(deduped_df):
    return [
        (row.doc_id, row.n_words, row.n_removed, words(row.text))
        for row in deduped_df.collect()
    ]


@pytest.mark.parametrize(
    "counters_per_key", [COUNTERS_PER_KEY, 0], ids=["wide sketch", "a single counter"]
)
def test_matches_reference_regardless_of_sketch_width(spark, counters_per_key):
    rng = Random(1)

    def generate_text():
        return "".join(
            rng.choice("aAbé🙂") + rng.choice([" ", "\n", "\t "])
            for _ in range(rng.randrange(30))
        )

    rows = [
        (rng.choice([None, *range(-30, 60)]), generate_text()) for _ in range(120)
    ] + list(enumerate(EDGE_CASE_TEXTS))
    rows += [*rows[:5], (2**63 - 1, rows[6][1]), (-(2**63), rows[7][1])]
    deduped_df = remove_repeated_spans(
        documents(spark, rows), 4, block_bytes=900, counters_per_key=counters_per_key
    )
    assert_same_rows(
        summarise_dedup_result(deduped_df), reference_substring_dedup(rows, 4)
    )


def test_keeps_only_first_occurrence_of_shared_passage_and_long_duplicate(spark):
    rng = Random(2)
    passage = generate_prose(rng, 60)
    long_text = generate_prose(rng, 150_000)
    rows = list(
        enumerate(
            [
                *(f"{generate_prose(rng, 9)} {passage} own{n}" for n in range(600)),
                long_text,
                long_text,
            ]
        )
    )
    assert_same_rows(
        summarise_dedup_result(remove_repeated_spans(documents(spark, rows))),
        reference_substring_dedup(rows, 13),
    )


def test_preserves_remaining_whitespace_and_reports_removed_spans(spark):
    texts = [
        "a b c a b c",
        " x  y a b c\nz\tw a b c v ",
        "a b c\n\nk a b c\n",
        "a  b\nc",
        "a b",
        None,
    ]
    rows = (
        remove_repeated_spans(make_numbered_documents(spark, texts), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [
        (row.text, [tuple(span) for span in row.removed_spans]) for row in rows
    ] == [
        ("a b c a b c", []),
        (" x  y\nz\tw v ", [(2, 5), (7, 10)]),
        ("k", [(0, 3), (4, 7)]),
        ("", [(0, 3)]),
        ("a b", []),
        (None, []),
    ]


def test_preserves_other_columns_regardless_of_name(spark):
    docs_df = with_conflicting_columns(
        make_numbered_documents(spark, ["a b", "a b"]),
        "block",
        "others",
        "shard",
        "N_Words",
    )
    row = remove_repeated_spans(docs_df, window_words=2).filter("doc_id = 1").first()
    assert (
        row.block,
        row.others,
        row.shard,
        row["odd.`name"],
        row.n_words,
        row.text,
    ) == (*["mine"] * 4, 2, "")


def test_duplicate_rows_do_not_skew_partitions_and_block_shuffle_is_reused(
    spark, as_if_large, capsys
):
    duplicates_df = spark.range(0, 6400, 1, 32).selectExpr(
        "least(id, 1) AS doc_id", "'a b c' AS text"
    )
    deduped_df = remove_repeated_spans(duplicates_df, window_words=3).select(
        F.spark_partition_id().alias("task"), "n_removed"
    )
    rows = deduped_df.collect()
    deduped_df.explain()
    assert Counter(row.n_removed for row in rows) == {0: 1, 3: 6399}
    assert max(Counter(row.task for row in rows).values()) < 6400 / 3
    assert capsys.readouterr().out.count("ReusedExchange") == 2


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_merged_sketches_never_underestimate_and_have_low_false_positive_rate():
    partitions = [
        splitmix64(np.random.default_rng(seed).integers(0, 400_000, 20_000))
        for seed in range(3)
    ]
    exact_counts = Counter(np.concatenate(partitions).tolist())
    sketches = [SparseSketch(hashes, n_shards=4) for hashes in partitions]
    shards = [CountMinShard(15_000 * COUNTERS_PER_KEY) for _ in range(4)]
    for sketch in sketches:
        for shard_id, shard in enumerate(shards):
            shard.merge(
                sketch.keys[sketch.shards == shard_id],
                sketch.counts[sketch.shards == shard_id],
            )

    first_sketch = sketches[0]
    estimates = np.concatenate(
        [
            shard.estimate(first_sketch.keys[first_sketch.shards == shard_id])
            for shard_id, shard in enumerate(shards)
        ]
    )
    estimates = estimates[first_sketch.entry_of_item]
    counts = np.array([exact_counts[item] for item in partitions[0].tolist()])
    assert (estimates >= counts).all()
    assert (estimates[counts == 1] > 1).mean() < 0.01


@pytest.mark.parametrize(
    ("n_entries", "n_shards"), [(0, 1), (1, 1), (5_000, 7), (5_000, 25_000_000)]
)
def test_messages_round_trip_for_dense_and_sparse_shards(n_entries, n_shards):
    shards = np.sort(np.random.default_rng(1).integers(0, n_shards, n_entries))
    hashes = splitmix64(np.arange(n_entries))
    fields = (
        hashes,
        hashes % 3 == 0,
        hashes.view(np.int64)[::-1],
        hashes.astype(np.uint32),
    )
    messages = pack_messages(9, shards, *fields)
    assert messages["shard"].to_pylist() == sorted(set(shards.tolist()))

    blocks, *unpacked_fields = unpack_messages(
        pa.concat_tables([messages[:3], messages[3:]]),
        np.uint64,
        np.bool_,
        np.int64,
        np.uint32,
    )
    assert blocks.tolist() == [9] * n_entries
    assert [field.tolist() for field in unpacked_fields] == [
        field.tolist() for field in fields
    ]
