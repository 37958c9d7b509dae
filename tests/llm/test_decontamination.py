"""Tests for benchmark decontamination, using a brute-force sliding-window search as the reference."""

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from stallbook.llm.decontamination import Winnowing, find_contamination
from stallbook.llm.expressions import let, extract_words
from stallbook.llm.tables import BENCHMARK
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    generate_prose,
    with_conflicting_columns,
    words,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items):
    windows = [
        (item_id, tokens[start : start + 10])
        for item_id, text in items
        if (tokens := tokenize(text))
        for start in range(max(len(tokens) - 9, 1))
    ]
    for doc_id, text in rows:
        tokens, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, window in windows:
            for start in range(len(tokens)):
                if tokens[start : start + len(window)] == window:
                    matched_positions.update(range(start, start + len(window)))
                    matched_item_ids.add(item_id)
        yield doc_id, len(tokens), len(matched_positions), sorted(
            matched_item_ids - {None}
        ), bool(matched_positions)


def run_contamination_check(spark, rows, items, **options):
    result_df = find_contamination(
        documents(spark, rows), make_df(spark, BENCHMARK, items), **options
    )
    return result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")


@pytest.mark.parametrize(
    ("item_lengths", "gram_words"),
    [((10, 11, 30), 5), ((10, 25), 2), ((3, 4, 7, 9, 14), 5)],
)
def test_matches_brute_force_with_frequent_hash_ties(
    spark, as_if_large, item_lengths, gram_words
):
    rng = Random(gram_words)

    def generate_text(n_words):
        return "".join(
            rng.choice("aaAé") + rng.choice([" ", "_", ".\n"]) for _ in range(n_words)
        )

    items = [
        (rng.choice([None, 2, 10, 11, 12]), generate_text(length))
        for length in item_lengths * 2
    ]
    items += [items[0], (20, None), (21, "?!"), (22, "a " * 10)]
    rows = [
        (rng.choice([None, *range(40)]), generate_text(rng.randrange(50)))
        for _ in range(80)
    ]
    rows += [*rows[:3], *enumerate(EDGE_CASE_TEXTS), (50, "a " * 40), (51, "É " * 12)]
    assert_same_rows(
        run_contamination_check(spark, rows, items, gram_words=gram_words),
        brute_force_contamination(rows, items),
    )


def test_finds_full_windows_in_long_text_and_ignores_nine_word_overlap(spark):
    rng = Random(1)
    item_words = words(generate_prose(rng, 30))
    segments = [
        item_words[:10],
        words(generate_prose(rng, 150_000)),
        item_words[5:14],
        ["gap", "Lone", "gap"],
        item_words[18:],
    ]
    docs_df = with_conflicting_columns(
        make_numbered_documents(spark, [" ".join(sum(segments, []))]),
        "key",
        "others",
        "starts",
        "n_hit",
    )
    benchmark_df = with_conflicting_columns(
        make_df(spark, BENCHMARK, [(4, " ".join(item_words)), (3, "lone")]),
        "window",
        "length",
    )
    row = find_contamination(docs_df, benchmark_df).first()
    assert [tuple(span) for span in row.hit_spans] == [
        (0, 10),
        (150_020, 150_021),
        (150_022, 150_034),
    ]
    assert (row.n_hit, row.item_ids, row.key, row.others, row["odd.`name"]) == (
        23,
        [3, 4],
        "mine",
        "mine",
        "mine",
    )


def test_handles_empty_tables(spark):
    assert_same_rows(
        run_contamination_check(spark, [(1, "a b")], []), [(1, 2, 0, [], False)]
    )
    assert run_contamination_check(spark, [], [(1, "a b")]).collect() == []


def test_winnowing_fingerprint_density_is_two_sevenths(spark):
    fingerprints = let(extract_words(F.col("text")), Winnowing(5, 10).fingerprints)
    (count,) = (
        make_numbered_documents(spark, [generate_prose(Random(2), 20_000)])
        .select(F.size(fingerprints))
        .first()
    )
    assert count / 20_000 == pytest.approx(2 / 7, abs=0.01)
