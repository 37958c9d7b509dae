"""Tests for quality rules: counts against a Python reference, threshold boundaries, and the query plan."""

from collections import Counter
from random import Random

import pytest

from stallbook.llm.quality_rules import COUNTS, QualityRule, apply_quality_rules
from stallbook.llm.tables import DOCUMENTS, LABELS
from stallbook.plans.common import read
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    explain_plan,
    generate_prose,
    with_conflicting_columns,
    words,
)

CLEAN_TEXT = generate_prose(Random(1), 120)


def compute_expected_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = Random(2)
    fragments = ["a ", "A ", "b\n", "b\r\n", "\n", " \n", "#|", "🙂 ", "a "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c a b",
        generate_prose(rng, 150_000),
        "again and " * 75_000,
    ]
    rows = [(rng.choice([None, 1, 2]), text) for text in texts + texts[:3]]
    result_df = apply_quality_rules(documents(spark, rows))
    assert_same_rows(
        result_df.select("doc_id", *list(COUNTS)[:5]),
        [(doc_id, *compute_expected_counts(text)) for doc_id, text in rows],
    )


def test_each_quality_defect_triggers_only_its_rule(spark):
    tokens = words(CLEAN_TEXT)
    lines = CLEAN_TEXT.split("\n")
    cases = {
        CLEAN_TEXT: [],
        " ".join(tokens[:50]): [],
        " ".join(tokens[:49]): ["too_short"],
        None: ["too_short"],
        " ".join(tokens[:75] + tokens[:25]): [],
        " ".join(tokens[:74] + tokens[:25]): ["repeated_phrases"],
        " ".join(word if len(word) < 6 else word * 3 for word in tokens): [
            "odd_word_length"
        ],
        CLEAN_TEXT + "#" * 12: [],
        CLEAN_TEXT + "#" * 13: ["many_symbols"],
        " ".join(word for word in tokens if len(word) == 6): ["few_stop_words"],
        " ".join([CLEAN_TEXT, *map(str, range(1000, 1031))]): ["few_letter_words"],
        CLEAN_TEXT.upper(): ["many_capitals"],
        "\nmore\n".join(tokens[:30]) + "\nmore" * 4: ["repeated_lines"],
        "\n".join(f" • {line}" for line in lines): ["many_bullets"],
        "\n".join(f"{line}... " for line in lines): ["many_ellipses"],
    }
    rows = apply_quality_rules(make_numbered_documents(spark, cases)).collect()
    assert {row.text: row.broken_rules for row in rows} == cases
    assert all(row.kept == (not row.broken_rules) for row in rows)


def test_custom_rules_overwrite_conflicting_columns_and_preserve_others(spark):
    docs_df = with_conflicting_columns(
        make_numbered_documents(spark, ["ja ja nej"]), "n_words", "KEPT", "words"
    )
    rules = [QualityRule("agreeable", "n_stop_words", per="n_words", at_most=0.5)]
    row = apply_quality_rules(docs_df, rules, stop_words={"ja"}).first()
    assert (row.n_words, row.kept, row.broken_rules, row.words) == (
        3,
        False,
        ["agreeable"],
        "mine",
    )
    assert apply_quality_rules(docs_df, rules=[]).first().kept
    assert apply_quality_rules(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="n_commas"):
        QualityRule("commas", "n_commas", at_most=1)


def test_rules_match_quality_labels_without_shuffle_or_python_udf(spark, sample_dir):
    result_df = apply_quality_rules(read(spark, sample_dir, DOCUMENTS))
    assert not any(
        operator in explain_plan(result_df)
        for operator in ("Exchange", "Python", "Arrow")
    )
    labelled_rows = (
        result_df.filter("n_words >= 50")
        .join(read(spark, sample_dir, LABELS), "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in labelled_rows) >= 0.99 * len(
        labelled_rows
    )
