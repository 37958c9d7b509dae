"""Tests for licence detection against brute-force Dice scores. Copyright holders and filler text are synthetic."""

import textwrap
from itertools import pairwise, product
from random import Random

import pytest

from stallbook.llm.license_templates import FULL_TEXTS, TEMPLATES, LicenseTemplate
from stallbook.llm.licenses import scan_licenses
from stallbook.llm.tables import DOCUMENTS
from stallbook.plans.common import read
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_numbered_documents,
    explain_plan,
    generate_prose,
    with_conflicting_columns,
)


def detect_licenses(spark, texts):
    return [
        row.license
        for row in scan_licenses(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ]


@pytest.mark.parametrize("stands_alone", [True, False])
def test_pruned_scan_matches_brute_force(spark, stands_alone):
    rng = Random(1)

    def generate_text():
        return " ".join(rng.choices("abcde", k=rng.randrange(2, 20)))

    def extract_bigrams(text):
        return set(zip(text.split(), text.split()[1:]))

    def find_closest_template(passage):
        bigrams = extract_bigrams(passage)
        return max(
            (
                2
                * len(bigrams & template_bigrams)
                / (len(bigrams) + len(template_bigrams)),
                len(bigrams & template_bigrams),
                template.license,
            )
            for template in templates
            for template_bigrams in [extract_bigrams(template.text)]
        )

    def find_candidate_spans(text):
        bigrams = list(pairwise(text.split()))
        return {
            (start, min(start + len(template_bigrams), len(bigrams)))
            for template in templates
            for template_bigrams in [list(pairwise(template.text.split()))]
            for overlap in [len(set(template_bigrams) & set(bigrams))]
            if not stands_alone
            and 2 * overlap / (overlap + len(set(template_bigrams))) >= 0.6
            for position, offset in product(
                range(len(bigrams)), range(len(template_bigrams))
            )
            for start in [max(position - offset, 0)]
            if bigrams[position] == template_bigrams[offset]
        }

    def find_best_match(text):
        windows = [
            (start, end, find_closest_template(" ".join(text.split()[start : end + 1])))
            for start, end in find_candidate_spans(text)
        ]
        unsuppressed = [
            candidate
            for start, end, candidate in windows
            for overlapping in [
                [
                    match
                    for a, b, match in windows
                    if 2 * (min(end, b) - max(start, a)) > end - start
                ]
            ]
            if not any(
                other > candidate and other[2] != candidate[2] for other in overlapping
            )
        ]
        matches = [
            (overlap, dice, name)
            for dice, overlap, name in [find_closest_template(text), *unsuppressed]
            if dice >= 0.6
        ]
        _, dice, name = max(matches, default=(None, None, None))
        return name, dice

    templates = [
        LicenseTemplate(f"L{i}", "kind", generate_text(), stands_alone)
        for i in range(12)
    ]
    texts = [generate_text() for _ in range(400)]
    expected = [(doc_id, *find_best_match(text)) for doc_id, text in enumerate(texts)]
    assert 50 < sum(name is not None for _, name, _ in expected) < 350
    result_df = scan_licenses(
        make_numbered_documents(spark, texts), templates, min_dice=0.6
    )
    assert_same_rows(result_df.select("doc_id", "license", "dice"), expected)


def test_distinguishes_similar_templates_embedded_in_text(spark):
    rng = Random(2)
    texts = [
        f"{generate_prose(rng, 300)}.\n{template.text.strip()}\n{generate_prose(rng, 300)}"
        for template in TEMPLATES
    ]
    assert detect_licenses(spark, texts) == [template.license for template in TEMPLATES]


def test_ignores_case_wrapping_comment_markers_and_copyright_holders(spark):
    header = textwrap.indent(
        textwrap.fill(FULL_TEXTS["BSD-3-Clause"].upper(), 50), " * "
    )
    cases = {
        f"/* Copyright (c) 2031 Nobody Ltd\n{header}\n */\n{generate_prose(Random(3), 150_000)}": "BSD-3-Clause",
        FULL_TEXTS["MIT"]
        .replace("THE AUTHORS", "NOBODY LTD")
        .replace("Software", "Library", 2): "MIT",
        "Some words first. Released under the MIT licence! And more.": "MIT",
        "Copyright © 2031 Nobody and Friends, all rights reserved": "All-Rights-Reserved",
        "She was released under the terms of her bail.": None,
        "This work is licensed under the Nobody License.": None,
        "Not all rights reserved to the states were ever listed.": None,
    }
    assert detect_licenses(spark, cases) == list(cases.values())


def test_detects_embedded_header_with_modified_opening_words(spark):
    rng = Random(4)
    names = ["GPL-2.0", "GPL-3.0", "LGPL-3.0", "AGPL-3.0"]
    headers = [
        FULL_TEXTS[name].replace("This program", "This library") for name in names
    ]
    texts = [
        f"{generate_prose(rng, 300)}\n{header}\n{generate_prose(rng, 300)}"
        for header in headers
    ]
    rows = (
        scan_licenses(make_numbered_documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in rows] == [[name] for name in names]
    assert all(row.dice > 0.9 for row in rows)


def test_detects_inline_notice_without_matching_similar_licenses(spark):
    cases = {
        f"As agreed by all of its authors, this project is {template.text.strip('. ')} from now on": [
            template.license
        ]
        for template in TEMPLATES
        if template.license != "All-Rights-Reserved" and "\n" not in template.text
    }
    cases |= {
        "This project is licensed under the MIT License.": ["MIT"],
        "The code is licensed under the MIT License and the text released under CC BY-SA 4.0.": [
            "CC-BY-SA-4.0",
            "MIT",
        ],
        "They kept all rights reserved to them by the treaty.": [],
    }
    rows = (
        scan_licenses(make_numbered_documents(spark, cases)).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in rows] == list(cases.values())


def test_ranks_longest_match_first(spark):
    row = scan_licenses(
        make_numbered_documents(spark, [f"All rights reserved.\n{FULL_TEXTS['ISC']}"])
    ).first()
    assert (row.licenses, row.license_kind, row.dice) == (
        ["ISC", "All-Rights-Reserved"],
        "permissive",
        1.0,
    )


def test_edge_case_rows_have_no_license_and_preserve_other_columns(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS * 2]
    result_df = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "license", "Dice", "bigrams")
    )
    assert_same_rows(
        result_df.select("license", "dice", "licenses", "bigrams"),
        [(None, None, [], "mine")] * len(rows),
    )
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(documents(spark, []), [LicenseTemplate("X", "kind", "word")])


def test_scan_plan_has_no_shuffle_or_python_udf(spark, sample_dir):
    plan = explain_plan(scan_licenses(read(spark, sample_dir, DOCUMENTS)))
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "from_json")
    )


def test_copyright_holder_match_stops_before_license_or_long_token_on_same_line(spark):
    full_text = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    texts = [
        f"Copyright (c) 2020 Made-up Holder {suffix}"
        for suffix in (" ".join(full_text.split()), "x" * 300_000)
    ]
    assert [
        row.license
        for row in scan_licenses(make_numbered_documents(spark, texts))
        .orderBy("doc_id")
        .collect()
    ] == ["MIT", None]
