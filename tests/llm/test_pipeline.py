"""Tests for corpus reports against reference SQL and for the pipeline on injected cases. All texts are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from stallbook.llm import plans
from stallbook.llm.__main__ import main
from stallbook.llm.tables import DOCUMENTS
from stallbook.plans.catalog import sql_of
from stallbook.plans.common import read
from stallbook.session import materialize_as_parquet
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_prose,
    with_conflicting_columns,
    words,
    write_corpus,
)

RANDOM = Random(1)
PASSAGE = generate_prose(RANDOM, 60)
ITEM = generate_prose(RANDOM, 20)
CLEAN_DOCS = {doc_id: generate_prose(RANDOM, 200) for doc_id in range(20)} | {
    20: f"{generate_prose(RANDOM, 200)}\n{PASSAGE}"
}
UNIQUE_PASSAGE = generate_prose(RANDOM, 100)
INJECTED_DOCS = {
    30: CLEAN_DOCS[0].upper(),
    31: CLEAN_DOCS[1],
    32: f"{CLEAN_DOCS[2]} and more",
    33: f"{PASSAGE}\n{UNIQUE_PASSAGE}",
    34: f"{generate_prose(RANDOM, 100)} {ITEM.title()}",
    35: PASSAGE,
}


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    texts = [
        *(CLEAN_DOCS | INJECTED_DOCS).items(),
        (3, CLEAN_DOCS[3]),
        (None, generate_prose(RANDOM, 80)),
        *enumerate(EDGE_CASE_TEXTS, start=40),
    ]
    rows = [
        (doc_id, text, None, ["b", "a", None][i % 3], len(text or ""))
        for i, (doc_id, text) in enumerate(texts)
    ]
    benchmark_rows = [(10, ITEM), (9, ITEM), (None, ITEM), (2, None), (3, "X")]
    return write_corpus(
        tmp_path_factory.mktemp("planted"), documents=rows, benchmark=benchmark_rows
    )


@pytest.mark.parametrize(
    "report", [plans.repeated_span_report, plans.contamination_report]
)
@pytest.mark.parametrize("folder", ["planted_dir", "sample_dir"])
def test_report_matches_reference_sql(spark, request, report, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(
        report(spark, folder), folder, sql_of(report), may_be_empty=False
    )


def test_assigns_source_weights_in_code_point_order_with_nulls_last(spark, tmp_path):
    sizes = {"a": 300, None: 250, "B": 50}
    rows = [
        (doc_id, "w " * size, None, source)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    report_df = plans.mix_report(spark, write_corpus(tmp_path, documents=rows)).select(
        "source", "target", "taken"
    )
    assert_same_rows(
        report_df, [("B", 100.0, 100), ("a", 300.0, 300), (None, 500.0, 500)]
    )


def test_each_stage_removes_only_its_injected_cases(spark, planted_dir):
    docs_df, removed_ids_by_stage = read(spark, planted_dir, DOCUMENTS), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = materialize_as_parquet(
            stage(
                spark,
                with_conflicting_columns(docs_df, "kept", "n_words", "contaminated"),
                planted_dir,
            )
        )
        assert dict(docs_df.dtypes) == DOCUMENTS.columns
        removed_ids_by_stage[name] = input_ids - {
            row.doc_id for row in docs_df.collect()
        }
    assert removed_ids_by_stage == {
        "quality_rules": {30, *range(40, 40 + len(EDGE_CASE_TEXTS))},
        "near_dedup": {31, 32},
        "substring_dedup": {35},
        "decontamination": {34},
    }
    remaining_df = docs_df.dropna(subset="doc_id").select("doc_id", "text", "n_chars")
    assert_same_rows(
        remaining_df,
        [
            (doc_id, text, len(text))
            for doc_id, text in (CLEAN_DOCS | {33: UNIQUE_PASSAGE}).items()
        ],
    )

    n_mixed_words = sum(
        len(words(chunk.text))
        for chunk in corpus_pipeline.STAGES[-1][1](
            spark, docs_df, planted_dir
        ).collect()
    )
    assert n_mixed_words == pytest.approx(
        1.5 * sum(len(words(row.text)) for row in docs_df.collect()), abs=2
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []


def test_cli_writes_reports_and_audits(spark, planted_dir, tmp_path):
    main(
        ["quality_rule_report", f"--input={planted_dir}", f"--output={tmp_path}/rules"]
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rules"),
        plans.quality_rule_report(spark, planted_dir),
    )

    (tmp_path / "replica").mkdir()
    (tmp_path / "replica/only.warc").write_text("made-up bytes that are no record")
    main(["audit", f"{tmp_path}/replica", f"--output={tmp_path}/audit"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/audit").select("file", "fault"),
        [("only.warc", "unreadable")],
    )
