"""Tests for the data quality checks."""

import pytest

from stallbook.operators.quality import QualityCheck, QualityError
from tests.building import fact, make_facts_df
from tests.comparing import assert_same_rows

KEY = ["order_id", "dt"]


@pytest.fixture
def faulty(spark):
    """Return facts with eight keys that each appear twice, including one with a null order ID."""
    return make_facts_df(
        spark, *(fact(0, order_id=key) for key in [None, *"ABCDEFG"] * 2)
    )


def test_report_counts_violations_per_check_and_flags_first_failure(faulty):
    assert_same_rows(
        QualityCheck("facts", KEY, ["status", "colour"]).report(faulty),
        [
            ("facts", "null_key", 2, False, True),
            ("facts", "duplicate_key", 8, False, False),
            ("facts", "missing_column", 1, False, False),
        ],
    )


@pytest.mark.parametrize(
    ("switches", "message"),
    [
        ({}, "rows have a null in the key, such as .*None"),
        ({"check_nulls": False}, "8 keys are held by several rows"),
        ({"check_duplicates": False}, "rows have a null in the key, such as .*None"),
        (
            {"check_nulls": False, "check_duplicates": False},
            "columns are missing: colour",
        ),
    ],
)
def test_enforce_raises_on_first_failing_enabled_check(faulty, switches, message):
    with pytest.raises(QualityError, match=f"facts: {message}"):
        QualityCheck("facts", KEY, ["colour"], **switches).enforce(faulty)


def test_error_message_lists_at_most_five_keys(faulty):
    with pytest.raises(QualityError) as exc_info:
        QualityCheck("facts", ["order_id"]).enforce(faulty.dropna())
    assert str(exc_info.value).endswith("[('A',), ('B',), ('C',), ('D',), ('E',)]")


def test_enforce_passes_when_all_checks_are_disabled(faulty):
    QualityCheck("facts", KEY, ["colour"], False, False, False).enforce(faulty)


def test_enforce_allows_empty_tables_empty_strings_and_extra_columns(spark):
    check = QualityCheck("facts", KEY, ["status"])
    check.enforce(make_facts_df(spark))
    check.enforce(
        make_facts_df(
            spark, fact(0, order_id=""), fact(1, order_id=""), fact(1, order_id=" ")
        )
    )


def test_report_flags_missing_key_column_without_raising(spark):
    report_df = QualityCheck("facts", KEY).report(
        make_facts_df(spark, fact(0)).drop("dt")
    )
    assert {row.check_name: row.violations for row in report_df.collect()}[
        "missing_column"
    ] == 1


def test_quality_check_requires_key_column():
    with pytest.raises(ValueError, match="at least one key column"):
        QualityCheck("facts", [])


def test_enforce_short_circuits_on_first_null_key(spark):
    keys_df = spark.range(0, 8, 1, 8).selectExpr(
        "if(id = 0, NULL, string(raise_error('read too far'))) AS order_id"
    )
    with pytest.raises(QualityError, match="null in the key"):
        QualityCheck("facts", ["order_id"]).enforce(keys_df)
