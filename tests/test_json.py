"""Tests for parsing JSON orders and envelopes. All inputs are synthetic, and any malformed JSON is intentional."""

import json
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stallbook.operators.envelopes import (
    audit_envelopes,
    load_rejection_reason,
    accepted_orders,
    rejected_files,
    unpack_envelopes,
)
from stallbook.operators.payloads import (
    FIELD_TYPES,
    DUPLICATE_KEYS_CONF,
    decode_payloads,
    key_profile,
    with_parsed_json,
)
from stallbook.schemas import BRONZE_OBJECTS, RAW_ORDERS
from tests.building import day, make_envelope, fact, make_df
from tests.comparing import assert_same_rows


def decode_field_cases(spark, field, cases, with_defaults=False):
    """Map each JSON value in `cases` to its decoded value for `field`. A None case omits the key."""
    payloads = ["{}" if text is None else f'{{"{field}": {text}}}' for text in cases]
    raw_df = make_df(
        spark,
        RAW_ORDERS,
        [(payload, day(offset)) for offset, payload in enumerate(payloads)],
    )
    rows = sorted(decode_payloads(raw_df, [field], with_defaults).collect())
    return {text: row[field] for text, row in zip(cases, rows, strict=True)}


def make_bronze_df(spark, bodies):
    return make_df(
        spark,
        BRONZE_OBJECTS,
        [(object_id, day(0), body) for object_id, body in enumerate(bodies)],
    )


def test_default_applies_only_to_missing_keys(spark):
    cases = {
        None: "unknown",
        "null": None,
        '""': "",
        '"A\\u00e9\\n"': "Aé\n",
        "5": None,
        "true": None,
        "{}": None,
    }
    assert decode_field_cases(spark, "seller_name", cases, with_defaults=True) == cases


def test_amounts_accept_numbers_and_decimal_strings_and_round_half_away_from_zero(
    spark,
):
    valid_amounts = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        '"2.675"': "2.68",
        "1e2": "100",
        '"007"': "7",
        "1E-9": "0",
    }
    valid_amounts |= {"9999999999999999.99": "9999999999999999.99", "0.00000001": "0"}
    invalid_amounts = [
        "9999999999999999.995",
        "1e999",
        '"1e2"',
        '" 1"',
        '"1\\n"',
        '"1,5"',
        '"NaN"',
        '""',
        "true",
        "[1]",
    ]
    cases = {
        text: Decimal(value) for text, value in valid_amounts.items()
    } | dict.fromkeys([*invalid_amounts, "null", None])
    assert decode_field_cases(spark, "total_amount", cases) == cases


def test_quantities_are_rounded_and_must_fit_integer_range(spark):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        '"2.49"': 2,
        "2147483647.4": 2147483647,
        "2147483647.5": None,
        '"٢"': None,
    }
    assert decode_field_cases(spark, "quantity", cases) == cases


def test_dates_must_be_valid_and_in_strict_iso_format(spark):
    invalid_dates = [
        '"2026-02-29"',
        '"2026-2-1"',
        '"2026-02-01 "',
        '"2026-02-01T10:00"',
        '"0000-01-01"',
        "20260201",
    ]
    cases = {
        '"2024-02-29"': date(2024, 2, 29),
        '"0001-01-01"': date.min,
    } | dict.fromkeys(invalid_dates)
    assert decode_field_cases(spark, "dt", cases) == cases


def test_duplicate_keys_use_last_value_and_are_case_sensitive(spark):
    body = '{"orders": 1, "orders": [{"status": "a", "x": {"k": 1, "k": 2}, "st\\u0061tus": "b", "Status": "c"}]}'
    assert [
        row.status
        for row in accepted_orders(
            unpack_envelopes(make_bronze_df(spark, [body]), ["status"])
        ).collect()
    ] == ["b"]


def test_array_positions_count_non_object_elements(spark):
    orders_df = accepted_orders(
        unpack_envelopes(
            make_bronze_df(
                spark, ['{"orders": [null, {}, "x", [{}], {"status": "a"}]}']
            ),
            ["status"],
        )
    )
    assert_same_rows(orders_df.select("pos", "status"), [(1, None), (4, "a")])


def test_audit_classifies_envelope_files(spark):
    invalid_json = [
        "",
        " ",
        "{} x",
        "{}{}",
        "{}]",
        "{},1",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a": "\n"}',
        "﻿{}",
    ]
    cases = dict.fromkeys(invalid_json, "not_json") | {
        "null": "not_object",
        '[{"orders": []}]': "not_object",
        '"{}"': "not_object",
        '{"Orders": []}': "orders_absent",
        '{"orders": null}': "orders_not_list",
        '{"orders": "[]"}': "orders_not_list",
        '{"orders": {}}': "orders_not_list",
        ' \n{"orders": []}\t': "ok",
    }
    verdicts = [
        row.verdict
        for row in sorted(audit_envelopes(make_bronze_df(spark, cases)).collect())
    ]
    assert dict(zip(cases, verdicts, strict=True)) == cases


def test_json_validation_matches_python_parser_on_mutated_input(spark):
    valid_json = (
        '{"date": "d", "orders": [{"a": [1, -2.5e3, true], "b": "x\\"y"}, null]}'
    )
    mutated_bodies = [
        valid_json[:pos] + token + suffix
        for pos in range(len(valid_json) + 1)
        for token in ("", "]", "}", ",", '"', "0")
        for suffix in ("", valid_json[pos:], valid_json[pos + 1 :])
    ]

    def is_valid_json(body):
        try:
            json.loads(body)
        except ValueError:
            return False
        return True

    audit_rows = sorted(
        audit_envelopes(make_bronze_df(spark, mutated_bodies)).collect()
    )
    assert [row.verdict != "not_json" for row in audit_rows] == [
        is_valid_json(body) for body in mutated_bodies
    ]


def test_one_invalid_order_rejects_entire_file(spark):
    files = [
        make_envelope(1, 0, fact(0), fact(0, None, quantity="2")),
        make_envelope(2, 0, fact(0), fact(0, order_id=7), "later"),
        make_envelope(3, 0, fact(0, quantity="two")),
        make_envelope(4, 0, fact(0), None),
    ]
    unpacked = unpack_envelopes(
        make_df(spark, BRONZE_OBJECTS, files),
        tuple(FIELD_TYPES),
        load_rejection_reason(),
    )
    assert_same_rows(
        accepted_orders(unpacked).select("object_id", "quantity"), [(1, 1), (1, 2)]
    )
    assert_same_rows(
        rejected_files(unpacked).select("object_id", "reason", "body"),
        [
            (2, "order 1 has no valid order_id", files[1]["body"]),
            (3, "order 0 has an unreadable quantity", files[2]["body"]),
            (4, "order 1 is not an object", files[3]["body"]),
        ],
    )


def test_key_profile_counts_top_level_keys_once_using_last_value_type(spark):
    payload = '{"a": 1, "a": [], "b.c": {"d": 1}, "": null, "e": 1e999, "f": false}'
    raw_df = make_df(
        spark, RAW_ORDERS, [(payload, day(0)), (payload, day(0)), ("[]", day(0))]
    )
    assert_same_rows(
        key_profile(raw_df, expected=["a", "d"]).drop("batch_dt"),
        [
            ("a", "array", True, 2),
            ("d", "absent", True, 2),
            ("b.c", "object", False, 2),
            ("", "null", False, 2),
            ("e", "number", False, 2),
            ("f", "boolean", False, 2),
        ],
    )


def test_file_exceeding_variant_size_limit_is_fully_read(spark):
    order_json = json.dumps(fact(0, note="x" * 70_000), default=str)
    body = F.concat(
        F.lit('{"orders": ['),
        F.repeat(F.lit(f"{order_json},"), F.col("id").cast("int")),
        F.lit(f"{order_json}]}}"),
    )
    files_df = (
        spark.range(2000, 2001)
        .select("id", F.lit(day(0)), body)
        .toDF(*BRONZE_OBJECTS.columns)
    )
    assert files_df.select(F.octet_length("body")).first()[0] > 128 << 20
    assert_same_rows(
        audit_envelopes(files_df).select("verdict", "n_orders", "n_keyless"),
        [("ok", 2001, 0)],
    )
    assert_same_rows(
        accepted_orders(
            unpack_envelopes(files_df, tuple(FIELD_TYPES), load_rejection_reason())
        ).select("pos"),
        zip(range(2001)),
    )


def test_orders_from_single_file_are_decoded_in_multiple_tasks(spark, as_if_large):
    files_df = make_df(
        spark, BRONZE_OBJECTS, [make_envelope(1, 0, *(fact(0) for _ in range(200)))]
    )
    assert (
        len(
            unpack_envelopes(
                files_df, tuple(FIELD_TYPES), load_rejection_reason()
            ).elements.inputFiles()
        )
        == 8
    )


def test_unparseable_order_raises_instead_of_being_dropped(spark):
    nested_json = "[" * 1500 + "]" * 1500
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        unpack_envelopes(
            make_bronze_df(spark, [f'{{"orders": [{{"tags": {nested_json}}}]}}']),
            ["status"],
        )


def test_parsing_raises_when_session_disallows_duplicate_keys(spark, settings):
    with_parsed_json(make_bronze_df(spark, []), "json", "body")
    settings({DUPLICATE_KEYS_CONF: "false"})
    with pytest.raises(RuntimeError, match="must not be turned off"):
        with_parsed_json(make_bronze_df(spark, []), "json", "body")
