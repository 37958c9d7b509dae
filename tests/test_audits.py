"""Tests for feed and warehouse audits, using datasets small enough to verify by hand."""

import json
from random import Random

import pytest

from stallbook import DateRange
from stallbook.analytics import audits
from stallbook.analytics.feed import (
    compute_lateness_profile,
    estimate_open_day_revenue,
    build_seller_history,
    compute_status_transitions,
)
from stallbook.operators.deliveries import change_log
from stallbook.operators.dimensions import SELLER
from stallbook.schemas import ANOMALY_LOG, DIM_SELLER, RAW_ORDERS
from tests.building import (
    day,
    make_delivery,
    fact,
    make_facts_df,
    make_feed_df,
    make_df,
)
from tests.comparing import assert_same_rows


def test_reports_null_key_columns_and_treats_empty_id_as_non_null(spark):
    null_key_row = make_delivery(1, 0, seller=None, order_id=None, feed_seq=7)
    result_df = audits.find_null_key_rows(
        make_feed_df(
            spark, null_key_row, null_key_row, make_delivery(1, 0, None, seller="")
        )
    )
    assert_same_rows(result_df, [(7, day(1), None, day(0), "order_id,seller_id")] * 2)


def test_counts_duplicate_orders_by_rows_deliveries_and_versions(spark):
    original, redelivered, updated = (
        make_delivery(batch, 0, amount, order_id="A")
        for batch, amount in [(1, 5), (2, 5), (4, None)]
    )
    feed_df = make_feed_df(
        spark,
        original,
        original,
        redelivered,
        updated,
        make_delivery(1, 1, order_id="A"),
        make_delivery(1, 0, order_id="a"),
    )
    assert_same_rows(
        audits.find_duplicate_orders(feed_df), [("A", day(0), 4, 3, 2, day(1), day(4))]
    )


def test_suggests_orphan_id_repairs_only_for_unambiguous_matches(spark):
    facts_df = make_facts_df(
        spark,
        fact(0),
        fact(1, 2, " s1"),
        fact(3, 3, " s1"),
        fact(0, 4, "S2 "),
        fact(0, None, None),
    )
    dimension_dfs = {SELLER: make_df(spark, DIM_SELLER, [("S1",), ("S2",), ("s2",)])}
    assert_same_rows(
        audits.find_orphan_ids(facts_df, dimension_dfs).drop("dimension"),
        [
            (" s1", 2, 5, day(1), day(3)),
            ("S2 ", 1, 4, day(0), day(0)),
            (None, 1, None, day(0), day(0)),
        ],
    )
    assert_same_rows(
        audits.suggest_id_repairs(facts_df, dimension_dfs),
        [("seller", " s1", "S1", 2, 5)],
    )


def test_log_audit_detects_incorrect_and_missing_entries(spark):
    facts_df = make_facts_df(
        spark, fact(0, 100), *(fact(day_offset, 0) for day_offset in range(1, 8))
    )
    entries = [(2, 1.0), (4, 0.5), (5, 1.0), (5, 1.0), (6, None), (9, 1.0)]
    log_rows = [
        ("S1", day(day_offset), "revenue_drop", value) for day_offset, value in entries
    ]
    log_df = make_df(spark, ANOMALY_LOG, [*log_rows, ("S1", day(0), "stock_out")])
    expected_findings = {
        3: "missing",
        4: "wrong_value",
        5: "repeated",
        6: "wrong_value",
        7: "missing",
        9: "unfounded",
    }
    result_df = audits.audit_revenue_drop_log(log_df, facts_df).select("dt", "finding")
    assert_same_rows(
        result_df,
        [
            (day(day_offset), finding)
            for day_offset, finding in expected_findings.items()
        ],
    )
    assert_same_rows(
        audits.audit_revenue_drop_log(log_df, facts_df, DateRange(day(0), day(2))),
        [("S1", day(1), "missing", 0, 1.0)],
    )


def test_reconciliation_accepts_any_matching_payload_and_requires_one_only_on_batch_days(
    spark,
):
    fact_rows = [
        fact(0, 1, order_id="same"),
        fact(0, 1, order_id="other"),
        fact(0, None, order_id="bare"),
        fact(5),
    ]
    payloads = [
        fact_rows[0],
        fact(0, 2, order_id="same"),
        fact(0, 2, order_id="other"),
        fact(3, order_id="new"),
    ]
    raw_df = make_df(
        spark,
        RAW_ORDERS,
        [(json.dumps(order, default=str), day(0)) for order in payloads],
    )
    assert_same_rows(
        audits.reconcile_raw_with_facts(raw_df, make_facts_df(spark, *fact_rows)),
        [
            ("other", day(0), "amount_differs", 1, 1),
            ("bare", day(0), "missing_in_raw", 0, None),
            ("new", day(3), "missing_in_fact", 1, None),
        ],
    )


def test_attribute_drift_uses_latest_non_null_value(spark):
    names = ["New", "Old", "New", None]
    rows = [
        make_delivery(batch, 0, seller_name=name, seller_country="FR")
        for batch, name in enumerate(names)
    ]
    dimension_dfs = {SELLER: make_df(spark, DIM_SELLER, [("S1", "Old", "FR")])}
    drift_df = audits.detect_attribute_drift(
        make_feed_df(spark, *rows, rows[0]), dimension_dfs
    )
    assert_same_rows(drift_df, [("seller", "S1", "name", "Old", "New", 2)])


def test_lateness_uses_first_delivery_of_each_order(spark):
    feed_df = make_feed_df(
        spark,
        make_delivery(0, 1, 1),
        make_delivery(1, 1, 2, order_id="A"),
        make_delivery(4, 1, 9, order_id="A"),
        make_delivery(1, 1, 3),
    ).union(make_feed_df(spark, make_delivery(9, 1, None)))
    assert_same_rows(
        compute_lateness_profile(feed_df).drop("dt"),
        [(-1, 1, 1, 0.25), (0, 2, 5, 0.75), (8, 1, None, 1.0)],
    )


def test_open_day_estimate_uses_latest_amounts_and_accounts_for_very_late_orders(spark):
    closed_day_rows = [make_delivery(lag, 0) for lag in (0, 0, 1, 9)]
    corrected_order_rows = [
        make_delivery(9, 9, 50, order_id="A"),
        make_delivery(10, 9, 30, order_id="A"),
    ]
    estimates_df = estimate_open_day_revenue(
        make_feed_df(spark, *closed_day_rows, *corrected_order_rows),
        DateRange(day(0), day(10)),
    )
    assert_same_rows(estimates_df, [(day(9), 1, 1, 30, 0.75, 40.0)])


def test_open_day_estimates_approximate_final_revenue(spark):
    rng = Random(1)
    lags = [0] * 10 + [1] * 4 + [2, 3, 5, 9, 12, 15]
    feed_df = make_feed_df(
        spark,
        *(
            make_delivery(day_offset + rng.choice(lags), day_offset)
            for day_offset in range(30)
            for _ in range(1000)
        ),
    )
    estimates = estimate_open_day_revenue(feed_df, DateRange(day(0), day(29))).collect()
    assert max(row.revenue for row in estimates) < 9000
    assert [row.expected_revenue for row in estimates] == pytest.approx(
        [10_000] * 7, rel=0.06
    )


def test_transitions_start_from_stored_status_and_ignore_case_and_whitespace(spark):
    facts_df = make_facts_df(
        spark,
        fact(0, order_id="A", status="pending"),
        fact(0, order_id="B", status="Pending "),
    )
    status_updates = [
        (1, "A", "PENDING"),
        (2, "A", "completed"),
        (5, "B", "completed"),
        (6, "B", None),
        (1, "C", "refunded"),
    ]
    feed_df = make_feed_df(
        spark,
        *(
            make_delivery(batch, 0, order_id=order_id, status=status)
            for batch, order_id, status in status_updates
        ),
    )
    expected = [("pending", "completed", 2, 20, 3.5), ("completed", None, 1, 10, 6.0)]
    assert_same_rows(compute_status_transitions(feed_df, facts_df), expected)


def test_seller_history_uses_last_complete_record_per_batch(spark):
    name_updates = [(0, "A"), (1, "B"), (1, "A"), (2, "B"), (2, None), (4, "A")]
    feed_df = make_feed_df(
        spark,
        *(
            make_delivery(batch, 0, seller_name=name, seller_country="FR")
            for batch, name in name_updates
        ),
    )
    assert_same_rows(
        build_seller_history(feed_df).drop("seller_id", "country"),
        [(1, "A", day(0), day(2)), (2, "B", day(2), day(4)), (3, "A", day(4), None)],
    )


def test_change_log_compares_each_delivery_with_previous_version(spark):
    versions = [("A", 10), ("A", 4), ("A", None), ("B", 7), (None, 1)]
    rows = [
        make_delivery(1, 0, amount, order_id=order_id, feed_seq=feed_seq)
        for feed_seq, (order_id, amount) in enumerate(versions)
    ]
    log_df = change_log(
        make_feed_df(spark, *rows, rows[1]),
        make_facts_df(spark, fact(0, 10, order_id="A")),
    )
    assert_same_rows(
        log_df.select("feed_seq", "outcome", "amount_delta"),
        [
            (0, "unchanged", 0),
            (1, "update", -6),
            (2, "update", -4),
            (3, "insert", 7),
            (4, "quarantined", None),
        ],
    )
