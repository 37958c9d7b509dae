"""Tests for the CLI, invoked as a scheduler would invoke it."""

import pytest

from stallbook.cli import main
from stallbook.jobs.publishing import read_dashboard
from stallbook.schemas import (
    ANOMALY_LOG,
    DIM_DATE,
    DIM_SELLER,
    FACT_ORDERS,
    SELLER_KPIS,
)
from tests.building import (
    day,
    make_delivery,
    fact,
    make_facts_df,
    make_feed_df,
    write_inputs,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def inputs(tmp_path):
    tables = {
        "fact_orders": [fact(0, 100)],
        "order_feed": [make_delivery(1, 1, 50), make_delivery(2, 2, 15)],
        "seller_feed": [(1, day(0), "S1", "Listed", "FR")],
    }
    return f"--input={write_inputs(tmp_path, tables)}"


@pytest.fixture
def run(warehouse):
    return lambda *args: main([*args, f"--warehouse={warehouse.root}"])


def test_end_to_end_from_warehouse_import_to_dashboard(
    spark, warehouse, run, inputs, capsys
):
    commands = [
        ["import", inputs, "--in-place"],
        ["ingest", inputs, f"--date={day(1)}"],
        ["build", f"--date={day(1)}"],
        ["kpis", "--restate"],
        ["anomalies", f"--date={day(1)}", "--all-metrics"],
        ["daily", inputs, f"--from={day(2)}"],
        ["merge", inputs, f"--date={day(2)}"],
        ["refresh"],
        ["sketch"],
        ["dimensions", inputs],
        ["check"],
        ["dashboard"],
        ["export"],
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    assert [row.avg_7d for row in sorted(warehouse.read(SELLER_KPIS).collect())] == [
        100,
        75,
        55,
    ]
    assert_same_rows(
        warehouse.read(ANOMALY_LOG).select("dt", "value"),
        [(day(1), 0.5), (day(2), 0.8)],
    )
    assert_same_rows(warehouse.read(DIM_SELLER), [("S1", "Listed", "FR", None)])
    assert warehouse.read(DIM_DATE).count() == 3
    assert read_dashboard(warehouse)["tiles"].first().total_text == "165 €"
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == 3


def test_missing_day_or_failed_check_returns_nonzero_exit_code(spark, warehouse, run):
    assert run("create") == 0
    assert run("build", f"--date={day(1)}") == 1
    warehouse.table(FACT_ORDERS).append(make_facts_df(spark, fact(0, order_id=None)))
    assert run("check") == 1


def test_gate_validates_any_table_with_optional_key_checks(spark, tmp_path):
    make_facts_df(spark, fact(0, seller=None), fact(0, seller=None)).write.parquet(
        f"{tmp_path}/table"
    )
    gate_args = ["gate", f"{tmp_path}/table", "--key", "seller_id", "dt"]
    assert (
        main([*gate_args, "--allow-nulls"])
        == main([*gate_args, "--allow-duplicates"])
        == 1
    )
    assert main([*gate_args, "--allow-nulls", "--allow-duplicates"]) == 0
    assert (
        main([*gate_args, "--allow-nulls", "--allow-duplicates", "--expect", "colour"])
        == 1
    )


def test_reports_run_on_live_tables(spark, warehouse, run, inputs, tmp_path):
    assert [run("load", inputs), run("kpis"), run("compact")] == [0, 0, 0]
    assert run("seller", "S1", f"--output={tmp_path}/series") == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/series"),
        [("S1", day(1), 1, 50), ("S1", day(2), 2, 15)],
    )
    assert (
        main(
            [
                "plan",
                "top_sellers",
                f"--input={warehouse.root}",
                f"--output={tmp_path}/top",
            ]
        )
        == 0
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), [(1, "S1", 65)])
    assert main(["plan", "dq_null_keys", f"--input={warehouse.root}"]) == 1


def test_stream_processes_available_data_and_exits(spark, warehouse, run, tmp_path):
    make_feed_df(spark, make_delivery(0, 0)).write.parquet(f"{tmp_path}/inbox")
    assert run("stream", "facts", f"--inbox={tmp_path}/inbox") == 0
    assert warehouse.read(FACT_ORDERS).count() == 1


def test_plan_writes_result(spark, inputs, tmp_path):
    assert main(["plan", "top_sellers", inputs, f"--output={tmp_path}/result"]) == 0
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), [(1, "S1", 100)])
