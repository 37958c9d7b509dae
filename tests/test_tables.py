"""Test table storage: partition overwrites, atomic writes and snapshot isolation."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stallbook import DateRange, Warehouse
from stallbook.schemas import ANOMALY_LOG, DIM_SELLER, FACT_ORDERS
from stallbook.sources.files import ConcurrentWriteError
from tests.building import day, fact, make_facts_df, make_df
from tests.comparing import assert_same_rows


@pytest.fixture
def facts(spark, warehouse):
    table = warehouse.table(FACT_ORDERS)
    table.replace(make_facts_df(spark, fact(0, 1), fact(1, 2), fact(2, 3)))
    return table


def amounts(warehouse):
    return sorted(row.total_amount for row in warehouse.read(FACT_ORDERS).collect())


def test_missing_table_reads_as_empty_with_declared_schema(warehouse):
    assert not warehouse.table(FACT_ORDERS).exists
    assert warehouse.read(FACT_ORDERS).dtypes == list(FACT_ORDERS.columns.items())
    assert amounts(warehouse) == []


def test_replace_days_preserves_other_partitions(spark, warehouse, facts):
    other_dirs = facts.folders([day(0), day(2)])
    facts.replace_days(make_facts_df(spark, fact(1, 20)), [day(1)])
    assert amounts(warehouse) == [1, 3, 20]
    assert sorted(facts.folders([day(0), day(2)])) == sorted(other_dirs)


@pytest.mark.parametrize("days", [[day(1), day(2)], DateRange(first=day(1))])
def test_replace_days_clears_partitions_with_no_new_rows(spark, warehouse, facts, days):
    facts.replace_days(make_facts_df(spark), days)
    assert amounts(warehouse) == [1]


def test_replace_days_rejects_rows_outside_target_partitions(spark, warehouse, facts):
    with pytest.raises(ValueError, match="outside the days"):
        facts.replace_days(make_facts_df(spark, fact(1, 20), fact(2, 30)), [day(1)])
    assert amounts(warehouse) == [1, 2, 3]


def test_failed_write_leaves_table_unchanged(warehouse, facts):
    failing_expr = F.when(
        F.col("total_amount") == 3, F.raise_error(F.lit("planned failure"))
    ).otherwise(9)
    with pytest.raises(Exception, match="planned failure"):
        facts.replace(facts.read().withColumn("total_amount", failing_expr))
    assert amounts(warehouse) == [1, 2, 3]


def test_read_returns_snapshot_unaffected_by_later_writes(spark, facts):
    snapshot_df = facts.read()
    facts.replace(make_facts_df(spark))
    assert snapshot_df.count() == 3


def test_second_concurrent_writer_is_rejected(spark, warehouse, facts):
    concurrent_writer = warehouse.table(FACT_ORDERS)
    facts.append(make_facts_df(spark, fact(0, 4)))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(make_facts_df(spark, fact(0, 5)))
    assert amounts(warehouse) == [1, 2, 3, 4]


def test_replaced_dirs_are_listed_as_unused_but_not_deleted(spark, facts):
    replaced_dirs = facts.folders([day(1)])
    facts.replace_days(make_facts_df(spark, fact(1, 20)), [day(1)])
    assert facts.unused_folders() == replaced_dirs
    assert list(Path(replaced_dirs[0].removeprefix("file:")).glob("*.parquet"))


def test_external_data_is_read_in_place_until_partition_is_overwritten(
    spark, warehouse, tmp_path
):
    rows = [("S1", dt, "stock_out", 1.0, 1.0) for dt in (day(0), day(1), day(2), None)]
    make_df(spark, ANOMALY_LOG, rows).write.parquet(f"{tmp_path}/existing")
    table = warehouse.table(ANOMALY_LOG)
    table.adopt(f"{tmp_path}/existing")
    assert table.folders() == []
    assert_same_rows(table.read([day(1)]), rows[1:2])

    new_row = ("S2", day(2), None, None, None)
    table.replace_days(make_df(spark, ANOMALY_LOG, []), DateRange(last=day(1)))
    table.append(make_df(spark, ANOMALY_LOG, [new_row]))
    assert_same_rows(warehouse.read(ANOMALY_LOG), [*rows[2:], new_row])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/existing"), rows)


def test_read_as_found_omits_columns_missing_from_external_data(
    spark, warehouse, tmp_path
):
    make_facts_df(spark, fact(0)).drop("status").write.parquet(
        f"{tmp_path}/existing", partitionBy="dt"
    )
    table = warehouse.table(FACT_ORDERS)
    table.adopt(f"{tmp_path}/existing")
    table.append(make_facts_df(spark, fact(1)))
    assert set(FACT_ORDERS.columns) - set(table.read_as_found().columns) == {"status"}
    assert_same_rows(
        table.read().select("dt", "status"), [(day(0), None), (day(1), "completed")]
    )


def test_compaction_merges_appends_and_preserves_other_partitions(
    spark, warehouse, facts
):
    facts.append(make_facts_df(spark, fact(0, 4)))
    other_dirs = facts.folders([day(1), day(2)])
    facts.compact()
    assert amounts(warehouse) == [1, 2, 3, 4]
    assert len(facts.folders([day(0)])) == 1
    assert sorted(facts.folders([day(1), day(2)])) == sorted(other_dirs)


def test_nulls_boundary_dates_and_special_strings_round_trip(spark, warehouse):
    rows = [
        ("", None, "", 1.0, None),
        (None, date.min, "a/b=c", None, 2.0),
        ("x", date.max, None, 0.0, 0.0),
    ]
    warehouse.table(ANOMALY_LOG).replace(make_df(spark, ANOMALY_LOG, rows))
    assert_same_rows(warehouse.read(ANOMALY_LOG), rows)


def test_warehouse_path_supports_spaces_and_equals_signs(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/my shop/env=test/")
    warehouse.table(FACT_ORDERS).append(make_facts_df(spark, fact(0, 1)))
    for seller in ("S1", "S2"):
        warehouse.table(DIM_SELLER).append(make_df(spark, DIM_SELLER, [(seller,)]))
    assert amounts(warehouse) == [1]
    assert warehouse.read(DIM_SELLER).count() == 2
