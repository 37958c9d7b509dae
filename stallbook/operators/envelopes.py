"""Pack, validate and unpack the data lake's file format: `{"date": "YYYY-MM-DD", "orders": [...]}`.

Each file is a row with its content in `body`. All other columns identify the file and are passed through. The task
that reads a file only splits it into orders. These are then repartitioned across all tasks for casting and
validation, regardless of file size.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.json_values import as_text, is_missing_or_null
from stallbook.operators.envelope_splitting import ELEMENT_COLUMNS, split_files
from stallbook.operators.ordering import (
    TIEBREAKER,
    with_tiebreaker,
    with_running_totals,
)
from stallbook.operators.payloads import (
    KEEP_NULLS_OPTIONS,
    allow_duplicate_json_keys,
    with_column_evaluated_once,
    json_object_type,
    order_fields,
)
from stallbook.operators.skew import skew_join
from stallbook.schemas import ARRIVAL_COLUMNS, ORDER_FIELDS, WAREHOUSE_KEYS, to_ddl
from stallbook.session import materialize_as_parquet

# Files are applied in the sort order of these columns, and orders within a file by `pos`.
FILE_IDENTITY = {"batch_dt": "date", "object_id": "bigint", "file_name": "string"}
FILE_COLUMNS = {**FILE_IDENTITY, "body": "string"}
READABLE_VERDICTS = ("ok", "orders_absent")

# Output rolls over to a new file after the order that reaches either limit.
ORDERS_PER_ENVELOPE = 10_000
ENVELOPE_BYTES = 8 << 20


class UnpackedEnvelopes(NamedTuple):
    """Validated and unpacked files, consumed by `accepted_orders`, `rejected_files` and `file_outcomes`.

    Attributes:
        elements: one row per array element, with its file key, `pos` and, if it is an object, its typed `order`.
            A file with no elements has one row with a null `pos`.
        refused: the rejected files and their `reason`, without `body`.
    """

    files: DataFrame
    elements: DataFrame
    refused: DataFrame

    @property
    def identity(self) -> list[str]:
        """The columns that identify a file."""
        return [name for name in self.files.columns if name != "body"]


def pack_envelopes(
    feed: DataFrame,
    orders_per_envelope: int = ORDERS_PER_ENVELOPE,
    envelope_bytes: int = ENVELOPE_BYTES,
) -> DataFrame:
    """Pack deliveries into (`batch_dt`, `date`, `orders`) rows, in arrival order across partitions, rows and arrays."""
    orders = with_tiebreaker(
        feed.select(*ARRIVAL_COLUMNS, F.struct(*ORDER_FIELDS).alias("order")),
        ["feed_seq"],
    )
    # Count each order as at least envelope_bytes / orders_per_envelope, so one running total enforces both limits.
    n_bytes = F.octet_length(F.to_json("order", KEEP_NULLS_OPTIONS)) + len(",")
    weighted_df = orders.withColumn(
        "weight", F.greatest(n_bytes, F.lit(-(-envelope_bytes // orders_per_envelope)))
    )
    cumulative_df = with_running_totals(
        weighted_df, {"end": F.col("weight")}, ["feed_seq", TIEBREAKER], ["batch_dt"]
    )

    envelope_key = ["batch_dt", "number"]
    envelopes = (
        cumulative_df.withColumn(
            "number", F.expr(f"(`end` - weight) div {envelope_bytes}")
        )
        .repartitionByRange(*envelope_key)
        .groupBy(*envelope_key)
        .agg(
            F.sort_array(F.collect_list(F.struct("end", "order")))["order"].alias(
                "orders"
            )
        )
    )
    return envelopes.sortWithinPartitions(*envelope_key).select(
        "batch_dt", F.col("batch_dt").alias("date"), "orders"
    )


def load_rejection_reason() -> Column:
    """Return the reason an element blocks its file from the warehouse load, or null if the element is valid."""
    order = F.col("order")
    return F.coalesce(
        F.when(order.isNull(), "is not an object"),
        *map(missing_id, WAREHOUSE_KEYS),
        *(
            F.when(
                order[name].isNull() & ~is_missing_or_null(F.col("fields")[name]),
                f"has an unreadable {name}",
            )
            for name in ("quantity", "total_amount")
        ),
    )


def missing_id(id_column: str) -> Column:
    """Return a rejection reason if an element has no valid `id_column`, otherwise null.

    A missing id excludes the whole file from the corresponding dimension's load.
    """
    return F.when(F.col("order")[id_column].isNull(), f"has no valid {id_column}")


def unpack_envelopes(
    files: DataFrame,
    field_names: Sequence[str],
    rejection_reason: Column | None = None,
    with_defaults: bool = False,
) -> UnpackedEnvelopes:
    """Cast each order's `field_names` once, and reject files that are malformed or contain an invalid element.

    Args:
        rejection_reason: an expression over the typed `order` and untyped `fields` that gives the reason an element
            is invalid. By default, all elements are accepted.
        with_defaults: default missing attributes to 'unknown'.
    """
    file_key = files.drop("body").columns
    pos = F.col("pos")
    status = F.col("verdict")
    order = F.when(
        F.col("fields").isNotNull(),
        F.struct(*order_fields("fields", field_names, with_defaults)),
    )
    error = F.when(~status.isin(*READABLE_VERDICTS), status)
    if rejection_reason is not None:
        error = error.otherwise(
            F.concat(F.lit("order "), pos.cast("string"), F.lit(" "), rejection_reason)
        )
    typed_df = with_column_evaluated_once(
        _parse_elements(files, field_names), "order", order
    )
    elements = materialize_as_parquet(
        typed_df.select(*file_key, "pos", "order", error.alias("fault"))
    )

    first_error = F.min(F.struct("pos", "fault"))["fault"].alias("reason")
    rejected_df = materialize_as_parquet(
        elements.filter(F.col("fault").isNotNull()).groupBy(*file_key).agg(first_error)
    )
    return UnpackedEnvelopes(files, elements.drop("fault"), rejected_df)


def accepted_orders(unpacked: UnpackedEnvelopes) -> DataFrame:
    """Return the orders from accepted files, skipping elements that are not JSON objects."""
    orders = (
        unpacked.elements.filter(F.col("order").isNotNull())
        .select("*", "order.*")
        .drop("order")
    )
    return skew_join(orders, unpacked.refused, unpacked.identity, "left_anti")


def rejected_files(unpacked: UnpackedEnvelopes) -> DataFrame:
    """Return the rejected files with all their columns and the rejection `reason`."""
    return unpacked.files.join(unpacked.refused, unpacked.identity)


def file_outcomes(unpacked: UnpackedEnvelopes) -> DataFrame:
    """Return each file's `refused` flag and its element count as `n_orders` (0 for rejected files)."""
    counts = unpacked.elements.groupBy(*unpacked.identity).agg(
        F.count("pos").alias("n_elements")
    )
    is_rejected = F.col("reason").isNotNull()
    outcome = {
        "refused": is_rejected,
        "n_orders": F.when(is_rejected, 0).otherwise(F.col("n_elements")),
    }
    return (
        counts.join(unpacked.refused, unpacked.identity, "left")
        .withColumns(outcome)
        .drop("n_elements", "reason")
    )


def renumber_by_arrival(orders: DataFrame) -> DataFrame:
    """Convert `pos` from a per-file index to a zero-based index across all files with the same `batch_dt`."""
    counts = orders.groupBy(*FILE_IDENTITY).agg((F.max("pos") + 1).alias("n_orders"))
    end_offsets = with_running_totals(
        counts, {"end": F.col("n_orders")}, ["object_id", "file_name"], ["batch_dt"]
    )
    batch_pos = F.col("end") - F.col("n_orders") + F.col("pos")
    joined_df = orders.join(materialize_as_parquet(end_offsets), list(FILE_IDENTITY))
    return joined_df.select("batch_dt", batch_pos.alias("pos"), *ORDER_FIELDS)


def audit_envelopes(files: DataFrame) -> DataFrame:
    """Report each file's readability, order count, missing-id count, and whether its date differs from `batch_dt`."""
    file_key = files.drop("body").columns
    is_readable = F.col("verdict").isin(*READABLE_VERDICTS)
    is_missing_id = (
        F.col("pos").isNotNull() & as_text(F.col("fields.order_id")).isNull()
    )
    has_date_mismatch = F.col("stated_day") != F.col("batch_dt").cast("string")
    file_stats = (
        _parse_elements(files, ["order_id"])
        .groupBy(*file_key, "verdict", "stated_day")
        .agg(
            is_readable.alias("readable"),
            F.when(is_readable, F.count("pos")).alias("n_orders"),
            F.when(is_readable, F.count_if(is_missing_id)).alias("n_keyless"),
            F.coalesce(has_date_mismatch, F.lit(False)).alias("misfiled"),
        )
    )
    return file_stats.drop("stated_day")


def _parse_elements(files: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Split files into evenly partitioned element rows and parse `field_names` into `fields` (null for non-objects).

    The JSON syntax is already validated, so parsing is strict: an order exceeding Spark's JSON limits raises an error.
    """
    allow_duplicate_json_keys(files.sparkSession)
    key_schema = dict(files.drop("body").dtypes)
    elements = files.mapInArrow(
        split_files, to_ddl(key_schema | ELEMENT_COLUMNS)
    ).repartition(*key_schema, "pos")
    return with_column_evaluated_once(
        elements,
        "fields",
        F.parse_json("element").try_cast(json_object_type(field_names)),
    ).drop("element")
