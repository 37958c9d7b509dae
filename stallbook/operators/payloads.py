"""Serialization, strict parsing and key profiling for JSON order payloads."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stallbook.functions.json_values import as_attribute, as_type, json_type
from stallbook.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

FIELD_TYPES = {**ORDER_FIELDS, **CUSTOMER_FIELDS}
# The fields for which the loader has a default.
ATTRIBUTES = (
    "seller_name",
    "seller_country",
    "customer_email",
    "customer_city",
    "product_name",
    "product_category",
)
# Serialize nulls explicitly, because a missing key and a null value have different meanings.
KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def to_raw_rows(feed: DataFrame) -> DataFrame:
    """Serialize feed records to raw table rows, where `dt` is the batch date rather than the order date."""
    payload = F.to_json(F.struct(*ORDER_FIELDS), KEEP_NULLS_OPTIONS)
    return feed.select(
        payload.alias("payload"), F.col("batch_dt").alias("dt"), "feed_seq"
    )


def json_object_type(keys: Iterable[str]) -> str:
    """Return the SQL struct type with one variant field for each of the given JSON keys."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. The config is session-wide, so raise if explicitly disabled."""
    if spark.conf.get(DUPLICATE_KEYS_CONF, "true").lower() != "true":
        raise RuntimeError(
            f"orders may repeat a key, so {DUPLICATE_KEYS_CONF} must not be turned off"
        )
    spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def with_parsed_json(
    df: DataFrame, output_col: str, json_col: str, sql_type: str = "variant"
) -> DataFrame:
    """Parse `json_col` as `sql_type` into `output_col`; null unless it is exactly one JSON value of that type.

    Duplicate keys resolve to the last value.
    """
    allow_duplicate_json_keys(df.sparkSession)
    # Spark ignores trailing content after the first value. To detect it, parse `[input, sentinel]` and check that
    # the sentinel is the second element. The sentinel is the input's own hash, so the input cannot feasibly spoof it.
    sentinel = F.xxhash64(json_col)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), json_col, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "bigint") == sentinel
    value = F.when(is_single_value, F.try_variant_get(output_col, "$[0]", sql_type))
    return with_column_evaluated_once(
        with_column_evaluated_once(df, output_col, wrapped), output_col, value
    )


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column through a generator, so that Catalyst does not inline it into every downstream filter."""
    return df.withColumn(output_col, F.explode(F.array(expr)))


def order_fields(
    order_col: str, field_names: Iterable[str], with_defaults: bool = False
) -> list[Column]:
    """Extract typed columns from a parsed order. `with_defaults` fills missing attributes with 'unknown'."""

    def cast_field(name: str) -> Column:
        value = F.col(order_col)[name]
        return (
            as_attribute(value)
            if with_defaults and name in ATTRIBUTES
            else as_type(value, FIELD_TYPES[name])
        )

    return [cast_field(name).alias(name) for name in field_names]


def decode_payloads(
    raw_df: DataFrame, field_names: Sequence[str], with_defaults: bool = False
) -> DataFrame:
    """Extract the given fields, dropping payloads that are not JSON objects. Renames `dt` to `batch_dt`."""
    batches = raw_df.withColumnRenamed("dt", "batch_dt")
    parsed = with_parsed_json(
        batches, "order", "payload", json_object_type(field_names)
    ).filter(F.col("order").isNotNull())
    return parsed.select(
        *batches.drop("payload").columns,
        *order_fields("order", field_names, with_defaults),
    )


def key_profile(
    raw_df: DataFrame, expected: Sequence[str] = tuple(ORDER_FIELDS)
) -> DataFrame:
    """Count payloads by batch, top-level key and JSON type. Missing expected keys are reported as type 'absent'."""
    parsed = with_parsed_json(raw_df, "order", "payload", "map<string, variant>")
    present_keys = F.transform(
        F.map_entries("order"),
        lambda entry: F.struct(
            entry["key"].alias("json_key"), json_type(entry["value"]).alias("json_type")
        ),
    )
    missing_keys = F.transform(
        F.array_except(F.lit(list(expected)), F.map_keys("order")),
        lambda key: F.struct(key.alias("json_key"), F.lit("absent").alias("json_type")),
    )
    keys = parsed.select(
        F.col("dt").alias("batch_dt"), F.inline(F.concat(present_keys, missing_keys))
    )
    return keys.groupBy("batch_dt", "json_key", "json_type").agg(
        F.col("json_key").isin(*expected).alias("is_expected"),
        F.count("*").alias("n_payloads"),
    )
