"""Build the seller, customer, product and date dimensions from orders and dimension feeds."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.merge import first_per_key, last_per_key
from stallbook.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_SELLER,
    MONEY,
    UNKNOWN,
    TableSpec,
)

PLACEHOLDER_PRICE = 0
# Placeholder values by column type, used until an attribute's real value is available.
PLACEHOLDERS = {"string": UNKNOWN, MONEY: PLACEHOLDER_PRICE}


@dataclass(frozen=True, eq=False)
class Dimension:
    """Configuration for populating a dimension from orders.

    Attributes:
        name: the singular entity name.
        spec: the dimension's table specification.
        from_order: maps each attribute to its source order field.
        fixed: constant values for the remaining attributes.
    """

    name: str
    spec: TableSpec
    from_order: Mapping[str, str]
    fixed: Mapping[str, int | None]

    @property
    def id_column(self) -> str:
        """The key column, which has the same name in orders and in the dimension."""
        return self.spec.key[0]


SELLER = Dimension(
    "seller",
    DIM_SELLER,
    {"name": "seller_name", "country": "seller_country"},
    {"joined_date": None},
)
CUSTOMER = Dimension(
    "customer",
    DIM_CUSTOMER,
    {"email": "customer_email", "city": "customer_city"},
    {"signup_date": None},
)
PRODUCT = Dimension(
    "product",
    DIM_PRODUCT,
    {"name": "product_name", "category": "product_category"},
    {"base_price": PLACEHOLDER_PRICE},
)
# Uses the list price from a product's first order instead of the placeholder.
PRICED_PRODUCT = Dimension(
    "product", DIM_PRODUCT, {**PRODUCT.from_order, "base_price": "base_price"}, {}
)

DIMENSIONS = (SELLER, CUSTOMER, PRODUCT)


def first_seen_members(
    orders: DataFrame, dimension: Dimension, arrival_cols: Sequence[str]
) -> DataFrame:
    """Build one dimension row per id from its first order. Columns missing from `orders` default to 'unknown'."""
    available_cols = set(orders.columns)
    candidates = orders.select(
        dimension.id_column,
        *arrival_cols,
        *(
            (F.col(field) if field in available_cols else F.lit(UNKNOWN)).alias(
                attribute
            )
            for attribute, field in dimension.from_order.items()
        ),
    )
    members = first_per_key(candidates, [dimension.id_column], arrival_cols)
    constant_cols = {
        attribute: F.lit(value) for attribute, value in dimension.fixed.items()
    }
    return dimension.spec.conform(members.withColumns(constant_cols))


def merge_dimension_feed(
    target_df: DataFrame, feed: DataFrame, spec: TableSpec
) -> DataFrame:
    """Merge a feed into a dimension, inserting new members, filling placeholders and adding each row's `outcome`.

    Only the latest feed entry per member is used. Real values are never overwritten and no rows are deleted.
    """
    (id_column,) = spec.key
    attributes = [
        name for name in spec.columns if name != id_column and name in feed.columns
    ]
    latest_entries = last_per_key(
        feed.filter(F.col(id_column).isNotNull()), spec.key, ["pull_dt", "entry_seq"]
    )
    joined_df = target_df.withColumn("before", F.struct(*attributes)).join(
        latest_entries.select(id_column, F.struct(*attributes).alias("entry")),
        id_column,
        "full",
    )

    def fill_placeholder(name: str) -> Column:
        is_placeholder = F.col(name).isNull() | (
            F.col(name) == PLACEHOLDERS[spec.columns[name]]
        )
        return F.coalesce(F.when(is_placeholder, F.col("entry")[name]), name)

    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before") == F.struct(*attributes), "kept")
        .otherwise("filled")
    )
    merged_df = joined_df.withColumns(
        {name: fill_placeholder(name) for name in attributes}
    )
    return merged_df.select(*spec.columns, outcome.alias("outcome"))


def build_date_dimension(df: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest `dt`. `day_of_week` starts at 0 for Sunday."""
    date_range = df.agg(
        F.sequence(F.unix_date(F.min("dt")), F.unix_date(F.max("dt"))).alias("days")
    )
    days = date_range.select(F.explode("days").alias("day")).select(
        F.date_from_unix_date("day").alias("dt")
    )
    return days.withColumns(
        {
            "year": F.year("dt"),
            "month": F.month("dt"),
            "day_of_week": F.dayofweek("dt") - 1,
        }
    )
