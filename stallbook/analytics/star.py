"""Star schema joins. Fact rows are always kept, even without a matching dimension row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.money import total
from stallbook.operators.grouping import BUYER_KEY, group_by_buyer, spread
from stallbook.operators.skew import skew_join, skew_join_all
from stallbook.schemas import UNKNOWN


def with_country(
    df: DataFrame, sellers: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the seller's `country`, or 'unknown' if it is null or the seller is not in the dimension.

    Args:
        keys_like: orders with the same hot seller keys as `df`, used to detect skew; not needed for seller-day totals.
    """
    return _with_attribute(df, sellers, "seller_id", "country", keys_like)


def with_category(
    df: DataFrame, products: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add the product's `category`. See `with_country` for null handling and `keys_like`."""
    return _with_attribute(df, products, "product_id", "category", keys_like)


def wide_orders(
    facts: DataFrame, sellers: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalise facts with seller, customer and product attributes (null if unmatched), plus year and month."""
    dimensions = {
        ("seller_id",): sellers.selectExpr(
            "seller_id", "name AS seller_name", "country AS seller_country"
        ),
        ("customer_id",): customers.selectExpr("customer_id", "city AS customer_city"),
        ("product_id",): products.selectExpr(
            "product_id", "name AS product_name", "category AS product_category"
        ),
    }
    return skew_join_all(facts, dimensions, "left").withColumns(
        {"year": F.year("dt"), "month": F.month("dt")}
    )


def build_revenue_cube(
    facts: DataFrame, sellers: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate orders, units, revenue and distinct buyers by month, country and category; null marks a rollup."""
    cube_columns = ["month_start", "country", "category"]
    with_month = facts.withColumn("month_start", F.trunc("dt", "month")).drop(
        "order_id", "dt", "status"
    )
    enriched = with_category(
        with_country(with_month, sellers, facts).drop("seller_id"), products, facts
    )
    n_facts = facts.count()
    n_grouping_sets = 2 ** len(cube_columns)
    # Pre-aggregate by cell and buyer to limit skew: no customer has more rows than the cube has cells.
    buyer_totals = group_by_buyer(enriched, cube_columns, n_facts).agg(
        F.count("*").alias("n_orders"),
        F.sum("quantity").alias("units"),
        total("total_amount").alias("revenue"),
    )

    def null_if_rolled_up(column: str) -> Column:
        return F.when(
            F.bit_get("subset", F.lit(cube_columns.index(column))) == 1, F.col(column)
        )

    # Unlike `cube`, exploding keeps a customer's rows in their partition, so the copies aggregate without a shuffle.
    exploded = (
        spread(buyer_totals, BUYER_KEY, n_facts * n_grouping_sets)
        .withColumn("subset", F.explode(F.lit(list(range(n_grouping_sets)))))
        .withColumns({column: null_if_rolled_up(column) for column in cube_columns})
    )
    sums = [
        F.sum("n_orders").alias("n_orders"),
        F.sum("units").alias("units"),
        total("revenue").alias("revenue"),
    ]
    subtotals = exploded.groupBy("subset", *cube_columns, *BUYER_KEY).agg(*sums)
    return (
        subtotals.groupBy("subset", *cube_columns)
        .agg(*sums, F.count("customer_id").alias("n_customers"))
        .drop("subset")
    )


def _with_attribute(
    df: DataFrame,
    dimension: DataFrame,
    join_key: str,
    attribute: str,
    keys_like: DataFrame | None,
) -> DataFrame:
    lookup = dimension.select(join_key, attribute)
    if keys_like is None:
        return df.join(lookup, join_key, "left").fillna(UNKNOWN, attribute)
    return skew_join(df, lookup, [join_key], "left", keys_like).fillna(
        UNKNOWN, attribute
    )
