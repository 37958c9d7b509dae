"""Daily seller revenue, its rolling average and the drop flag.

The average covers the seller's last seven days *with orders*, including the current day, regardless of gaps
between them. Facts are always aggregated to seller-days first, so each seller's window partition has at most
one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.means import Mean, mean_parts
from stallbook.functions.money import total
from stallbook.operators.grouping import group_by_buyer
from stallbook.operators.ordering import top_rows_per_group

ROLLING_ROWS = 7
# A day is flagged when its revenue is strictly below this percentage of the rolling average.
FLAG_BELOW_PERCENT = 70

SELLER_DAY_KEY = ["seller_id", "dt"]


def seller_days(facts: DataFrame) -> DataFrame:
    """Aggregate order count and revenue per seller-day across all statuses. Null sellers are grouped together."""
    return facts.groupBy(*SELLER_DAY_KEY).agg(
        F.count("*").alias("n_orders"), total("total_amount").alias("revenue")
    )


def seller_days_with_buyers(facts: DataFrame, **count_conditions: Column) -> DataFrame:
    """Aggregate daily `revenue`, `n_orders` and distinct `n_buyers` per non-null seller, across all statuses.

    Args:
        count_conditions: additional output columns, each counting the orders that match its condition.
    """
    valid_facts = facts.filter(F.col("seller_id").isNotNull()).withColumns(
        count_conditions
    )
    per_buyer = group_by_buyer(valid_facts, SELLER_DAY_KEY, facts.count()).agg(
        total("total_amount").alias("revenue"),
        F.count("*").alias("n_orders"),
        *(F.count_if(name).alias(name) for name in count_conditions),
    )
    return per_buyer.groupBy(*SELLER_DAY_KEY).agg(
        total("revenue").alias("revenue"),
        F.sum("n_orders").alias("n_orders"),
        F.count("customer_id").alias("n_buyers"),
        *(F.sum(name).alias(name) for name in count_conditions),
    )


def with_kpis(daily_df: DataFrame) -> DataFrame:
    """Add `avg_7d`, `drop_flag` and `rolling` (the exact mean they are derived from) to seller-days.

    Rows with a null seller get a null average and are never flagged.
    """
    window = (
        Window.partitionBy("seller_id").orderBy("dt").rowsBetween(1 - ROLLING_ROWS, 0)
    )
    rolling_mean = Mean.of("rolling")
    has_seller = F.col("seller_id").isNotNull()
    return daily_df.withColumn("rolling", mean_parts("revenue", window)).withColumns(
        {
            "avg_7d": F.when(has_seller, rolling_mean.value),
            "drop_flag": has_seller
            & rolling_mean.is_undercut(F.col("revenue"), FLAG_BELOW_PERCENT),
        }
    )


def trailing_seller_days(daily_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each seller's latest `ROLLING_ROWS - 1` rows, the only history needed for later rolling averages."""
    return top_rows_per_group(
        daily_df, [F.desc("dt")], ["seller_id", *within], ROLLING_ROWS - 1
    ).drop("place")


def kpi_changes(old_kpis: DataFrame, new_kpis: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes that turn `old_kpis` into `new_kpis`, ignoring null sellers."""

    def nest_metrics(kpis: DataFrame, alias: str) -> DataFrame:
        valid_df = kpis.filter(F.col("seller_id").isNotNull())
        return valid_df.select(
            *SELLER_DAY_KEY,
            F.struct("revenue", "avg_7d", "drop_flag", "rolling").alias(alias),
        )

    joined_df = nest_metrics(old_kpis, "old").join(
        nest_metrics(new_kpis, "new"), SELLER_DAY_KEY, "full"
    )
    changes = joined_df.withColumn("change_type", _change_type()).filter(
        F.col("change_type").isNotNull()
    )
    return changes.select(
        *SELLER_DAY_KEY, "change_type", "new.revenue", "new.avg_7d", "new.drop_flag"
    )


def _change_type() -> Column:
    """Classify a row as an insert, update or delete, or null if unchanged.

    The drop flag is derived from revenue and the average, so only those two are compared.
    """
    same_revenue = F.col("old.revenue").eqNullSafe(F.col("new.revenue"))
    same_average = Mean.of("old.rolling").equals(Mean.of("new.rolling"))
    return (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col("new").isNull(), "delete")
        .when(~(same_revenue & same_average), "update")
    )
