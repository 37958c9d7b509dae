"""Revenue-drop detection: compare a day's revenue with the mean of the previous seven calendar days.

This rule intentionally differs from the KPI flag: the baseline excludes the current day, the lookback is measured
in calendar days, and the threshold is inclusive. Days without revenue are excluded from the baseline rather than
treated as 0, and are never flagged as anomalies.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stallbook.days import is_in_days, expand_days
from stallbook.functions.means import Mean, mean_parts
from stallbook.functions.money import total
from stallbook.operators.kpis import SELLER_DAY_KEY, seller_days
from stallbook.operators.merge import last_per_key, union_by_name
from stallbook.schemas import ORDER_KEY

REVENUE_DROP = "revenue_drop"
LOOKBACK_DAYS = 7
DROP_PERCENT = 30


def lookback_window(
    partition_cols: Sequence[str] = ("seller_id",), n_days: int = LOOKBACK_DAYS
) -> WindowSpec:
    """Return a window over the `n_days` calendar days before `dt`. Expects one row per day in each partition."""
    return (
        Window.partitionBy(*partition_cols)
        .orderBy(F.unix_date("dt"))
        .rangeBetween(-n_days, -1)
    )


def revenue_days(facts: DataFrame) -> DataFrame:
    """Aggregate revenue per seller-day, excluding facts with a null seller or amount."""
    valid_facts = facts.filter(
        F.col("seller_id").isNotNull() & F.col("total_amount").isNotNull()
    )
    return seller_days(valid_facts).drop("n_orders")


def with_baseline(
    daily_df: DataFrame, partition_cols: Sequence[str] = ("seller_id",)
) -> DataFrame:
    """Add `baseline`, the exact mean revenue of the previous seven days. Read it with `Mean.of`."""
    return daily_df.withColumn(
        "baseline", mean_parts("revenue", lookback_window(partition_cols))
    )


def is_drop(threshold_percent: int = DROP_PERCENT) -> Column:
    """Return whether revenue is at least `threshold_percent` percent below `baseline`."""
    return Mean.of("baseline").drop_reaches(F.col("revenue"), threshold_percent)


def drop_ratio() -> Column:
    """Return the revenue drop as a fraction of `baseline`."""
    return Mean.of("baseline").drop(F.col("revenue"))


def expand_baseline(daily_df: DataFrame) -> DataFrame:
    """Replace the `baseline` struct with the reporting columns `n_days`, `baseline` and `drop_ratio`."""
    baseline = Mean.of("baseline")
    return daily_df.select(
        *daily_df.drop("baseline").columns,
        baseline.count.cast("int").alias("n_days"),
        baseline.value.alias("baseline"),
        drop_ratio().alias("drop_ratio"),
    )


def revenue_drops(facts: DataFrame, threshold_percent: int = DROP_PERCENT) -> DataFrame:
    """Return the anomalous seller-days with their `revenue` and `baseline`."""
    return with_baseline(revenue_days(facts)).filter(is_drop(threshold_percent))


def revenue_drops_for_days(facts: DataFrame, days: Collection[date]) -> DataFrame:
    """Compute `revenue_drops` for `days`, reading only those days and their lookback windows."""
    return revenue_drops(
        facts.filter(is_in_days("dt", expand_days(days, before=LOOKBACK_DAYS)))
    ).filter(is_in_days("dt", days))


def to_anomaly_rows(
    drops: DataFrame, threshold_percent: int = DROP_PERCENT
) -> DataFrame:
    """Convert anomalous seller-days to the anomaly table's schema."""
    return drops.select(
        *SELLER_DAY_KEY,
        F.lit(REVENUE_DROP).alias("metric"),
        drop_ratio().alias("value"),
        F.lit(threshold_percent / 100).alias("threshold"),
    )


def closing_figures(
    facts: DataFrame,
    deliveries: DataFrame,
    arrival_cols: Sequence[str],
    run_days: Collection[date],
) -> DataFrame:
    """Compute each seller's `n_orders`, `revenue` and `baseline` per run day, as of the end of that day's batch.

    Instead of replaying batches sequentially, this converts each batch to signed deltas per seller-day and sums the
    deltas up to each run day. A year of batches therefore takes the same number of Spark jobs as a single batch.
    Stored facts are aggregated directly; version history is built only for keys present in `deliveries`.

    Args:
        facts: the stored facts, each effective from its `batch_dt`, or from the start if that is null.
    """
    columns = [*ORDER_KEY, "seller_id", "total_amount", "batch_dt"]
    latest_df = last_per_key(
        deliveries.select(*dict.fromkeys([*columns, *arrival_cols])),
        [*ORDER_KEY, "batch_dt"],
        arrival_cols,
    )
    matched_df = facts.select(*columns).join(
        deliveries.select(*ORDER_KEY).distinct(), list(ORDER_KEY), "left_semi"
    )
    versions = union_by_name(
        [matched_df, latest_df.select(*columns, F.lit(True).alias("is_delivered"))]
    )
    window = Window.partitionBy(*ORDER_KEY).orderBy(
        F.asc_nulls_first("batch_dt"), F.asc_nulls_first("is_delivered")
    )

    def build_delta(condition: Column, effective_date_col: str, sign: int) -> Column:
        return F.when(
            condition,
            F.struct(
                F.col(effective_date_col).alias("since"), F.lit(sign).alias("sign")
            ),
        )

    addition = build_delta(F.col("is_delivered"), "batch_dt", 1)
    retraction = build_delta(F.col("until").isNotNull(), "until", -1)
    corrections = versions.withColumn("until", F.lead("batch_dt").over(window)).select(
        *SELLER_DAY_KEY, "total_amount", F.inline(F.array(addition, retraction))
    )
    stored_df = facts.select(
        *SELLER_DAY_KEY,
        "total_amount",
        F.col("batch_dt").alias("since"),
        F.lit(1).alias("sign"),
    )
    sign = F.col("sign")
    amount = F.col("total_amount")
    deltas = (
        union_by_name([stored_df, corrections.filter(sign.isNotNull())])
        .groupBy(*SELLER_DAY_KEY, "since")
        .agg(
            F.sum(sign).alias("n_orders"),
            F.sum(F.when(amount.isNotNull(), sign)).alias("n_priced"),
            total(F.when(sign > 0, amount).otherwise(-amount)).alias("amount"),
        )
    )

    age, run_day = F.col("age"), F.col("run_day")
    effective_deltas = (
        deltas.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS))))
        .withColumn("run_day", F.date_add("dt", age))
        .filter(
            is_in_days("run_day", run_days)
            & (F.col("since").isNull() | (F.col("since") <= run_day))
        )
    )

    def has_revenue(days_back: int) -> Column:
        return F.zeroifnull(F.sum(F.when(age == days_back, F.col("n_priced")))) > 0

    n_baseline_days = sum(
        has_revenue(days_back).cast("bigint")
        for days_back in range(1, LOOKBACK_DAYS + 1)
    )
    metrics = effective_deltas.groupBy("seller_id", run_day.alias("dt")).agg(
        F.sum(F.when(age == 0, F.col("n_orders"))).alias("n_orders"),
        F.when(has_revenue(0), total(F.when(age == 0, F.col("amount")))).alias(
            "revenue"
        ),
        F.struct(
            F.when(n_baseline_days > 0, F.sum(F.when(age > 0, F.col("amount")))).alias(
                "total"
            ),
            n_baseline_days.alias("count"),
        ).alias("baseline"),
    )
    return metrics.filter(F.col("n_orders") > 0)
