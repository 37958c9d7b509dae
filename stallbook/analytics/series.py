"""Time series analysis of daily seller revenue: exponential smoothing, linear trends and level shifts."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.money import ratio, sum_or_zero
from stallbook.operators.anomalies import revenue_days
from stallbook.operators.kpis import SELLER_DAY_KEY
from stallbook.schemas import MONEY_SUM, to_ddl

# Appending to an array copies it, so days are processed in chunks of this size and appended a chunk at a time.
CHUNK_DAYS = 32
SMOOTHING_FACTOR = 0.25
MIN_TREND_DAYS = 7
MIN_LEVEL_DAYS = 14
# Splits that score within this relative tolerance of the best score are treated as ties.
SCORE_TOLERANCE = 1e-9


def scan_days(
    daily_revenue: DataFrame,
    step: Callable[[Column, Column], Column],
    output_types: Mapping[str, str],
    memory: int,
) -> DataFrame:
    """Add columns that depend on their own previous values, which window functions cannot express.

    Each seller's series is folded in date order inside the JVM. Its size is bounded by the number of calendar days.

    Args:
        daily_revenue: one row per `seller_id` and `dt`, with its `revenue`.
        step: takes an array of the most recent output rows and the next day, and returns that day's output row:
            a struct of its date, its revenue and the columns in `output_types`.
        output_types: the names and SQL types of the new columns.
        memory: the number of previous output rows that `step` needs.
    """
    row_type = f"struct<{to_ddl({'dt': 'date', 'revenue': MONEY_SUM, **output_types})}>"

    def get_tail(acc: Column) -> Column:
        return F.slice(
            acc, F.greatest(F.array_size(acc) - memory + 1, F.lit(1)), memory
        )

    def append_day(acc: Column, day: Column) -> Column:
        return F.concat(acc, F.array(step(get_tail(acc), day).cast(row_type)))

    def append_chunk(acc: Column, start: Column) -> Column:
        chunk = F.aggregate(
            F.slice("days", start, CHUNK_DAYS), get_tail(acc), append_day
        )
        return F.concat(
            acc,
            F.slice(chunk, F.least(F.array_size(acc), F.lit(memory)) + 1, CHUNK_DAYS),
        )

    by_seller = daily_revenue.repartition("seller_id").groupBy("seller_id")
    series = by_seller.agg(
        F.sort_array(F.collect_list(F.struct("dt", "revenue"))).alias("days")
    )
    starts = F.sequence(F.lit(1), F.array_size("days"), F.lit(CHUNK_DAYS))
    return series.select(
        "seller_id",
        F.inline(
            F.aggregate(starts, F.array().cast(f"array<{row_type}>"), append_chunk)
        ),
    )


def compute_smoothed_revenue(
    facts: DataFrame, alpha: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Compute exponentially `smoothed` revenue and smoothed absolute forecast error (`spread`) per seller-day."""

    def update(previous_rows: Column, day: Column) -> Column:
        previous = F.get(previous_rows, 0)
        revenue = day["revenue"].cast("double")
        error = revenue - previous["smoothed"]
        smoothed = F.coalesce(previous["smoothed"] + alpha * error, revenue)
        spread = F.coalesce(
            (1 - alpha) * previous["spread"] + alpha * F.abs(error), F.lit(0.0)
        )
        return F.struct(day["dt"], day["revenue"], smoothed, spread)

    return scan_days(
        revenue_days(facts),
        update,
        {"smoothed": "double", "spread": "double"},
        memory=1,
    )


def fit_revenue_trends(facts: DataFrame) -> DataFrame:
    """Fit a least-squares line to each seller's daily revenue in euros against days since its first day."""
    # Subtracting the first day's revenue makes a constant series exactly 0 and avoids precision loss on large values.
    window = Window.partitionBy("seller_id").orderBy("dt")
    daily_revenue = revenue_days(facts).withColumn(
        "origin", F.first(F.struct("dt", "revenue")).over(window)
    )
    x = F.datediff("dt", "origin.dt").cast("double")
    y = (F.col("revenue") - F.col("origin.revenue")).cast("double")
    moments = daily_revenue.groupBy("seller_id").agg(
        F.count("*").alias("n_days"),
        F.avg(x).alias("mean_x"),
        ratio(F.sum("revenue"), F.count("*")).alias("mean_revenue"),
        F.var_pop(x).alias("var_x"),
        F.var_pop(y).alias("var_y"),
        F.covar_pop(x, y).alias("covariance"),
    )
    slope = F.col("covariance") / F.col("var_x")
    return moments.filter(F.col("n_days") >= MIN_TREND_DAYS).select(
        "seller_id",
        "n_days",
        slope.alias("slope"),
        (F.col("mean_revenue") - slope * F.col("mean_x")).alias("intercept"),
        F.try_divide(slope * F.col("covariance"), "var_y").alias("r_squared"),
    )


def detect_level_shifts(facts: DataFrame) -> DataFrame:
    """Find the best single change point in each seller's mean daily revenue. Days without orders count as 0."""
    seller_orders = facts.filter(F.col("seller_id").isNotNull())
    daily_revenue = seller_orders.groupBy(*SELLER_DAY_KEY).agg(
        sum_or_zero("total_amount").alias("revenue")
    )
    seller_window = Window.partitionBy("seller_id")
    ordered_window = seller_window.orderBy("dt")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = daily_revenue.withColumns(
        {
            "first_dt": F.min("dt").over(unbounded_window),
            "last_dt": F.max("dt").over(unbounded_window),
            "next_dt": F.lead("dt").over(ordered_window),
            "sum_all": F.sum("revenue").over(unbounded_window),
            "sum_before": F.sum("revenue").over(ordered_window),
        }
    ).withColumn("n_all", F.datediff("last_dt", "first_dt") + 1)

    # Expand each seller-day into all candidate splits up to the next one, since they share the same prefix sum.
    n_all, n_before, sum_all, sum_before = map(
        F.col, ("n_all", "n_before", "sum_all", "sum_before")
    )
    min_split = F.greatest(F.datediff("dt", "first_dt") + 1, F.lit(MIN_LEVEL_DAYS))
    max_split = F.least(F.datediff("next_dt", "first_dt"), n_all - MIN_LEVEL_DAYS)
    splits = sums.filter(min_split <= max_split).withColumn(
        "n_before", F.explode(F.sequence(min_split, max_split))
    )

    n_after = n_all - n_before
    scaled_mean_diff = sum_before * n_all - sum_all * n_before
    scored = splits.filter(scaled_mean_diff != 0).withColumn(
        "score", F.pow(scaled_mean_diff.cast("double"), 2) / n_before / n_after / n_all
    )
    is_best = F.col("score") >= F.max("score").over(seller_window) * (
        1 - SCORE_TOLERANCE
    )
    shift = F.struct(
        F.date_add("first_dt", n_before).alias("shift_dt"),
        ratio(sum_before, n_before).alias("mean_before"),
        ratio(sum_all - sum_before, n_after).alias("mean_after"),
    )
    best_splits = scored.withColumn("is_best", is_best).filter("is_best")
    return (
        best_splits.groupBy("seller_id")
        .agg(F.min(shift).alias("shift"))
        .select("seller_id", "shift.*")
    )
