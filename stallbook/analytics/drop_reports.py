"""Revenue drop reports: anomaly episodes, loss attribution and detection rule diagnostics."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.days import collect_distinct_days, get_latest_day, expand_days
from stallbook.functions.means import Mean, mean_parts
from stallbook.functions.money import ratio, fractions_equal, total
from stallbook.operators.anomalies import (
    LOOKBACK_DAYS,
    drop_ratio,
    revenue_drops_for_days,
    is_drop,
    lookback_window,
    revenue_days,
    revenue_drops,
    expand_baseline,
    with_baseline,
)
from stallbook.operators.deliveries import filter_keyed_rows
from stallbook.operators.kpis import SELLER_DAY_KEY, seller_days, with_kpis
from stallbook.operators.merge import upsert
from stallbook.operators.ordering import top_rows_per_group
from stallbook.operators.skew import skew_join
from stallbook.schemas import ARRIVAL_COLUMNS, ORDER_KEY

SWEEP_LOOKBACKS = (7, 14, 28)
SWEEP_PERCENTS = (20, 30, 50, 70)


def compute_baselines(facts: DataFrame) -> DataFrame:
    """Compute the baseline and drop for every seller-day with a non-null seller, anomalous or not."""
    daily = seller_days(facts.filter(F.col("seller_id").isNotNull())).drop("n_orders")
    return expand_baseline(with_baseline(daily))


def compute_rule_agreement(facts: DataFrame) -> DataFrame:
    """Count sellers per day flagged by both the KPI flag and the drop rule, by only one, or by neither."""
    daily = with_baseline(
        with_kpis(seller_days(facts.filter(F.col("seller_id").isNotNull())))
    )
    is_flagged = F.col("drop_flag")
    is_anomalous = F.col("is_drop")
    return (
        daily.withColumn("is_drop", is_drop())
        .groupBy("dt")
        .agg(
            F.count_if(is_flagged & is_anomalous).alias("n_both"),
            F.count_if(is_flagged & ~is_anomalous).alias("n_flag_only"),
            F.count_if(~is_flagged & is_anomalous).alias("n_anomaly_only"),
            F.count_if(~is_flagged & ~is_anomalous).alias("n_neither"),
        )
    )


def find_anomaly_episodes(facts: DataFrame) -> DataFrame:
    """Group each seller's consecutive anomalous days into episodes, with the largest drop and total shortfall."""
    baseline = Mean.of("baseline")
    # Gaps and islands: within a run of consecutive days, the date minus the row number is constant.
    episode_key = F.date_sub(
        "dt", F.row_number().over(Window.partitionBy("seller_id").orderBy("dt"))
    )
    return (
        revenue_drops(facts)
        .withColumn("run", episode_key)
        .groupBy("seller_id", "run")
        .agg(
            F.min("dt").alias("start_dt"),
            F.max("dt").alias("end_dt"),
            F.count("*").cast("int").alias("n_days"),
            F.max(drop_ratio()).alias("worst_drop"),
            F.sum(baseline.shortfall(F.col("revenue"))).alias("shortfall"),
        )
        .drop("run")
    )


def sweep_thresholds(
    facts: DataFrame,
    lookbacks: Sequence[int] = SWEEP_LOOKBACKS,
    percents: Sequence[int] = SWEEP_PERCENTS,
) -> DataFrame:
    """Count evaluated and anomalous seller-days for each lookback and threshold combination in a single pass."""
    param_grid = list(product(lookbacks, percents))
    baselines = {
        f"baseline_{n_days}": mean_parts("revenue", lookback_window(n_days=n_days))
        for n_days in lookbacks
    }

    def count_evaluated(n_days: int) -> Column:
        return F.count_if(Mean.of(f"baseline_{n_days}").total != 0).alias(
            f"judged_{n_days}"
        )

    def count_drops(n_days: int, percent: int) -> Column:
        meets_threshold = Mean.of(f"baseline_{n_days}").drop_reaches(
            F.col("revenue"), percent
        )
        return F.count_if(meets_threshold).alias(f"drops_{n_days}_{percent}")

    def build_summary(n_days: int, percent: int) -> Column:
        return F.struct(
            F.lit(n_days).alias("lookback_days"),
            F.lit(percent).alias("threshold_pct"),
            F.zeroifnull(F.sum(f"judged_{n_days}")).alias("n_judged"),
            F.zeroifnull(F.sum(f"drops_{n_days}_{percent}")).alias("n_anomalies"),
            F.count_if(F.col(f"drops_{n_days}_{percent}") > 0).alias("n_sellers"),
        )

    daily = revenue_days(facts).withColumns(baselines)
    counts = daily.groupBy("seller_id").agg(
        *map(count_evaluated, lookbacks),
        *(count_drops(*params) for params in param_grid),
    )
    results = counts.agg(
        F.array(*(build_summary(*params) for params in param_grid)).alias("results")
    )
    return results.select(F.inline("results"))


def rank_product_losses(facts: DataFrame, n_products: int = 3) -> DataFrame:
    """For each anomaly, return the products that fell furthest below their share of the baseline."""
    # Explode each anomaly into one row for its own day (age 0) and one for each day in its lookback window.
    anomaly_offsets = revenue_drops(facts).select(
        "seller_id",
        F.col("dt").alias("anomaly_dt"),
        Mean.of("baseline").count.alias("n_days"),
        F.explode(F.sequence(F.lit(0), F.lit(LOOKBACK_DAYS))).alias("age"),
    )
    orders = facts.dropna(subset=["seller_id", "total_amount"])
    sales = orders.groupBy(*SELLER_DAY_KEY, "product_id").agg(
        total("total_amount").alias("amount")
    )
    window_days = anomaly_offsets.withColumn(
        "dt", F.date_sub("anomaly_dt", F.col("age"))
    )
    matched = skew_join(sales, window_days, SELLER_DAY_KEY, keys_like=facts)

    weight = F.when(F.col("age") == 0, -F.col("n_days")).otherwise(1)
    losses = matched.groupBy(
        "seller_id", F.col("anomaly_dt").alias("dt"), "n_days", "product_id"
    ).agg(F.sum(F.col("amount") * weight).alias("scaled_loss"))
    order_by = [F.desc("scaled_loss"), F.asc_nulls_last("product_id")]
    top_losses = top_rows_per_group(
        losses.filter(F.col("scaled_loss") > 0), order_by, SELLER_DAY_KEY, n_products
    )
    loss = ratio(F.col("scaled_loss"), F.col("n_days"))
    return top_losses.select(*SELLER_DAY_KEY, "place", "product_id", loss.alias("loss"))


def preview_restatements(facts: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the anomalies on already loaded days that upserting the feed would raise, withdraw or revise.

    A delivery can only affect its own order date and the following week, so no other days are evaluated.
    """
    last_loaded_day = get_latest_day(facts)
    affected_days = expand_days(
        collect_distinct_days(filter_keyed_rows(feed)), after=LOOKBACK_DAYS
    )
    days_to_evaluate = [
        day for day in affected_days if last_loaded_day and day <= last_loaded_day
    ]
    before = facts.select(*ORDER_KEY, "seller_id", "total_amount")
    after = upsert(before, filter_keyed_rows(feed), ORDER_KEY, ARRIVAL_COLUMNS)

    def compute_drops(df: DataFrame, output_col: str) -> DataFrame:
        baseline = Mean.of("baseline")
        drop = F.struct(
            drop_ratio().alias("value"),
            baseline.scaled_shortfall(F.col("revenue")).alias("numerator"),
            baseline.total.alias("denominator"),
        )
        return revenue_drops_for_days(df, days_to_evaluate).select(
            *SELLER_DAY_KEY, drop.alias(output_col)
        )

    old, new = F.col("old"), F.col("new")
    is_unchanged = fractions_equal(
        old["numerator"], old["denominator"], new["numerator"], new["denominator"]
    )
    change_type = (
        F.when(old.isNull(), "raised")
        .when(new.isNull(), "withdrawn")
        .when(~is_unchanged, "revised")
    )
    joined = compute_drops(before, "old").join(
        compute_drops(after, "new"), SELLER_DAY_KEY, "full"
    )
    return joined.select(
        *SELLER_DAY_KEY,
        change_type.alias("change_type"),
        old["value"].alias("old_value"),
        new["value"].alias("new_value"),
    ).filter(F.col("change_type").isNotNull())
