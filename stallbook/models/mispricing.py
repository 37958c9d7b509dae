"""Score every order for mispricing, using a model trained on manually audited orders."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stallbook.days import DateRange
from stallbook.models.logistic import fit_logistic_regression
from stallbook.operators.skew import skew_join
from stallbook.schemas import ORDER_KEY
from stallbook.session import materialize_as_parquet

FEATURES = ("undercharge", "overcharge", "has_no_price")
# Medians use histogram bins of about 1% of the price. A few thousand bins cover all possible prices.
MEDIAN_STEP = 0.01


def price_features(facts: DataFrame) -> DataFrame:
    """Compute how far each order's unit price is below or above the expected price for its product and seller.

    Prices are compared on a log scale and against medians, which are robust to the mispriced orders themselves.
    """
    amount = F.abs("total_amount").cast("double")
    is_priced = (F.col("quantity") > 0) & (amount > 0) & F.col("product_id").isNotNull()
    log_price = F.when(is_priced, F.log(amount / F.col("quantity")))
    orders = facts.select(*ORDER_KEY, "seller_id", "product_id", log_price.alias("gap"))
    for id_column in ("product_id", "seller_id"):
        joined = skew_join(
            orders,
            materialize_as_parquet(_median_gaps(orders, id_column)),
            [id_column],
            "left",
            keys_like=facts,
        )
        orders = joined.withColumn("gap", F.col("gap") - F.zeroifnull("usual")).drop(
            "usual"
        )
    return orders.select(
        *ORDER_KEY,
        F.greatest(-F.col("gap"), F.lit(0.0)).alias("undercharge"),
        F.greatest("gap", F.lit(0.0)).alias("overcharge"),
        F.col("gap").isNull().alias("has_no_price"),
    )


def mispricing_scores(
    facts: DataFrame, audits: DataFrame, train_until: date
) -> DataFrame:
    """Return each order's `score` from 0 to 1, its audited `label`, and its `fold`: 'train', 'test' or 'unlabelled'.

    Only the labels of orders dated up to `train_until` are used for training. An order is labelled as
    mispriced if any of its audits flagged it.
    """
    labels = audits.groupBy(*ORDER_KEY).agg(F.bool_or("mispriced").alias("label"))
    in_train_period = DateRange(last=train_until).covers("dt")
    fold = (
        F.when(F.col("label").isNull(), "unlabelled")
        .when(in_train_period, "train")
        .otherwise("test")
    )
    orders = materialize_as_parquet(
        price_features(facts).join(labels, list(ORDER_KEY), "left")
    )
    score = fit_logistic_regression(
        orders.filter(in_train_period & F.col("label").isNotNull()), "label", FEATURES
    )
    return orders.select(*ORDER_KEY, fold.alias("fold"), "label", score.alias("score"))


def _median_gaps(orders: DataFrame, id_column: str) -> DataFrame:
    """Return the median `gap` per ID as `usual`, using a histogram so that no task gets all the orders of one ID."""
    binned_gap = (F.rint(F.col("gap") / MEDIAN_STEP) * MEDIAN_STEP).alias("step")
    histogram = orders.groupBy(id_column, binned_gap).agg(F.count("gap").alias("n"))
    id_window = Window.partitionBy(id_column)
    is_upper_half = F.sum("n").over(id_window.orderBy("step")) * 2 >= F.sum("n").over(
        id_window
    )
    upper_bins = histogram.select(
        id_column, F.when(is_upper_half, F.col("step")).alias("step")
    )
    return upper_bins.groupBy(id_column).agg(F.min("step").alias("usual"))
