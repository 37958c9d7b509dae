"""Plans that train and apply models. Predictive plans hold out the most recent days for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.days import DateRange, get_latest_day, shift
from stallbook.models.churn import PERIOD_DAYS, churn_scores
from stallbook.models.forecast import HORIZON_DAYS, revenue_forecasts
from stallbook.models.mispricing import mispricing_scores
from stallbook.models.outliers import outlier_scores
from stallbook.models.recommendations import recommend
from stallbook.models.segments import segment_sellers
from stallbook.plans.common import read
from stallbook.schemas import FACT_ORDERS, ORDER_AUDITS

AUDIT_HOLDOUT_DAYS = 28
PURCHASE_HOLDOUT_DAYS = 14


def _get_cutoff_date(facts: DataFrame, holdout_days: int) -> date:
    return shift(get_latest_day(facts) or date.min, -holdout_days)


def seller_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue for each active seller, holding out the last two weeks."""
    facts = read(spark, data_dir, FACT_ORDERS)
    return revenue_forecasts(facts, _get_cutoff_date(facts, HORIZON_DAYS))


def order_mispricing_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every order for mispricing, training on audits from all but the last four weeks."""
    facts = read(spark, data_dir, FACT_ORDERS)
    return mispricing_scores(
        facts,
        read(spark, data_dir, ORDER_AUDITS),
        _get_cutoff_date(facts, AUDIT_HOLDOUT_DAYS),
    )


def seller_churn_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return churn scores as of four weeks ago for the sellers active then, with their actual outcomes."""
    facts = read(spark, data_dir, FACT_ORDERS)
    return churn_scores(facts, _get_cutoff_date(facts, PERIOD_DAYS))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products for each customer, training on all but the last two weeks."""
    facts = read(spark, data_dir, FACT_ORDERS)
    return recommend(
        facts.filter(
            DateRange(last=_get_cutoff_date(facts, PURCHASE_HOLDOUT_DAYS)).covers("dt")
        )
    )


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers into five segments so that alerts can be tuned per segment."""
    return segment_sellers(read(spark, data_dir, FACT_ORDERS))


def seller_day_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all seller-days by an outlier score based on revenue, orders, buyers and refunds."""
    return outlier_scores(read(spark, data_dir, FACT_ORDERS))
