"""Forecast each seller's daily revenue as a level plus the seller's own weekly seasonality.

The level is an exponentially weighted mean over the calendar days since the seller's first order. Its half-life
and the seasonality weight are selected globally by backtesting on the last known days.
"""

from datetime import date
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.days import day_literal, days_before, shift
from stallbook.functions.money import sum_or_zero
from stallbook.operators.kpis import SELLER_DAY_KEY
from stallbook.schemas import MONEY_SUM
from stallbook.session import checkpoint

HORIZON_DAYS = 14
ACTIVE_DAYS = 28
HALF_LIVES = (14, 7, 28)
SEASONALITY_WEIGHTS = (0.5, 0.0, 1.0)
# Shrink each weekday effect towards zero by averaging in this many extra weeks with no deviation.
PRIOR_WEEKS = 4
# Cap the highest day at this multiple of the second highest, so a one-off spike such as a sale does not set the level.
SPIKE_FACTOR = 2


class ForecastParams(NamedTuple):
    """Hyperparameters of the forecast."""

    half_life: int
    rhythm_weight: float

    def forecast(self) -> Column:
        """Return the forecast expression, rounded to cents."""
        return F.round(
            F.col(f"level_{self.half_life}") + self.rhythm_weight * F.col("rhythm"), 2
        )


def revenue_forecasts(facts: DataFrame, cutoff: date) -> DataFrame:
    """Return the `forecast` and the `actual` so far for each active seller and each of the 14 days after `cutoff`.

    Facts after `cutoff` do not affect any forecast.
    """
    seller_facts = facts.filter(F.col("seller_id").isNotNull())
    daily = checkpoint(
        seller_facts.groupBy(*SELLER_DAY_KEY).agg(
            sum_or_zero("total_amount").alias("actual")
        )
    )
    params = _select_best_params(
        _build_horizon_features(daily, shift(cutoff, -HORIZON_DAYS))
    )
    return _build_horizon_features(daily, cutoff).select(
        *SELLER_DAY_KEY, "actual", params.forecast().alias("forecast")
    )


def _select_best_params(backtest: DataFrame) -> ForecastParams:
    """Grid-search for the parameters with the lowest RMSE summed over sellers, or the first if there is no data."""
    param_grid = [
        ForecastParams(*values) for values in product(HALF_LIVES, SEASONALITY_WEIGHTS)
    ]
    errors = {
        f"error_{index}": F.sqrt(F.avg(F.pow(params.forecast() - F.col("actual"), 2)))
        for index, params in enumerate(param_grid)
    }
    seller_errors = backtest.groupBy("seller_id").agg(
        *(error.alias(name) for name, error in errors.items())
    )
    totals = list(
        seller_errors.agg(
            *(F.round(F.zeroifnull(F.sum(name)), 2) for name in errors)
        ).first()
    )
    return param_grid[totals.index(min(totals))]


def _build_horizon_features(daily: DataFrame, origin: date) -> DataFrame:
    """Build a row per active seller and forecast day, with levels and seasonality (`rhythm`) as of `origin`."""
    days_ahead = F.col("ahead")
    horizon = _aggregate_history(daily, origin).withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
    )
    # Weekdays are indexed by the number of days before the origin, modulo 7.
    weekday = F.pmod(-days_ahead, 7)
    n_weeks = F.ceil((F.col("span") - weekday) / 7)
    deviation = F.get("weekday_sums", weekday) - n_weeks * F.col("revenue") / F.col(
        "span"
    )
    features = horizon.withColumns(
        {
            "dt": F.date_add(day_literal(origin), days_ahead),
            "rhythm": deviation / (n_weeks + PRIOR_WEEKS),
        }
    )
    return features.join(daily, SELLER_DAY_KEY, "left").withColumn(
        "actual", F.zeroifnull("actual").cast(MONEY_SUM)
    )


def _aggregate_history(daily: DataFrame, origin: date) -> DataFrame:
    """Aggregate each active seller's history. Days without orders count through `span` instead of extra rows."""
    age, revenue = days_before(origin), F.col("usual")
    actual = F.col("actual").cast("double")
    revenue_window = Window.partitionBy("seller_id").orderBy("actual", "dt")
    second_highest = F.when(
        F.lead(actual).over(revenue_window).isNull(), F.lag(actual).over(revenue_window)
    )
    capped_revenue = F.least(
        actual, F.when(second_highest > 0, second_highest * SPIKE_FACTOR)
    )
    span = F.greatest(F.max(age) + 1, F.lit(7))

    def compute_level(half_life: int) -> Column:
        decay = 0.5 ** (1 / half_life)
        weighted_sum = F.sum(revenue * F.pow(decay, age))
        return (weighted_sum * (1 - decay) / (1 - F.pow(decay, span))).alias(
            f"level_{half_life}"
        )

    histories = (
        daily.filter(age >= 0)
        .withColumn("usual", capped_revenue)
        .groupBy("seller_id")
        .agg(
            (F.min(age) < ACTIVE_DAYS).alias("is_active"),
            span.alias("span"),
            F.sum(revenue).alias("revenue"),
            F.array(
                *(F.zeroifnull(F.sum(F.when(age % 7 == n, revenue))) for n in range(7))
            ).alias("weekday_sums"),
            *map(compute_level, HALF_LIVES),
        )
    )
    return histories.filter("is_active")
