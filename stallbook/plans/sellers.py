"""Plans for seller rankings, revenue time series and pricing analysis."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.analytics import pricing, sellers, series
from stallbook.plans import sql
from stallbook.plans.common import read
from stallbook.schemas import DIM_PRODUCT, DIM_SELLER, FACT_ORDERS, PRODUCT_FEED

_PRICED_FACTS = """(
    SELECT * FROM fact_orders
    WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND quantity > 0 AND total_amount > 0)"""


def seller_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's monthly revenue, growth, country rank and share of cancelled or refunded orders."""
    return sellers.build_monthly_scorecards(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, DIM_SELLER)
    )


SELLER_MONTHLY_SCORECARD_SQL = """
WITH months AS (
    SELECT seller_id, date_trunc('month', dt)::DATE AS month_start, coalesce(country, 'unknown') AS country,
           count(*) AS n_orders, coalesce(sum(total_amount), 0)::DECIMAL(28,2) AS revenue,
           count(*) FILTER (lower(trim(status, ' ')) IN ('cancelled', 'refunded')) / count(*) AS undone_share
    FROM fact_orders LEFT JOIN dim_seller USING (seller_id) WHERE seller_id IS NOT NULL GROUP BY ALL
)
SELECT m.seller_id, m.month_start, m.country, m.n_orders, m.revenue,
       CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE END AS growth,
       rank() OVER (PARTITION BY m.country, m.month_start ORDER BY m.revenue DESC) AS country_rank, m.undone_share
FROM months m LEFT JOIN months p ON p.seller_id = m.seller_id AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""


def monthly_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down month-over-month revenue change by new, returning, growing, shrinking and churned sellers."""
    return sellers.build_revenue_bridge(read(spark, data_dir, FACT_ORDERS))


MONTHLY_REVENUE_BRIDGE_SQL = """
WITH months AS (
    SELECT seller_id, date_trunc('month', dt)::DATE AS month_start, coalesce(sum(total_amount), 0) AS revenue
    FROM fact_orders WHERE seller_id IS NOT NULL GROUP BY ALL
), moves AS (
    SELECT month_start, coalesce(revenue, 0) - coalesce(previous, 0) AS change,
           CASE WHEN month_start = min(month_start) OVER (PARTITION BY seller_id) THEN 'new'
                WHEN previous IS NULL THEN 'returned' WHEN revenue IS NULL THEN 'lost'
                WHEN revenue > previous THEN 'grown' WHEN revenue < previous THEN 'shrunk' ELSE 'steady' END AS movement
    FROM months
    FULL JOIN (SELECT seller_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, revenue AS previous
               FROM months) USING (seller_id, month_start)
)
SELECT month_start, movement, count(*) AS n_sellers, sum(change)::DECIMAL(28,2) AS revenue_change
FROM moves WHERE month_start <= (SELECT max(dt) FROM fact_orders) GROUP BY ALL
"""


def top_products_per_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's top ten products by revenue, with their share of the seller's total."""
    return sellers.get_top_products_per_seller(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, DIM_PRODUCT)
    )


TOP_PRODUCTS_PER_SELLER_SQL = """
SELECT seller_id, (row_number() OVER (PARTITION BY seller_id ORDER BY revenue DESC, product_id))::INT AS place,
       product_id, name AS product_name, revenue,
       CASE WHEN sum(revenue) OVER w > 0 THEN revenue::DOUBLE / (sum(revenue) OVER w)::DOUBLE END AS revenue_share
FROM (SELECT seller_id, product_id, sum(total_amount)::DECIMAL(28,2) AS revenue FROM fact_orders
      WHERE seller_id IS NOT NULL AND product_id IS NOT NULL AND total_amount IS NOT NULL GROUP BY ALL)
LEFT JOIN dim_product USING (product_id)
WINDOW w AS (PARTITION BY seller_id) QUALIFY place <= 10
"""


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sellers by revenue, with their cumulative share of total revenue and ABC tier."""
    return sellers.compute_revenue_concentration(read(spark, data_dir, FACT_ORDERS))


SELLER_REVENUE_CONCENTRATION_SQL = """
SELECT seller_id, place, revenue, reached::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN (reached - revenue) * 100 < overall * 80 THEN 'A'
            WHEN (reached - revenue) * 100 < overall * 95 THEN 'B' ELSE 'C' END AS tier
FROM (SELECT *, row_number() OVER w AS place, sum(revenue) OVER w AS reached, sum(revenue) OVER () AS overall
      FROM (SELECT seller_id, sum(total_amount)::DECIMAL(28,2) AS revenue FROM fact_orders
            WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING revenue > 0)
      WINDOW w AS (ORDER BY revenue DESC, seller_id))
"""


def seller_smoothed_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially smoothed revenue level and spread after each seller-day."""
    return series.compute_smoothed_revenue(read(spark, data_dir, FACT_ORDERS))


def seller_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each seller's daily revenue to reveal declines too gradual for the daily drop rule."""
    return series.fit_revenue_trends(read(spark, data_dir, FACT_ORDERS))


SELLER_REVENUE_TREND_SQL = f"""
SELECT seller_id, count(*) AS n_days, regr_slope(revenue, x) AS slope, regr_intercept(revenue, x) AS intercept,
       CASE WHEN min(revenue) < max(revenue) THEN regr_r2(revenue, x) END AS r_squared
FROM (SELECT *, dt - min(dt) OVER (PARTITION BY seller_id) AS x FROM {sql.daily_seller_totals()}
      WHERE seller_id IS NOT NULL AND revenue IS NOT NULL)
GROUP BY seller_id HAVING count(*) >= 7
"""


def seller_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongest change point in each seller's mean daily revenue."""
    return series.detect_level_shifts(read(spark, data_dir, FACT_ORDERS))


SELLER_LEVEL_SHIFTS_SQL = f"""
WITH filled AS (
    SELECT seller_id, dt, coalesce(revenue, 0) AS revenue
    FROM (SELECT seller_id, unnest(generate_series(min(dt), max(dt), INTERVAL 1 DAY))::DATE AS dt
          FROM fact_orders WHERE seller_id IS NOT NULL GROUP BY seller_id)
    LEFT JOIN {sql.daily_seller_totals()} USING (seller_id, dt)
), splits AS (
    SELECT seller_id, dt, count(*) OVER earlier AS a, sum(revenue) OVER earlier AS sum_a,
           count(*) OVER later AS b, sum(revenue) OVER later AS sum_b
    FROM filled
    WINDOW earlier AS (PARTITION BY seller_id ORDER BY dt ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           later AS (PARTITION BY seller_id ORDER BY dt ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), best AS (
    SELECT *, pow((sum_a * b - sum_b * a)::DOUBLE, 2) / (a * b * (a + b)) AS score FROM splits
    WHERE a >= 14 AND b >= 14
    QUALIFY score > 0 AND score >= max(score) OVER (PARTITION BY seller_id) * (1 - 1e-9)
)
SELECT DISTINCT ON (seller_id)
       seller_id, dt AS shift_dt, sum_a::DOUBLE / a AS mean_before, sum_b::DOUBLE / b AS mean_after
FROM best ORDER BY dt
"""


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is far below or above the seller's median price for the product."""
    return pricing.find_price_outliers(read(spark, data_dir, FACT_ORDERS))


ORDER_AMOUNT_OUTLIERS_SQL = f"""
WITH priced AS (
    SELECT order_id, dt, seller_id, product_id,
           (((total_amount::DECIMAL(28,2) * 200)::HUGEINT + quantity) // (2 * quantity::HUGEINT))::DECIMAL(28,0)
               * 0.01 AS price
    FROM {_PRICED_FACTS}
), usual AS (
    SELECT seller_id, product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS usual
    FROM priced GROUP BY seller_id, product_id HAVING count(*) >= 5
)
SELECT order_id, dt, seller_id, product_id, price::DECIMAL(18,2) AS unit_price,
       u.usual::DECIMAL(18,2) AS usual_price, CASE WHEN price < u.usual THEN 'low' ELSE 'high' END AS direction
FROM priced JOIN usual u USING (seller_id, product_id)
WHERE u.usual > 0 AND (price * 2 <= u.usual OR price >= u.usual * 2)
"""


def revenue_against_list_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's charged amounts with the list prices in effect on the order date."""
    return pricing.compare_to_list_prices(
        read(spark, data_dir, FACT_ORDERS), read(spark, data_dir, PRODUCT_FEED)
    )


REVENUE_AGAINST_LIST_PRICE_SQL = """
WITH prices AS (
    SELECT DISTINCT ON (product_id, pull_dt) product_id, pull_dt, base_price FROM product_feed
    WHERE base_price > 0 ORDER BY entry_seq DESC
), valued AS (
    SELECT seller_id, total_amount,
           CASE WHEN quantity > 0 AND total_amount IS NOT NULL THEN quantity * base_price::DECIMAL(28,2) END AS worth
    FROM fact_orders f ASOF LEFT JOIN prices p ON f.product_id = p.product_id AND f.dt >= p.pull_dt
    WHERE seller_id IS NOT NULL
)
SELECT seller_id, count(worth) AS n_priced, count(*) - count(worth) AS n_unpriced,
       (sum(total_amount) FILTER (worth IS NOT NULL))::DECIMAL(28,2) AS revenue,
       sum(worth)::DECIMAL(38,2) AS list_value, revenue::DOUBLE / list_value::DOUBLE AS price_ratio
FROM valued GROUP BY seller_id
"""


def seller_price_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each seller's price level, controlling for product mix."""
    return pricing.estimate_price_factors(read(spark, data_dir, FACT_ORDERS))
