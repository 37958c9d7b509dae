"""Row-level predicates for orders."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source statuses can use any ASCII case and have leading or trailing spaces.
CANCELLED_OR_REFUNDED_PATTERN = r"(?i)\A *(cancelled|refunded) *\z"


def is_cancelled_or_refunded() -> Column:
    """Check whether the order was cancelled or refunded. Null if the status is null."""
    return F.col("status").rlike(CANCELLED_OR_REFUNDED_PATTERN)


def has_unit_price() -> Column:
    """Check whether the order has non-null seller and product IDs and a positive quantity and amount."""
    has_ids = F.col("seller_id").isNotNull() & F.col("product_id").isNotNull()
    return has_ids & (F.col("quantity") > 0) & (F.col("total_amount") > 0)
