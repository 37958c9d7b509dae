"""Group by high-cardinality keys while keeping task size bounded.

Spark runs a partial aggregation before each shuffle. With nearly unique keys this barely reduces the data, and builds
a hash table as large as the task's input: a whole file split, or all the partitions coalesced by compressed size.
These helpers shuffle first, scaling the partition count with the row count, and aggregate after the shuffle.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from stallbook.days import map_day_to_number
from stallbook.session import estimate_partitions

ROWS_PER_TASK = 500_000
# Spark's row format uses eight bytes per value, plus the variable-length data for strings.
BYTES_PER_VALUE = 16
TASK_ID = "_task"

# Orders with a null customer do not count as buyers and need not be co-located, so they are salted by input partition.
ANONYMOUS_SALT = "_anonymous_lot"
BUYER_KEY = ["customer_id", ANONYMOUS_SALT]


def spread(df: DataFrame, key_cols: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by `key_cols` so that grouping by them, or by a superset, needs no further shuffle.

    Args:
        n_rows: the total number of rows to aggregate, including any generated after the shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *key_cols)


def repartition_by_day(
    df: DataFrame, key_cols: Sequence[str], rows_per_day: Mapping[date, int]
) -> DataFrame:
    """Co-locate each key's rows in evenly sized partitions that span few days. Adds the partition id as `TASK_ID`.

    Days get consecutive partition ranges proportional to their row counts, and a key's hash sets its offset within
    the range. Small days therefore share a partition, while a large day spans many. `repartitionByRange` would need
    one or two extra scans to sample the same distribution.

    Args:
        key_cols: the key columns, starting with the date column.
        rows_per_day: the row count per day. Inaccurate counts cause skew but never split a key across partitions.
    """
    n_rows = sum(rows_per_day.values())
    n_bytes = n_rows * len(df.columns) * BYTES_PER_VALUE
    n_partitions = max(
        math.ceil(n_rows / ROWS_PER_TASK), estimate_partitions(df.sparkSession, n_bytes)
    )

    range_widths = {
        day: row_count / n_rows * n_partitions
        for day, row_count in sorted(rows_per_day.items())
    }
    range_starts = dict(
        zip(range_widths, accumulate(range_widths.values(), initial=0), strict=False)
    )
    hash_fraction = F.pmod(F.xxhash64(*key_cols), 2**30) / 2**30
    partition_id = map_day_to_number(
        key_cols[0], range_starts
    ) + hash_fraction * map_day_to_number(key_cols[0], range_widths)
    return df.withColumn(TASK_ID, partition_id.cast("int")).repartitionById(
        n_partitions, TASK_ID
    )


def group_by_buyer(
    orders: DataFrame, group_cols: Sequence[str], n_orders: int
) -> GroupedData:
    """Group orders by `group_cols` and `BUYER_KEY`. Counting `customer_id` over the groups gives distinct buyers."""
    # Unlike `when`, multiplication is not constant-folded for a non-nullable id. A constant key would add a shuffle.
    key_cols = [*group_cols, *BUYER_KEY]
    salt = F.spark_partition_id() * F.col("customer_id").isNull().cast("int")
    return spread(orders.withColumn(ANONYMOUS_SALT, salt), key_cols, n_orders).groupBy(
        *key_cols
    )
