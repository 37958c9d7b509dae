"""Salted joins from a large DataFrame with skewed join keys to a lookup table.

A top-k sketch detects the hot keys. Each gets enough salts to keep every salt within about `HOT_SHARE` of the rows,
and lookup table rows are replicated for those keys only.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.session import fits_broadcast, get_shuffle_partitions

SALT = "_salt"
# Minimum share of the rows for a key to count as hot, which caps the number of hot keys at a thousand.
HOT_SHARE = 0.001
# Keys with fewer rows than this are not worth salting, regardless of their share.
MIN_ROWS_PER_SALT = 2_000
SKETCH_SIZE = 10_000
MERGING_TASKS = 512

JoinKey = tuple[str, ...]


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Inner, left or anti join to a lookup table with few rows per key, without sending a hot key to a single task.

    A table within the session's broadcast threshold is left for Spark to broadcast, which avoids a shuffle. A larger
    one uses a salted join, at the cost of an extra pass over the key columns.

    Args:
        keys_like: a DataFrame with the same hot keys as `rows` that is cheaper to scan.
    """
    return skew_join_all(rows, {tuple(on): table}, how, keys_like)


def skew_join_all(
    rows: DataFrame,
    tables: Mapping[JoinKey, DataFrame],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Like `skew_join` for several tables, each on its own join key. Detects all hot keys in a single pass."""
    keys_to_salt = [key for key, table in tables.items() if not fits_broadcast(table)]
    salt_counts = (
        _salt_counts_per_key(rows if keys_like is None else keys_like, keys_to_salt)
        if keys_to_salt
        else {}
    )
    for key, table in tables.items():
        if key in salt_counts:
            salted = _with_salt(rows, salt_counts[key])
            joined = salted.join(
                _explode_salts(table, salt_counts[key]), [*key, SALT], how
            ).drop(SALT)
        else:
            joined = rows.join(table, list(key), how)
        rows = joined.select(*dict.fromkeys([*rows.columns, *joined.columns]))
    return rows


def salt_count(rows: DataFrame, on: Sequence[str]) -> Column:
    """Return an expression for the number of salts to spread a key's rows across: 1 unless the key is hot."""
    return _salt_counts_per_key(rows, [tuple(on)])[tuple(on)]


def frequent_values(
    rows: DataFrame, values: Sequence[Column], share: float
) -> DataFrame:
    """Find the values estimated to make up at least `share` of each expression's non-null rows.

    All expressions must have the same type. Returns the expression's index as `place`, the `value`, its `count`, and
    the non-null row count as `n_total`. The count error is at most 0.07% of the rows or a tenth of `share`. Per-task
    sketches are merged in `MERGING_TASKS` groups, whose counts are then summed, so no single task receives them all.
    """
    size = F.lit(SKETCH_SIZE)
    sketches = (
        F.struct(
            F.count(value).alias("n"),
            F.call_function("approx_top_k", value, size, size).alias("counts"),
        )
        for value in values
    )
    groups = rows.withColumn(SALT, F.spark_partition_id() % MERGING_TASKS).groupBy(SALT)
    merged = groups.agg(F.array(*sketches).alias("all")).select(
        F.posexplode("all").alias("place", "sketch")
    )
    entries = merged.select(
        "place", "sketch.n", F.posexplode_outer("sketch.counts").alias("rank", "entry")
    )

    # Values that are rare even within their group are negligible. Keep the first entry for the group's row count.
    is_first = F.zeroifnull("rank") == 0
    value_counts = (
        entries.filter(is_first | (F.col("entry.count") * 10 >= F.col("n") * share))
        .repartition("place")
        .groupBy("place", F.col("entry.item").alias("value"))
        .agg(
            F.sum("entry.count").alias("count"),
            F.sum(F.when(is_first, F.col("n"))).alias("n_total"),
        )
        .withColumn("n_total", F.sum("n_total").over(Window.partitionBy("place")))
    )
    return value_counts.filter(
        F.col("value").isNotNull() & (F.col("count") >= F.col("n_total") * share)
    )


@contextmanager
def repeated_lookups(
    rows: DataFrame, on: Sequence[str]
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that inner joins `rows` to a lookup table, for loops that join the same rows repeatedly.

    The rows are shuffled, sorted and cached once, so that each join shuffles only the lookup table.
    """
    n_salts = _salt_counts_per_key(rows, [tuple(on)])[tuple(on)]
    join_keys = [*on, SALT]
    partitioned = _with_salt(rows, n_salts).repartition(
        get_shuffle_partitions(rows.sparkSession), *join_keys
    )
    partitioned = partitioned.sortWithinPartitions(*join_keys).persist()
    try:
        # The planner only uses a cache's partitioning and sort order once it has been materialized.
        partitioned.count()
        yield lambda table: partitioned.join(
            _explode_salts(table, n_salts).hint("merge"), join_keys
        ).drop(SALT)
    finally:
        partitioned.unpersist()


def _salt_counts_per_key(
    rows: DataFrame, join_keys: Sequence[JoinKey]
) -> dict[JoinKey, Column]:
    """Return a salt count expression for each join key: a power of two for hot values, otherwise 1."""
    # Joins coerce key types but hashes are type-sensitive, so cast both sides to the types in `rows` before hashing.
    hashes = [
        F.xxhash64(*(F.col(name).try_cast(rows.schema[name].dataType) for name in key))
        for key in join_keys
    ]
    hashes_by_salt_count: list[dict[int, list[int]]] = [{} for _ in join_keys]
    for key_index, value, count, n_rows in frequent_values(
        rows, hashes, HOT_SHARE
    ).collect():
        rows_per_salt = max(int(n_rows * HOT_SHARE), MIN_ROWS_PER_SALT)
        if count > rows_per_salt:
            hashes_by_salt_count[key_index].setdefault(
                2 ** (count // rows_per_salt).bit_length(), []
            ).append(value)
    return {
        key: F.coalesce(
            *(
                F.when(key_hash.isin(hot_hashes), n_salts)
                for n_salts, hot_hashes in by_salt_count.items()
            ),
            F.lit(1),
        )
        for key, key_hash, by_salt_count in zip(
            join_keys, hashes, hashes_by_salt_count, strict=True
        )
    }


def _with_salt(rows: DataFrame, n_salts: Column) -> DataFrame:
    # Including the partition id spreads even duplicate rows across salts, and is stable across task retries.
    salt = F.pmod(F.xxhash64(*rows.columns, F.spark_partition_id()), n_salts)
    return rows.withColumn(SALT, F.when(n_salts > 1, salt).otherwise(0).cast("int"))


def _explode_salts(table: DataFrame, n_salts: Column) -> DataFrame:
    return table.withColumn(SALT, F.explode(F.sequence(F.lit(0), n_salts - 1)))
