"""Deterministic, bounded-size sampling for model fitting.

A sample consists of the rows with the smallest hashes (bottom-k sampling). Rows that cannot qualify are filtered out
before the shuffle, so the shuffle size depends on the limit rather than on the number of rows or tasks.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.operators.ordering import top_rows_per_group

_HASH_RANGE = 1 << 52


def bounded_sample(df: DataFrame, key: Column, limit: int) -> DataFrame:
    """Sample at most `limit` rows, selected and ordered by the hash of `key`."""
    key_hash = _uniform_hash(key)
    return (
        df.filter(key_hash < _oversampling_fraction(df.count(), limit))
        .orderBy(key_hash)
        .limit(limit)
    )


def bounded_sample_per_group(
    df: DataFrame,
    key: Column,
    limit: int,
    group_col: str,
    group_sizes: Mapping[str, int],
) -> DataFrame:
    """Sample at most `limit` distinct rows per group, given the group sizes, and add each row's rank as `place`."""
    key_hash = _uniform_hash(key)
    fractions = [_oversampling_fraction(size, limit) for size in group_sizes.values()]
    group_fraction = F.map_from_arrays(F.lit(list(group_sizes)), F.lit(fractions))[
        F.col(group_col)
    ]
    return top_rows_per_group(
        df.filter(key_hash < group_fraction).distinct(), [key_hash], [group_col], limit
    )


def _uniform_hash(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(_HASH_RANGE)) / _HASH_RANGE


def _oversampling_fraction(n_rows: int, limit: int) -> float:
    """Return the sampling fraction needed to get `limit` rows, with a margin of six standard deviations."""
    return (limit + 6 * math.sqrt(limit) + 16) / max(n_rows, 1)
