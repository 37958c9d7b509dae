"""Expressions over key columns."""

import string
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def null_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null."""
    return F.concat_ws(",", *(F.when(F.col(name).isNull(), name) for name in columns))


def normalise_key(column: Column | str) -> Column:
    """Trim spaces from an ID or address and lowercase its ASCII letters. All other characters are unchanged."""
    return F.translate(F.trim(column), string.ascii_uppercase, string.ascii_lowercase)
