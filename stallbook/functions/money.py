"""Monetary expressions. Amounts are summed as decimals and cast to double last, so comparisons stay exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.schemas import MONEY_SUM


def total(amount: Column | str) -> Column:
    """Sum an amount column, returning null if all values are null."""
    return F.sum(amount).cast(MONEY_SUM)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum an amount column, returning 0 if all values are null."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts or counts, returning a double, or null if the denominator is 0.

    Both operands are scaled to whole cents first. Division is then the only inexact step, so equal fractions
    produce equal doubles and 30 / 100 is 0.3. Adding 0.0 normalizes negative zero.
    """
    return (
        F.try_divide(
            (numerator * 100).cast("double"), (denominator * 100).cast("double")
        )
        + 0.0
    )


def fractions_equal(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Check whether a/b equals c/d. Exact unless the cross products overflow 38-digit decimal precision."""
    return F.coalesce(
        F.try_multiply(a, d) == F.try_multiply(c, b), ratio(a, b) == ratio(c, d)
    )


def format_euros(amount: Column, divided_by: Column | int = 1) -> Column:
    """Format an amount as whole euros with half-even rounding: 1234567.5 becomes '1 234 568 €'.

    To format a mean, pass its sum as `amount` and its count as `divided_by`, so rounding uses the exact remainder.
    """
    remainder = F.abs(amount) % divided_by
    euros = ((F.abs(amount) - remainder) / divided_by).cast("decimal(30,0)")
    rounds_up = (remainder * 2 > divided_by) | (
        (remainder * 2 == divided_by) & (euros % 2 == 1)
    )
    digits = F.translate(F.format_number(euros + rounds_up.cast("int"), 0), ",", " ")
    return F.concat(F.when(amount < 0, "-").otherwise(""), digits, F.lit(" €"))
