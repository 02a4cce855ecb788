"""Decimal ratios and rounding helpers that avoid floating-point and double-rounding errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_ratio(total: str, count: str) -> Column:
    """Divide two SQL expressions, returning a decimal with scale 18, or null if `count` is zero.

    Spark's `avg` of a money column has scale 6, which can move a mean onto a rounding tie.
    At scale 18, `round` and `bround` match rounding of the exact fraction for up to 10^15 rows.
    """
    return F.expr(f"try_divide(CAST({total} AS decimal(22,2)), bigint({count}))")


def exact_mean(value: str) -> Column:
    """Return a mean aggregate for integers or two-decimal amounts, computed with `exact_ratio`."""
    return exact_ratio(f"sum({value})", f"count({value})")


def round_half_up(value: Column, scale: int) -> Column:
    """Round ties away from zero, matching the database queries."""
    return F.round(value, scale).cast("double")


def round_half_even(value: Column, scale: int) -> Column:
    """Round ties to even (banker's rounding), matching the report tables."""
    return F.bround(value, scale).cast("double")
