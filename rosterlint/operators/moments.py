"""Mean and standard deviation of a column, computed exactly where its type allows.

Floating-point sums depend on the order in which partitions finish, so a borderline value could be
flagged in one run and pass in the next. Decimal sums are deterministic. Spark aggregates the
column to three sums, and the limits derived from them go back into the plan as literals.
"""

import math
import sys
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ByteType, DecimalType, IntegerType, ShortType, StructField

from rosterlint.functions.quoting import quote_name
from rosterlint.functions.values import missing_sql

# Up to this precision, the sum of squares over any table fits Spark's 38-digit decimal limit.
_EXACT_DIGITS = 12
_ROOT_PRECISION = 10**40
# Doubles with a binary exponent up to this magnitude can be safely squared and summed.
_SAFE_EXPONENT = 400


@dataclass(frozen=True)
class Limits:
    """Inclusive lower and upper bounds, outside of which a value is an outlier."""

    low: Decimal | float
    high: Decimal | float

    def __and__(self, other: "Limits") -> "Limits":
        return Limits(max(self.low, other.low), min(self.high, other.high))

    def exceeded_by(self, value: Column) -> Column:
        return (value < self.low) | (value > self.high)


@dataclass(frozen=True)
class Moments:
    """Count, sum and sum of squares of values with `scale` decimal places (None for floats)."""

    count: int
    total: Fraction
    squares: Fraction
    scale: int | None

    def __add__(self, other: "Moments") -> "Moments":
        count = self.count + other.count
        total = self.total + other.total
        return Moments(count, total, self.squares + other.squares, self.scale)

    @property
    def mean(self) -> Fraction:
        return self.total / self.count if self.count else Fraction(0)

    @property
    def scatter(self) -> Fraction:
        """The sum of squared deviations from the mean."""
        return self.squares - self.mean * self.total

    @property
    def population_deviation(self) -> Fraction:
        return _fraction_sqrt(self.scatter / self.count) if self.count else Fraction(0)

    def limits(self, num_stddevs: float) -> Limits:
        """Return mean +/- `num_stddevs` sample standard deviations; unbounded at zero variance."""
        if not self.scatter:
            return Limits(self.floor(-math.inf), self.floor(math.inf))
        return self.within(
            Fraction(str(num_stddevs)) * _fraction_sqrt(self.scatter / (self.count - 1))
        )

    def within(self, reach: Fraction) -> Limits:
        """Return mean +/- `reach`, rounded inward to the column's type."""
        return Limits(-self.floor(reach - self.mean), self.floor(self.mean + reach))

    def floor(self, limit: Fraction | float) -> Decimal | float:
        """Return the greatest value of the column's type that does not exceed `limit`."""
        if self.scale is None:
            return float(max(-sys.float_info.max, min(limit, sys.float_info.max)))
        clamped = max(-(10**_EXACT_DIGITS), min(limit, 10**_EXACT_DIGITS))
        return Decimal(math.floor(clamped * 10**self.scale)).scaleb(-self.scale)


def compute_moments(df: DataFrame, column: str, weight: str | None = None) -> Moments:
    """Compute the moments of a numeric column, ignoring missing values.

    `weight` names a column of frequency weights, such as the counts of a histogram.
    """
    field = df.schema[column]
    if weight is None and _exact_type(field) is None:
        return _float_moments(df, field)
    (sums,) = df.agg(*_exact_sums(field, weight)).collect()
    return _exact_moments(field, *sums)


def compute_moments_by_key(
    df: DataFrame, column: str, key: str, weight: str | None = None
) -> dict[object, Moments]:
    """Like `compute_moments`, but grouped by a low-cardinality key such as the calendar month."""
    field = df.schema[column]
    groups = df.groupBy(key).agg(*_exact_sums(field, weight)).collect()
    return {key_value: _exact_moments(field, *sums) for key_value, *sums in groups}


def _exact_type(field: StructField) -> DecimalType | None:
    data_type = field.dataType
    if isinstance(data_type, (ByteType, ShortType, IntegerType)):
        return DecimalType(10, 0)
    if isinstance(data_type, DecimalType) and data_type.precision <= _EXACT_DIGITS:
        return data_type
    return None


def _exact_sums(field: StructField, weight: str | None) -> list[Column]:
    exact_type = _exact_type(field)
    if exact_type is None:
        raise ValueError(
            f"{field.name} must be an int or a decimal of up to twelve digits."
        )
    value_sql = f"CAST({quote_name(field.name)} AS {exact_type.simpleString()})"
    if weight is None:
        agg_exprs = (
            f"count({value_sql})",
            f"sum({value_sql})",
            f"sum({value_sql} * {value_sql})",
        )
    else:
        weight_sql = f"CAST({quote_name(weight)} AS decimal({_EXACT_DIGITS}))"
        agg_exprs = (
            f"sum(if({value_sql} IS NULL, 0, {quote_name(weight)}))",
            f"sum({value_sql} * {weight_sql})",
            f"sum({value_sql} * {value_sql} * {weight_sql})",
        )
    return [F.expr(expr) for expr in agg_exprs]


def _exact_moments(
    field: StructField,
    count: int | None,
    total: Decimal | None,
    sum_squares: Decimal | None,
) -> Moments:
    scale = _exact_type(field).scale
    return Moments(count or 0, Fraction(total or 0), Fraction(sum_squares or 0), scale)


def _float_moments(
    df: DataFrame, field: StructField, scale_factor: float = 1.0
) -> Moments:
    """Compute moments as doubles, rescaling and retrying if squares would overflow or underflow."""
    value = F.expr(f"double({quote_name(field.name)})") / scale_factor
    count, mean, variance, min_value, max_value = (
        df.filter(f"NOT {missing_sql(field)}")
        .agg(F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value))
        .first()
    )
    if not count:
        return Moments(0, Fraction(0), Fraction(0), None)
    _, exponent = math.frexp(max(-min_value, max_value))
    if abs(exponent) > _SAFE_EXPONENT:
        return _float_moments(df, field, math.ldexp(0.5, exponent))
    mean = Fraction(mean) * Fraction(scale_factor)
    variance = (
        Fraction(variance if min_value < max_value else 0) * Fraction(scale_factor) ** 2
    )
    return Moments(count, mean * count, (variance + mean**2) * count, None)


def _fraction_sqrt(value: Fraction) -> Fraction:
    """Return the square root, exact if rational and otherwise accurate to 40 digits."""
    radicand = value.numerator * value.denominator * _ROOT_PRECISION**2
    return Fraction(math.isqrt(radicand), value.denominator * _ROOT_PRECISION)
