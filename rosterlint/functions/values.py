"""Scalar expressions for missing values, pattern matching and age calculation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from rosterlint.functions.quoting import quote_name


def missing_sql(field: StructField) -> str:
    """Return a type-aware SQL predicate for missing values: null, empty string, NaN or infinity."""
    value = quote_name(field.name)
    if isinstance(field.dataType, StringType):
        return f"({value} IS NULL OR {value} = '')"
    if isinstance(field.dataType, (FloatType, DoubleType)):
        return (
            f"({value} IS NULL OR isnan({value}) OR abs({value}) = double('infinity'))"
        )
    return f"({value} IS NULL)"


def is_blank(col_name: str) -> Column:
    """Check whether a string column is null or empty. Whitespace does not count as blank."""
    return F.expr(missing_sql(StructField(col_name, StringType())))


def blank_to_null(col_name: str) -> Column:
    """Normalize empty strings in the column to null."""
    text = quote_name(col_name)
    return F.expr(f"CASE WHEN {text} <> '' THEN {text} END")


def to_category_key(value: Column | str) -> Column:
    """Convert a value to a null-safe string join key, so missing values form their own category."""
    return F.concat_ws("", value)


def anchor_pattern(pattern: str) -> str:
    """Anchor a Java regular expression so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(anchor_pattern(pattern))


def true_labels(conditions: Mapping[str, Column]) -> list[Column]:
    """Return each label where its condition is true, else null, for concatenating or exploding."""
    return [F.when(condition, label) for label, condition in conditions.items()]


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in full years at `as_of`. In non-leap years, 29 February counts as 1 March."""

    def month_and_day(date: Column) -> Column:
        return F.month(date) * 100 + F.dayofmonth(date)

    is_before_birthday = month_and_day(as_of) < month_and_day(birth_date)
    return F.year(as_of) - F.year(birth_date) - is_before_birthday.cast("int")
