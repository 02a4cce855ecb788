"""Row-level and table-level data quality checks."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.functions.values import anchor_pattern, missing_sql
from rosterlint.operators.bloom import build_bloom_predicate
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import materialize
from rosterlint.operators.moments import Limits, compute_moments


class RowCheck(ABC):
    """A check that evaluates each record independently, so it also supports streaming."""

    @abstractmethod
    def condition(self, schema: StructType) -> Column:
        """Return a non-null boolean column that is true for failing records."""


@dataclass(frozen=True)
class FlagStep:
    """A transform that adds a table check's flag column.

    If it requires a shuffle, `suspects` is a predicate selecting the only rows that can fail.
    """

    add_flag: Callable[[DataFrame], DataFrame]
    suspects: Column | None = None


class TableCheck(ABC):
    """A check that compares a record with the rest of its table."""

    @abstractmethod
    def measure(self, df: DataFrame, flag_col: str) -> FlagStep:
        """Eagerly aggregate the table and return the step that flags failing rows."""


@dataclass(frozen=True)
class Missing(RowCheck):
    """Flags nulls, empty strings, NaN and infinite values."""

    column: str

    def condition(self, schema: StructType) -> Column:
        return F.expr(missing_sql(schema[self.column]))


@dataclass(frozen=True)
class Mismatch(RowCheck):
    """Flags strings that do not fully match a Java regex. Values are not trimmed."""

    column: str
    pattern: str
    missing_fails: bool = False

    def condition(self, schema: StructType) -> Column:
        mismatch_sql = f"{quote_name(self.column)} NOT RLIKE {quote_text(anchor_pattern(self.pattern))}"
        return F.expr(
            f"if({missing_sql(schema[self.column])}, {self.missing_fails}, {mismatch_sql})"
        )


@dataclass(frozen=True)
class Below(RowCheck):
    """Flags values strictly below `limit`. Missing values pass."""

    column: str
    limit: float

    def condition(self, schema: StructType) -> Column:
        below_sql = f"{quote_name(self.column)} < {self.limit}"
        return F.expr(f"NOT {missing_sql(schema[self.column])} AND {below_sql}")


@dataclass(frozen=True)
class Fails(RowCheck):
    """Flags records matching an arbitrary SQL predicate. A null result passes."""

    sql: str

    def condition(self, schema: StructType) -> Column:
        return F.coalesce(F.expr(self.sql), F.lit(False))


@dataclass(frozen=True)
class Outlier(TableCheck):
    """Flags positive values far from the mean of all non-missing values, including negatives."""

    column: str
    deviations: float = 3

    def outside(self, schema: StructType, limits: Limits) -> Column:
        """Return the outlier condition for precomputed limits."""
        quoted_col = quote_name(self.column)
        is_positive = F.expr(
            f"NOT {missing_sql(schema[self.column])} AND {quoted_col} > 0"
        )
        return is_positive & limits.exceeded_by(F.expr(quoted_col))

    def measure(self, df: DataFrame, flag_col: str) -> FlagStep:
        limits = compute_moments(df, self.column).limits(self.deviations)
        condition = self.outside(df.schema, limits)
        return FlagStep(lambda input_df: input_df.withColumn(flag_col, condition))


@dataclass(frozen=True)
class Duplicate(TableCheck):
    """Flags records that are exact duplicates on `column` and the `together_with` columns.

    All occurrences fail, including the first. Records with a missing key value pass. Counts are
    partially aggregated before the shuffle and joined back, so a hot key does not skew one task.
    """

    column: str
    together_with: tuple[str, ...] = ()

    def measure(self, df: DataFrame, flag_col: str) -> FlagStep:
        keys = [self.column, *self.together_with]
        keys_present_sql = " AND ".join(
            f"NOT {missing_sql(df.schema[key])}" for key in keys
        )
        grouped = df.filter(keys_present_sql).groupBy(*map(quote_name, keys))
        duplicates = materialize(
            grouped.agg(F.expr("count(*) > 1 AS _repeated")).filter("_repeated")
        )

        def add_flag(input_df: DataFrame) -> DataFrame:
            joined_df = lookup_join(input_df, duplicates, keys, keys_like=df)
            return joined_df.withColumn(flag_col, F.expr("_repeated IS NOT NULL")).drop(
                "_repeated"
            )

        return FlagStep(
            add_flag,
            (
                None
                if duplicates.fits_in_memory()
                else build_bloom_predicate(duplicates, keys)
            ),
        )
