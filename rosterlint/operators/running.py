"""Running sums and maxima over a whole table, without moving it to a single partition."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join

_CHUNK, _CARRIED = "_chunk", "_carried"
CHUNK_SPAN = 1_000_000


def running_sum(rows: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add the running sum of `value`, ordered by a column of consecutive numbers."""
    return _running_aggregate(
        rows, order_col, F.sum, value, name, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_max(rows: DataFrame, order_col: str, value: Column, name: str) -> DataFrame:
    """Add the running maximum of `value`, which is null until the first non-null value."""
    return _running_aggregate(rows, order_col, F.max, value, name, F.greatest)


def _running_aggregate(
    rows: DataFrame,
    order_col: str,
    aggregate: Callable[[Column | str], Column],
    value: Column,
    name: str,
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate per chunk and combine it with the totals of preceding chunks."""
    chunked_df = rows.withColumn(_CHUNK, F.floor(F.col(order_col) / CHUNK_SPAN))
    preceding_window = Window.orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    totals_df = chunked_df.groupBy(_CHUNK).agg(aggregate(value).alias(_CARRIED))
    prefix_totals_df = totals_df.withColumn(
        _CARRIED, aggregate(_CARRIED).over(preceding_window)
    )
    local_agg = aggregate(value).over(Window.partitionBy(_CHUNK).orderBy(order_col))
    joined_df = lookup_join(chunked_df, prefix_totals_df, [_CHUNK])
    return joined_df.withColumn(name, combine(local_agg, F.col(_CARRIED))).drop(
        _CHUNK, _CARRIED
    )
