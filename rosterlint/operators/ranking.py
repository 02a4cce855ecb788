"""Skew-resistant sorting and ranking."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_INPUT_PARTITION_COLUMN = "_input_partition"


def balanced_sort(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by low-cardinality keys, such as a score or an age, without partition skew.

    A plain sort sends all tied rows to one task. Using the input partition ID as a tiebreaker
    lets Spark split them across tasks, even if the rows are identical.
    """
    return (
        df.withColumn(_INPUT_PARTITION_COLUMN, F.spark_partition_id())
        .orderBy(*order_by, _INPUT_PARTITION_COLUMN)
        .drop(_INPUT_PARTITION_COLUMN)
    )


def sort_filtered_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Apply `balanced_sort` to the result of a highly selective filter.

    A sort evaluates its input twice, first to sample range boundaries. Rebalancing beforehand
    lets it reuse the small shuffle output instead of scanning and filtering the table again.
    """
    return balanced_sort(df.hint("rebalance"), *order_by)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top `limit` rows per group under a total order, with a 1-based `position`.

    The limit is first applied within each input partition, so no task receives a whole large group.
    Spark does this automatically for small limits; larger ones need an explicit step.
    """

    def rank_and_limit(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        position = F.row_number().over(
            Window.partitionBy(*keys, *extra_keys).orderBy(*order_by)
        )
        return input_df.withColumn("position", position).filter(
            F.col("position") <= limit
        )

    if limit > int(df.sparkSession.conf.get(_WINDOW_GROUP_LIMIT_SETTING)):
        df = rank_and_limit(
            df.withColumn(_INPUT_PARTITION_COLUMN, F.spark_partition_id()),
            _INPUT_PARTITION_COLUMN,
        ).drop(_INPUT_PARTITION_COLUMN)
    return rank_and_limit(df)
