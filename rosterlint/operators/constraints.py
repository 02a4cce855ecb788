"""Queries that find table constraint violations, since Spark does not enforce constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name
from rosterlint.operators.joins import lookup_join


def _any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{quote_name(column)} IS NULL" for column in columns))


def primary_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each null or duplicate key with its `row_count`."""
    counts_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"))
    return counts_df.filter((F.col("row_count") > 1) | _any_null(keys))


def not_null_violations(df: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Return the records with a null in any required column."""
    return df.filter(_any_null(required_cols))


def foreign_key_violations(
    child_df: DataFrame, parent_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return child rows whose non-null key has no matching parent. Parent keys must be unique.

    Only distinct child keys are anti-joined to the parent table. Child rows are then filtered by
    the orphaned keys, which are usually few.
    """
    child_keys = child_df.filter(~_any_null(keys)).select(*keys).distinct()
    orphaned_keys = child_keys.join(parent_df.select(*keys), list(keys), "left_anti")
    return lookup_join(child_df, orphaned_keys, keys, "left_semi").select(
        *child_df.columns
    )
