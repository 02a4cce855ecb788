"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name
from rosterlint.operators.materialize import stage
from rosterlint.operators.skew import get_shuffle_partitions

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REPEAT_CHUNK_SIZE = 100_000


def row_as_struct() -> Column:
    """Wrap all columns in a `document` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("document")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def row_hash(df: DataFrame) -> Column:
    """Hash all columns for use as a deterministic tiebreaker."""
    columns = [F.col(quote_name(name)) for name in df.columns]
    null_flags = [column.isNull() for column in columns]
    return F.xxhash64(*[column.cast("string") for column in columns], *null_flags)


def estimate_num_buckets(docs: DataFrame, bucket_bytes: int) -> int:
    """Estimate one bucket per `bucket_bytes` of text, with at least one per shuffle partition."""
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(math.ceil(total_bytes / bucket_bytes), get_shuffle_partitions(docs))


@contextmanager
def switched_on(spark: SparkSession, *settings: str) -> Iterator[None]:
    """Temporarily enable boolean Spark settings. Those already enabled are left unchanged."""
    previously_disabled = [
        name for name in settings if spark.conf.get(name).lower() != "true"
    ]
    for name in previously_disabled:
        spark.conf.set(name, "true")
    try:
        yield
    finally:
        for name in previously_disabled:
            spark.conf.set(name, "false")


def stage_and_cleanup_shuffle(df: DataFrame) -> DataFrame:
    """Materialize `df` with `stage` and have Spark delete its shuffle files immediately."""
    with switched_on(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return stage(df)


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row `count_col` times, numbering the copies from 1 in `index_col`.

    Rows are exploded in chunks to support very large counts.
    """
    chunk_starts = F.sequence(F.lit(1), F.col(count_col), F.lit(_REPEAT_CHUNK_SIZE))
    chunk_end = F.least(F.col(index_col) + (_REPEAT_CHUNK_SIZE - 1), F.col(count_col))
    return (
        df.filter(F.col(count_col) > 0)
        .withColumn(index_col, F.explode(chunk_starts))
        .withColumn(index_col, F.explode(F.sequence(F.col(index_col), chunk_end)))
    )
