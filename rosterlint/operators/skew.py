"""Handle data skew by detecting hot keys and range-partitioning their rows into slices."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name
from rosterlint.operators.materialize import checkpoint

SLICE_COLUMN = "_slice"
# Groups up to this size are faster to process in one task than to split.
SMALL_GROUP_ROWS = 10_000

_SAMPLE_FRACTION = 0.01
_SLICES_PER_PARTITION = 4


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate for keys, including null, that would each fill half a shuffle partition.

    Returns None if there are no hot keys. Frequencies are estimated from a sample, which affects
    only how rows are partitioned, never the result.
    """
    key_types = [
        (quote_name(key), df.schema[key].dataType.simpleString()) for key in keys
    ]
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {data_type})' for key, data_type in key_types)})"
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).selectExpr(
        f"{key_hash} AS key_hash"
    )
    frequent_keys_df = (
        sample_df.rollup("key_hash")
        .count()
        .filter(F.col("count") > SMALL_GROUP_ROWS * _SAMPLE_FRACTION)
        .orderBy(F.desc("count"))
    )
    max_hot_keys = 2 * get_shuffle_partitions(df)
    counts = dict(frequent_keys_df.take(max_hot_keys + 1))
    skew_threshold = counts.pop(None, 0) / max_hot_keys
    hot_hashes = [
        f"{value}L" for value, count in counts.items() if count > skew_threshold
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def assign_range_slices(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by `key` and `order_by`, adding the partition ID as `SLICE_COLUMN`.

    A large group spans many slices, so order-dependent work can run per slice and pass on only a
    summary. Range boundaries are sampled, so the result is checkpointed to keep them stable.
    """
    num_slices = _SLICES_PER_PARTITION * get_shuffle_partitions(df)
    partitioned_df = df.repartitionByRange(num_slices, key, *order_by)
    return checkpoint(partitioned_df.withColumn(SLICE_COLUMN, F.spark_partition_id()))
