"""Bloom filters that exclude non-matching rows before a shuffle join."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name
from rosterlint.operators.materialize import Materialized, checkpoint

FILTER_BYTES_SETTING = "spark.rosterlint.filterBytes"
_DEFAULT_FILTER_BYTES = 32 * 1024 * 1024

# Target and maximum keys per 64-bit word, giving false positive rates of 1 in 200 and 1 in 6.
# A more saturated filter is not worth the second scan.
_KEYS_PER_WORD = 4, 16
_BITS_PER_KEY = 4


def build_bloom_predicate(table: Materialized, keys: Sequence[str]) -> Column:
    """Build a predicate matching all rows whose keys are in `table`, plus a few false positives.

    The Bloom filter is capped at `spark.rosterlint.filterBytes`. If the table is too large for
    that limit, the predicate is always true.
    """
    spark, (target_load, max_load) = table.frame.sparkSession, _KEYS_PER_WORD
    max_words = (
        int(spark.conf.get(FILTER_BYTES_SETTING, str(_DEFAULT_FILTER_BYTES))) // 8
    )
    n_words = min(table.rows // target_load + 1, max_words)
    if table.rows >= n_words * max_load:
        return F.lit(True)
    schema = table.frame.schema
    cast_keys = (
        f"CAST({quote_name(key)} AS {schema[key].dataType.simpleString()})"
        for key in keys
    )
    hash_sql = f"xxhash64({', '.join(cast_keys)})"
    word_idx = F.expr(
        f"int(pmod(shiftright({hash_sql}, {6 * _BITS_PER_KEY}), {n_words}))"
    )
    bit_positions = (
        f"int(shiftright({hash_sql}, {6 * n}) & 63)" for n in range(_BITS_PER_KEY)
    )
    mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    zeros_df = spark.range(n_words).selectExpr("int(id) AS word", "0L AS bits")
    words_df = (
        zeros_df.union(table.frame.select(word_idx, mask))
        .groupBy("word")
        .agg(F.bit_or("bits"))
    )
    bitset_sql = "sort_array(collect_list(struct(word, bits))).bits"
    bloom_filter = checkpoint(
        words_df.toDF("word", "bits").selectExpr(bitset_sql)
    ).scalar()
    return F.coalesce(
        F.get(bloom_filter, word_idx).bitwiseAND(mask) == mask, F.lit(True)
    )


def apply_where(
    df: DataFrame, condition: Column, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an expensive transform to matching rows only. Other rows get null in added columns."""
    return transform(df.filter(condition)).unionByName(
        df.filter(~condition), allowMissingColumns=True
    )
