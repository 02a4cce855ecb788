"""Single-pass profiling with fixed-size sketches. Only sketches are shuffled, never the rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.functions.values import blank_to_null, missing_sql

# Each scan task produces one sketch. Sketches are merged in groups of this size and then across
# groups, so that the aggregation scales to any number of tasks.
SKETCHES_PER_MERGE = 1024
# 2^14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# Limits the rank error to 1/1000 of the group size in each of the two merge stages.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with m counters overcounts by at most this factor times rows / m.
_FREQUENT_ITEMS_ERROR_FACTOR = 3.5


def profile_columns(df: DataFrame, bundle: int = SKETCHES_PER_MERGE) -> DataFrame:
    """Return exact row and missing counts and an approximate distinct count for each column."""
    sketch_exprs, profile_exprs = [], []
    for index, field in enumerate(df.schema):
        hash_sql = f"if({missing_sql(field)}, NULL, xxhash64({quote_name(field.name)}))"
        sketch_exprs += [
            F.expr(f"count_if({missing_sql(field)}) AS missing_{index}"),
            F.expr(
                f"hll_sketch_agg({hash_sql}, {_DISTINCT_PRECISION}) AS sketch_{index}"
            ),
        ]
        profile_exprs.append(
            f"""struct({quote_text(field.name)} AS field_name, coalesce(sum(rows), 0) AS row_count,
                       coalesce(sum(missing_{index}), 0) AS missing_count,
                       hll_sketch_estimate(hll_union_agg(sketch_{index})) AS approx_distinct)"""
        )
    merge_groups_df = df.withColumn("_bundle", _merge_group_id(bundle))
    partial_df = merge_groups_df.groupBy("_bundle").agg(
        F.count("*").alias("rows"), *sketch_exprs
    )
    merged_df = partial_df.selectExpr(f"array({', '.join(profile_exprs)}) AS profiles")
    return merged_df.select(F.inline("profiles"))


def approx_group_quantiles(
    df: DataFrame,
    key: str,
    column: str,
    quantiles: Mapping[str, float],
    bundle: int = SKETCHES_PER_MERGE,
) -> DataFrame:
    """Return, per key, the non-null `count` and an observed value near each named quantile.

    Each merge group is summarized by its values at evenly spaced ranks, weighted by its size.
    """
    ranks_sql = ", ".join(
        f"{(step + 0.5) / _QUANTILE_ACCURACY}D" for step in range(_QUANTILE_ACCURACY)
    )
    merge_groups_df = df.withColumn("_bundle", _merge_group_id(bundle))
    summaries_df = merge_groups_df.groupBy(key, "_bundle").agg(
        F.count(column).alias("_weight"),
        F.percentile_approx(
            column, F.expr(f"array({ranks_sql})"), _QUANTILE_ACCURACY
        ).alias("_values"),
    )
    points_df = summaries_df.select(
        key, "_weight", F.explode_outer("_values").alias("_value")
    )
    window = Window.partitionBy(key)
    weight_sum = F.sum("_weight")
    rank = F.try_divide(
        weight_sum.over(window.orderBy("_value")), weight_sum.over(window)
    )
    quantile_exprs = [
        F.min(F.when(F.col("_rank") >= quantile, F.col("_value"))).alias(name)
        for name, quantile in quantiles.items()
    ]
    count = F.expr(f"sum(_weight) div {_QUANTILE_ACCURACY} AS count")
    return points_df.withColumn("_rank", rank).groupBy(key).agg(count, *quantile_exprs)


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str],
    share: float,
    tolerance: float,
    bundle: int = SKETCHES_PER_MERGE,
) -> DataFrame:
    """Return `(field_name, field_value, approx_count)` for strings in at least `share` of rows.

    Values with a frequency below `share - tolerance` are never returned. The count error is less
    than `tolerance / 2` times the row count.
    """
    cutoff = share - tolerance / 2
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR_FACTOR / (tolerance / 2))
    # Upper bound on the number of values that can pass the cutoff, plus one for null.
    top_k = math.ceil(1 / (share - tolerance)) + 1
    capacity = max(num_counters, top_k)
    normalized_cols = [blank_to_null(column).alias(column) for column in columns]
    merge_groups_df = df.select(
        *normalized_cols, _merge_group_id(bundle).alias("_bundle")
    )
    # Add an uncounted placeholder row so that even an empty table has a sketch to merge.
    placeholder_df = df.sparkSession.range(0, 1, numPartitions=1).select()
    padded_df = merge_groups_df.unionByName(placeholder_df, allowMissingColumns=True)
    quoted_names = list(map(quote_name, columns))
    sketch_exprs = [
        F.expr(f"approx_top_k_accumulate({name}, {capacity}) AS {name}")
        for name in quoted_names
    ]
    partial_df = padded_df.groupBy("_bundle").agg(
        F.count("_bundle").alias("_rows"), *sketch_exprs
    )
    merged_df = partial_df.selectExpr(
        "sum(_rows) AS _rows",
        *[
            f"approx_top_k_combine({name}, {capacity}) AS {name}"
            for name in quoted_names
        ],
    )
    top_k_exprs = [
        f"approx_top_k_estimate({name}, {top_k}) AS {name}" for name in quoted_names
    ]
    top_k_df = merged_df.selectExpr("_rows", *top_k_exprs)
    unpivoted_df = top_k_df.unpivot("_rows", list(columns), "field_name", "leaders")
    values_df = unpivoted_df.select("_rows", "field_name", F.inline("leaders"))
    frequent_df = values_df.filter(
        F.isnotnull("item") & (F.col("count") >= F.col("_rows") * cutoff)
    )
    return frequent_df.selectExpr(
        "field_name", "item AS field_value", "count AS approx_count"
    )


def _merge_group_id(bundle: int) -> Column:
    return F.floor(F.spark_partition_id() / bundle)
