"""Concatenate the members of each duplicate key into one string or into parts of bounded size."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, checkpoint, materialize
from rosterlint.operators.skew import (
    SLICE_COLUMN,
    SMALL_GROUP_ROWS,
    assign_range_slices,
)

# Spark limits a single value to just under 2 GiB.
MAX_LIST_BYTES = 2_000_000_000


def list_members(
    df: DataFrame,
    key: str,
    member_col: str,
    separator: str,
    max_bytes: int = MAX_LIST_BYTES,
) -> DataFrame:
    """Return `(key, size, members)` for each duplicate key, with members in ascending order.

    Large groups are sorted and concatenated in parallel slices, which are then combined in order.
    List sizes are checked up front, raising `ValueError` if any would exceed `max_bytes`.
    """
    too_long_sql = (
        f"member_bytes + {len(separator.encode())} * (size - 1) > {max_bytes}"
    )
    group_sizes = _compute_group_sizes(
        df, key, member_col, SMALL_GROUP_ROWS, too_long=too_long_sql
    )
    if group_sizes.counts["too_long"]:
        raise ValueError(
            f"The {member_col} values of some {key} take over {max_bytes:,} bytes, which one value "
            "cannot hold. Ask for the lists in parts instead."
        )
    small_df, sliced_df = _split_by_size(
        df, group_sizes, key, member_col, SMALL_GROUP_ROWS
    )
    lists_df = small_df.groupBy(key, "size").agg(_concat_members(member_col, separator))
    if sliced_df is None:
        return lists_df
    partial_lists_df = sliced_df.groupBy(key, "size", SLICE_COLUMN).agg(
        _concat_members(member_col, separator)
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct(SLICE_COLUMN, "members")))[
        "members"
    ]
    return lists_df.union(
        partial_lists_df.groupBy(key, "size").agg(F.array_join(sorted_lists, separator))
    )


def list_members_in_parts(
    df: DataFrame,
    key: str,
    member_col: str,
    separator: str,
    part_size: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Return `(key, size, part, members)` in 1-based parts, all but the last of `part_size`."""
    group_sizes = _compute_group_sizes(df, key, member_col, part_size)
    small_df, sliced_df = _split_by_size(df, group_sizes, key, member_col, part_size)
    parts_df = small_df.withColumn("part", F.lit(1).cast("long"))
    if sliced_df is not None:
        offset = F.sum("count").over(
            Window.partitionBy(key).orderBy(SLICE_COLUMN)
        ) - F.col("count")
        offsets_df = (
            sliced_df.groupBy(key, SLICE_COLUMN)
            .count()
            .select(key, SLICE_COLUMN, offset.alias("before"))
        )
        row_in_slice = F.row_number().over(
            Window.partitionBy(key, SLICE_COLUMN).orderBy(member_col)
        )
        part = F.ceil((F.col("before") + row_in_slice) / part_size)
        parts_df = parts_df.union(
            lookup_join(sliced_df, offsets_df, [key, SLICE_COLUMN]).select(
                *small_df.columns, part
            )
        )
    return parts_df.groupBy(key, "size", "part").agg(
        _concat_members(member_col, separator)
    )


def _concat_members(member_col: str, separator: str) -> Column:
    return F.array_join(F.sort_array(F.collect_list(member_col)), separator).alias(
        "members"
    )


def _compute_group_sizes(
    df: DataFrame, key: str, member_col: str, part_size: int, **count_conditions: str
) -> Materialized:
    sizes_df = df.groupBy(key).agg(
        F.count("*").alias("size"),
        F.sum(F.octet_length(member_col)).alias("member_bytes"),
    )
    return materialize(
        sizes_df.filter("size > 1"),
        {"large": f"size > {part_size}", **count_conditions},
    )


def _split_by_size(
    df: DataFrame, group_sizes: Materialized, key: str, member_col: str, part_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows of small groups and the range-sliced rows of large groups (or None)."""
    members_df = lookup_join(
        df.select(key, member_col), group_sizes.select(key, "size"), [key], "inner"
    )
    if not group_sizes.counts["large"]:
        return members_df, None
    members_df = checkpoint(members_df)
    is_large = F.col("size") > part_size
    return members_df.filter(~is_large), assign_range_slices(
        members_df.filter(is_large), key, [member_col]
    )
