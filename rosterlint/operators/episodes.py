"""Find episodes: runs of consecutive rows in which a flag is set (gaps and islands).

Most keys are processed in a single window partition. A hot key's history is split into range
slices that are processed in parallel, sharing only boundary state between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.bits import pack_bits, unpack_bits
from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.operators.materialize import checkpoint
from rosterlint.operators.skew import SLICE_COLUMN, find_hot_keys, assign_range_slices


def find_flag_episodes(
    df: DataFrame,
    key: str,
    order_cols: Sequence[str],
    flags: Sequence[str],
    detail_col: str,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return `(key, flag, episode, opened, closed)` for each maximal run of a flag per key.

    `opened` is the `detail_col` value of the run's first row. `closed` is that of the row after
    the run, or null if the run is still open. Keys, flags and details must be non-null, and rows
    that tie on `order_cols` must be duplicates. `keys_like` is a cheaper DataFrame to use for hot
    key detection.
    """
    state = F.expr(f"{pack_bits(map(quote_name, flags))} AS state")
    packed_df = df.select(key, *order_cols, F.col(detail_col).alias("detail"), state)
    is_hot = find_hot_keys(df if keys_like is None else keys_like, [key])
    if is_hot is None:
        return _find_episodes_unsliced(packed_df, key, order_cols, flags)
    non_hot_episodes = _find_episodes_unsliced(
        packed_df.filter(~is_hot), key, order_cols, flags
    )
    return non_hot_episodes.unionByName(
        _find_episodes_sliced(packed_df.filter(is_hot), key, order_cols, flags)
    )


def _find_episodes_unsliced(
    packed_df: DataFrame, key: str, order_cols: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    key_window = Window.partitionBy(key).orderBy(*order_cols)
    transitions = _find_transitions(packed_df, F.lag("state").over(key_window), flags)
    flag_window = Window.partitionBy(key, "flag").orderBy(*order_cols)
    return _transitions_to_episodes(
        transitions,
        key,
        F.row_number().over(flag_window),
        F.lead("detail").over(flag_window),
    )


def _find_episodes_sliced(
    packed_df: DataFrame, key: str, order_cols: Sequence[str], flags: Sequence[str]
) -> DataFrame:
    """Find episodes for hot keys by processing range slices in parallel.

    Both broadcasts are bounded: per flag, one row for each slice and for each hot key.
    """
    sliced_df = assign_range_slices(packed_df.distinct(), key, order_cols)

    end_states = sliced_df.groupBy(key, SLICE_COLUMN).agg(
        F.max_by("state", F.struct(*order_cols)).alias("last_state")
    )
    prev_slice_state = F.lag("last_state").over(
        Window.partitionBy(key).orderBy(SLICE_COLUMN)
    )
    start_states = end_states.select(
        key, SLICE_COLUMN, prev_slice_state.alias("inherited")
    )
    slice_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_cols)
    prev_state = F.coalesce(F.lag("state").over(slice_window), "inherited")
    joined_df = sliced_df.join(F.broadcast(start_states), [key, SLICE_COLUMN])
    transitions = checkpoint(_find_transitions(joined_df, prev_state, flags))

    partition_cols = [key, "flag", SLICE_COLUMN]
    slice_stats = transitions.groupBy(*partition_cols).agg(
        F.count("*").alias("switches"),
        F.min_by("detail", F.struct(*order_cols)).alias("first_detail"),
    )
    cross_slice_window = Window.partitionBy(key, "flag").orderBy(SLICE_COLUMN)
    boundary_df = slice_stats.select(
        *partition_cols,
        (F.sum("switches").over(cross_slice_window) - F.col("switches")).alias(
            "earlier_switches"
        ),
        F.lead("first_detail").over(cross_slice_window).alias("later_detail"),
    )
    flag_window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return _transitions_to_episodes(
        transitions.join(F.broadcast(boundary_df), partition_cols),
        key,
        number=F.row_number().over(flag_window) + F.col("earlier_switches"),
        following=F.coalesce(F.lead("detail").over(flag_window), "later_detail"),
    )


def _find_transitions(
    df: DataFrame, prev_state: Column, flags: Sequence[str]
) -> DataFrame:
    """Return one row per input row and `flag` that it sets or clears. All flags start unset."""
    changed_bits = F.col("state").bitwiseXOR(F.coalesce(prev_state, F.lit(0)))
    changed_flags_sql = ", ".join(
        f"if({is_changed}, {quote_text(flag)}, NULL)"
        for flag, is_changed in unpack_bits("switched", flags).items()
    )
    changed_df = df.withColumn("switched", changed_bits).filter("switched <> 0")
    return changed_df.selectExpr(
        "*", f"explode(array({changed_flags_sql})) AS flag"
    ).filter("flag IS NOT NULL")


def _transitions_to_episodes(
    transitions: DataFrame, key: str, number: Column, following: Column
) -> DataFrame:
    """Pair transitions into episodes: each odd-numbered one opens an episode, the next closes it."""
    numbered_df = transitions.withColumns({"number": number, "closed": following})
    return numbered_df.filter("number % 2 = 1").selectExpr(
        quote_name(key),
        "flag",
        "int((number + 1) div 2) AS episode",
        "detail AS opened",
        "closed",
    )
