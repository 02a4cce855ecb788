"""Per-group mean and sample standard deviation of monetary amounts.

Sums are exact and in cents, so they do not depend on row order. Squares are centred on the integer
part of the mean before casting to floating point. This avoids catastrophic cancellation and gives
equal amounts a standard deviation of exactly zero.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.quoting import quote_name
from rosterlint.operators.joins import lookup_join


def with_group_z_scores(
    df: DataFrame, keys: Sequence[str], amount_col: str
) -> DataFrame:
    """Add `peer_count`, `peer_mean` and the signed `z_score` of an amount within its group.

    Keys and amounts must not be null. The z-score is null for groups with zero variance.
    """
    cents_sql = f"CAST({quote_name(amount_col)} * 100 AS bigint)"
    sums_df = df.groupBy(*keys).agg(
        F.expr("count(*) AS peer_count"),
        F.expr(f"CAST(sum({quote_name(amount_col)}) * 100 AS decimal(24)) AS total"),
        F.expr(f"sum({quote_name(amount_col)} * {quote_name(amount_col)}) AS squares"),
    )
    centred_df = sums_df.selectExpr(
        "*", "total div peer_count AS centre", "total % peer_count AS excess"
    )
    centred_squares_sql = (
        "CAST(squares * 10000 AS decimal(38)) - centre * (total + excess)"
    )
    squared_deviations_sql = (
        f"double({centred_squares_sql}) - pow(excess, 2) / peer_count"
    )
    stats_df = centred_df.selectExpr(
        *map(quote_name, keys),
        "peer_count",
        "double(total) / (peer_count * 100) AS peer_mean",
        "centre AS _centre",
        "double(excess) / peer_count AS _shift",
        f"sqrt(try_divide({squared_deviations_sql}, peer_count - 1)) AS _deviation",
    )
    z_score = F.expr(f"try_divide({cents_sql} - _centre - _shift, _deviation)")
    scored_df = lookup_join(df, stats_df, keys, "inner").withColumn("z_score", z_score)
    return scored_df.drop("_centre", "_shift", "_deviation")
