"""Score records by the rarity of their values.

Implements the histogram-based outlier score (Goldstein and Dengel, 2012). Histograms may be
conditioned on another field to detect rare combinations as well as rare values.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint_summary, materialize


@dataclass(frozen=True, eq=False)
class Signal:
    """A binned feature whose frequency is compared among records with equal `context` columns."""

    value: Column
    context: tuple[str, ...] = ()


def with_surprisal(
    df: DataFrame, signals: Mapping[str, Signal], among: DataFrame
) -> DataFrame:
    """Add a column per signal with the value's surprisal in bits, relative to its context's mode.

    Frequencies come from the reference table `among`, in one pass for all signals. Nulls score 0.
    """
    reference_df = _with_bins(among, signals)
    bin_structs = [
        F.struct(_hash_context(name, signal).alias("context"), F.col(name).alias("bin"))
        for name, signal in signals.items()
    ]
    bins_df = reference_df.select(F.posexplode(F.array(*bin_structs))).selectExpr(
        "pos AS signal", "col.*"
    )
    counts_df = checkpoint_summary(
        bins_df.filter("bin IS NOT NULL").groupBy(*bins_df.columns).count()
    )
    max_counts_df = counts_df.groupBy("context").agg(F.max("count").alias("peak"))
    joined_df = lookup_join(counts_df, max_counts_df, ["context"], "inner")
    surprisals = materialize(
        joined_df.selectExpr("signal", "bin", "log2(peak / count) AS bits")
    )

    scored_df = _with_bins(df, signals)
    for signal_index, name in enumerate(signals):
        # All signals share one broadcast if it fits. If not, only those with many bins shuffle.
        signal_bins_df = surprisals.frame.filter(f"signal = {signal_index}")
        lookup = surprisals if surprisals.fits_in_memory() else signal_bins_df
        lookup = lookup.select(F.expr(f"bin AS {name}"), F.expr(f"bits AS {name}_bits"))
        scored_df = lookup_join(scored_df, lookup, [name], keys_like=reference_df)
    return scored_df.select(
        *df.columns,
        *[F.expr(f"coalesce({name}_bits, 0) AS {name}") for name in signals],
    )


def _hash_context(name: str, signal: Signal) -> Column:
    return F.xxhash64(F.lit(name), *signal.context)


def _with_bins(df: DataFrame, signals: Mapping[str, Signal]) -> DataFrame:
    """Add a bin ID column per signal, hashed from the signal's name, context and value."""
    values_df = df.withColumns({name: signal.value for name, signal in signals.items()})
    return values_df.withColumns(
        {
            name: F.when(
                F.isnotnull(name), F.xxhash64(_hash_context(name, signal), name)
            )
            for name, signal in signals.items()
        }
    )
