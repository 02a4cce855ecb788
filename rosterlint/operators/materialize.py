"""Truncate lineage to shared storage, so that executor loss never triggers recomputation."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from rosterlint.functions.quoting import quote_name
from rosterlint.sources.datasets import write_dataset
from rosterlint.sources.filesystem import resolve_hadoop_path
from rosterlint.sources.scratch import get_checkpoint_folder, new_scratch_path

BROADCAST_BYTES_SETTING = "spark.rosterlint.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
_SINGLE_PARTITION_MAX_BYTES = 8 * 1024 * 1024

# Per-row and per-cell overhead in a join's hash table, excluding variable-length data.
_ROW_BYTES = 48
_CELL_BYTES = 16


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. This is the fastest way to reuse narrow rows.

    The rows may contain personal data, so the checkpoint directory is deleted on application exit.
    """
    get_checkpoint_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    checkpoint_dir = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_dir.isDefined():
        file_system, path = resolve_hadoop_path(
            frame.sparkSession, checkpoint_dir.get()
        )
        file_system.deleteOnExit(path)
    return checkpointed_df


def stage(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to a temporary Parquet table and read it back.

    Use this for wide rows that benefit from column pruning, and for iterative algorithms: a
    checkpoint inherits the optimizer's size estimate, whose digit count multiplies with every
    self-join until planning stalls, whereas a table's size is re-estimated from its files.
    """
    return write_dataset(frame, new_scratch_path(frame.sparkSession, "table"))


@dataclass(frozen=True)
class Materialized:
    """A materialized DataFrame with its estimated in-memory size and `counts` observed on write."""

    frame: DataFrame
    rows: int
    size_in_bytes: int
    counts: Mapping[str, int]

    def fits_in_memory(self, num_parts: int = 1) -> bool:
        """Return whether each of `num_parts` equal parts of the table fits the broadcast limit."""
        limit = self.frame.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        return self.size_in_bytes <= int(limit) * num_parts

    def broadcast_if_small(self) -> DataFrame:
        """Hint a broadcast join if small, else sort-merge. Assumes unique keys on both sides."""
        return (
            F.broadcast(self.frame)
            if self.fits_in_memory()
            else self.frame.hint("merge")
        )

    def select(self, *columns: Column | str) -> "Materialized":
        """Select or rename columns, keeping the measured size as an upper bound."""
        return replace(self, frame=self.frame.select(*columns))


def materialize(
    frame: DataFrame, counts: Mapping[str, str] | None = None, staged: bool = False
) -> Materialized:
    """`checkpoint` or `stage` a DataFrame, observing its size and counts of named SQL predicates."""
    metrics = {
        "_rows": "count(*)",
        "_bytes": f"coalesce(sum({_row_size_sql(frame.schema)}), 0)",
        **{
            name: f"count_if({condition})" for name, condition in (counts or {}).items()
        },
    }
    observation = Observation()
    observed_df = frame.observe(
        observation,
        *[F.expr(f"{metric} AS {name}") for name, metric in metrics.items()],
    )
    materialized_df = stage(observed_df) if staged else checkpoint(observed_df)
    stats = dict(observation.get)
    return Materialized(materialized_df, stats.pop("_rows"), stats.pop("_bytes"), stats)


def checkpoint_summary(summary_df: DataFrame) -> DataFrame:
    """Checkpoint an intermediate aggregate, which is usually small.

    A small result is coalesced to one partition so that downstream steps need no shuffle.
    """
    summary = materialize(summary_df)
    return (
        summary.frame.coalesce(1)
        if summary.size_in_bytes <= _SINGLE_PARTITION_MAX_BYTES
        else summary.frame
    )


def _row_size_sql(schema: StructType) -> str:
    """Build SQL to estimate a row's in-memory size, which compressed files greatly understate."""
    terms = [f"{_ROW_BYTES + _CELL_BYTES * len(schema)}L"]
    for field in schema:
        quoted_name = quote_name(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            terms.append(f"coalesce(octet_length({quoted_name}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            terms.append(f"3L * coalesce(octet_length(string({quoted_name})), 0)")
    return " + ".join(terms)
