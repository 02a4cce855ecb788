"""Shared helpers for starting streams, publishing outputs and applying employee CDC changes."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rosterlint.jobs.employee_table import EmployeeTable, MergeResult
from rosterlint.sources.layers import LayeredTables, Version

# Retain releases for this many batches so that in-flight readers can finish.
_RETAINED_RELEASES = 10


def start(
    writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a streaming query, storing its checkpoint alongside its outputs."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{folder}/progress")
        .trigger(**trigger)
        .start()
    )


def start_append_stream(
    df: DataFrame, folder: str, interval: str | None, *partition_by: str
) -> StreamingQuery:
    """Append to a Parquet table. The file sink's metadata log guarantees exactly-once output."""
    writer = df.writeStream.format("parquet").option("path", f"{folder}/rows")
    return start(writer.partitionBy(*partition_by), folder, interval)


def read_appended_table(
    spark: SparkSession, folder: str, schema: StructType, as_stream: bool = False
) -> DataFrame:
    """Read the rows committed by `start_append_stream`."""
    reader = spark.readStream if as_stream else spark.read
    return reader.schema(schema).parquet(f"{folder}/rows")


def start_update_stream(
    df: DataFrame,
    folder: str,
    interval: str | None,
    update: Callable[[DataFrame, Version], None],
) -> StreamingQuery:
    """Apply each micro-batch to a set of layered tables exactly once, using `update`.

    The batch ID is committed with the tables as `notes["batch"]`, so replayed batches are skipped.
    """
    tables = LayeredTables(df.sparkSession, folder, _RETAINED_RELEASES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        before = tables.latest()
        if before.notes.get("batch") != batch_id:
            with tables.advance(before) as after:
                after.notes["batch"] = batch_id
                update(batch_df, after)

    return start(df.writeStream.foreachBatch(process_batch), folder, interval)


def read_updated_table(
    spark: SparkSession, folder: str, table: str, schema: StructType
) -> DataFrame:
    """Read all layers of a table written by `start_update_stream`. Empty before the first batch."""
    return LayeredTables(spark, folder).latest().read(table, schema)


def start_cdc_stream(
    employees: DataFrame,
    changes: DataFrame,
    tracked_schema: StructType,
    folder: str,
    interval: str | None,
    on_merge: Callable[[MergeResult], None],
) -> StreamingQuery:
    """Merge each micro-batch into a table with `tracked_schema`; `on_merge` updates derived data.

    The table and derived data are committed atomically, so replays are idempotent: after a restart,
    either both are unchanged, or both are up to date and the batch is a no-op.
    """
    table = EmployeeTable(
        employees.sparkSession, folder, tracked_schema, _RETAINED_RELEASES
    )
    table.create_if_absent(employees)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with table.merging(batch_df) as merge:
            if merge.winners is None or merge.winners.rows:
                on_merge(merge)

    return start(changes.writeStream.foreachBatch(process_batch), folder, interval)
