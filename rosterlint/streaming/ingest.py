"""Streaming ingestion and validation of export files.

One stream parses each line once and appends it to a table partitioned by outcome (`fate`).
A second stream reads that table and maintains per-file counts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructType
from pyspark.sql.streaming import StreamingQuery

from rosterlint.hr.checks import ROW_RULES
from rosterlint.schema import EMPLOYEE_SCHEMA, LINE_COLUMNS, LINE_SCHEMA, struct_of
from rosterlint.sources.export import EMPLOYEE_EXPORT, is_data_line
from rosterlint.sources.layers import Version
from rosterlint.streaming.running import (
    read_appended_table,
    read_updated_table,
    start_append_stream,
    start_update_stream,
)

RECORD = "record"
QUARANTINED = "quarantined"
SKIPPED = "skipped"

_AUDIT_RESULT_SCHEMA = struct_of(
    **dict.fromkeys(ROW_RULES.names, BooleanType()),
    risk_score=IntegerType(),
    total_issues=IntegerType(),
    fate=StringType(),
)
_INGESTED_SCHEMA = StructType([*LINE_SCHEMA, *EMPLOYEE_SCHEMA, *_AUDIT_RESULT_SCHEMA])
_COUNT_COLUMNS = (
    "line_count",
    "malformed_count",
    "record_count",
    "flagged_count",
    "issue_count",
)
_FILE_COUNTS_SCHEMA = struct_of(
    file_name=StringType(), **dict.fromkeys(_COUNT_COLUMNS, LongType())
)


def start_ingest(
    lines: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Append parsed and flagged records, and quarantine malformed lines with their raw text."""
    outcome = (
        F.when(~is_data_line(), SKIPPED)
        .when(F.col("malformed"), QUARANTINED)
        .otherwise(RECORD)
    )
    audited = ROW_RULES.audit(EMPLOYEE_EXPORT.parse(lines)).withColumns(
        {"fate": outcome, "line_text": F.when(F.col("malformed"), F.col("line_text"))}
    )
    return start_append_stream(
        audited.select(*_INGESTED_SCHEMA.names), f"{folder}/lines", every, "fate"
    )


def start_file_counts(
    spark: SparkSession, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain per-file counts over the output of `start_ingest`, which must be started first."""
    lines = read_appended_table(
        spark, f"{folder}/lines", _INGESTED_SCHEMA, as_stream=True
    )
    return start_update_stream(lines, f"{folder}/tally", every, _update_file_counts)


def _update_file_counts(lines: DataFrame, tables: Version) -> None:
    is_record = F.col("fate") == RECORD
    issue_count = F.when(is_record, F.col("total_issues")).otherwise(0)
    file_counts = lines.groupBy("file_name").agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("fate") == QUARANTINED).alias("malformed_count"),
        F.count_if(is_record).alias("record_count"),
        F.count_if(issue_count > 0).alias("flagged_count"),
        F.sum(issue_count).alias("issue_count"),
    )
    tables.add("files", file_counts, _sum_file_counts)


def _sum_file_counts(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy("file_name").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )


def _read_lines_by_outcome(spark: SparkSession, folder: str, outcome: str) -> DataFrame:
    lines = read_appended_table(spark, f"{folder}/lines", _INGESTED_SCHEMA)
    return lines.filter(F.col("fate") == outcome).drop("fate")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return all ingested records with their row-level check flags and risk score."""
    return _read_lines_by_outcome(spark, folder, RECORD).drop("line_text")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the malformed lines with their raw text."""
    return _read_lines_by_outcome(spark, folder, QUARANTINED).select(*LINE_COLUMNS)


def read_file_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-file counts of lines, malformed lines, records, flagged records and issues."""
    return _sum_file_counts(
        read_updated_table(spark, f"{folder}/tally", "files", _FILE_COUNTS_SCHEMA)
    )
