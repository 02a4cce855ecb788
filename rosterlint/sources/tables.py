"""Schemas and readers for the input tables, each stored as `<name>.parquet` (file or folder)."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from rosterlint.schema import CHANGE_SCHEMA, EMPLOYEE_SCHEMA, LINE_SCHEMA, struct_of

TABLE_SCHEMAS = {
    "hr_records": EMPLOYEE_SCHEMA,
    "hr_employees": EMPLOYEE_SCHEMA,
    "hr_export_lines": LINE_SCHEMA,
    "hr_changes": CHANGE_SCHEMA,
    "audit_reviews": struct_of(
        review_id=LongType(),
        employee_id=StringType(),
        reviewed_at=TimestampNTZType(),
        confirmed=IntegerType(),
    ),
    "department_roles": struct_of(department=StringType(), job_role=StringType()),
    "risk_weights": struct_of(
        policy_name=StringType(), check_name=StringType(), weight=IntegerType()
    ),
    "audit_rules": struct_of(
        rule_id=LongType(),
        rule_set=StringType(),
        rule_kind=StringType(),
        field_name=StringType(),
        match_pattern=StringType(),
        threshold=DoubleType(),
        weight=IntegerType(),
    ),
    "events": struct_of(
        event_id=LongType(),
        user_id=LongType(),
        event_type=StringType(),
        value=DoubleType(),
        props=StringType(),
    ),
}

MAX_CONFIG_ROWS = 100_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def collect_config_rows(config_df: DataFrame) -> list[Row]:
    """Collect a config table such as rules or weights, failing if it exceeds `MAX_CONFIG_ROWS`."""
    rows = config_df.take(MAX_CONFIG_ROWS + 1)
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"A settings table may hold at most {MAX_CONFIG_ROWS:,} rows.")
    return rows
