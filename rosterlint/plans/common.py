"""Shared defaults and input loaders for the named queries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr.checks import audit
from rosterlint.jobs.database import AuditDatabase
from rosterlint.sources.scratch import new_scratch_path
from rosterlint.sources.tables import read_table

AUDIT_DATE = date(2025, 1, 1)
SEED = 42


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the offices' raw HR records, which have no primary key or other constraints."""
    return read_table(spark, data_dir, "hr_records")


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the employee table, which has one row per employee with a non-null ID and name."""
    return read_table(spark, data_dir, "hr_employees")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_changes")


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hr_export_lines")


def load_audited_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit(load_records(spark, data_dir))


def load_audited_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit(employees(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output_folder: str | None) -> str:
    """Return the given output folder, or a new path in this run's scratch space."""
    return output_folder or new_scratch_path(spark, "output")


def resolve_database(
    spark: SparkSession, database: AuditDatabase | None
) -> AuditDatabase:
    """Return the given database, or a randomly named one to avoid overwriting existing tables."""
    return database or AuditDatabase(
        spark, f"audit_{uuid4().hex}", new_scratch_path(spark, "database")
    )
