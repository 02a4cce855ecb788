"""Publish employee exports for downstream consumers and rejected lines for resubmission."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rosterlint.hr.loading import validate_lines
from rosterlint.hr.profiles import defect_counts
from rosterlint.hr.synthetic import inject_defects, synthesize_employees
from rosterlint.schema import EMPLOYEE_COLUMNS, EXPORT_HEADINGS
from rosterlint.sources.datasets import write_dataset
from rosterlint.sources.releases import Releases

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportResult:
    """The location of the exported files and the rows read back from them."""

    location: str
    rows: DataFrame


def export_employees(records: DataFrame, output_folder: str) -> ExportResult:
    """Publish records as UTF-8 CSV files with headers, fully replacing the previous export."""
    renamed = records.select(*EMPLOYEE_COLUMNS).toDF(*EXPORT_HEADINGS)
    with Releases(records.sparkSession, output_folder).publish() as release:
        location = f"{release}/employees"
        stored = write_dataset(renamed, location, "csv")
    return ExportResult(location, stored.toDF(*EMPLOYEE_COLUMNS))


def export_synthetic_employees(
    spark: SparkSession,
    num_rows: int,
    seed: int,
    output_folder: str,
    positions: Sequence[tuple[str, str]],
) -> tuple[ExportResult, dict[str, int]]:
    """Export synthetic employees with injected defects; also return row and defect counts."""
    employees = inject_defects(
        synthesize_employees(spark, num_rows, seed, positions), seed
    )
    observation = Observation()
    observed = employees.observe(
        observation, F.count("*").alias("rows"), *defect_counts()
    )
    export = export_employees(observed, output_folder)
    counts = dict(observation.get)
    logger.info("Published %s: %s", export.location, counts)
    return export, counts


def export_rejected_lines(
    lines: DataFrame, output_folder: str, file_format: str = "parquet"
) -> ExportResult:
    """Publish the lines that fail validation, without loading any data."""
    with Releases(lines.sparkSession, output_folder).publish() as release:
        location = f"{release}/rejected_lines"
        stored = write_dataset(validate_lines(lines).rejected, location, file_format)
    return ExportResult(location, stored)
