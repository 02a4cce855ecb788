"""Queries that generate and profile data with known defects, for testing the audit."""

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import profiles, synthetic
from rosterlint.jobs.exports import export_synthetic_employees
from rosterlint.plans.common import SEED, employees, resolve_output_folder, load_records
from rosterlint.sources.tables import collect_config_rows, read_table


def synthetic_export_job(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Export synthetic employees using the real headcount and roles; return the rows read back."""
    department_roles = collect_config_rows(
        read_table(spark, data_dir, "department_roles")
    )
    headcount = employees(spark, data_dir).count()
    folder = resolve_output_folder(spark, output_folder)
    export, _ = export_synthetic_employees(
        spark, headcount, seed, folder, department_roles
    )
    return export.rows


def inject_defects(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Return a copy of the employee table with correlated defects injected using `seed`."""
    return synthetic.inject_defects(employees(spark, data_dir), seed)


def defect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with each of the five main defect types."""
    return profiles.defect_profile(load_records(spark, data_dir))


DEFECT_PROFILE_SQL = """
SELECT count(*) - count(nullif(email, '')) AS missing_emails,
       count(*) FILTER (nullif(email, '') NOT LIKE '%@%') AS invalid_emails,
       count(*) FILTER ((salary >= 0) IS NOT TRUE) AS bad_salaries,
       count(*) - count(nullif(department, '')) AS missing_departments,
       count(*) FILTER (age < 18) AS underage_employees
FROM hr_records"""
