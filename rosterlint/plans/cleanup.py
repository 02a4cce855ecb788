"""Data cleaning queries: spelling normalization, deduplication by ID and suggested repairs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import repairs
from rosterlint.jobs.repair import repair_employees
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    employees,
    resolve_output_folder,
    load_records,
)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants that split departments, roles and statuses in reports."""
    return repairs.spelling_variants(load_records(spark, data_dir))


SPELLING_VARIANTS_SQL = r"""
SELECT field_name, spelling, first(spelling) OVER alike AS usual_spelling, record_count
FROM (SELECT field_name, spelling, count(*) AS record_count
      FROM hr_records
      UNPIVOT (spelling FOR field_name IN (gender, department, job_role, employment_status))
      WHERE NOT regexp_full_match(spelling, '[\t-\r\x85\pZ]*') GROUP BY ALL)
WINDOW alike AS (
    PARTITION BY field_name, lower(trim(regexp_replace(spelling, '[\t-\r\x85\pZ]+', ' ', 'g')))
    ORDER BY record_count DESC, spelling)
QUALIFY spelling <> usual_spelling"""


def best_record_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw HR records by ID, keeping the row with the lowest risk score."""
    return repairs.best_record_per_id(load_records(spark, data_dir))


BEST_RECORD_PER_ID_SQL = f"""
SELECT {sql.EMPLOYEE_COLUMN_LIST}, risk_score, risk_level, total_issues,
       count(*) OVER (PARTITION BY employee_id) AS record_count
FROM {sql.AUDITED_RECORDS} WHERE employee_id <> ''
QUALIFY 1 = row_number() OVER (PARTITION BY employee_id ORDER BY risk_score, total_issues,
    {sql.EMPLOYEE_COLUMN_LIST.replace(",", " NULLS FIRST,")} NULLS FIRST)"""


def repair_suggestions(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Infer corrections for spelling variants, padding, stale ages and salary entry errors."""
    return repairs.repair_suggestions(employees(spark, data_dir), audit_date)


def record_repair_job(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    audit_date: date = AUDIT_DATE,
) -> DataFrame:
    """Publish employees with safe repairs applied and return them with before and after scores."""
    folder = resolve_output_folder(spark, output_folder)
    return repair_employees(employees(spark, data_dir), folder, audit_date).employees
