"""Audit report queries on the office records, as individual tables and as a bundle."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import reports
from rosterlint.hr.checks import audit_clean, audit_high_risk
from rosterlint.jobs.report import audit_records
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    load_audited_records,
    resolve_output_folder,
    load_records,
)


def _compute_audit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.audit_totals(load_audited_records(spark, data_dir))


def audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total record count, counts per risk level and total issue count."""
    return reports.audit_summary(_compute_audit_totals(spark, data_dir))


AUDIT_SUMMARY_SQL = f"""
SELECT count(*) AS total_employees, {sql.LEVEL_COUNTS},
       coalesce(sum(total_issues), 0)::BIGINT AS total_issues_found
FROM {sql.AUDITED_RECORDS}"""


def dashboard_kpis(
    spark: SparkSession, data_dir: str, report_date: date = AUDIT_DATE
) -> DataFrame:
    """Return the five dashboard KPIs with the report date."""
    return reports.dashboard_kpis(_compute_audit_totals(spark, data_dir), report_date)


DASHBOARD_KPIS_SQL = f"""
SELECT unnest([1, 2, 3, 4, 5]) AS position,
       unnest(['Total Employees', '✅ Clean Records', '⚠️ Medium Risk', '🚨 High Risk',
               'Issues Found']) AS kpi,
       unnest([total_employees, clean_records, medium_risk, high_risk, total_issues_found])
           AS value,
       DATE '2025-01-01' AS report_date
FROM ({AUDIT_SUMMARY_SQL})"""


def issue_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records flagged by each check, most frequent first."""
    return reports.issue_counts(_compute_audit_totals(spark, data_dir))


_FLAG_COUNTS = ", ".join(
    f"count(*) FILTER ({flag}) AS {flag}" for flag in sql.ALL_FLAGS
)
ISSUE_COUNTS_SQL = f"""
FROM (SELECT {_FLAG_COUNTS} FROM {sql.AUDITED_RECORDS})
UNPIVOT (issue_count FOR issue_type IN ({sql.FLAG_LIST}))
ORDER BY issue_count DESC, issue_type"""


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and label the issue types, with the percentage of records that each affects."""
    return reports.issue_breakdown(_compute_audit_totals(spark, data_dir))


ISSUE_BREAKDOWN_SQL = f"""
SELECT (row_number() OVER (ORDER BY issue_count DESC, issue_type))::INT AS position,
       array_to_string([if(word IN ('pan', 'dob'), upper(word), upper(word[1]) || word[2:])
                        FOR word IN string_split(issue_type, '_')], ' ') AS issue_label,
       issue_count,
       printf('%.1f%%', coalesce({sql.rounded("100 * issue_count", "records", 1, True)}, 0))
           AS pct_of_records
FROM (SELECT *, (SELECT count(*) FROM hr_records) AS records FROM ({ISSUE_COUNTS_SQL}))"""


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headcount, high-risk count, mean score and mean salary per non-empty department."""
    return reports.department_summary(load_audited_records(spark, data_dir))


DEPARTMENT_SUMMARY_SQL = f"""
SELECT department, count(employee_id) AS total_employees, {sql.HIGH_COUNT},
       {sql.rounded_mean("risk_score", 2, half_even=True)} AS avg_risk_score,
       {sql.rounded_mean("salary", 2, half_even=True)} AS avg_salary
FROM {sql.AUDITED_RECORDS} WHERE department <> '' GROUP BY department ORDER BY department"""


def department_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the department summary for the dashboard."""
    return reports.department_dashboard(department_summary(spark, data_dir))


DEPARTMENT_DASHBOARD_SQL = f"""
SELECT department, total_employees AS employees, high_risk,
       {sql.rounded("avg_risk_score", "1", 1, half_even=True)} AS avg_score,
       '₹' || format('{{:,}}', trunc(avg_salary)::BIGINT) AS avg_salary_label
FROM ({DEPARTMENT_SUMMARY_SQL}) ORDER BY department"""


def department_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute high-risk count and mean score per department, keeping rows with no department."""
    return reports.department_high_risk(load_audited_records(spark, data_dir))


DEPARTMENT_HIGH_RISK_SQL = f"""
SELECT department, count(*) AS total, {sql.HIGH_COUNT},
       {sql.rounded_mean("risk_score", 2)} AS avg_risk
FROM {sql.AUDITED_RECORDS} GROUP BY department"""


def audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its risk score, risk level and a pass/fail label per check."""
    return reports.audit_log(load_audited_records(spark, data_dir))


AUDIT_LOG_SQL = f"""
SELECT employee_id, full_name, department, job_role, salary, employment_status, risk_score,
       risk_level, total_issues,
       {", ".join(f"if({flag}, '⚠ YES', '✓') AS {flag}" for flag in reports.LOG_FLAGS)}
FROM {sql.AUDITED_RECORDS}"""


def high_risk_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all high-risk records, sorted by descending risk score."""
    return reports.high_risk_records(audit_high_risk(load_records(spark, data_dir)))


HIGH_RISK_RECORDS_SQL = f"""
SELECT employee_id, full_name, age, department, salary, risk_score, risk_level,
       if(underage_risk, '🔴 FLAG', 'FALSE') AS underage_risk,
       if(negative_salary, '🔴 FLAG', 'FALSE') AS negative_salary,
       if(missing_dept, '🔴 FLAG', 'FALSE') AS missing_dept
FROM {sql.AUDITED_RECORDS} WHERE risk_score >= 7 ORDER BY risk_score DESC"""


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that pass all eleven checks, with columns cast to strings."""
    return reports.clean_records(audit_clean(load_records(spark, data_dir)))


CLEAN_RECORDS_SQL = f"""
SELECT coalesce(COLUMNS(*)::TEXT, '')
FROM (SELECT employee_id, full_name, age, gender, email, phone, department, job_role, join_date,
             salary, employment_status, pan_number
      FROM {sql.AUDITED_RECORDS} WHERE total_issues = 0)"""


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_folder: str | None = None,
    file_format: str = "parquet",
    report_date: date = AUDIT_DATE,
) -> DataFrame:
    """Audit the records once, publish all nine report tables and return their row counts."""
    folder = resolve_output_folder(spark, output_folder)
    return audit_records(
        load_records(spark, data_dir), folder, report_date, file_format
    ).manifest


REPORT_BUNDLE_SQL = sql.row_counts(
    audit_summary=AUDIT_SUMMARY_SQL,
    dashboard_kpis=DASHBOARD_KPIS_SQL,
    issue_counts=ISSUE_COUNTS_SQL,
    issue_breakdown=ISSUE_BREAKDOWN_SQL,
    department_summary=DEPARTMENT_SUMMARY_SQL,
    department_dashboard=DEPARTMENT_DASHBOARD_SQL,
    audit_log=AUDIT_LOG_SQL,
    high_risk_records=HIGH_RISK_RECORDS_SQL,
    clean_records=CLEAN_RECORDS_SQL,
)
