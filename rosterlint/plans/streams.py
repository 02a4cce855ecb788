"""Queries that run a streaming job over the available input and return its output.

When an `output_folder` is reused, the job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import employees, resolve_output_folder
from rosterlint.plans.employees import DEPARTMENT_RISK_AFTER_CHANGES_SQL
from rosterlint.plans.exports import CSV_SCAN_SQL
from rosterlint.sources.tables import stream_table
from rosterlint.streaming import dashboard, ingest, monitoring, shared_emails

_AUDITED_EDITS = sql.audited(
    "(SELECT DISTINCT * FROM hr_changes WHERE change_kind <> 'delete')", sql.ROW_FLAGS
)


def _read_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "hr_changes")


def stream_export_ingest(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Parse and validate export files as they arrive, and return data quality counts per file."""
    folder = resolve_output_folder(spark, output_folder)
    ingest.start_ingest(
        stream_table(spark, data_dir, "hr_export_lines"), folder
    ).awaitTermination()
    ingest.start_file_counts(spark, folder).awaitTermination()
    return ingest.read_file_tally(spark, folder)


STREAM_EXPORT_INGEST_SQL = f"""
SELECT file_name, count(*) AS line_count, count(*) FILTER (malformed) AS malformed_count,
       count(*) FILTER (NOT malformed) AS record_count,
       count(*) FILTER (NOT malformed AND total_issues > 0) AS flagged_count,
       coalesce(sum(total_issues) FILTER (NOT malformed), 0)::BIGINT AS issue_count
FROM hr_export_lines LEFT JOIN {sql.audited(f"({CSV_SCAN_SQL})", sql.ROW_FLAGS)} USING (line_id)
GROUP BY file_name"""


def stream_high_risk_alerts(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Emit one alert for each change that is high-risk based on row-level checks alone."""
    folder = resolve_output_folder(spark, output_folder)
    monitoring.start_alerts(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitoring.read_alerts(spark, folder)


STREAM_HIGH_RISK_ALERTS_SQL = f"""
SELECT change_id, employee_id, department, risk_score, total_issues, {sql.ISSUES_DETAIL}
FROM {_AUDITED_EDITS} WHERE risk_score >= 7"""


def stream_daily_issue_counts(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Monitor the daily rate of each issue among incoming changes."""
    folder = resolve_output_folder(spark, output_folder)
    monitoring.start_daily_issue_counts(
        _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return monitoring.read_daily_issue_counts(spark, folder)


STREAM_DAILY_ISSUE_COUNTS_SQL = f"""
SELECT changed_at::DATE AS change_date, issue_type, count(*) AS change_count,
       count(*) FILTER (flag) AS issue_count, issue_count / change_count AS issue_rate
FROM {_AUDITED_EDITS} UNPIVOT (flag FOR issue_type IN ({sql.ROW_FLAG_LIST}))
GROUP BY 1, 2"""


def stream_duplicate_emails(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Track duplicate emails as employees are inserted, updated and deleted."""
    folder = resolve_output_folder(spark, output_folder)
    employees_df = employees(spark, data_dir)
    shared_emails.start_shared_emails(
        employees_df, _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return shared_emails.read_shared_emails(spark, folder)


STREAM_DUPLICATE_EMAILS_SQL = f"""
SELECT email, count(*) AS holder_count, min(employee_id) AS first_employee_id
FROM {sql.CHANGED_EMPLOYEES} WHERE email <> '' GROUP BY email HAVING holder_count > 1"""


def stream_department_risk(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Update the department risk dashboard from the change feed."""
    folder = resolve_output_folder(spark, output_folder)
    employees_df = employees(spark, data_dir)
    dashboard.start_dashboard(
        employees_df, _read_change_stream(spark, data_dir), folder
    ).awaitTermination()
    return dashboard.read_dashboard(spark, folder)


STREAM_DEPARTMENT_RISK_SQL = DEPARTMENT_RISK_AFTER_CHANGES_SQL
