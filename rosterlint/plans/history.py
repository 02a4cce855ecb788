"""Batch processing of the change feed: incremental table updates and data quality trends."""

from collections.abc import Sequence
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlint.hr import history, trend
from rosterlint.hr.changes import feed_health
from rosterlint.jobs.database import AuditDatabase
from rosterlint.jobs.employee_table import EmployeeTable
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    changes,
    resolve_database,
    employees,
    resolve_output_folder,
)
from rosterlint.plans.employees import RUN_TIME

REFRESH_TIME = datetime(2025, 7, 1, tzinfo=UTC)
REFRESH_DAYS = (date(2025, 3, 1), date(2025, 5, 1), date(2025, 8, 1))


def employee_upsert(
    spark: SparkSession, data_dir: str, output_folder: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes into the stored employee table, and return it."""
    table = EmployeeTable(spark, resolve_output_folder(spark, output_folder))
    table.create_if_absent(employees(spark, data_dir))
    return table.merge(changes(spark, data_dir)).rows()


EMPLOYEE_UPSERT_SQL = f"FROM {sql.CHANGED_EMPLOYEES}"


def audit_results_refresh(
    spark: SparkSession,
    data_dir: str,
    database: AuditDatabase | None = None,
    refresh_time: datetime = REFRESH_TIME,
) -> DataFrame:
    """Store audit results, apply the change feed and return each result with its merge action."""
    database = resolve_database(spark, database)
    database.store(employees(spark, data_dir), RUN_TIME)
    database.refresh(changes(spark, data_dir), refresh_time)
    return database.results().drop("audit_date")


AUDIT_RESULTS_REFRESH_SQL = f"""
SELECT employee_id, risk_score, risk_level, {sql.FLAG_LIST}, total_issues,
       CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = [{sql.FLAG_LIST}] THEN 'unchanged'
            ELSE 'updated' END AS action
FROM {sql.audited(sql.CHANGED_EMPLOYEES)}
LEFT JOIN (SELECT employee_id, [{sql.FLAG_LIST}] AS earlier FROM {sql.AUDITED_EMPLOYEES})
USING (employee_id)"""


def database_refresh_job(
    spark: SparkSession,
    data_dir: str,
    database: AuditDatabase | None = None,
    refresh_days: Sequence[date] = REFRESH_DAYS,
) -> DataFrame:
    """Incrementally refresh the employee and audit result tables and return them joined.

    Each refresh applies the changes received since the previous one; the last applies all the rest.
    """
    database = resolve_database(spark, database)
    pending_changes = changes(spark, data_dir)
    database.store(employees(spark, data_dir), RUN_TIME)
    for day in refresh_days:
        in_batch = F.lit(day == refresh_days[-1]) | (F.to_date("received_at") < day)
        database.refresh(
            pending_changes.filter(in_batch), datetime.combine(day, time(), UTC)
        )
        pending_changes = pending_changes.filter(~in_batch)
    return database.employees().join(database.results().drop("action"), "employee_id")


_TABLES_OVER_TIME = [
    sql.employees_after(f"(FROM hr_changes WHERE received_at < '{cutoff}')")
    for cutoff in ("-infinity", *REFRESH_DAYS[:-1], "infinity")
]
_AUDITS_OVER_TIME = " UNION ALL ".join(
    f"SELECT *, {step} AS step, TIMESTAMP '{day}' AS run_time FROM {sql.audited(table)}"
    for step, (day, table) in enumerate(
        zip((AUDIT_DATE, *REFRESH_DAYS), _TABLES_OVER_TIME)
    )
)
DATABASE_REFRESH_JOB_SQL = f"""
SELECT {sql.EMPLOYEE_COLUMN_LIST}, risk_score, risk_level, {sql.FLAG_LIST}, total_issues,
       max(if(differs, run_time, NULL)) OVER (PARTITION BY employee_id) AS audit_date
FROM (SELECT *, lag((step + 1, [{sql.FLAG_LIST}])) OVER (PARTITION BY employee_id ORDER BY step)
                IS DISTINCT FROM (step, [{sql.FLAG_LIST}]) AS differs
      FROM ({_AUDITS_OVER_TIME}))
QUALIFY step = {len(REFRESH_DAYS)}"""


def risk_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees by their risk levels before and after applying the change feed."""
    return history.level_transitions(
        employees(spark, data_dir), changes(spark, data_dir)
    )


RISK_LEVEL_TRANSITIONS_SQL = f"""
SELECT coalesce(was.risk_level, 'ABSENT') AS level_before,
       coalesce(became.risk_level, 'ABSENT') AS level_after, count(*) AS employee_count,
       sum(coalesce(became.risk_score, 0) - coalesce(was.risk_score, 0))::BIGINT AS score_change
FROM {sql.AUDITED_EMPLOYEES} AS was
FULL JOIN {sql.audited(sql.CHANGED_EMPLOYEES)} AS became USING (employee_id)
GROUP BY ALL"""


def monthly_audit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit summary for each month-end snapshot of the employee table."""
    return trend.monthly_audit_trend(
        employees(spark, data_dir), changes(spark, data_dir)
    )


MONTHLY_AUDIT_TREND_SQL = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', changed_at)::DATE AS audit_month FROM hr_changes),
standing AS (
    FROM (SELECT *, unnest((SELECT list(audit_month) FROM months)) AS audit_month
          FROM (FROM hr_employees UNION ALL BY NAME FROM hr_changes))
    WHERE changed_at IS NULL OR changed_at < audit_month + INTERVAL 1 MONTH
    QUALIFY change_kind IS DISTINCT FROM 'delete' AND row_number() OVER (
        PARTITION BY audit_month, employee_id
        ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)
SELECT audit_month, count(employee_id) AS total_employees, {sql.LEVEL_COUNTS},
       coalesce(sum(total_issues), 0)::BIGINT AS total_issues_found
FROM months LEFT JOIN {sql.audited("standing", each="audit_month")} USING (audit_month)
GROUP BY audit_month ORDER BY audit_month"""


def issue_lifetimes(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Track when each issue opened and closed, to show how long records remain invalid."""
    return history.issue_lifetimes(
        employees(spark, data_dir), changes(spark, data_dir), audit_date
    )


_HISTORY = "(FROM hr_employees UNION ALL BY NAME SELECT DISTINCT * FROM hr_changes)"
ISSUE_LIFETIMES_SQL = f"""
WITH entries AS (
    SELECT employee_id, issue_type, changed_at, change_id, change_kind,
           coalesce(changed_at::DATE, DATE '2025-01-01') AS day,
           flag AND change_kind IS DISTINCT FROM 'delete' AS raised
    FROM {sql.audited(_HISTORY, sql.ROW_FLAGS)}
    UNPIVOT (flag FOR issue_type IN ({sql.ROW_FLAG_LIST}))),
switches AS (
    FROM entries QUALIFY raised <> lag(raised, 1, false) OVER (
        PARTITION BY employee_id, issue_type ORDER BY changed_at NULLS FIRST, change_id)),
episodes AS (
    SELECT *, count(*) FILTER (raised) OVER history AS episode,
           lead(day) OVER history AS closed_on, lead(change_kind) OVER history AS closed_by
    FROM switches WINDOW history AS (
        PARTITION BY employee_id, issue_type ORDER BY changed_at NULLS FIRST, change_id))
SELECT employee_id, issue_type, episode::INT AS episode, day AS opened_on, closed_on,
       CASE WHEN closed_by IS NULL THEN 'open' WHEN closed_by = 'delete' THEN 'deleted'
            ELSE 'fixed' END AS outcome,
       (closed_on - day)::INT AS days_open
FROM episodes WHERE raised"""


def issue_fix_times(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Return counts of fixed, recurring and open issues, plus resolution times, per issue type."""
    return history.resolution_times(issue_lifetimes(spark, data_dir, audit_date))


ISSUE_FIX_TIMES_SQL = f"""
SELECT issue_type, count(*) AS episodes, count(*) FILTER (outcome = 'open') AS still_open,
       count(*) FILTER (outcome = 'fixed') AS fixed,
       count(*) FILTER (outcome = 'deleted') AS deleted,
       count(*) FILTER (episode > 1) AS recurrences,
       quantile_cont(days_open, 0.5) FILTER (outcome = 'fixed') AS median_days_to_fix,
       quantile_cont(days_open, 0.9) FILTER (outcome = 'fixed') AS p90_days_to_fix
FROM ({ISSUE_LIFETIMES_SQL}) GROUP BY issue_type"""


def change_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of duplicate deliveries and late changes, with the maximum delay."""
    return feed_health(changes(spark, data_dir))


CHANGE_FEED_HEALTH_SQL = """
SELECT received_at::DATE AS received_on, count(DISTINCT change_id) AS changes,
       count(*) - count(DISTINCT change_id) AS repeated_deliveries,
       count(DISTINCT change_id) FILTER (changed_at < received_at::DATE) AS late_changes,
       max(received_at::DATE - changed_at::DATE)::INT AS max_days_late
FROM hr_changes GROUP BY 1"""
