"""Audit queries on the employee table: counts, listings and stored results."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import identity, listings, profiles, results, salaries
from rosterlint.jobs.database import AuditDatabase
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    load_audited_employees,
    resolve_database,
    employees,
)

RUN_TIME = datetime.combine(AUDIT_DATE, time(), UTC)


def audit_results(
    spark: SparkSession,
    data_dir: str,
    database: AuditDatabase | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Store and return each employee's flags, score and risk level with the run timestamp."""
    database = resolve_database(spark, database)
    database.store(employees(spark, data_dir), run_time)
    return database.results().drop("action")


AUDIT_RESULTS_SQL = f"""
SELECT employee_id, risk_score, risk_level, {sql.FLAG_LIST}, total_issues,
       TIMESTAMP '2025-01-01' AS audit_date
FROM {sql.AUDITED_EMPLOYEES}"""


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employee count, percentage, mean score and maximum score per risk level."""
    return results.risk_distribution(load_audited_employees(spark, data_dir))


RISK_DISTRIBUTION_SQL = f"""
SELECT risk_level, count(*) AS employee_count,
       {sql.rounded("100 * count(*)", "sum(count(*)) OVER ()", 1)} AS percentage,
       {sql.rounded_mean("risk_score", 2)} AS avg_risk_score, max(risk_score) AS max_risk_score
FROM {sql.AUDITED_EMPLOYEES} GROUP BY risk_level ORDER BY max_risk_score DESC"""


def department_risk(
    spark: SparkSession, data_dir: str, stored_results: DataFrame | None = None
) -> DataFrame:
    """Rank departments by data risk, using stored results if given or a new audit otherwise."""
    return results.department_risk(employees(spark, data_dir), stored_results)


def _department_risk_sql(table: str) -> str:
    return f"""
    SELECT department, count(*) AS total_employees, {sql.HIGH_COUNT},
           count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk,
           {sql.rounded_mean("risk_score", 2)} AS avg_risk_score,
           {sql.rounded_mean("if(salary > 0, salary, NULL)", 2)} AS avg_salary
    FROM {sql.audited(table)} WHERE department <> ''
    GROUP BY department ORDER BY high_risk DESC, avg_risk_score DESC"""


DEPARTMENT_RISK_SQL = _department_risk_sql("hr_employees")
DEPARTMENT_RISK_AFTER_CHANGES_SQL = _department_risk_sql(sql.CHANGED_EMPLOYEES)


def top_risk_records(
    spark: SparkSession,
    data_dir: str,
    stored_results: DataFrame | None = None,
    count: int = 10,
) -> DataFrame:
    """Return the highest-risk employees and their main issues from stored or new audit results."""
    return results.top_risk_records(employees(spark, data_dir), stored_results, count)


TOP_RISK_RECORDS_SQL = f"""
SELECT employee_id, full_name, department, age, salary, risk_score, risk_level, total_issues,
       {sql.ISSUES_DETAIL}
FROM {sql.AUDITED_EMPLOYEES} WHERE risk_score >= 7 ORDER BY risk_score DESC, employee_id LIMIT 10"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per raw department value, largest first."""
    return profiles.department_headcount(employees(spark, data_dir))


DEPARTMENT_HEADCOUNT_SQL = """
SELECT department, count(*) AS total_employees FROM hr_employees GROUP BY ALL ORDER BY 2 DESC"""


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount and percentage of staff per department, labelling missing departments."""
    return profiles.department_share(employees(spark, data_dir))


DEPARTMENT_SHARE_SQL = f"""
SELECT if(department <> '', department, '⚠ MISSING') AS department, total_employees,
       {sql.rounded("100 * total_employees", "sum(total_employees) OVER ()", 1)} AS pct_share
FROM ({DEPARTMENT_HEADCOUNT_SQL}) ORDER BY 2 DESC"""


def missing_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each of the six critical employee fields."""
    return profiles.missing_field_profile(employees(spark, data_dir))


MISSING_FIELD_PROFILE_SQL = f"""
SELECT coalesce(count_if(COLUMNS(*)), 0)::BIGINT
FROM (SELECT missing_email, missing_phone, missing_salary, missing_dept, missing_dob, missing_pan
      FROM {sql.AUDITED_EMPLOYEES})"""


def monthly_hiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of new hires and their mean salary per calendar month."""
    return profiles.monthly_hiring(employees(spark, data_dir))


MONTHLY_HIRING_SQL = f"""
SELECT year(join_date)::INT AS year, month(join_date)::INT AS month, count(*) AS new_hires,
       {sql.rounded_mean("salary", 0)} AS avg_salary
FROM hr_employees GROUP BY 1, 2 HAVING count(join_date) > 0 ORDER BY 1, 2"""


def malformed_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose email is present but malformed."""
    return listings.malformed_emails(employees(spark, data_dir))


MALFORMED_EMAILS_SQL = r"""
SELECT employee_id, full_name, email, department FROM hr_employees
WHERE NOT regexp_full_match(nullif(email, ''), '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?')
"""


def missing_email_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a missing email."""
    return listings.missing_emails(employees(spark, data_dir))


MISSING_EMAIL_RECORDS_SQL = f"""
SELECT employee_id, full_name, department FROM {sql.AUDITED_EMPLOYEES} WHERE missing_email"""


def missing_pan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a missing tax ID (PAN)."""
    return listings.missing_tax_ids(employees(spark, data_dir))


MISSING_PAN_RECORDS_SQL = f"""
SELECT employee_id, full_name FROM {sql.AUDITED_EMPLOYEES} WHERE missing_pan"""


def duplicate_email_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count employees per duplicate email, ignoring case."""
    return identity.duplicate_email_counts(employees(spark, data_dir))


def duplicate_email_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per employee with a duplicate email; this scales to any group size."""
    return identity.duplicate_email_holders(employees(spark, data_dir))


def duplicate_email_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate email with all its employee IDs, largest group first."""
    return identity.duplicate_email_groups(employees(spark, data_dir))


DUPLICATE_EMAIL_HOLDERS_SQL = """
SELECT email, employee_id, count(*) OVER (PARTITION BY email) AS dup_count
FROM (SELECT lower(email) AS email, employee_id FROM hr_employees)
WHERE email <> '' QUALIFY dup_count > 1"""

DUPLICATE_EMAIL_COUNTS_SQL = f"""
SELECT DISTINCT email, dup_count FROM ({DUPLICATE_EMAIL_HOLDERS_SQL})"""

DUPLICATE_EMAIL_GROUPS_SQL = f"""
SELECT email, dup_count AS duplicate_count,
       string_agg(employee_id, ', ' ORDER BY employee_id) AS affected_employees
FROM ({DUPLICATE_EMAIL_HOLDERS_SQL}) GROUP BY ALL ORDER BY 2 DESC"""


def duplicate_email_parts(
    spark: SparkSession, data_dir: str, ids_per_part: int = 1000
) -> DataFrame:
    """Return each duplicate email with its employee IDs in numbered chunks of bounded size."""
    return identity.duplicate_email_parts(employees(spark, data_dir), ids_per_part)


DUPLICATE_EMAIL_PARTS_SQL = f"""
SELECT email, dup_count AS duplicate_count, (place + 999) // 1000 AS part,
       string_agg(employee_id, ', ' ORDER BY employee_id) AS affected_employees
FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY employee_id) AS place
      FROM ({DUPLICATE_EMAIL_HOLDERS_SQL}))
GROUP BY ALL"""


def bad_salary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose salary is missing or negative."""
    return listings.bad_salaries(employees(spark, data_dir))


BAD_SALARY_RECORDS_SQL = f"""
SELECT employee_id, full_name, salary FROM {sql.AUDITED_EMPLOYEES}
WHERE missing_salary OR negative_salary"""


def nonpositive_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees with a negative or zero salary, lowest first."""
    return listings.nonpositive_salaries(employees(spark, data_dir))


NONPOSITIVE_SALARIES_SQL = """
SELECT employee_id, full_name, department, salary, if(salary = 0, '⚠ Zero', '❌ Negative') AS issue
FROM hr_employees WHERE salary <= 0 ORDER BY salary"""


def salary_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers among positive salaries (absolute z-score above 2), most extreme first."""
    return salaries.salary_zscores(employees(spark, data_dir))


SALARY_ZSCORES_SQL = f"""
SELECT employee_id, full_name, department, salary,
       {sql.rounded("sum(salary) OVER ()", "count(*) OVER ()", 2)} AS avg_salary,
       round(abs(salary - avg(salary) OVER ()) / nullif(stddev_pop(salary) OVER (), 0), 2)
           AS z_score
FROM hr_employees WHERE salary > 0 QUALIFY z_score > 2 ORDER BY z_score DESC"""


def salary_above_mean_multiple(
    spark: SparkSession, data_dir: str, factor: float = salaries.MEAN_MULTIPLE
) -> DataFrame:
    """Return employees paid more than `factor` times the mean positive salary."""
    return salaries.salaries_above_mean_multiple(employees(spark, data_dir), factor)


SALARY_ABOVE_MEAN_MULTIPLE_SQL = """
SELECT employee_id, full_name, salary, avg(salary) OVER () AS avg_salary
FROM hr_employees WHERE salary > 0 QUALIFY salary * count(*) OVER () > 2 * sum(salary) OVER ()"""


def underage_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees under 18 with their department."""
    return listings.underage(employees(spark, data_dir))


UNDERAGE_RECORDS_SQL = f"""
SELECT employee_id, full_name, age, department FROM {sql.AUDITED_EMPLOYEES} WHERE underage_risk"""


def underage_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees under 18 with a legal risk flag, youngest first."""
    return listings.underage_compliance(employees(spark, data_dir))


UNDERAGE_COMPLIANCE_SQL = f"""
SELECT employee_id, full_name, age, department, join_date, 'UNDERAGE - LEGAL RISK' AS risk_flag
FROM {sql.AUDITED_EMPLOYEES} WHERE underage_risk ORDER BY age"""


def expired_contracts(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Return inactive employees with an expired contract, earliest expiry first."""
    return listings.expired_contracts(employees(spark, data_dir), audit_date)


EXPIRED_CONTRACTS_SQL = """
SELECT employee_id, full_name, department, employment_status, contract_expiry,
       (DATE '2025-01-01' - contract_expiry)::INT AS days_since_expiry
FROM hr_employees WHERE days_since_expiry > 0 AND employment_status = 'Inactive' ORDER BY 6 DESC"""
