"""Queries for root-cause analysis and for data quality issues that the standard checks miss."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import consistency, drilldowns, reviews, salaries
from rosterlint.hr.checks import audit_high_risk
from rosterlint.plans import employees as listings
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    AUDIT_DATE,
    load_audited_employees,
    load_audited_records,
    employees,
    load_records,
)
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.tables import read_table


def issue_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per issue, with the field to fix and its offending value."""
    return drilldowns.issue_worklist(load_audited_records(spark, data_dir))


ISSUE_WORKLIST_SQL = f"WITH audited AS MATERIALIZED {sql.AUDITED_RECORDS}" + " UNION ALL ".join(
    f"""
    SELECT employee_id, department, '{flag}' AS issue_type, {weight} AS weight,
           '{column}' AS field_name, {column}::TEXT AS field_value, risk_level
    FROM audited WHERE {flag}""" for flag, (weight, column, _) in sql.ALL_FLAGS.items()
)


def issue_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift per issue pair to help identify common causes."""
    return drilldowns.issue_cooccurrence(load_audited_records(spark, data_dir))


ISSUE_COOCCURRENCE_SQL = f"WITH audited AS MATERIALIZED {sql.AUDITED_RECORDS}" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS issue_a, '{b}' AS issue_b, count(*) FILTER ({a}) AS count_a,
           count(*) FILTER ({b}) AS count_b, count(*) FILTER ({a} AND {b}) AS count_both,
           count_both * count(*) / nullif(count_a * count_b, 0) AS lift
    FROM audited""" for a in sql.ALL_FLAGS for b in sql.ALL_FLAGS if a < b
)


def risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up risk level and issue counts by department and role, with a company total."""
    return drilldowns.risk_rollup(load_audited_records(spark, data_dir))


RISK_ROLLUP_SQL = f"""
SELECT ['role', 'department', 'total'][1 + grouping(department) + grouping(job_role)] AS grain,
       department, job_role, count(*) AS record_count, {sql.LEVEL_COUNTS},
       {", ".join(f"count(*) FILTER ({flag}) AS {flag}" for flag in sql.ALL_FLAGS)},
       avg(risk_score) AS avg_risk_score
FROM (SELECT * REPLACE (nullif(department, '') AS department, nullif(job_role, '') AS job_role)
      FROM {sql.AUDITED_RECORDS})
GROUP BY ROLLUP (department, job_role)"""


def hiring_cohort_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record risk by hire month."""
    return drilldowns.hiring_cohort_risk(load_audited_employees(spark, data_dir))


HIRING_COHORT_RISK_SQL = f"""
SELECT *, sum(high_risk) OVER so_far / sum(new_hires) OVER so_far AS cumulative_high_share
FROM (SELECT date_trunc('month', join_date)::DATE AS hire_month, count(*) AS new_hires,
             {sql.HIGH_COUNT}, sum(total_issues)::BIGINT AS total_issues,
             avg(risk_score) AS avg_risk_score
      FROM {sql.AUDITED_EMPLOYEES} WHERE join_date IS NOT NULL GROUP BY 1)
WINDOW so_far AS (ORDER BY hire_month)"""


def top_risk_per_department(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top `count` high-risk employees in each department, ranked by risk score."""
    return drilldowns.top_risk_per_department(
        audit_high_risk(employees(spark, data_dir)), count
    )


TOP_RISK_PER_DEPARTMENT_SQL = f"""
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY risk_score DESC, employee_id))::INT
           AS position,
       employee_id, full_name, risk_score, total_issues, {sql.ISSUES_DETAIL}
FROM (SELECT * REPLACE (nullif(department, '') AS department) FROM {sql.AUDITED_EMPLOYEES})
WHERE risk_score >= 7 QUALIFY position <= 10"""


def score_cutoff_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the selected employee count, precision and recall at each risk score cutoff."""
    reviews_df = read_table(spark, data_dir, "audit_reviews")
    return reviews.evaluate_score_cutoffs(
        load_audited_employees(spark, data_dir), reviews_df
    )


SCORE_CUTOFF_QUALITY_SQL = f"""
WITH decided AS (FROM audit_reviews WHERE confirmed IN (0, 1)),
scores AS (
    SELECT risk_score AS cutoff, count(DISTINCT employee_id) AS people,
           count(confirmed) AS verdicts, count(*) FILTER (confirmed = 1) AS faults
    FROM {sql.AUDITED_EMPLOYEES} LEFT JOIN decided USING (employee_id) GROUP BY 1)
SELECT cutoff, (sum(people) OVER worse)::BIGINT AS employees,
       (sum(verdicts) OVER worse)::BIGINT AS reviews,
       sum(faults) OVER worse / nullif(reviews, 0) AS "precision",
       sum(faults) OVER worse / nullif(sum(faults) OVER (), 0) AS recall
FROM scores WINDOW worse AS (ORDER BY cutoff DESC) ORDER BY cutoff"""


def rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where audit flags and listings disagree on invalid emails, duplicates and outliers."""
    return consistency.rule_disagreements(employees(spark, data_dir))


RULE_DISAGREEMENTS_SQL = " UNION ALL ".join(
    f"""
    SELECT employee_id, '{topic}' AS topic, {flag} AS flagged, NOT {flag} AS listed, email, salary
    FROM {sql.AUDITED_EMPLOYEES}
    WHERE {flag} <> (employee_id IN (SELECT employee_id FROM ({listing_sql})))"""
    for topic, flag, listing_sql in (
        ("email_format", "invalid_email", listings.MALFORMED_EMAILS_SQL),
        ("email_duplicate", "duplicate_email", listings.DUPLICATE_EMAIL_HOLDERS_SQL),
        ("salary_zscore", "salary_outlier", listings.SALARY_ZSCORES_SQL),
        ("salary_multiple", "salary_outlier", listings.SALARY_ABOVE_MEAN_MULTIPLE_SQL),
    )
)


def peer_salary_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salaries that are extreme for their own department and role."""
    return salaries.peer_salary_outliers(employees(spark, data_dir))


PEER_SALARY_OUTLIERS_SQL = """
SELECT employee_id, department, job_role, salary, count(*) OVER peers AS peer_count,
       avg(salary) OVER peers AS peer_mean,
       (salary - avg(salary) OVER peers) / nullif(stddev_samp(salary) OVER peers, 0) AS z_score
FROM hr_employees WHERE salary > 0 AND department <> '' AND job_role <> ''
WINDOW peers AS (PARTITION BY department, job_role) QUALIFY abs(z_score) > 3"""


def reaudit_until_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-audit the clean records until all pass, exposing outliers masked by larger ones."""
    return salaries.reaudit_until_clean(employees(spark, data_dir))


REAUDIT_UNTIL_CLEAN_SQL = f"""
WITH RECURSIVE audits AS (
    SELECT employee_id, salary, 1 AS number, risk_score > 0 AS dropped FROM {sql.AUDITED_EMPLOYEES}
    UNION ALL
    SELECT employee_id, salary, number + 1,
           (salary > 0 AND min(salary) OVER () < max(salary) OVER ()
            AND abs(salary - avg(salary) OVER ()) > 3 * stddev_samp(salary) OVER ()) IS TRUE
    FROM (FROM audits QUALIFY bool_or(dropped) OVER ()) WHERE NOT dropped)
SELECT employee_id, salary, min(number) FILTER (dropped) AS dropped_in_round
FROM audits GROUP BY ALL"""


def cross_field_violations(
    spark: SparkSession, data_dir: str, audit_date: date = AUDIT_DATE
) -> DataFrame:
    """Find employees with inconsistent fields or a role not allowed in their department."""
    roles_df = read_table(spark, data_dir, "department_roles")
    return consistency.cross_field_violations(
        employees(spark, data_dir), roles_df, audit_date
    )


CROSS_FIELD_VIOLATIONS_SQL = """
WITH tested AS (
    SELECT employee_id, strftime(date_of_birth, '%Y%m%d')::INT AS born,
           abs(age - floor((20250101 - born) / 10000)) > 1 AS age_mismatch,
           strftime(join_date, '%Y%m%d')::INT - born < 180000 AS hired_underage,
           contract_expiry < join_date AS expiry_before_join,
           department <> '' AND job_role <> '' AND allowed IS NULL AS role_not_in_department,
           employment_status = 'Inactive' AND contract_expiry IS NULL AS inactive_without_expiry
    FROM hr_employees
    LEFT JOIN (SELECT DISTINCT *, true AS allowed FROM department_roles)
    USING (department, job_role))
SELECT employee_id, violation
FROM tested UNPIVOT (holds FOR violation IN (age_mismatch, hired_underage, expiry_before_join,
                                             role_not_in_department, inactive_without_expiry))
WHERE holds"""


def record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the office records with the employee table and list the fields that differ."""
    return consistency.reconcile(
        load_records(spark, data_dir), employees(spark, data_dir)
    )


_DIFFERENCES = ", ".join(
    f"if(bool_or(concat(r.{name}) <> concat(e.{name})), '{name}', NULL)"
    for name in EMPLOYEE_COLUMNS[1:]
)
RECORD_RECONCILIATION_SQL = f"""
WITH compared AS (
    SELECT coalesce(r.employee_id, e.employee_id) AS id, count(r.employee_id) AS record_count,
           count(e.employee_id) AS matches, concat_ws(', ', {_DIFFERENCES}) AS fields
    FROM hr_records r FULL JOIN hr_employees e ON r.employee_id = e.employee_id GROUP BY 1)
SELECT id AS employee_id,
       CASE WHEN matches = 0 THEN 'only_records' WHEN record_count = 0 THEN 'only_employees'
            WHEN fields = '' THEN 'same' ELSE 'different' END AS status,
       record_count, if(status = 'different', fields, '') AS differing_fields
FROM compared WHERE id IS NOT NULL"""
