"""Queries on employee relationships: the reporting hierarchy and duplicate identities."""

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr import identity, organisation
from rosterlint.hr.checks import audit
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import load_audited_employees, employees

# Transitive closure: pairs each employee with every direct or indirect manager in the table.
_ABOVE = """
above(employee_id, manager) AS (
    SELECT e.employee_id, m.employee_id
    FROM hr_employees e JOIN hr_employees m ON nullif(e.manager_id, '') = m.employee_id
    UNION
    SELECT above.employee_id, m.employee_id
    FROM above JOIN hr_employees e ON above.manager = e.employee_id
    JOIN hr_employees m ON nullif(e.manager_id, '') = m.employee_id)"""


def manager_team_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate record risk over each manager's direct reports, including unknown manager IDs."""
    employees_df = employees(spark, data_dir)
    return organisation.manager_team_risk(audit(employees_df), employees_df)


MANAGER_TEAM_RISK_SQL = f"""
SELECT teams.manager_id, m.employee_id IS NOT NULL AS manager_found, m.full_name AS manager_name,
       m.employment_status AS manager_status, team_size, high_risk, total_issues, avg_risk_score
FROM (SELECT manager_id, count(*) AS team_size, {sql.HIGH_COUNT},
             sum(total_issues)::BIGINT AS total_issues, avg(risk_score) AS avg_risk_score
      FROM {sql.AUDITED_EMPLOYEES} WHERE manager_id <> '' GROUP BY ALL) AS teams
LEFT JOIN hr_employees m ON teams.manager_id = m.employee_id"""


def reporting_chain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each reporting chain ends in a top manager, a dangling reference or a cycle."""
    return organisation.reporting_chains(employees(spark, data_dir))


REPORTING_CHAIN_AUDIT_SQL = f"""
WITH RECURSIVE {_ABOVE},
ending AS (
    SELECT employee_id, if(manager_id <> '', 'dangling', 'top') AS outcome,
           employee_id AS last_employee_id, 0 AS depth
    FROM hr_employees ANTI JOIN above USING (employee_id)
    UNION ALL
    SELECT e.employee_id, outcome, last_employee_id, depth + 1
    FROM ending JOIN hr_employees e ON nullif(e.manager_id, '') = ending.employee_id)
SELECT employee_id,
       coalesce(outcome, if(employee_id IN (SELECT manager FROM above WHERE employee_id = manager),
                            'in_cycle', 'below_cycle')) AS outcome,
       last_employee_id, depth
FROM hr_employees LEFT JOIN ending USING (employee_id)"""


def org_risk_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up record risk over each manager's direct and indirect reports."""
    return organisation.org_risk_rollup(load_audited_employees(spark, data_dir))


ORG_RISK_ROLLUP_SQL = f"""
WITH RECURSIVE {_ABOVE}
SELECT manager AS employee_id, count(*) AS org_size, {sql.HIGH_COUNT},
       sum(risk_score)::BIGINT AS total_risk_score, max(risk_score) AS max_risk_score
FROM above JOIN {sql.AUDITED_EMPLOYEES} USING (employee_id)
WHERE above.employee_id <> manager GROUP BY manager"""


def near_duplicate_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: employees with the same birth date and names within two edits."""
    return identity.near_duplicates(employees(spark, data_dir))


def duplicate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employees connected by shared emails or tax IDs, for review as a single case."""
    return identity.identity_clusters(employees(spark, data_dir))


DUPLICATE_IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE holds AS (
    SELECT employee_id, 'email ' || lower(email) AS value FROM hr_employees WHERE email LIKE '%@%'
    UNION ALL
    SELECT employee_id, 'tax id ' || lower(pan_number) FROM hr_employees WHERE pan_number <> ''),
shared AS MATERIALIZED (FROM holds QUALIFY count(*) OVER (PARTITION BY value) > 1),
bridges AS MATERIALIZED (
    SELECT DISTINCT a.value, b.value AS other FROM shared a JOIN shared b USING (employee_id)),
reached(value, holder) AS (
    SELECT value, min(employee_id) FROM shared GROUP BY value
    UNION
    SELECT other, holder FROM reached JOIN bridges USING (value))
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT employee_id, min(holder) AS cluster_id
      FROM shared JOIN reached USING (value) GROUP BY employee_id)"""
