"""Per-record flags and scores for standard and user-defined rules, plus key constraint checks."""

from pyspark.sql import DataFrame, SparkSession

from rosterlint.hr.checks import (
    ROW_RULES,
    STANDARD_RULES,
    complete_audit,
    policy_scores,
)
from rosterlint.operators import constraints
from rosterlint.operators.checks import Below, Duplicate, Mismatch, Missing, Outlier
from rosterlint.operators.declared_rules import audit_by_rule_set, compute_rule_outcomes
from rosterlint.operators.scoring import SCORE_COLUMNS, Rule, RuleSet
from rosterlint.plans import sql_fragments as sql
from rosterlint.plans.common import (
    load_audited_employees,
    load_audited_records,
    employees,
    load_records,
)
from rosterlint.schema import EMPLOYEE_SCHEMA, REQUIRED_COLUMNS
from rosterlint.sources.tables import read_table

EVENT_RULES = RuleSet(
    (
        Rule("missing_value", 3, Missing("value")),
        Rule("low_value", 4, Below("value", 1)),
        Rule("value_outlier", 2, Outlier("value", deviations=3)),
        Rule(
            "invalid_type",
            2,
            Mismatch("event_type", "view|click|signup|purchase", True),
        ),
        Rule(
            "duplicate_event",
            2,
            Duplicate("user_id", together_with=("event_type", "props")),
        ),
    )
)


def _select_flags(
    df: DataFrame, columns: list[str], rule_names: list[str]
) -> DataFrame:
    return (
        STANDARD_RULES.only(*rule_names)
        .flag(df)
        .select("employee_id", *columns, *rule_names)
    )


def audited_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every record with its eleven flags, weighted score, risk level and issue count."""
    return load_audited_records(spark, data_dir)


AUDITED_TABLE_SQL = f"FROM {sql.AUDITED_RECORDS}"


def missing_field_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing values in the six critical fields of each record."""
    rule_names = [
        rule.name for rule in STANDARD_RULES.rules if isinstance(rule.check, Missing)
    ]
    return _select_flags(load_records(spark, data_dir), [], rule_names)


MISSING_FIELD_FLAGS_SQL = f"""
SELECT employee_id, missing_email, missing_salary, missing_dept, missing_dob, missing_phone,
       missing_pan
FROM {sql.AUDITED_RECORDS}"""


def threshold_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records with a negative salary or an age below the legal minimum."""
    return _select_flags(
        load_records(spark, data_dir),
        ["age", "salary"],
        ["negative_salary", "underage_risk"],
    )


THRESHOLD_FLAGS_SQL = f"""
SELECT employee_id, age, salary, negative_salary, underage_risk FROM {sql.AUDITED_RECORDS}"""


def invalid_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose email is missing or does not match the pattern used for scoring."""
    return _select_flags(load_records(spark, data_dir), ["email"], ["invalid_email"])


INVALID_EMAIL_SQL = (
    f"SELECT employee_id, email, invalid_email FROM {sql.AUDITED_RECORDS}"
)


def salary_outlier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag positive salaries more than three standard deviations from the mean of all salaries."""
    return _select_flags(load_records(spark, data_dir), ["salary"], ["salary_outlier"])


SALARY_OUTLIER_SQL = (
    f"SELECT employee_id, salary, salary_outlier FROM {sql.AUDITED_RECORDS}"
)


def duplicate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records whose email exactly matches another record's."""
    return _select_flags(load_records(spark, data_dir), ["email"], ["duplicate_email"])


DUPLICATE_EMAIL_SQL = (
    f"SELECT employee_id, email, duplicate_email FROM {sql.AUDITED_RECORDS}"
)


def policy_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every employee under each weighting policy and include their standard risk level."""
    policies = read_table(spark, data_dir, "risk_weights")
    return policy_scores(load_audited_employees(spark, data_dir), policies)


POLICY_RISK_SCORES_SQL = f"""
WITH raised AS (
    SELECT employee_id, check_name FROM {sql.AUDITED_EMPLOYEES}
    UNPIVOT (flag FOR check_name IN ({sql.FLAG_LIST})) WHERE flag),
sums AS (
    SELECT policy_name, employee_id, sum(weight) AS score, count(*) AS issues
    FROM raised JOIN risk_weights USING (check_name) GROUP BY ALL),
wanted AS (
    SELECT unnest((SELECT list(DISTINCT policy_name) FROM risk_weights)) AS policy_name,
           employee_id, risk_level AS standard_level
    FROM {sql.AUDITED_EMPLOYEES})
SELECT policy_name, employee_id, coalesce(score, 0)::BIGINT AS risk_score,
       {sql.RISK_LEVEL} AS risk_level, coalesce(issues, 0)::INT AS total_issues, standard_level
FROM wanted LEFT JOIN sums USING (policy_name, employee_id)"""


def rule_set_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record under each user-defined rule set, logging any skipped rules."""
    scored = audit_by_rule_set(
        load_records(spark, data_dir), read_table(spark, data_dir, "audit_rules")
    )
    return scored.select("rule_set", "employee_id", *SCORE_COLUMNS)


_FIELD_TYPES = ", ".join(
    f"('{field.name}', '{field.dataType.typeName()}')" for field in EMPLOYEE_SCHEMA
)
_RULE_VERDICTS = f"""
rules AS (
    SELECT audit_rules.*, CASE
        WHEN rule_kind NOT IN ('missing', 'pattern', 'duplicate', 'below', 'outlier')
            THEN 'unknown_kind'
        WHEN field_type IS NULL THEN 'unknown_column'
        WHEN rule_kind IN ('pattern', 'duplicate') AND field_type <> 'string'
          OR rule_kind IN ('below', 'outlier') AND field_type NOT IN ('integer', 'decimal')
            THEN 'unsuitable_column'
        WHEN rule_kind = 'pattern' AND match_pattern IS NULL
          OR rule_kind IN ('below', 'outlier') AND threshold IS NULL THEN 'missing_parameter'
        WHEN rule_kind IN ('below', 'outlier') AND NOT isfinite(threshold)
            THEN 'invalid_parameter' END AS skip_reason
    FROM audit_rules
    LEFT JOIN (VALUES {_FIELD_TYPES}) AS fields(field_name, field_type) USING (field_name)),
numbered AS MATERIALIZED (SELECT row_number() OVER () AS record, COLUMNS(*)::TEXT FROM hr_records),
cells AS (
    SELECT *, try_cast(value AS DOUBLE) AS number
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR field_name IN ({sql.EMPLOYEE_COLUMN_LIST}))),
verdicts AS (
    SELECT record, rule_id, rule_set, weight, CASE rule_kind
        WHEN 'missing' THEN coalesce(value, '') = ''
        WHEN 'pattern' THEN value <> '' AND NOT regexp_full_match(value, match_pattern)
        WHEN 'duplicate' THEN value <> '' AND count(*) OVER (PARTITION BY rule_id, value) > 1
        WHEN 'below' THEN number < threshold
        WHEN 'outlier' THEN number > 0 AND abs(number - avg(number) OVER rule)
            > threshold * stddev_samp(number) FILTER (rule_kind = 'outlier') OVER rule
        END AS failed
    FROM cells JOIN rules USING (field_name) WHERE skip_reason IS NULL
    WINDOW rule AS (PARTITION BY rule_id))"""

RULE_SET_AUDIT_SQL = f"""
WITH {_RULE_VERDICTS},
sums AS (
    SELECT rule_set, record, sum(weight) AS score, count(*) AS issues
    FROM verdicts WHERE failed GROUP BY ALL),
wanted AS (
    SELECT unnest((SELECT list(DISTINCT rule_set) FROM audit_rules)) AS rule_set,
           record, employee_id
    FROM numbered)
SELECT rule_set, employee_id, coalesce(score, 0)::BIGINT AS risk_score,
       {sql.RISK_LEVEL} AS risk_level, coalesce(issues, 0)::INT AS total_issues
FROM wanted LEFT JOIN sums USING (rule_set, record)"""


def rule_failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each user-defined rule's failed record count or skip reason, for rule authors."""
    return compute_rule_outcomes(
        load_records(spark, data_dir), read_table(spark, data_dir, "audit_rules")
    )


RULE_FAILURE_COUNTS_SQL = f"""
WITH {_RULE_VERDICTS}
SELECT rule_id, rule_set, rule_kind, field_name, skip_reason,
       if(skip_reason IS NULL, coalesce(failures, 0), NULL) AS failed_records,
       failed_records / nullif((SELECT count(*) FROM hr_records), 0) AS failed_share
FROM rules
LEFT JOIN (SELECT rule_id, count(*) AS failures FROM verdicts WHERE failed GROUP BY ALL)
USING (rule_id)"""


def events_rule_audit(
    spark: SparkSession, data_dir: str, rules: RuleSet = EVENT_RULES
) -> DataFrame:
    """Audit the user events table with the same check types and scoring as the HR records."""
    audited = rules.audit(read_table(spark, data_dir, "events"))
    return audited.select("event_id", *rules.names, *SCORE_COLUMNS)


EVENTS_RULE_AUDIT_SQL = f"""
WITH flagged AS (
    SELECT event_id, number IS NULL AS missing_value, (number < 1) IS TRUE AS low_value,
           (number > 0 AND abs(number - avg(number) OVER ()) > 3 * stddev_samp(number) OVER ())
               IS TRUE AS value_outlier,
           (event_type IN ('view', 'click', 'signup', 'purchase')) IS NOT TRUE AS invalid_type,
           (user_id IS NOT NULL AND event_type <> '' AND props <> ''
               AND count(*) OVER (PARTITION BY user_id, event_type, props) > 1)
               IS TRUE AS duplicate_event
    FROM (SELECT *, if(isfinite(value), value, NULL) AS number FROM events))
SELECT *, 3 * missing_value::INT + 4 * low_value::INT
          + 2 * (value_outlier::INT + invalid_type::INT + duplicate_event::INT) AS risk_score,
       {sql.RISK_LEVEL} AS risk_level,
       missing_value::INT + low_value::INT + value_outlier::INT + invalid_type::INT
          + duplicate_event::INT AS total_issues
FROM flagged"""


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate employee IDs in the records."""
    return constraints.primary_key_violations(
        load_records(spark, data_dir), ["employee_id"]
    )


PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT employee_id, count(*) AS row_count FROM hr_records
GROUP BY ALL HAVING row_count > 1 OR employee_id IS NULL"""


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a null ID or name."""
    return constraints.not_null_violations(
        load_records(spark, data_dir), REQUIRED_COLUMNS
    )


NOT_NULL_VIOLATIONS_SQL = "FROM hr_records WHERE employee_id || full_name IS NULL"


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return audit results for records whose ID is not in the employee table."""
    records = load_records(spark, data_dir)
    orphans = constraints.foreign_key_violations(
        ROW_RULES.flag(records), employees(spark, data_dir), ["employee_id"]
    )
    return complete_audit(orphans, among=records).select("employee_id", *SCORE_COLUMNS)


FOREIGN_KEY_VIOLATIONS_SQL = f"""
SELECT employee_id, risk_score, risk_level, total_issues
FROM {sql.AUDITED_RECORDS} ANTI JOIN hr_employees USING (employee_id)
WHERE employee_id IS NOT NULL"""
