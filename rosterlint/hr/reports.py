"""Build the audit report tables.

The four summary tables are derived from the single row of `audit_totals`, so together they need
only one pass over the audited records.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.rounding import (
    exact_mean,
    exact_ratio,
    round_half_even,
    round_half_up,
)
from rosterlint.hr.checks import FLAGS, at_level, level_counts
from rosterlint.operators.ranking import sort_filtered_rows
from rosterlint.operators.scoring import CLEAN, HIGH, SCORE_COLUMNS, flag_counts
from rosterlint.schema import EMPLOYEE_COLUMNS

# Dashboard card labels mapped to their `audit_totals` columns, in left-to-right order.
_KPI_CARDS = {
    "Total Employees": "total_employees",
    "✅ Clean Records": "clean_records",
    "⚠️ Medium Risk": "medium_risk",
    "🚨 High Risk": "high_risk",
    "Issues Found": "total_issues_found",
}
# The order of the flags in the audit log.
LOG_FLAGS = (
    "underage_risk",
    "negative_salary",
    "missing_salary",
    "missing_dept",
    "invalid_email",
    "duplicate_email",
    "missing_pan",
    "missing_email",
    "missing_dob",
    "missing_phone",
    "salary_outlier",
)
LOG_COLUMNS = (
    "employee_id",
    "full_name",
    "department",
    "job_role",
    "salary",
    "employment_status",
)
_CLEAN_EXTRACT_EXCLUDED_COLUMNS = ("date_of_birth", "manager_id", "contract_expiry")
_ACRONYMS = ("pan", "dob")


def audit_totals(audited: DataFrame) -> DataFrame:
    """Return a single row of record counts (overall, per risk level, per flag) and total issues."""
    return audited.agg(
        F.expr("count(*) AS total_employees"),
        *level_counts(),
        F.expr("coalesce(sum(total_issues), 0) AS total_issues_found"),
        *flag_counts(FLAGS),
    )


def audit_summary(totals: DataFrame) -> DataFrame:
    """Return the total record count, the count per risk level and the total issue count."""
    return totals.drop(*FLAGS)


def dashboard_kpis(totals: DataFrame, report_date: date) -> DataFrame:
    """Return the five dashboard KPIs in display order."""
    cards = [
        F.expr(f"struct({position} AS position, '{label}' AS kpi, {column} AS value)")
        for position, (label, column) in enumerate(_KPI_CARDS.items(), start=1)
    ]
    return totals.select(
        F.inline(F.array(*cards)), F.lit(report_date).alias("report_date")
    )


def issue_counts(totals: DataFrame) -> DataFrame:
    """Return the record count for each flag, most frequent first."""
    return _rank_issues(totals).select("issue_type", "issue_count")


def issue_breakdown(totals: DataFrame) -> DataFrame:
    """Format `issue_counts` for display with a rank, a label and a percentage of all records."""
    percent = exact_ratio("issue_count * 100", "total_employees")
    percent_label = F.concat(
        F.coalesce(F.bround(percent, 1).cast("string"), F.lit("0.0")), F.lit("%")
    )
    return _rank_issues(totals).select(
        "position", "issue_label", "issue_count", percent_label.alias("pct_of_records")
    )


def _rank_issues(totals: DataFrame) -> DataFrame:
    """Rank flags by count with an array sort in the totals row, avoiding a shuffle or window."""
    issues = [
        F.expr(
            f"""struct(-{flag} AS sort_key, '{flag}' AS issue_type,
                       '{_format_issue_label(flag)}' AS issue_label, {flag} AS issue_count)"""
        )
        for flag in FLAGS
    ]
    ranked = totals.select(
        "total_employees", F.posexplode(F.sort_array(F.array(*issues)))
    )
    return ranked.selectExpr("pos + 1 AS position", "col.*", "total_employees")


def _format_issue_label(flag: str) -> str:
    return " ".join(
        word.upper() if word in _ACRONYMS else word.title() for word in flag.split("_")
    )


def department_summary(audited: DataFrame) -> DataFrame:
    """Return headcount, high-risk count, mean score and mean salary per non-empty department.

    The headcount excludes records with a null id. The mean salary includes negative values.
    """
    return (
        audited.filter(F.col("department") != "")
        .groupBy("department")
        .agg(
            F.count("employee_id").alias("total_employees"),
            *level_counts(HIGH),
            round_half_even(exact_mean("risk_score"), 2).alias("avg_risk_score"),
            round_half_even(exact_mean("salary"), 2).alias("avg_salary"),
        )
        .orderBy("department")
    )


def department_dashboard(summary: DataFrame) -> DataFrame:
    """Format `department_summary` with one-decimal scores and whole rupees, keeping its order."""
    rupees = F.format_number(F.col("avg_salary").cast("long"), 0)
    return summary.select(
        "department",
        F.col("total_employees").alias("employees"),
        "high_risk",
        round_half_even(F.col("avg_risk_score").cast("decimal(12,2)"), 1).alias(
            "avg_score"
        ),
        F.concat(F.lit("₹"), rupees).alias("avg_salary_label"),
    )


def department_high_risk(audited: DataFrame) -> DataFrame:
    """Aggregate risk per raw department value.

    Records with no department are included, as they often have the highest risk.
    """
    return audited.groupBy("department").agg(
        F.count("*").alias("total"),
        *level_counts(HIGH),
        round_half_up(exact_mean("risk_score"), 2).alias("avg_risk"),
    )


def _flag_label_exprs(
    flags: tuple[str, ...], fail_label: str, pass_label: str
) -> list[str]:
    return [f"if({flag}, '{fail_label}', '{pass_label}') AS {flag}" for flag in flags]


def audit_log(audited: DataFrame) -> DataFrame:
    """Return every record with its score and a pass/fail label for each check."""
    return audited.selectExpr(
        *LOG_COLUMNS, *SCORE_COLUMNS, *_flag_label_exprs(LOG_FLAGS, "⚠ YES", "✓")
    )


def high_risk_records(audited: DataFrame) -> DataFrame:
    """Return the high-risk records, highest score first."""
    columns = (
        "employee_id",
        "full_name",
        "age",
        "department",
        "salary",
        "risk_score",
        "risk_level",
    )
    flag_labels = _flag_label_exprs(
        ("underage_risk", "negative_salary", "missing_dept"), "🔴 FLAG", "FALSE"
    )
    high_risk = audited.filter(at_level(HIGH)).selectExpr(*columns, *flag_labels)
    return sort_filtered_rows(high_risk, F.desc("risk_score"))


def clean_records(audited: DataFrame) -> DataFrame:
    """Return the records that pass every check, as non-null strings. No repairs are applied."""
    columns = [
        column
        for column in EMPLOYEE_COLUMNS
        if column not in _CLEAN_EXTRACT_EXCLUDED_COLUMNS
    ]
    string_exprs = [f"coalesce(string({column}), '') AS {column}" for column in columns]
    return audited.filter(at_level(CLEAN)).selectExpr(*string_exprs)
