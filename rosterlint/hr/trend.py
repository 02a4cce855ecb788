"""Audit the employee table as of each month end without materializing monthly snapshots.

History is represented as a changelog of signed deltas. Each baseline row counts +1 from the start.
A change counts +1 for the new record and -1 for the one it replaces, effective from its month.
Every monthly metric is then a cumulative sum of the deltas, so the large baseline table is only
scanned and is never copied per month.
"""

import operator
from datetime import date
from functools import reduce
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.hr.changes import get_changed_ids, is_delete, latest_changes
from rosterlint.hr.checks import LEVEL_COLUMNS, ROW_RULES, STANDARD_RULES
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.moments import Limits, compute_moments, compute_moments_by_key

_DUPLICATE = STANDARD_RULES["duplicate_email"]
_OUTLIER = STANDARD_RULES["salary_outlier"]

# Columns kept in the changelog. The score and issue count cover row-level checks only.
_TRACKED_COLUMNS = ("email", "salary", "risk_score", "total_issues")


def monthly_audit_trend(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the month-end audit summary for each month that has changes."""
    deltas = checkpoint(_build_monthly_deltas(employees, changes))
    baseline = ROW_RULES.audit(employees).selectExpr(
        *_TRACKED_COLUMNS, "1 AS records", "true AS new_email"
    )
    changelog = baseline.unionByName(deltas, allowMissingColumns=True)
    monthly_limits, reused_emails = run_concurrently(
        employees.sparkSession,
        {
            "limits": lambda: _compute_monthly_salary_limits(employees, deltas),
            "reused": lambda: materialize(_find_reused_emails(changelog)),
        },
    ).values()

    # Null out emails and salaries that cannot be flagged in any month, so most of the changelog
    # aggregates into a few rows before it is exploded by month.
    common_limits = (
        reduce(operator.and_, monthly_limits.values())
        if monthly_limits
        else Limits(0, 0)
    )
    entries = lookup_join(changelog, reused_emails, ["email"]).withColumns(
        {
            "email": F.when(F.col("reused"), F.col("email")),
            "salary": F.when(
                _OUTLIER.check.outside(changelog.schema, common_limits), F.col("salary")
            ),
        }
    )
    aggregated = entries.groupBy("since", *_TRACKED_COLUMNS).agg(
        F.expr("sum(records) AS records")
    )
    return _summarise_by_month(_compute_month_end_counts(aggregated, monthly_limits))


def _build_monthly_deltas(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Build deltas for each employee's latest change per month; `since` is the effective month.

    A delete emits a zero-count row, so a month with only deletes still appears in the changelog.
    """
    record = F.struct(*_TRACKED_COLUMNS)
    audited_changes = ROW_RULES.audit(changes).withColumn(
        "since", F.trunc(F.to_date("changed_at"), "month")
    )
    month_end = latest_changes(audited_changes, _TRACKED_COLUMNS, per=["since"]).select(
        "employee_id", "since", F.when(~is_delete(), record).alias("new")
    )
    changed_employees = employees.join(
        get_changed_ids(changes).broadcast_if_small(), "employee_id", "left_semi"
    )
    baseline = ROW_RULES.audit(changed_employees).select(
        "employee_id", record.alias("new")
    )

    # Each employee has at most one row per month here, so window partitions stay small.
    previous_record = F.lag("new").over(
        Window.partitionBy("employee_id").orderBy("since")
    )
    transitions = month_end.unionByName(baseline, allowMissingColumns=True).withColumn(
        "old", previous_record
    )
    deltas = transitions.filter("since IS NOT NULL").selectExpr(
        "since",
        """stack(2, new, int(new IS NOT NULL), new.email IS DISTINCT FROM old.email,
                    old, -int(old IS NOT NULL), false) AS (record, records, new_email)""",
    )
    return deltas.select("since", "record.*", "records", "new_email")


def _compute_monthly_salary_limits(
    employees: DataFrame, deltas: DataFrame
) -> dict[date, Limits]:
    """Compute month-end outlier limits. The result size is bounded by the number of months."""
    baseline_moments, delta_moments = run_concurrently(
        employees.sparkSession,
        {
            "opening": lambda: compute_moments(employees, "salary"),
            "monthly": lambda: compute_moments_by_key(
                deltas, "salary", "since", weight="records"
            ),
        },
    ).values()
    months = sorted(delta_moments)
    cumulative_deltas = accumulate(delta_moments[month] for month in months)
    return {
        month: (baseline_moments + cumulative_delta).limits(_OUTLIER.check.deviations)
        for month, cumulative_delta in zip(months, cumulative_deltas)
    }


def _find_reused_emails(changelog: DataFrame) -> DataFrame:
    """Find emails assigned more than once. Only these can be duplicates in any month."""
    assignments = changelog.filter("new_email AND email <> ''").groupBy("email")
    return assignments.agg(F.expr("count(*) > 1 AS reused")).filter("reused")


def _compute_month_end_counts(
    changelog: DataFrame, monthly_limits: dict[date, Limits]
) -> DataFrame:
    """Sum `records` as of each month end by email, row-level score and salary outlier flag."""
    month_structs = ", ".join(
        f"struct(DATE '{month}', {limits.low:f}, {limits.high:f})"
        for month, limits in monthly_limits.items()
    )
    array_type = (
        "array<struct<audit_month: date, low: decimal(18,2), high: decimal(18,2)>>"
    )
    by_month = changelog.selectExpr(
        "*", f"inline(CAST(array({month_structs}) AS {array_type}))"
    )
    is_outlier = F.expr(
        "if(salary > 0 AND salary NOT BETWEEN low AND high, 1, 0) AS extreme"
    )
    return (
        by_month.filter("since IS NULL OR since <= audit_month")
        .groupBy("audit_month", "email", "risk_score", "total_issues", is_outlier)
        .agg(F.expr("sum(records) AS records"))
    )


def _summarise_by_month(month_end_counts: DataFrame) -> DataFrame:
    # Window partitions stay small: one row per distinct score for an email, not one per employee.
    email_count = F.sum("records").over(Window.partitionBy("audit_month", "email"))
    is_duplicate = F.when(F.isnotnull("email") & (email_count > 1), 1).otherwise(0)
    scored = month_end_counts.withColumn("shared", is_duplicate).selectExpr(
        "audit_month",
        "records",
        f"risk_score + shared * {_DUPLICATE.weight} + extreme * {_OUTLIER.weight} AS risk_score",
        "total_issues + shared + extreme AS total_issues",
    )
    level_counts = [
        F.expr(f"sum(if(risk_level = '{level}', records, 0)) AS {name}")
        for level, name in LEVEL_COLUMNS.items()
    ]
    return (
        scored.withColumn("risk_level", STANDARD_RULES.bands.level())
        .groupBy("audit_month")
        .agg(
            F.expr("sum(records) AS total_employees"),
            *level_counts,
            F.expr("sum(records * total_issues) AS total_issues_found"),
        )
        .orderBy("audit_month")
    )
