"""Track changes in record quality as the change feed is applied to the employee table."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.hr.changes import CHANGE_ORDER, apply_changes, is_delete
from rosterlint.hr.checks import TABLE_RULE_COLUMNS, ROW_RULES, audit, complete_audit
from rosterlint.operators.episodes import find_flag_episodes
from rosterlint.operators.materialize import stage


def audit_after_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each employee's id, flags, risk score and risk level after applying the changes.

    The whole table is audited because one change can shift the salary outlier bounds or create a
    duplicate email for unchanged employees. Row-level checks run first, so only the required
    columns are staged.
    """
    projected = ROW_RULES.flag(employees).select(
        "employee_id", *TABLE_RULE_COLUMNS, *ROW_RULES.names
    )
    return complete_audit(stage(apply_changes(projected, ROW_RULES.flag(changes))))


def level_transitions(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Count employees by risk level before and after the changes, using 'ABSENT' for no record."""
    audits = run_concurrently(
        employees.sparkSession,
        {
            "before": lambda: audit(employees),
            "after": lambda: audit_after_changes(employees, changes),
        },
    )
    before, after = (
        audited.selectExpr(
            "employee_id",
            f"risk_level AS level_{suffix}",
            f"risk_score AS score_{suffix}",
        )
        for suffix, audited in audits.items()
    )
    joined = before.join(after, "employee_id", "full").fillna("ABSENT").fillna(0)
    return joined.groupBy("level_before", "level_after").agg(
        F.count("*").alias("employee_count"),
        F.sum(F.col("score_after") - F.col("score_before")).alias("score_change"),
    )


def issue_lifetimes(
    employees: DataFrame, changes: DataFrame, audit_date: date
) -> DataFrame:
    """Return one row per episode: a continuous period in which a record failed a row-level rule.

    An employee's history starts with their row as of `audit_date`. A delete closes every issue.
    """
    flagged = ROW_RULES.flag(employees).filter(" OR ".join(ROW_RULES.names))
    initial_entries = flagged.withColumn(
        "entry", _history_entry(F.lit(audit_date), F.lit(False))
    )
    change_entries = ROW_RULES.flag(changes).withColumns(
        {
            **{
                flag: F.expr(f"change_kind <> 'delete' AND {flag}")
                for flag in ROW_RULES.names
            },
            "entry": _history_entry(F.to_date("changed_at"), is_delete()),
        }
    )
    # The initial entries have a null `changed_at`, so they sort first.
    entries = initial_entries.unionByName(change_entries, allowMissingColumns=True)
    episodes = find_flag_episodes(
        entries,
        "employee_id",
        CHANGE_ORDER,
        ROW_RULES.names,
        "entry",
        keys_like=changes,
    )
    return episodes.selectExpr(
        "employee_id",
        "flag AS issue_type",
        "episode",
        "opened.day AS opened_on",
        "closed.day AS closed_on",
        """CASE WHEN closed IS NULL THEN 'open' WHEN closed.deleted THEN 'deleted'
                ELSE 'fixed' END AS outcome""",
        "datediff(closed.day, opened.day) AS days_open",
    )


def resolution_times(lifetimes: DataFrame) -> DataFrame:
    """Aggregate `issue_lifetimes` into outcome counts and days-to-fix percentiles per issue type.

    The exact percentiles keep one counter per distinct duration, regardless of the episode count.
    """
    days_to_fix = "if(outcome = 'fixed', days_open, NULL)"
    return lifetimes.groupBy("issue_type").agg(
        F.expr("count(*) AS episodes"),
        F.expr("count_if(outcome = 'open') AS still_open"),
        F.expr("count_if(outcome = 'fixed') AS fixed"),
        F.expr("count_if(outcome = 'deleted') AS deleted"),
        F.expr("count_if(episode > 1) AS recurrences"),
        F.expr(f"percentile({days_to_fix}, 0.5) AS median_days_to_fix"),
        F.expr(f"percentile({days_to_fix}, 0.9) AS p90_days_to_fix"),
    )


def _history_entry(day: Column, deleted: Column) -> Column:
    return F.struct(day.alias("day"), deleted.alias("deleted"))
