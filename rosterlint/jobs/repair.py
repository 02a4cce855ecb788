"""Publish a repaired copy of the employee table, with a change log and a review queue."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.hr.checks import audit
from rosterlint.hr.repairs import apply_repairs, repair_suggestions
from rosterlint.hr.reports import audit_summary, audit_totals
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.datasets import write_dataset, write_datasets
from rosterlint.sources.releases import Releases

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RepairResult:
    """A repair's release folder, rescored employees, and `before` and `after` audit summaries."""

    folder: str
    employees: DataFrame
    summaries: dict[str, dict[str, int]]


def repair_employees(
    employees: DataFrame, output_folder: str, audit_date: date
) -> RepairResult:
    """Apply safe repairs to a copy of the table and re-audit it. The published release contains:

    employees     the repaired table, with `repaired_fields` and the previous score and level
    change_log    every applied change with its old and new value, to allow rollback
    review_queue  the unapplied suggestions that need manual review
    summary       the audit summary counts before and after the repair
    """
    suggestions = repair_suggestions(employees, audit_date)
    safe_repairs = suggestions.filter("NOT needs_review")
    audit_before = audit(employees)
    scored = audit_before.selectExpr(
        *EMPLOYEE_COLUMNS, "risk_score AS score_before", "risk_level AS level_before"
    )
    value_columns = ("field_value AS old_value", "suggested_value AS new_value")
    outputs = {
        "employees": apply_repairs(scored, safe_repairs),
        "change_log": safe_repairs.selectExpr(
            "employee_id", "field_name", *value_columns, "reason"
        ),
        "review_queue": suggestions.filter("needs_review").drop("needs_review"),
    }
    with Releases(employees.sparkSession, output_folder).publish() as folder:
        audit_after = audit(write_datasets(outputs, folder)["employees"])
        combined_summary = _build_summary(audit_before, "before").union(
            _build_summary(audit_after, "after")
        )
        rows = [
            row.asDict()
            for row in write_dataset(combined_summary, f"{folder}/summary").collect()
        ]
    summaries = {counts.pop("audit"): counts for counts in rows}
    logger.info("Published %s: %s", folder, summaries)
    comparison = audit_after.selectExpr(
        *EMPLOYEE_COLUMNS,
        *("repaired_fields", "score_before", "level_before"),
        *("risk_score AS score_after", "risk_level AS level_after"),
    )
    return RepairResult(folder, comparison, summaries)


def _build_summary(audited: DataFrame, label: str) -> DataFrame:
    return audit_summary(audit_totals(audited)).select(F.lit(label).alias("audit"), "*")
