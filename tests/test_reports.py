"""Tests for rounding, labels and row order in the report tables and audit queries."""

from itertools import pairwise

import pytest

from rosterlint import audit
from rosterlint.hr import profiles, reports, results, salaries
from rosterlint.plans.registry import discover_queries
from rosterlint.plans.employees import RUN_TIME
from tests.builders import employee, frame
from tests.compare import assert_same_rows

_SORT_KEYS = {
    "department_dashboard": lambda row: row.department,
    "department_headcount": lambda row: -row.total_employees,
    "department_risk": lambda row: (-row.high_risk, -row.avg_risk_score),
    "department_share": lambda row: -row.total_employees,
    "department_summary": lambda row: row.department,
    "duplicate_email_groups": lambda row: -row.duplicate_count,
    "expired_contracts": lambda row: -row.days_since_expiry,
    "high_risk_records": lambda row: -row.risk_score,
    "issue_counts": lambda row: (-row.issue_count, row.issue_type),
    "monthly_audit_trend": lambda row: row.audit_month,
    "monthly_hiring": lambda row: (row.year, row.month),
    "nonpositive_salaries": lambda row: row.salary,
    "record_anomaly_scores": lambda row: (row.anomaly_rank, -row.anomaly_score),
    "risk_distribution": lambda row: -row.max_risk_score,
    "salary_zscores": lambda row: -row.z_score,
    "top_risk_records": lambda row: (-row.risk_score, row.employee_id),
    "underage_compliance": lambda row: row.age,
}


@pytest.mark.parametrize("name", _SORT_KEYS)
def test_row_order(spark, sample_dir, name):
    keys = [
        _SORT_KEYS[name](row)
        for row in discover_queries()[name](spark, sample_dir).collect()
    ]
    assert len(keys) > 1
    assert all(previous <= current for previous, current in pairwise(keys))


def test_report_rounds_half_even_and_queries_round_half_up(spark):
    # The mean score is 0.125 and the mean salary 1.005.
    records = [employee(i, salary=1 + i % 2 / 100) for i in range(8)]
    records[0]["phone"] = None
    employees_df = frame(spark, records)
    assert_same_rows(
        reports.department_summary(audit(employees_df)), [("Sales", 8, 0, 0.12, 1.0)]
    )
    assert_same_rows(
        results.department_risk(employees_df), [("Sales", 8, 0, 0, 0.13, 1.01)]
    )


def test_mean_just_below_half_avoids_double_rounding(spark):
    salary_expr = "CAST(if(id = 0, 0.49, 0.5) AS decimal(12,2)) AS salary"
    hires_df = spark.range(30_000).selectExpr(
        "DATE '2020-03-01' AS join_date", salary_expr
    )
    assert_same_rows(profiles.monthly_hiring(hires_df), [(2020, 3, 30_000, 0.0)])


def test_salary_labels(spark):
    salary_by_dept = {"A": 1_234_567.89, "B": -4200.99, "C": -0.5, "D": None}
    records = [
        employee(i, department=dept, salary=salary_by_dept[dept])
        for i, dept in enumerate(salary_by_dept)
    ]
    dashboard_df = reports.department_dashboard(
        reports.department_summary(audit(frame(spark, records)))
    )
    labels = [row.avg_salary_label for row in dashboard_df.collect()]
    assert labels == ["₹1,234,567", "₹-4,200", "₹0", None]


def test_issue_breakdown_reports_percentage_of_records(spark):
    records = [employee(i, pan_number="" if i < 3 else "X") for i in range(16)]
    records[0]["date_of_birth"] = None
    rows = reports.issue_breakdown(
        reports.audit_totals(audit(frame(spark, records)))
    ).collect()
    assert rows[:3] == [
        (1, "Missing PAN", 3, "18.8%"),
        (2, "Missing DOB", 1, "6.2%"),
        (3, "Duplicate Email", 0, "0.0%"),
    ]
    assert len(rows) == 11


def test_null_and_empty_departments_are_separate_groups_with_same_label(spark):
    records = [employee(i, department=dept) for i, dept in enumerate([None, None, ""])]
    shares = profiles.department_share(frame(spark, records)).collect()
    assert shares == [("⚠ MISSING", 2, 66.7), ("⚠ MISSING", 1, 33.3)]


def test_z_score_is_rounded_before_threshold_comparison(spark):
    # The outlier's z-score is exactly 2 alongside four equal salaries, and 1.732 alongside three.
    def get_outlier_z_scores(peer_count: int, limit: float) -> list[float]:
        df = frame(
            spark,
            [employee(0, salary=90_000), *map(employee, range(1, peer_count + 1))],
        )
        return [row.z_score for row in salaries.salary_zscores(df, limit).collect()]

    assert get_outlier_z_scores(4, limit=2) == []
    assert get_outlier_z_scores(3, limit=1.73) == []
    assert get_outlier_z_scores(3, limit=1.72) == [1.73]


@pytest.mark.parametrize("query", [results.department_risk, results.top_risk_records])
def test_stored_results_are_joined_on_employee_id(spark, query):
    records = [employee(i, age=10 + i, salary=-i) for i in range(1, 15)]
    employees_df = frame(spark, records)
    former_employee = employee(0, age=1, salary=-1, email=None)
    stored_df = results.build_initial_results(
        frame(spark, [former_employee, *reversed(records)]), RUN_TIME
    )
    new_hire_df = frame(spark, [employee(99, age=1, salary=-1)])
    assert (
        query(employees_df.union(new_hire_df), stored_df).collect()
        == query(employees_df).collect()
    )
