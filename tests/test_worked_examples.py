"""Tests for named queries against hand-calculated results on a small sample company dataset."""

from datetime import date, datetime

import pytest

from rosterlint.plans.registry import discover_queries
from tests.builders import (
    make_change,
    csv_line,
    employee,
    make_export_lines,
    write_tables,
)
from tests.compare import assert_same_rows

_LEAP_DAY_FIELDS = {"age": 20, "date_of_birth": date(2004, 2, 29)}
# Expected risk scores: 0, 9, 3, 1, 0 and 7.
_EMPLOYEES = [
    employee(1),
    employee(2, age=15, salary=-1, manager_id="E0001"),
    employee(
        3,
        email=None,
        manager_id="E0001",
        join_date=date(2022, 2, 28),
        **_LEAP_DAY_FIELDS,
    ),
    employee(
        4, phone="", manager_id="gone", join_date=date(2022, 3, 1), **_LEAP_DAY_FIELDS
    ),
    employee(5, email="U1@example.com", job_role="Chief", employment_status="Inactive"),
    employee(6, employee_id="", age=17, department="", manager_id="", join_date=None),
]
# Expected risk scores: 1, 0, 0, 4, 0 and 3.
_RECORDS = [
    employee(1, email="first@example.com", phone=None),
    employee(1),
    employee(7, employee_id=None, full_name=""),
    employee(8, employee_id="e0001", full_name=None, salary=-2, job_role=""),
    employee(9, employee_id="", department="Legal"),
    {**_EMPLOYEES[2], "email": ""},
]
_LATE_ARRIVAL_FIELDS = {"received_at": datetime(2025, 1, 20)}
_CHANGES = [
    make_change(2, 2, "2025-01-11"),
    make_change(2, 2, "2025-01-11"),
    make_change(1, 2, "2025-01-11", age=15) | _LATE_ARRIVAL_FIELDS,
    make_change(3, 7, "2025-01-31 23:59:59", "insert", pan_number=None),
    make_change(4, 3, "2025-03-01", "delete"),
    make_change(5, 8, "2025-03-01", "delete"),
]
_LINES = [
    csv_line(employee(1)),
    csv_line(employee(1)),
    '"',
    csv_line(employee(2), age="x"),
    "",
]

# Map each query name to (columns to compare, expected rows).
_EXPECTED = {
    "primary_key_violations": ("*", [("E0001", 2), (None, 1)]),
    "not_null_violations": ("employee_id full_name", [(None, ""), ("e0001", None)]),
    "foreign_key_violations": ("*", [("e0001", 4, "MEDIUM", 1)]),
    "record_reconciliation": (
        "*",
        [
            ("E0001", "different", 2, "email, phone"),
            ("E0003", "same", 1, ""),
            ("e0001", "only_records", 1, ""),
            (
                "",
                "different",
                1,
                "full_name, age, email, phone, department, join_date, pan_number",
            ),
            *[(key, "only_employees", 0, "") for key in ("E0002", "E0004", "E0005")],
        ],
    ),
    "best_record_per_id": (
        "employee_id email risk_score record_count",
        [
            ("E0001", "u1@example.com", 0, 2),
            ("e0001", "u8@example.com", 4, 1),
            ("E0003", "", 3, 1),
        ],
    ),
    "issue_worklist": (
        "employee_id issue_type weight field_name field_value risk_level",
        [
            ("E0001", "missing_phone", 1, "phone", None, "LOW"),
            ("e0001", "negative_salary", 4, "salary", "-2.00", "MEDIUM"),
            ("E0003", "missing_email", 1, "email", "", "MEDIUM"),
            ("E0003", "invalid_email", 2, "email", "", "MEDIUM"),
        ],
    ),
    "risk_rollup": (
        "grain department job_role record_count medium_risk missing_phone avg_risk_score",
        [
            ("role", "Sales", "Clerk", 4, 1, 1, 1.0),
            ("role", "Sales", None, 1, 1, 0, 4.0),
            ("role", "Legal", "Clerk", 1, 0, 0, 0.0),
            ("department", "Sales", None, 5, 2, 1, 1.6),
            ("department", "Legal", None, 1, 0, 0, 0.0),
            ("total", None, None, 6, 2, 1, 8 / 6),
        ],
    ),
    "hiring_cohort_risk": (
        "*",
        [
            (date(2020, 3, 1), 3, 1, 2, 3.0, 1 / 3),
            (date(2022, 2, 1), 1, 0, 2, 3.0, 0.25),
            (date(2022, 3, 1), 1, 0, 1, 1.0, 0.2),
        ],
    ),
    "top_risk_per_department": (
        "department position employee_id risk_score issues_detail",
        [
            ("Sales", 1, "E0002", 9, "UNDERAGE, NEG SALARY"),
            (None, 1, "", 7, "UNDERAGE, NO DEPT"),
        ],
    ),
    "manager_team_risk": (
        "*",
        [
            ("E0001", True, "Person 1", "Active", 2, 1, 4, 6.0),
            ("gone", False, None, None, 1, 0, 1, 1.0),
        ],
    ),
    "cross_field_violations": (
        "*",
        [
            *[
                ("E0002", "age_mismatch"),
                ("", "age_mismatch"),
                ("E0003", "hired_underage"),
            ],
            *[
                ("E0005", "role_not_in_department"),
                ("E0005", "inactive_without_expiry"),
            ],
        ],
    ),
    "rule_disagreements": (
        "employee_id topic flagged listed",
        [
            ("E0003", "email_format", True, False),
            ("E0001", "email_duplicate", False, True),
            ("E0005", "email_duplicate", False, True),
        ],
    ),
    "duplicate_email_holders": (
        "*",
        [("u1@example.com", "E0001", 2), ("u1@example.com", "E0005", 2)],
    ),
    "policy_risk_scores": (
        "employee_id risk_score risk_level total_issues standard_level",
        [
            *[("E0001", 0, "CLEAN", 0, "CLEAN"), ("E0005", 0, "CLEAN", 0, "CLEAN")],
            *[("E0002", 0, "CLEAN", 1, "HIGH"), ("", 0, "CLEAN", 1, "HIGH")],
            *[("E0003", 0, "CLEAN", 0, "MEDIUM"), ("E0004", 7, "HIGH", 1, "LOW")],
        ],
    ),
    "score_cutoff_quality": (
        "*",
        [
            *[(9, 1, 2, 0.5, 0.5), (7, 2, 2, 0.5, 0.5), (3, 3, 2, 0.5, 0.5)],
            *[(1, 4, 3, 2 / 3, 1.0), (0, 6, 4, 0.5, 1.0)],
        ],
    ),
    "monthly_audit_trend": (
        "*",
        [(date(2025, 1, 1), 7, 3, 2, 1, 1, 6), (date(2025, 3, 1), 6, 3, 2, 0, 1, 4)],
    ),
    "risk_level_transitions": (
        "*",
        [
            *[("CLEAN", "CLEAN", 2, 0), ("LOW", "LOW", 1, 0), ("HIGH", "HIGH", 1, 0)],
            *[
                ("HIGH", "CLEAN", 1, -9),
                ("MEDIUM", "ABSENT", 1, -3),
                ("ABSENT", "LOW", 1, 1),
            ],
        ],
    ),
    "issue_fix_times": (
        "issue_type episodes still_open fixed deleted median_days_to_fix",
        [
            *[
                ("underage_risk", 2, 1, 1, 0, 10.0),
                ("negative_salary", 1, 0, 1, 0, 10.0),
            ],
            *[
                (issue, 1, 0, 0, 1, None)
                for issue in ("missing_email", "invalid_email")
            ],
            *[
                (f"missing_{field}", 1, 1, 0, 0, None)
                for field in ("phone", "dept", "pan")
            ],
        ],
    ),
    "change_feed_health": (
        "*",
        [
            *[(date(2025, 1, 11), 1, 1, 0, 0), (date(2025, 1, 20), 1, 0, 1, 9)],
            *[(date(2025, 1, 31), 1, 0, 0, 0), (date(2025, 3, 1), 2, 0, 0, 0)],
        ],
    ),
    "export_file_quality": ("*", [("a.csv", 4, 1, 1, 0, 0, 1, 1, 0.75)]),
}


@pytest.fixture(scope="module")
def company(tmp_path_factory) -> str:
    reviews = [
        ("E0002", 1),
        ("E0002", 0),
        ("E0004", 1),
        ("E0001", 0),
        ("E0003", None),
        ("x", 1),
    ]
    return write_tables(
        tmp_path_factory.mktemp("company"),
        hr_employees=_EMPLOYEES,
        hr_records=_RECORDS,
        hr_changes=_CHANGES,
        hr_export_lines=make_export_lines({"a.csv": _LINES}),
        audit_reviews=[(n, key, None, label) for n, (key, label) in enumerate(reviews)],
        department_roles=[("Sales", "Clerk")],
        risk_weights=[
            ("p", "missing_phone", 7),
            ("p", "underage_risk", 0),
            ("p", "unknown", 5),
        ],
    )


@pytest.mark.parametrize("name", _EXPECTED)
def test_query_returns_expected_rows(spark, company, name):
    columns, expected = _EXPECTED[name]
    assert_same_rows(
        discover_queries()[name](spark, company).select(columns.split()), expected
    )


def test_only_invalid_and_missing_email_issues_cooccur(spark, company):
    pairs = discover_queries()["issue_cooccurrence"](spark, company).collect()
    assert len(pairs) == 55 and sum(pair.lift is not None for pair in pairs) == 6
    cooccurring_pairs = [pair for pair in pairs if pair.count_both]
    assert cooccurring_pairs == [("invalid_email", "missing_email", 1, 1, 1, 6.0)]


def test_extreme_salary_masks_smaller_outlier_until_dropped(spark, tmp_path):
    employees = [employee(number, salary=100) for number in range(15)]
    employees += [
        employee(15, salary=1700),
        employee(16, salary=1_000_000, job_role="Chief"),
    ]
    data_dir = write_tables(tmp_path, hr_employees=employees)
    dropped_df = discover_queries()["reaudit_until_clean"](spark, data_dir).dropna()
    assert_same_rows(dropped_df, [("E0016", 1_000_000, 1), ("E0015", 1700, 2)])
    # The sixteen clerks have a mean salary of 200 and a standard deviation of 400.
    outliers_df = discover_queries()["peer_salary_outliers"](spark, data_dir)
    assert_same_rows(outliers_df, [("E0015", "Sales", "Clerk", 1700, 16, 200.0, 3.75)])
