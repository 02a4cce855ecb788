"""Tests for repair accuracy and the review queue for risky repairs. All errors are synthetic."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from random import Random

from rosterlint import audit
from rosterlint.hr.repairs import repair_suggestions
from rosterlint.jobs.repair import repair_employees
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.tables import read_table
from tests.builders import AUDIT_DATE, employee, frame
from tests.compare import assert_same_rows

# Each entry is (expected repair reason, field, function that corrupts the value).
_CORRUPTIONS = [
    ("usual_spelling", "department", str.swapcase),
    ("usual_spelling", "job_role", lambda role: f" {role}"),
    ("case_or_spacing", "email", lambda email: f"{email.upper()} "),
    ("case_or_spacing", "pan_number", str.lower),
    ("from_birth_date", "age", lambda age: age - 3),
    ("wrong_sign", "salary", lambda salary: -salary),
    ("extra_zero", "salary", lambda salary: salary * 10),
    ("two_extra_zeros", "salary", lambda salary: salary * 100),
    ("monthly_pay", "salary", lambda salary: round(salary / 12, 2)),
]


def matches_true_value(suggested: str, expected: object) -> bool:
    """Compare to the ground truth; numbers may differ by 1 due to salary rounding or a birthday."""
    return (
        suggested == expected
        if isinstance(expected, str)
        else abs(Decimal(suggested) - expected) <= 1
    )


def test_precision_and_recall_per_repair_reason(spark, sample_dir):
    employees_df = read_table(spark, sample_dir, "hr_employees")
    clean_df = audit(employees_df).filter("risk_score = 0").select(*EMPLOYEE_COLUMNS)
    clean_df = clean_df.join(
        repair_suggestions(employees_df, AUDIT_DATE), "employee_id", "left_anti"
    )
    ground_truth = {
        row.employee_id: row.asDict()
        for row in clean_df.orderBy("employee_id").collect()
    }
    rng = Random(1)
    records = []
    injected_counts = defaultdict(int)
    for record in ground_truth.values():
        if rng.random() < 0.3:
            reason, field, corrupt = rng.choice(_CORRUPTIONS)
            record = {**record, field: corrupt(record[field])}
            injected_counts[reason] += 1
        records.append(record)

    matches = defaultdict(list)
    for row in repair_suggestions(frame(spark, records), AUDIT_DATE).collect():
        expected = ground_truth[row.employee_id][row.field_name]
        matches[row.reason].append(matches_true_value(row.suggested_value, expected))
    for reason, injected_count in injected_counts.items():
        true_positives = sum(matches[reason])
        precision = true_positives / len(matches[reason])
        recall = true_positives / injected_count
        print(
            f"{reason}: precision {precision:.3f}, recall {recall:.3f} of {injected_count}"
        )
        assert precision >= 0.95 and recall >= 0.9


def test_risky_suggestions_are_queued_and_the_rest_applied(either_spark, tmp_path):
    records = [
        employee(1),
        employee(2, email="U1@example.com", pan_number="abcde0001f"),
        employee(3, email="Twin@example.com"),
        employee(4, email="TWIN@example.com"),
        employee(5, age=15, salary=-50_000),
        employee(6, department="SALES", email=" u6@example.com", phone=""),
        employee(7, date_of_birth=date(2009, 1, 1)),
    ]
    result = repair_employees(frame(either_spark, records), str(tmp_path), AUDIT_DATE)

    def read_output(name: str, *columns: str):
        return either_spark.read.parquet(f"{result.folder}/{name}").select(
            "employee_id", *columns
        )

    assert_same_rows(
        read_output("review_queue", "field_name"),
        [
            *[
                ("E0002", "email"),
                ("E0002", "pan_number"),
                ("E0003", "email"),
                ("E0004", "email"),
            ],
            *[("E0005", "age"), ("E0005", "salary")],
        ],
    )
    assert_same_rows(
        read_output("change_log", "field_name", "old_value", "new_value"),
        [
            ("E0006", "email", " u6@example.com", "u6@example.com"),
            ("E0006", "department", "SALES", "Sales"),
            ("E0007", "age", "30", "16"),
        ],
    )
    corrected = [*records[:5], employee(6, phone=""), {**records[6], "age": 16}]
    audit_fields = [
        *[("", 0, "CLEAN", 0, "CLEAN")] * 4,
        ("", 9, "HIGH", 9, "HIGH"),
        ("email, department", 3, "MEDIUM", 1, "LOW"),
        ("age", 0, "CLEAN", 5, "MEDIUM"),
    ]
    expected = [
        (*record.values(), *fields) for record, fields in zip(corrected, audit_fields)
    ]
    assert_same_rows(result.employees, expected)
    assert [
        result.summaries[phase]["clean_records"] for phase in ("before", "after")
    ] == [5, 4]
