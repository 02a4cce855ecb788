"""Edge-case tests for the eleven standard checks."""

import pytest

from rosterlint import STANDARD_RULES, audit
from rosterlint.hr.checks import audit_high_risk
from rosterlint.schema import EMPLOYEE_COLUMNS
from tests.builders import employee, employee_id, frame
from tests.compare import assert_same_rows

_NULL_FIELDS = dict.fromkeys(["date_of_birth", "phone", "department", "pan_number"])
_WORST_CASE_FIELDS = {"age": 10, "salary": -1, "email": "nope", **_NULL_FIELDS}

# Each case: field overrides for a valid record, then the expected flags, risk score and risk level.
_CASES = [
    ({}, "", 0, "CLEAN"),
    ({"email": None}, "missing_email invalid_email", 3, "MEDIUM"),
    ({"email": ""}, "missing_email invalid_email", 3, "MEDIUM"),
    ({"email": "", "age": 18}, "missing_email invalid_email", 3, "MEDIUM"),
    ({"email": " \t "}, "", 0, "CLEAN"),
    ({"email": "broken"}, "invalid_email", 2, "LOW"),
    ({"email": "nope"}, "invalid_email duplicate_email", 4, "MEDIUM"),
    ({"email": "a@mail.example.com"}, "invalid_email", 2, "LOW"),
    ({"email": "a%b@example.com"}, "invalid_email", 2, "LOW"),
    ({"email": "é@example.com"}, "", 0, "CLEAN"),
    ({"email": "lf@example.com\n"}, "", 0, "CLEAN"),
    ({"email": "crlf@example.com\r\n"}, "invalid_email", 2, "LOW"),
    ({"email": "Case@example.com"}, "", 0, "CLEAN"),
    ({"email": "case@example.com"}, "", 0, "CLEAN"),
    ({"salary": None}, "missing_salary", 3, "MEDIUM"),
    ({"salary": -0.01}, "negative_salary", 4, "MEDIUM"),
    ({"salary": 0}, "", 0, "CLEAN"),
    ({"salary": 1_000_000}, "salary_outlier", 2, "LOW"),
    ({"age": 17}, "underage_risk", 5, "MEDIUM"),
    ({"age": None}, "", 0, "CLEAN"),
    ({"age": 17, "pan_number": None}, "underage_risk missing_pan", 6, "MEDIUM"),
    ({"age": 17, "department": None}, "underage_risk missing_dept", 7, "HIGH"),
    ({"department": ""}, "missing_dept", 2, "LOW"),
    ({"department": " ", "phone": "N/A"}, "", 0, "CLEAN"),
    ({"date_of_birth": None}, "missing_dob", 1, "LOW"),
    ({"phone": ""}, "missing_phone", 1, "LOW"),
    (
        _WORST_CASE_FIELDS,
        "invalid_email duplicate_email negative_salary missing_dept underage_risk missing_dob"
        " missing_phone missing_pan",
        18,
        "HIGH",
    ),
]


@pytest.fixture(scope="module")
def audited_cases(spark) -> dict:
    records = [employee(number, **case[0]) for number, case in enumerate(_CASES)]
    return {row.employee_id: row for row in audit(frame(spark, records)).collect()}


@pytest.mark.parametrize(
    "number", range(len(_CASES)), ids=[ascii(case[0]) for case in _CASES]
)
def test_flags_score_and_level(audited_cases, number):
    _, flags, score, level = _CASES[number]
    row = audited_cases[employee_id(number)]
    assert {name: row[name] for name in STANDARD_RULES.names} == {
        name: name in flags.split() for name in STANDARD_RULES.names
    }
    assert (row.risk_score, row.risk_level, row.total_issues) == (
        score,
        level,
        len(flags.split()),
    )


def test_audit_preserves_records_with_null_or_duplicate_keys(either_spark):
    null_key_rows = [
        employee(2, employee_id=None),
        employee(3, employee_id=None, email=None),
    ]
    df = frame(either_spark, [employee(1), employee(1), *null_key_rows])
    audited_df = audit(df)
    assert_same_rows(audited_df.select(*EMPLOYEE_COLUMNS), df)
    assert audited_df.filter("duplicate_email").count() == 2


def test_audits_subset_against_full_table(either_spark):
    df = frame(
        either_spark,
        [employee(number, **case[0]) for number, case in enumerate(_CASES)],
    )
    predicate = "salary > 100000 OR age = 10"
    assert_same_rows(audit(df.filter(predicate), among=df), audit(df).filter(predicate))


def test_high_risk_audit_includes_both_table_level_checks(spark):
    high_risk_row = employee(
        0, email="u1@example.com", salary=10**6, department=None, phone=None
    )
    df = frame(spark, [high_risk_row, *map(employee, range(1, 20))])
    assert_same_rows(
        audit_high_risk(df).select("employee_id", "risk_score"), [("E0000", 7)]
    )


def test_reaudit_overwrites_previous_results(spark):
    audited_df = audit(frame(spark, [employee(1), employee(2, email="u1@example.com")]))
    reaudited_df = audit(audited_df.filter("employee_id = 'E0001'"))
    assert reaudited_df.columns == audited_df.columns
    assert reaudited_df.first().risk_level == "CLEAN"
