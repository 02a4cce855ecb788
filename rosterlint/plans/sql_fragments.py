"""Shared DuckDB SQL fragments used to build the SQL equivalents of the named queries.

Weights, patterns and thresholds are duplicated on purpose: if they were imported from the code
under test, the SQL could not detect an incorrect value.
"""

from rosterlint.schema import EMPLOYEE_COLUMNS

EMPLOYEE_COLUMN_LIST = ", ".join(EMPLOYEE_COLUMNS)

_EMAIL_PATTERN = r"[\pL\pN_.+-]+@[\pL\pN_-]+\.[A-Za-z]{2,}\n?|[\t-\r\x85\pZ]+"

# Row-level flags, which do not depend on other rows: name -> (weight, column, condition).
ROW_FLAGS = {
    "missing_email": (1, "email", "coalesce(email, '') = ''"),
    "invalid_email": (
        2,
        "email",
        f"NOT regexp_full_match(coalesce(email, ''), '{_EMAIL_PATTERN}')",
    ),
    "missing_salary": (3, "salary", "salary IS NULL"),
    "negative_salary": (4, "salary", "(salary < 0) IS TRUE"),
    "missing_dept": (2, "department", "coalesce(department, '') = ''"),
    "underage_risk": (5, "age", "(age < 18) IS TRUE"),
    "missing_dob": (1, "date_of_birth", "date_of_birth IS NULL"),
    "missing_phone": (1, "phone", "coalesce(phone, '') = ''"),
    "missing_pan": (1, "pan_number", "coalesce(pan_number, '') = ''"),
}
ALL_FLAGS = {
    **ROW_FLAGS,
    "duplicate_email": (
        2,
        "email",
        "(email <> '' AND count(*) OVER same_email > 1) IS TRUE",
    ),
    "salary_outlier": (
        2,
        "salary",
        """(salary > 0 AND min(salary) OVER whole < max(salary) OVER whole AND
            abs(salary - avg(salary) OVER whole) > 3 * stddev_samp(salary) OVER whole) IS TRUE""",
    ),
}
ROW_FLAG_LIST = ", ".join(ROW_FLAGS)
FLAG_LIST = ", ".join(ALL_FLAGS)

RISK_LEVEL = """CASE WHEN risk_score < 1 THEN 'CLEAN' WHEN risk_score < 3 THEN 'LOW'
                     WHEN risk_score < 7 THEN 'MEDIUM' ELSE 'HIGH' END"""
HIGH_COUNT = "count(*) FILTER (risk_level = 'HIGH') AS high_risk"
LEVEL_COUNTS = f"""count(*) FILTER (risk_level = 'CLEAN') AS clean_records,
                   count(*) FILTER (risk_level = 'LOW') AS low_risk,
                   count(*) FILTER (risk_level = 'MEDIUM') AS medium_risk, {HIGH_COUNT}"""
ISSUES_DETAIL = """coalesce(array_to_string(list_where(
    ['UNDERAGE', 'NEG SALARY', 'NO DEPT', 'BAD EMAIL', 'NO PAN'],
    [underage_risk, negative_salary, missing_dept, invalid_email, missing_pan]), ', '), '')
    AS issues_detail"""


def audited(table: str, flags: dict = ALL_FLAGS, each: str = "true") -> str:
    """Build a subquery that adds flags, risk score and level, with windows partitioned by `each`."""
    flag_exprs = ", ".join(
        f"{condition} AS {name}" for name, (*_, condition) in flags.items()
    )
    score_expr = " + ".join(
        f"{weight} * {name}::INT" for name, (weight, *_) in flags.items()
    )
    issue_count_expr = " + ".join(f"{name}::INT" for name in flags)
    return f"""(
        SELECT *, {score_expr} AS risk_score, {RISK_LEVEL} AS risk_level, {issue_count_expr} AS total_issues
        FROM (SELECT *, {flag_exprs} FROM {table}
              WINDOW whole AS (PARTITION BY {each}), same_email AS (PARTITION BY {each}, email)))"""


AUDITED_RECORDS = audited("hr_records")
AUDITED_EMPLOYEES = audited("hr_employees")


def employees_after(changes: str) -> str:
    """Build a subquery for the employee table with the given changes applied."""
    return f"""(
        SELECT {EMPLOYEE_COLUMN_LIST} FROM (FROM hr_employees UNION ALL BY NAME FROM {changes})
        QUALIFY change_kind IS DISTINCT FROM 'delete' AND row_number() OVER (
            PARTITION BY employee_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1)"""


CHANGED_EMPLOYEES = employees_after("hr_changes")


def rounded(total: str, count: str, scale: int, half_even: bool = False) -> str:
    """Build SQL to round `total / count` in integer arithmetic; `total` may have up to 2 decimals."""
    dividend = f"(abs({total}) * 100)::HUGEINT * {10**scale}"
    divisor = f"(nullif({count}, 0)::HUGEINT * 100)"
    quotient = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        quotient += f" - ((2 * {dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"(sign({total}) * ({quotient}) / {10**scale})"


def rounded_mean(expr: str, scale: int, half_even: bool = False) -> str:
    return rounded(f"sum({expr})", f"count({expr})", scale, half_even)


def row_counts(**queries: str) -> str:
    """Build SQL for a manifest listing the name and row count of each query."""
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS dataset, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )
