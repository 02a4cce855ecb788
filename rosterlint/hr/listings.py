"""List employees who fail a specific check. Each listing is a simple filter and needs no audit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.values import is_blank, is_full_match
from rosterlint.hr.checks import LEGAL_AGE
from rosterlint.operators.ranking import sort_filtered_rows

# Valid email format for listings. Unlike scoring, it is ASCII-only but allows subdomains and `%`.
LISTING_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\n?"


def _select_violations(
    employees: DataFrame, condition: Column, *extra_columns: Column | str
) -> DataFrame:
    return employees.filter(condition).select(
        "employee_id", "full_name", *extra_columns
    )


def has_malformed_email() -> Column:
    return ~is_blank("email") & ~is_full_match(F.col("email"), LISTING_EMAIL_PATTERN)


def malformed_emails(employees: DataFrame) -> DataFrame:
    """Return employees whose email is present but malformed."""
    return _select_violations(employees, has_malformed_email(), "email", "department")


def missing_emails(employees: DataFrame) -> DataFrame:
    """Return employees with a null or empty email. Whitespace and placeholders count as present."""
    return _select_violations(employees, is_blank("email"), "department")


def missing_tax_ids(employees: DataFrame) -> DataFrame:
    """Return employees with a null or empty tax id. The format is not validated."""
    return _select_violations(employees, is_blank("pan_number"))


def bad_salaries(employees: DataFrame) -> DataFrame:
    """Return employees with a null or negative salary. Zero salaries are excluded."""
    return _select_violations(
        employees, F.isnull("salary") | (F.col("salary") < 0), "salary"
    )


def nonpositive_salaries(employees: DataFrame) -> DataFrame:
    """Return employees with a negative or zero salary, lowest first. Nulls are excluded."""
    salary = F.col("salary")
    issue = F.when(salary < 0, "❌ Negative").otherwise("⚠ Zero").alias("issue")
    return sort_filtered_rows(
        _select_violations(employees, salary <= 0, "department", salary, issue),
        "salary",
    )


def underage(employees: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return employees whose stored age is below the legal minimum. The birth date is ignored."""
    return _select_violations(
        employees, F.col("age") < LEGAL_AGE, "age", "department", *extra_columns
    )


def underage_compliance(employees: DataFrame) -> DataFrame:
    """Format `underage` for the legal team: youngest first, with the hire date and a warning."""
    warning = F.lit("UNDERAGE - LEGAL RISK").alias("risk_flag")
    return sort_filtered_rows(underage(employees, "join_date", warning), "age")


def has_expired_contract(audit_date: date) -> Column:
    return (F.col("employment_status") == "Inactive") & (
        F.col("contract_expiry") < audit_date
    )


def expired_contracts(employees: DataFrame, audit_date: date) -> DataFrame:
    """Return inactive employees whose contract expired before `audit_date`, earliest first."""
    days_since_expiry = F.datediff(F.lit(audit_date), "contract_expiry").alias(
        "days_since_expiry"
    )
    extra_columns = (
        "department",
        "employment_status",
        "contract_expiry",
        days_since_expiry,
    )
    expired = _select_violations(
        employees, has_expired_contract(audit_date), *extra_columns
    )
    return sort_filtered_rows(expired, F.desc("days_since_expiry"))
