"""Profile an employee table without running an audit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.rounding import exact_mean, exact_ratio, round_half_up
from rosterlint.functions.values import blank_to_null
from rosterlint.hr.checks import LEGAL_AGE, STANDARD_RULES
from rosterlint.operators.scoring import flag_counts

CRITICAL_FIELD_RULES = STANDARD_RULES.only(
    "missing_email",
    "missing_phone",
    "missing_salary",
    "missing_dept",
    "missing_dob",
    "missing_pan",
)


def department_headcount(employees: DataFrame) -> DataFrame:
    """Count employees per raw department, largest first. Null and empty are separate groups."""
    counts = employees.groupBy("department").agg(F.count("*").alias("total_employees"))
    return counts.orderBy(F.desc("total_employees"), "department")


def department_share(employees: DataFrame) -> DataFrame:
    """Add percentages to `department_headcount` and label null and empty departments as missing."""
    counts = department_headcount(employees)
    total_headcount = counts.select(F.sum("total_employees")).scalar()
    return counts.withColumn("everyone", total_headcount).select(
        F.coalesce(blank_to_null("department"), F.lit("⚠ MISSING")).alias("department"),
        "total_employees",
        round_half_up(exact_ratio("total_employees * 100", "everyone"), 1).alias(
            "pct_share"
        ),
    )


def monthly_hiring(employees: DataFrame) -> DataFrame:
    """Return the hire count and mean salary, including negatives, for each month with hires."""
    return (
        employees.filter(F.isnotnull("join_date"))
        .groupBy(F.year("join_date").alias("year"), F.month("join_date").alias("month"))
        .agg(
            F.count("*").alias("new_hires"),
            round_half_up(exact_mean("salary"), 0).alias("avg_salary"),
        )
        .orderBy("year", "month")
    )


def missing_field_profile(employees: DataFrame) -> DataFrame:
    """Return a single row of missing value counts for the six critical fields."""
    return CRITICAL_FIELD_RULES.flag(employees).agg(
        *flag_counts(CRITICAL_FIELD_RULES.names)
    )


def defect_counts() -> list[Column]:
    """Build aggregate expressions that count the records with each of the five main defects."""
    conditions = {
        "missing_emails": "email IS NULL OR email = ''",
        "invalid_emails": "email <> '' AND NOT contains(email, '@')",
        "bad_salaries": "salary IS NULL OR salary < 0",
        "missing_departments": "department IS NULL OR department = ''",
        "underage_employees": f"age < {LEGAL_AGE}",
    }
    return [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def defect_profile(records: DataFrame) -> DataFrame:
    """Return a single row of counts for the five main defects."""
    return records.agg(*defect_counts())
