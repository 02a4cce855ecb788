"""Predict an employee's department from their role, salary and hire date.

A department's evidence is its count of employees with the same features (role, salary band and
hiring cohort), plus a role-level prior. Unseen roles fall back to the largest department.
The model is fitted on a count table whose size scales with the distinct feature combinations.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.functions.values import to_category_key, is_blank
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint_summary, materialize

# Salary bands are 10% wide, and hiring cohorts span six years.
_LOG_SALARY_BAND_WIDTH = math.log(1.1)
_COHORT_YEARS = 6
# Weight of the role-level department distribution, as a pseudo-count of employees.
_ROLE_PRIOR = 10
_FEATURE_COLUMNS = ["_role", "_band", "_era"]


def impute_departments(employees: DataFrame) -> DataFrame:
    """Return each employee's `predicted_department`, marked `imputed` if `department` is blank."""
    features = employees.withColumns(
        {
            "_role": to_category_key("job_role"),
            "_band": to_category_key(
                F.floor(F.log(F.abs("salary")) / _LOG_SALARY_BAND_WIDTH)
            ),
            "_era": to_category_key(F.floor(F.year("join_date") / _COHORT_YEARS)),
        }
    )
    labeled = features.filter("department <> ''").withColumn("evidence", F.lit(1))
    counts = checkpoint_summary(_sum_evidence_by(labeled, _FEATURE_COLUMNS))
    by_features, by_role, largest_department = run_concurrently(
        employees.sparkSession,
        {
            "cell": lambda: materialize(
                _most_likely_department(
                    _get_role_overrides(counts), _FEATURE_COLUMNS, "by_cell"
                )
            ),
            "role": lambda: materialize(
                _most_likely_department(counts, ["_role"], "by_role")
            ),
            "company": lambda: _most_likely_department(counts, [], "largest")
            .first()
            .largest,
        },
    ).values()
    scored = lookup_join(
        lookup_join(features, by_features, _FEATURE_COLUMNS),
        by_role,
        ["_role"],
        keys_like=features,
    )
    return scored.select(
        "employee_id",
        "department",
        F.coalesce("by_cell", "by_role", F.lit(largest_department)).alias(
            "predicted_department"
        ),
        is_blank("department").alias("imputed"),
    )


def _sum_evidence_by(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return counts.groupBy(*keys, "department").agg(F.expr("sum(evidence) AS evidence"))


def _most_likely_department(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    top_department = F.expr(
        f"max_by(department, struct(evidence, department)) AS {output_col}"
    )
    return _sum_evidence_by(counts, keys).groupBy(*keys).agg(top_department)


def _get_role_overrides(counts: DataFrame) -> DataFrame:
    """Add the role prior to each count and keep rows that exceed the role's highest prior."""
    # Each window partition has only one row per department for that role.
    role_window = "OVER (PARTITION BY _role)"
    priors = _sum_evidence_by(counts, ["_role"]).selectExpr(
        "_role",
        "department",
        f"{_ROLE_PRIOR} * evidence / sum(evidence) {role_window} AS prior",
        f"{_ROLE_PRIOR} * max(evidence) {role_window} / sum(evidence) {role_window} AS favourite",
    )
    joined = lookup_join(counts, priors, ["_role", "department"], "inner")
    return joined.withColumn("evidence", F.expr("evidence + prior")).filter(
        "evidence > favourite"
    )
