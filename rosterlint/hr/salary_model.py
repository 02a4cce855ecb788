"""Estimate expected salaries to impute missing values and flag implausible ones.

The expected salary is the company median times one factor each for role, hire year and department.
Each factor is the median residual after applying the previous ones (Tukey's median polish), so it
is robust to data entry errors. Factors are shrunk towards 1 for small groups and default to 1 for
groups with no salary data. The model is fitted on aggregated counts, whose size depends on the
cardinality of roles and salaries rather than the number of employees.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.values import to_category_key
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint_summary, materialize

# Salaries are bucketed on a log scale in 0.5% steps, which makes the factors additive.
_LOG_SALARY_STEP = math.log(1.005)
# A salary needs review if it differs from the expected salary by more than this factor.
_REVIEW_FACTOR = 2


def expected_salaries(employees: DataFrame) -> DataFrame:
    """Return each employee's expected salary and flag missing or implausible actual salaries."""
    expected = F.col("expected_salary")
    is_plausible = F.col("salary").between(
        expected / _REVIEW_FACTOR, expected * _REVIEW_FACTOR
    )
    needs_review = F.coalesce(~is_plausible, F.lit(True)).alias("needs_review")
    return with_expected_salary(employees).select(
        "employee_id", "salary", expected, needs_review
    )


def with_expected_salary(employees: DataFrame) -> DataFrame:
    """Add an `expected_salary` column, fitted on the positive salaries in `employees`."""
    factors = {
        "_role": "job_role",
        "_year": F.year("join_date"),
        "_department": "department",
    }
    keyed = employees.withColumns(
        {name: to_category_key(value) for name, value in factors.items()}
    )
    salary_bucket = F.expr(f"int(rint(ln(salary) / {_LOG_SALARY_STEP}D)) AS steps")
    counts = checkpoint_summary(
        keyed.filter("salary > 0").groupBy(*factors, salary_bucket).count()
    )

    (median,) = counts.selectExpr("coalesce(percentile(steps, 0.5, count), 0)").first()
    training, scored = (
        df.withColumn("_fitted", F.lit(median)) for df in (counts, keyed)
    )
    median_residual = "percentile(steps - _fitted, 0.5, count)"
    effect = F.expr(
        f"round({median_residual} * sum(count) / (sum(count) + 1)) AS _effect"
    )
    for factor in factors:
        effects = materialize(training.groupBy(factor).agg(effect))
        training = _add_effect(
            lookup_join(training, effects, [factor], keys_like=counts)
        )
        scored = _add_effect(lookup_join(scored, effects, [factor], keys_like=keyed))

    clamped_salary = F.expr(
        f"greatest(rint(exp(_fitted * {_LOG_SALARY_STEP}D) * 100), 1) / 100"
    )
    return scored.withColumn("expected_salary", clamped_salary).drop(
        "_fitted", *factors
    )


def _add_effect(df: DataFrame) -> DataFrame:
    return df.withColumn("_fitted", F.expr("_fitted + coalesce(_effect, 0)")).drop(
        "_effect"
    )
