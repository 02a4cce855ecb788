"""Salary outlier detection: company-wide, within peer groups and by iterative removal."""

from collections.abc import Iterator
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.values import blank_to_null
from rosterlint.hr.checks import STANDARD_RULES, at_level, audit
from rosterlint.operators.materialize import checkpoint, checkpoint_summary
from rosterlint.operators.moments import Limits, Moments, compute_moments
from rosterlint.operators.ranking import sort_filtered_rows
from rosterlint.operators.scoring import CLEAN
from rosterlint.operators.sketches import approx_group_quantiles
from rosterlint.operators.spreads import with_group_z_scores

Z_SCORE_LIMIT = 2
MEAN_MULTIPLE = 2
PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _filter_positive_salaries(employees: DataFrame) -> DataFrame:
    return employees.filter(F.col("salary") > 0)


def compute_salary_moments(employees: DataFrame) -> Moments:
    """Compute the moments that give the mean and standard deviation of positive salaries."""
    return compute_moments(_filter_positive_salaries(employees), "salary")


def z_score(moments: Moments) -> Column:
    """Return the salary's absolute population z-score to two decimals; null if variance is zero."""
    distance = F.abs(F.col("salary") - float(moments.mean))
    return F.round(
        F.try_divide(distance, F.lit(float(moments.population_deviation))), 2
    )


def above_mean_multiple(moments: Moments, factor: float = MEAN_MULTIPLE) -> Column:
    """Build an exact `salary > factor * mean` condition that supports predicate pushdown."""
    if not moments.count:
        return F.lit(False)
    return F.col("salary") > moments.floor(moments.mean * Fraction(str(factor)))


def salary_zscores(employees: DataFrame, threshold: float = Z_SCORE_LIMIT) -> DataFrame:
    """Return positive salaries whose rounded z-score exceeds `threshold`, most extreme first."""
    moments = compute_salary_moments(employees)
    mean_in_cents = int(moments.mean * 100 + Fraction(1, 2))
    # Unlike the filter on the rounded z-score, this slightly looser one is pushed down to the scan.
    max_distance = (
        Fraction(str(threshold)) - Fraction(1, 100)
    ) * moments.population_deviation
    candidates = _filter_positive_salaries(employees).filter(
        moments.within(max_distance).exceeded_by(F.col("salary"))
    )
    scored = candidates.select(
        "employee_id",
        "full_name",
        "department",
        "salary",
        F.lit(mean_in_cents / 100).alias("avg_salary"),
        z_score(moments).alias("z_score"),
    )
    return sort_filtered_rows(
        scored.filter(F.col("z_score") > threshold), F.desc("z_score")
    )


def salaries_above_mean_multiple(
    employees: DataFrame, factor: float = MEAN_MULTIPLE
) -> DataFrame:
    """Return employees paid more than `factor` times the mean positive salary."""
    moments = compute_salary_moments(employees)
    return employees.filter(above_mean_multiple(moments, factor)).select(
        "employee_id",
        "full_name",
        "salary",
        F.lit(float(moments.mean)).alias("avg_salary"),
    )


def salary_percentiles(records: DataFrame) -> DataFrame:
    """Estimate positive salary percentiles per department; missing departments form one group."""
    salaries = _filter_positive_salaries(records).select(
        blank_to_null("department").alias("department"), "salary"
    )
    quantiles = approx_group_quantiles(salaries, "department", "salary", PERCENTILES)
    return quantiles.withColumnRenamed("count", "salary_count")


def peer_salary_outliers(employees: DataFrame, threshold: float = 3) -> DataFrame:
    """Salaries over `limit` sample deviations from the mean of their own department and role."""
    group_columns = ["department", "job_role"]
    peers = _filter_positive_salaries(employees).filter(
        "department <> '' AND job_role <> ''"
    )
    scored = with_group_z_scores(peers, group_columns, "salary")
    output_columns = (
        "employee_id",
        *group_columns,
        "salary",
        "peer_count",
        "peer_mean",
        "z_score",
    )
    return scored.filter(F.abs("z_score") > threshold).select(*output_columns)


def reaudit_until_clean(employees: DataFrame) -> DataFrame:
    """Repeatedly audit and drop flagged employees until none are flagged.

    Returns every employee with the round in which they were dropped, if any. Only the salary
    limits can change after round one, so later rounds read a salary histogram instead of the table.
    """
    first_audit = checkpoint(
        audit(employees).select("employee_id", "salary", at_level(CLEAN).alias("clean"))
    )
    histogram = checkpoint_summary(
        first_audit.filter("clean").groupBy("salary").count()
    )
    outlier_check = STANDARD_RULES["salary_outlier"].check

    dropped_in_round = F.when(~F.col("clean"), 1)
    for round_number, limits in enumerate(_iter_salary_limits(histogram), start=2):
        dropped_in_round = dropped_in_round.when(
            outlier_check.outside(first_audit.schema, limits), round_number
        )
    return first_audit.select(
        "employee_id", "salary", dropped_in_round.alias("dropped_in_round")
    )


def _iter_salary_limits(histogram: DataFrame) -> Iterator[Limits]:
    """Yield the accepted salary range for each round, until a round removes no outliers."""
    outlier_check = STANDARD_RULES["salary_outlier"].check
    moments = compute_moments(histogram, "salary", weight="count")
    limits = moments.limits(outlier_check.deviations)
    while True:
        inliers = histogram.filter(~outlier_check.outside(histogram.schema, limits))
        inlier_moments = compute_moments(inliers, "salary", weight="count")
        if inlier_moments.count == moments.count:
            return
        yield limits
        moments = inlier_moments
        limits = limits & inlier_moments.limits(outlier_check.deviations)
