"""Stratified sampling of records for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.draws import DeterministicRandom
from rosterlint.functions.values import blank_to_null
from rosterlint.operators.materialize import checkpoint
from rosterlint.operators.ranking import top_per_group

_STRATUM_COLUMNS = ["department", "risk_level"]


def review_sample(audited: DataFrame, seed: int, per_stratum: int = 20) -> DataFrame:
    """Draw a random sample stratified by department and risk level, with sampling weights.

    Selects the employees with the lowest seeded hash of their id, so the sample is reproducible
    and barely changes when a few are added or removed. Missing departments are grouped together.
    """
    population = checkpoint(
        audited.selectExpr(
            "coalesce(department, '') AS department", "risk_level", "employee_id"
        )
    )
    randomized = population.withColumn(
        "ticket", DeterministicRandom(seed, F.col("employee_id")).fraction("review")
    )
    sampled = top_per_group(
        randomized, _STRATUM_COLUMNS, ["ticket", "employee_id"], per_stratum
    )
    stratum_sizes = population.groupBy(*_STRATUM_COLUMNS).agg(
        F.count("*").alias("stratum_size")
    )
    return sampled.join(stratum_sizes, _STRATUM_COLUMNS).select(
        blank_to_null("department").alias("department"),
        "risk_level",
        F.col("position").alias("draw_no"),
        "employee_id",
        "stratum_size",
        F.expr(f"stratum_size / least(stratum_size, {per_stratum:d}) AS sample_weight"),
    )
