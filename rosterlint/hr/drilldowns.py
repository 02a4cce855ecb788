"""Drill-down views of audited records that show where issues originate and who should fix them."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.bits import pack_bits
from rosterlint.functions.values import blank_to_null
from rosterlint.hr.checks import (
    FLAGS,
    LEVEL_COLUMNS,
    STANDARD_RULES,
    at_level,
    issues_detail,
    level_counts,
)
from rosterlint.operators.ranking import top_per_group
from rosterlint.operators.scoring import HIGH, flag_counts


def issue_worklist(audited: DataFrame) -> DataFrame:
    """Return one row per failed check, with the field to fix and its current value."""
    issue_structs = ", ".join(
        f"""if({rule.name}, struct('{rule.name}' AS issue_type, {rule.weight} AS weight,
                                   '{rule.check.column}' AS field_name,
                                   string({rule.check.column}) AS field_value), NULL)"""
        for rule in STANDARD_RULES.rules
    )
    per_check = audited.selectExpr("*", f"explode(array({issue_structs})) AS issue")
    failed_checks = per_check.filter("issue IS NOT NULL")
    return failed_checks.selectExpr(
        "employee_id", "department", "issue.*", "risk_level"
    )


def issue_cooccurrence(audited: DataFrame) -> DataFrame:
    """Return each pair of flags with its lift: the ratio of observed to expected co-occurrence.

    Records are pre-aggregated by flag combination, which yields at most 2^11 rows.
    """
    flags = sorted(FLAGS)
    pattern_counts = audited.groupBy(F.expr(f"{pack_bits(flags)} AS pattern")).count()
    placeholder = audited.sparkSession.sql("SELECT 0L AS pattern, 0L AS count")
    pair_structs = ", ".join(
        f"struct('{a}' AS issue_a, '{b}' AS issue_b, {bit_a} AS bit_a, {bit_b} AS bit_b)"
        for (bit_a, a), (bit_b, b) in combinations(enumerate(flags), 2)
    )
    # The zero-count placeholder row ensures every pair appears even if the input is empty.
    paired = pattern_counts.union(placeholder).selectExpr(
        "*", f"inline(array({pair_structs}))"
    )
    pair_counts = paired.groupBy("issue_a", "issue_b").agg(
        F.expr("sum(count * getbit(pattern, bit_a)) AS count_a"),
        F.expr("sum(count * getbit(pattern, bit_b)) AS count_b"),
        F.expr(
            "sum(count * getbit(pattern, bit_a) * getbit(pattern, bit_b)) AS count_both"
        ),
        F.expr("sum(count) AS records"),
    )
    lift = F.expr("try_divide(double(count_both) * records, double(count_a) * count_b)")
    return pair_counts.withColumn("lift", lift).drop("records")


def risk_rollup(audited: DataFrame) -> DataFrame:
    """Count risk levels and flags by role, by department and overall, as indicated by `grain`.

    The rollup runs on pre-aggregated role counts. The total row is present even for empty input.
    """
    department, job_role = (
        blank_to_null(name).alias(name) for name in ("department", "job_role")
    )
    role_counts = audited.groupBy(department, job_role).agg(
        F.count("*").alias("record_count"),
        *level_counts(),
        *flag_counts(FLAGS),
        F.sum("risk_score").alias("score"),
    )
    count_cols = ["record_count", *LEVEL_COLUMNS.values(), *FLAGS]
    grain = F.col("grain")
    exploded = role_counts.withColumn(
        "grain", F.explode(F.lit(["role", "department", "total"]))
    )
    total_placeholder = audited.sparkSession.sql("SELECT 'total' AS grain")
    return (
        exploded.unionByName(total_placeholder, allowMissingColumns=True)
        .groupBy(
            grain,
            F.when(grain != "total", F.col("department")).alias("department"),
            F.when(grain == "role", F.col("job_role")).alias("job_role"),
        )
        .agg(
            *[
                F.expr(f"coalesce(sum({col_name}), 0) AS {col_name}")
                for col_name in count_cols
            ],
            (F.sum("score") / F.sum("record_count")).alias("avg_risk_score"),
        )
    )


def hiring_cohort_risk(audited: DataFrame) -> DataFrame:
    """Summarize risk by hire month, including the cumulative share of high-risk hires."""
    cohorts = (
        audited.filter(F.isnotnull("join_date"))
        .groupBy(F.trunc("join_date", "month").alias("hire_month"))
        .agg(
            F.count("*").alias("new_hires"),
            *level_counts(HIGH),
            F.sum("total_issues").alias("total_issues"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )
    # The global window has one row per calendar month, regardless of the number of employees.
    window = Window.orderBy("hire_month")
    cumulative_share = F.sum("high_risk").over(window) / F.sum("new_hires").over(window)
    return cohorts.withColumn("cumulative_high_share", cumulative_share)


def top_risk_per_department(audited: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top high-risk employees per department. Missing departments form one group."""
    display_cols = ("employee_id", "full_name", "risk_score", "total_issues")
    high_risk = audited.filter(at_level(HIGH)).select(
        blank_to_null("department").alias("department"), *display_cols, issues_detail()
    )
    ranked = top_per_group(
        high_risk, ["department"], [F.desc("risk_score"), "employee_id"], limit
    )
    return ranked.select("department", "position", *display_cols, "issues_detail")
