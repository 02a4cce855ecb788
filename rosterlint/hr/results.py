"""Build, refresh and query the audit results table, which has one row per employee."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    StringType,
    StructType,
    TimestampType,
    VarcharType,
)

from rosterlint.functions.bits import pack_bits
from rosterlint.functions.rounding import exact_mean, exact_ratio, round_half_up
from rosterlint.hr.changes import get_upsert_rows
from rosterlint.hr.checks import (
    TABLE_RULE_COLUMNS,
    FLAGS,
    ROW_RULES,
    at_level,
    audit,
    audit_high_risk,
    complete_audit,
    issues_detail,
)
from rosterlint.operators.joins import KeySet
from rosterlint.operators.materialize import checkpoint
from rosterlint.operators.scoring import HIGH, LEVELS, MEDIUM, SCORE_COLUMNS
from rosterlint.schema import EMPLOYEE_SCHEMA, struct_of, varchar_to_string

RESULT_SCHEMA = struct_of(
    employee_id=VarcharType(10),
    risk_score=IntegerType(),
    risk_level=VarcharType(10),
    **dict.fromkeys(FLAGS, BooleanType()),
    total_issues=IntegerType(),
    audit_date=TimestampType(),
)
# The files store columns beyond the declared schema, so a refresh need not read the employee table.
STORED_RESULT_SCHEMA = StructType(
    [
        *varchar_to_string(RESULT_SCHEMA),
        *(EMPLOYEE_SCHEMA[name] for name in TABLE_RULE_COLUMNS),
    ]
).add("action", StringType())
RESULT_DEFAULTS = {
    "risk_score": "0",
    **dict.fromkeys(FLAGS, "false"),
    "total_issues": "0",
    "audit_date": "current_timestamp()",
}


def build_initial_results(employees: DataFrame, run_time: datetime) -> DataFrame:
    """Return each employee's flags, score and level in the stored schema, dated `run_time`."""
    run_metadata = {"audit_date": F.lit(run_time), "action": F.lit("inserted")}
    return (
        audit(employees)
        .withColumns(run_metadata)
        .selectExpr(*STORED_RESULT_SCHEMA.names)
    )


def refresh_results(
    stored: DataFrame,
    latest_changes: DataFrame,
    changed_keys: KeySet,
    run_time: datetime,
) -> DataFrame:
    """Refresh the results with the latest changes for `changed_keys`, setting each row's `action`.

    Only changed employees are rechecked against the row-level rules and joined to their previous
    results. The rest keep their row-level flags and are only rechecked against table-level rules.

    An unchanged result keeps its `audit_date`. If that equals `run_time`, this is a rerun and the
    result also keeps its stored `action`.
    """
    flag_bits, key = pack_bits(FLAGS), ["employee_id"]
    previous_exprs = (
        f"{flag_bits} AS old_flags",
        "audit_date AS old_date",
        "action AS old_action",
    )
    audit_columns = (*key, *TABLE_RULE_COLUMNS, *ROW_RULES.names)
    unchanged = changed_keys.others(
        stored.selectExpr(*audit_columns, *previous_exprs), reused=True
    )
    previous = changed_keys.matching(stored.selectExpr(*key, *previous_exprs))
    upserts = ROW_RULES.flag(get_upsert_rows(latest_changes)).selectExpr(*audit_columns)
    merged = checkpoint(upserts.join(previous, key, "left")).unionByName(unchanged)
    action = f"""CASE WHEN old_flags IS NULL THEN 'inserted'
                      WHEN old_flags <> {flag_bits} THEN 'updated'
                      WHEN old_date = audit_date THEN old_action ELSE 'unchanged' END"""
    audit_date = f"if(old_flags = {flag_bits}, old_date, audit_date)"
    audited = complete_audit(merged).withColumn("audit_date", F.lit(run_time))
    refreshed = audited.withColumns(
        {"audit_date": F.expr(audit_date), "action": F.expr(action)}
    )
    return refreshed.selectExpr(*STORED_RESULT_SCHEMA.names)


def risk_distribution(results: DataFrame) -> DataFrame:
    """Return count, percentage, mean and max score per risk level present, highest level first."""
    level_stats = results.groupBy("risk_level").agg(
        F.count("*").alias("employee_count"),
        round_half_up(exact_mean("risk_score"), 2).alias("avg_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    total_across_levels = F.sum("employee_count").over(Window.partitionBy())
    percentage = round_half_up(exact_ratio("employee_count * 100", "everyone"), 1)
    with_total = level_stats.withColumn("everyone", total_across_levels)
    return with_total.select(
        "risk_level",
        "employee_count",
        percentage.alias("percentage"),
        "avg_risk_score",
        "max_risk_score",
    ).orderBy(F.array_position(F.lit(list(LEVELS)), F.col("risk_level")))


def department_risk(
    employees: DataFrame, results: DataFrame | None = None
) -> DataFrame:
    """Rank non-empty departments by high-risk employee count, then by mean score.

    Stored `results` are joined on employee id. If omitted, the employees are audited on the fly.
    """
    scored = audit(employees) if results is None else _join_results(employees, results)
    sort_order = (F.desc("high_risk"), F.desc("avg_risk_score"), "department")
    return aggregate_department_risk(with_weighted_metrics(scored, F.lit(1))).orderBy(
        *sort_order
    )


def with_weighted_metrics(scored: DataFrame, employees: Column) -> DataFrame:
    """Add the metrics summed per department, weighted by the number of `employees` in each row.

    `paid` counts positive salaries and `pay` sums them, so only positive salaries are averaged.
    """
    paid_count = F.when(F.col("salary") > 0, employees).otherwise(0)
    return scored.withColumns(
        {
            "employees": employees,
            "paid": paid_count,
            "pay": paid_count * F.col("salary"),
        }
    )


def aggregate_department_risk(weighted: DataFrame) -> DataFrame:
    """Aggregate risk per non-empty department from `with_weighted_metrics` rows or their sums."""

    def count_at_level(level: str) -> Column:
        return F.sum(F.when(at_level(level), F.col("employees")).otherwise(0))

    mean_score = exact_ratio("sum(risk_score * employees)", "sum(employees)")
    return (
        weighted.filter("department <> ''")
        .groupBy("department")
        .agg(
            F.sum("employees").alias("total_employees"),
            count_at_level(HIGH).alias("high_risk"),
            count_at_level(MEDIUM).alias("medium_risk"),
            round_half_up(mean_score, 2).alias("avg_risk_score"),
            round_half_up(exact_ratio("sum(pay)", "sum(paid)"), 2).alias("avg_salary"),
        )
    )


def top_risk_records(
    employees: DataFrame, results: DataFrame | None = None, count: int = 10
) -> DataFrame:
    """Return the top `count` high-risk employees by score, breaking ties by lowest id.

    Stored `results` are joined on employee id. If omitted, the employees are audited on the fly.
    """
    if results is None:
        high_risk = audit_high_risk(employees)
    else:
        high_risk = _join_results(employees, results.filter(at_level(HIGH)))
    employee_columns = ("employee_id", "full_name", "department", "age", "salary")
    return (
        high_risk.select(*employee_columns, *SCORE_COLUMNS, issues_detail())
        .orderBy(F.desc("risk_score"), "employee_id")
        .limit(count)
    )


def _join_results(employees: DataFrame, results: DataFrame) -> DataFrame:
    return employees.join(results.drop(*TABLE_RULE_COLUMNS), "employee_id")
