"""Consistency checks: cross-field validation, record reconciliation and rule disagreements."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rosterlint.functions.bits import pack_bits, unpack_bits
from rosterlint.functions.values import age_in_years, true_labels
from rosterlint.hr.checks import LEGAL_AGE, STANDARD_RULES
from rosterlint.hr.listings import has_malformed_email
from rosterlint.hr.salaries import (
    Z_SCORE_LIMIT,
    above_mean_multiple,
    compute_salary_moments,
    z_score,
)
from rosterlint.operators.checks import Duplicate
from rosterlint.operators.joins import lookup_join, salted_join
from rosterlint.operators.scoring import Rule
from rosterlint.schema import EMPLOYEE_SCHEMA


def cross_field_conditions(audit_date: date) -> dict[str, Column]:
    """Return cross-field violation predicates by name; null where a required value is missing."""
    birth_date = F.col("date_of_birth")
    join_date = F.col("join_date")
    expiry = F.col("contract_expiry")
    return {
        "age_mismatch": (
            F.abs(
                F.col("age").cast("long") - age_in_years(birth_date, F.lit(audit_date))
            )
            > 1
        ),
        "hired_underage": age_in_years(birth_date, join_date) < LEGAL_AGE,
        "expiry_before_join": expiry < join_date,
        "inactive_without_expiry": (F.col("employment_status") == "Inactive")
        & expiry.isNull(),
    }


def cross_field_violations(
    employees: DataFrame, roles: DataFrame, audit_date: date
) -> DataFrame:
    """Return one row per cross-field violation, including department/role pairs not in `roles`."""
    join_keys = ["department", "job_role"]
    allowed_roles = roles.select(*join_keys, F.lit(True).alias("allowed")).distinct()
    is_invalid_role = F.expr("department <> '' AND job_role <> '' AND allowed IS NULL")
    violations = true_labels(
        {
            **cross_field_conditions(audit_date),
            "role_not_in_department": is_invalid_role,
        }
    )
    joined = lookup_join(employees, allowed_roles, join_keys)
    exploded = joined.select(
        "employee_id", F.explode(F.array(*violations)).alias("violation")
    )
    return exploded.filter(F.isnotnull("violation"))


def reconcile(records: DataFrame, employees: DataFrame) -> DataFrame:
    """Reconcile office records with employees, reporting status and differences for every id.

    Each record is compared with its employee row and reduced to a bitmask of differing fields.
    Bitmasks are partially aggregated before the final shuffle, however many records share an id.
    """
    fields = [field for field in EMPLOYEE_SCHEMA if field.name != "employee_id"]
    stored = employees.selectExpr(
        "employee_id", *[f"{field.name} AS stored_{field.name}" for field in fields]
    )
    diff_mask = pack_bits(map(_field_mismatch_sql, fields))
    joined = salted_join(
        records.filter("employee_id IS NOT NULL"), stored, ["employee_id"]
    )
    combined = joined.selectExpr(
        "employee_id", "true AS is_record", f"{diff_mask} AS bits"
    ).union(employees.selectExpr("employee_id", "false", "0"))
    per_id = combined.groupBy("employee_id").agg(
        F.expr("count_if(is_record) AS record_count"),
        F.expr("bool_and(is_record) AS only_records"),
        F.expr("bit_or(bits) AS bits"),
    )
    differences = unpack_bits("bits", [field.name for field in fields])
    labels = ", ".join(
        f"if({differs}, '{name}', NULL)" for name, differs in differences.items()
    )
    return per_id.selectExpr(
        "employee_id",
        """CASE WHEN only_records THEN 'only_records' WHEN record_count = 0 THEN 'only_employees'
                WHEN bits = 0 THEN 'same' ELSE 'different' END AS status""",
        "record_count",
        f"if(only_records, '', concat_ws(', ', {labels})) AS differing_fields",
    )


def _field_mismatch_sql(field: StructField) -> str:
    """Return null-safe SQL testing if a field differs from its stored value; '' counts as null."""
    if isinstance(field.dataType, StringType):
        return f"coalesce({field.name}, '') <> coalesce(stored_{field.name}, '')"
    return f"{field.name} IS DISTINCT FROM stored_{field.name}"


def rule_disagreements(employees: DataFrame) -> DataFrame:
    """Return employees for whom a scoring flag and the corresponding listing disagree."""
    scoring_rules = STANDARD_RULES.only(
        "invalid_email", "duplicate_email", "salary_outlier"
    )
    rules = scoring_rules.plus(Rule("shared_in_any_case", 0, Duplicate("lower_email")))
    flagged = rules.flag(employees.withColumn("lower_email", F.lower("email")))
    moments = compute_salary_moments(employees)
    checks_by_topic = {
        "email_format": ("invalid_email", has_malformed_email()),
        "email_duplicate": ("duplicate_email", F.col("shared_in_any_case")),
        "salary_zscore": (
            "salary_outlier",
            (F.col("salary") > 0) & (z_score(moments) > Z_SCORE_LIMIT),
        ),
        "salary_multiple": ("salary_outlier", above_mean_multiple(moments)),
    }
    result_structs = [
        F.struct(
            F.lit(topic).alias("topic"),
            F.col(flag).alias("flagged"),
            F.coalesce(is_listed, F.lit(False)).alias("listed"),
        )
        for topic, (flag, is_listed) in checks_by_topic.items()
    ]
    compared = flagged.select(
        "employee_id", F.inline(F.array(*result_structs)), "email", "salary"
    )
    return compared.filter("flagged <> listed")
