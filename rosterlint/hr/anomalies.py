"""Unsupervised anomaly detection for employee records."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.functions.values import blank_to_null, age_in_years
from rosterlint.hr.checks import audit
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint
from rosterlint.operators.ranking import balanced_sort
from rosterlint.operators.rarity import Signal, with_surprisal

# Surprisal up to this many bits is normal variation (e.g. a small department) and is not scored.
_BASELINE_BITS = 4
_DISPLAY_COLUMNS = (
    "employee_id",
    "full_name",
    "department",
    "job_role",
    "age",
    "salary",
    "risk_level",
)


def _build_signals(audit_date: date) -> dict[str, Signal]:
    """Build the anomaly signals, excluding missing values as the standard checks report those."""
    birth_date = F.col("date_of_birth")
    join_date = F.col("join_date")
    expiry = F.col("contract_expiry")
    years_to_expiry = F.datediff(expiry, F.lit(audit_date)) / 365
    contract_bucket = F.when(expiry < join_date, F.lit(-1)).otherwise(
        F.floor(F.abs(years_to_expiry) / 10)
    )
    email = F.col("email")

    def format_mask(col_name: str) -> Column:
        return F.mask(blank_to_null(col_name), F.lit("A"), F.lit("a"), F.lit("9"))

    return {
        "salary_for_role": Signal(F.floor(F.log2("salary")), ("job_role",)),
        "role_for_department": Signal(blank_to_null("job_role"), ("department",)),
        "department_for_role": Signal(blank_to_null("department"), ("job_role",)),
        "age_for_birth_date": Signal(
            F.col("age").cast("long") - age_in_years(birth_date, F.lit(audit_date))
        ),
        "age_at_hire": Signal(F.floor(age_in_years(birth_date, join_date) / 6)),
        "contract_term": Signal(contract_bucket),
        "status_spelling": Signal(blank_to_null("employment_status")),
        "name_length": Signal(F.floor(F.log(4.0, F.length("full_name") + 1))),
        "email_domain": Signal(
            F.when(email.contains("@"), F.substring_index(email, "@", -1))
        ),
        "id_format": Signal(format_mask("employee_id")),
        "manager_id_format": Signal(format_mask("manager_id")),
        "phone_format": Signal(format_mask("phone")),
        "tax_id_format": Signal(format_mask("pan_number")),
    }


def anomaly_scores(records: DataFrame, audit_date: date) -> DataFrame:
    """Return all records with `anomaly_score` (in bits) and `anomaly_rank`, highest score first.

    `reasons` lists the contributing signals, strongest first. Tied scores share a rank. The
    standard `risk_level` is included for comparison: a CLEAN anomaly is one the checks miss.
    """
    signals = _build_signals(audit_date)
    score_sql = " + ".join(
        f"greatest({name} - {_BASELINE_BITS}, 0)" for name in signals
    )
    signal_structs = ", ".join(
        f"struct({name} AS bits, '{name}' AS name)" for name in signals
    )
    contributors = (
        f"filter(array({signal_structs}), signal -> signal.bits > {_BASELINE_BITS})"
    )
    reasons_sql = f"if(anomaly_score > 0, array_join(sort_array({contributors}, false).name, ', '), '')"
    scored = checkpoint(
        with_surprisal(audit(records), signals, among=records)
        .withColumn("anomaly_score", F.expr(f"round({score_sql}, 2)"))
        .selectExpr(*_DISPLAY_COLUMNS, "anomaly_score", f"{reasons_sql} AS reasons")
    )

    # Scores are rounded sums of logarithms, so the global window has a few thousand rows at most.
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("anomaly_score")))
    rank = (cumulative_count - F.col("count") + 1).alias("anomaly_rank")
    ranks = scored.groupBy("anomaly_score").count().select("anomaly_score", rank)
    ranked = lookup_join(scored, ranks, ["anomaly_score"], "inner")
    return balanced_sort(ranked.select("anomaly_rank", *scored.columns), "anomaly_rank")
