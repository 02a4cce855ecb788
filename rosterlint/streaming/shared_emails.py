"""Incrementally track emails shared by multiple employees, using the change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from rosterlint.jobs.employee_table import EmployeeTable, MergeResult
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.schema import struct_of
from rosterlint.sources.layers import LAYER
from rosterlint.streaming.running import start_cdc_stream

_TRACKED_SCHEMA = struct_of(employee_id=StringType(), email=StringType())
_TABLE = "shared_emails"
_IS_SHARED = "holder_count > 1"
_SCHEMA = struct_of(
    email=StringType(), holder_count=LongType(), first_employee_id=StringType()
)


def start_shared_emails(
    employees: DataFrame, changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start tracking shared emails. After the first batch, only affected emails are recomputed."""
    return start_cdc_stream(
        employees, changes, _TRACKED_SCHEMA, folder, every, _update_shared_emails
    )


def read_shared_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shared email with its employee count and lowest employee ID."""
    snapshot = EmployeeTable(spark, folder, _TRACKED_SCHEMA).snapshot()
    if snapshot.version.release is None:
        return _count_by_email(snapshot.rows()).filter(_IS_SHARED)
    return _get_latest_per_email(snapshot.version.stacked(_TABLE, _SCHEMA)).filter(
        _IS_SHARED
    )


def count_all_emails(merge: MergeResult) -> DataFrame:
    """Recompute shared emails from the full table, then store and return them."""
    return merge.after.version.replace(
        _TABLE, _count_by_email(merge.after.rows()).filter(_IS_SHARED)
    )


def recount_emails(merge: MergeResult, affected_rows: DataFrame) -> DataFrame:
    """Update the counts and return `(email, was_shared, is_shared)` for each affected email.

    Counts for shared emails are updated from deltas. The employee table is queried only when a
    shared email loses its lowest employee ID, or a previously unshared email gains an employee.
    """
    by_employee = affected_rows.filter("email <> ''").groupBy("email", "employee_id")
    deltas = materialize(
        by_employee.agg(F.expr("sum(if(current, 1, -1)) AS step"))
        .groupBy("email")
        .agg(
            F.expr("sum(step) AS gain"),
            F.expr("min(if(step > 0, employee_id, NULL)) AS first_joiner"),
            F.expr("min(if(step < 0, employee_id, NULL)) AS first_leaver"),
        )
    )
    history = merge.before.version.stacked(_TABLE, _SCHEMA)
    prior_counts = _get_latest_per_email(
        lookup_join(history, deltas.select("email"), ["email"], "left_semi")
    )
    emails = checkpoint(
        deltas.frame.join(prior_counts.filter(_IS_SHARED), "email", "left").selectExpr(
            "email",
            "holder_count IS NOT NULL AS was_shared",
            "holder_count + gain AS holder_count",
            "least(first_employee_id, first_joiner) AS first_employee_id",
            """if(holder_count IS NULL, first_joiner IS NOT NULL,
                  first_leaver <=> first_employee_id) AS in_doubt""",
        )
    )
    to_recount = materialize(emails.filter("in_doubt").select("email", "was_shared"))
    emails = emails.filter("NOT in_doubt").drop("in_doubt")
    if to_recount.rows:
        recounted = _count_by_email(merge.after.rows_with(to_recount.select("email")))
        emails = checkpoint(
            emails.unionByName(to_recount.frame.join(recounted, "email", "left"))
        )
    updates = emails.filter(f"was_shared OR {_IS_SHARED}").select(*_SCHEMA.names)
    merge.after.version.add(_TABLE, updates, _get_latest_per_email)
    return emails.selectExpr(
        "email", "was_shared", f"({_IS_SHARED}) IS TRUE AS is_shared"
    )


def _update_shared_emails(merge: MergeResult) -> None:
    if merge.winners is None:
        count_all_emails(merge)
    else:
        recount_emails(merge, merge.touched_rows())


def _count_by_email(employees: DataFrame) -> DataFrame:
    return (
        employees.filter(F.col("email") != "")
        .groupBy("email")
        .agg(
            F.count("*").alias("holder_count"),
            F.min("employee_id").alias("first_employee_id"),
        )
    )


def _get_latest_per_email(stacked: DataFrame) -> DataFrame:
    """Return the latest row per email. A row with fewer than two holders acts as a tombstone."""
    latest = F.expr(
        f"max_by(struct(holder_count, first_employee_id), {LAYER}) AS latest"
    )
    return stacked.groupBy("email").agg(latest).select("email", "latest.*")
