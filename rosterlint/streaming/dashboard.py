"""Incrementally maintain the department risk dashboard from the change feed, with all 11 checks.

The dashboard is derived from running totals per department and score. Each batch applies deltas for
the changed employees, and for any other employee whose email becomes or stops being a duplicate.

Every change also shifts the salary outlier limits, which can affect any employee's score. The job
therefore maintains a histogram by department, salary and score excluding the outlier check. Each
batch only appends its deltas and rereads the salaries between the old and new limits.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType
from pyspark.sql.streaming import StreamingQuery

from rosterlint.hr.checks import ROW_RULES, STANDARD_RULES, TABLE_RULES
from rosterlint.hr.results import aggregate_department_risk, with_weighted_metrics
from rosterlint.jobs.employee_table import EmployeeTable, MergeResult
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.moments import Limits, Moments, compute_moments
from rosterlint.schema import EMPLOYEE_SCHEMA, struct_of
from rosterlint.sources.layers import Version
from rosterlint.streaming.running import start_cdc_stream
from rosterlint.streaming.shared_emails import count_all_emails, recount_emails

_DUPLICATE = STANDARD_RULES["duplicate_email"]
_OUTLIER = STANDARD_RULES["salary_outlier"]

_HISTOGRAM_DIMENSIONS = {
    "department": StringType(),
    "salary": EMPLOYEE_SCHEMA["salary"].dataType,
    "risk_score": IntegerType(),
}
# The `risk_score` tracked per employee includes row-level checks only.
_TRACKED_SCHEMA = struct_of(
    employee_id=StringType(), email=StringType(), **_HISTOGRAM_DIMENSIONS
)
_HISTOGRAM_SCHEMA = struct_of(**_HISTOGRAM_DIMENSIONS, employees=LongType())
_TOTALS_SCHEMA = struct_of(
    department=StringType(),
    risk_score=IntegerType(),
    employees=LongType(),
    paid=LongType(),
    pay=DecimalType(22, 2),
)


def start_dashboard(
    employees: DataFrame, changes: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that republishes the dashboard after each batch of changes."""
    employees = ROW_RULES.audit(employees)
    changes = ROW_RULES.audit(changes)
    return start_cdc_stream(
        employees, changes, _TRACKED_SCHEMA, folder, every, _update_dashboard
    )


def read_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published risk metrics for each named department."""
    snapshot = EmployeeTable(spark, folder, _TRACKED_SCHEMA).snapshot()
    if snapshot.version.release is None:
        audited = TABLE_RULES.audit(
            snapshot.rows().withColumnRenamed("risk_score", "row_score")
        )
        scored = audited.withColumn("risk_score", F.expr("risk_score + row_score"))
        totals = with_weighted_metrics(scored, F.lit(1))
    else:
        totals = snapshot.version.read("sums", _TOTALS_SCHEMA)
    return aggregate_department_risk(
        totals.withColumn("risk_level", STANDARD_RULES.bands.level())
    )


def _update_dashboard(merge: MergeResult) -> None:
    before = merge.before.version
    after = merge.after.version
    if merge.winners is None:
        shared_emails = count_all_emails(merge).selectExpr("email", "true AS shared")
        entries = lookup_join(merge.after.rows(), shared_emails, ["email"]).withColumn(
            "employees", F.lit(1)
        )
        histogram = after.replace("histogram", _build_histogram(entries))
        moments = compute_moments(histogram, "salary", weight="employees")
        _publish_totals(
            after, moments, _compute_totals(histogram, _get_outlier_limits(moments))
        )
        return

    deltas = checkpoint(_build_histogram(_compute_deltas(merge)))
    after.add("histogram", deltas, _aggregate_histogram)
    count, total, squares, scale = before.notes["salaries"]
    old_moments = Moments(count, Fraction(total), Fraction(squares), scale)
    moments = old_moments + compute_moments(deltas, "salary", weight="employees")
    old_limits = _get_outlier_limits(old_moments)
    new_limits = _get_outlier_limits(moments)
    affected_bins = before.read("histogram", _HISTOGRAM_SCHEMA).filter(
        F.col("salary").between(*sorted((old_limits.low, new_limits.low)))
        | F.col("salary").between(*sorted((old_limits.high, new_limits.high)))
    )
    reclassified = _compute_totals(affected_bins, new_limits).union(
        _compute_totals(affected_bins, old_limits, sign=-1)
    )
    totals = (
        before.read("sums", _TOTALS_SCHEMA)
        .union(_compute_totals(deltas, new_limits))
        .union(reclassified)
    )
    _publish_totals(after, moments, totals)


def _compute_deltas(merge: MergeResult) -> DataFrame:
    """Return the before image (weight -1) and after image (weight +1) of each affected employee."""
    affected = merge.touched_rows()
    emails = recount_emails(merge, affected)
    toggled_emails = materialize(
        emails.filter("was_shared <> is_shared").select("email")
    )
    if toggled_emails.rows:
        holders = merge.after.rows_with(toggled_emails)
        changed_ids = merge.winners.select("employee_id")
        unchanged_holders = lookup_join(
            holders, changed_ids, ["employee_id"], "left_anti"
        )
        row_images = unchanged_holders.withColumn(
            "current", F.expr("explode(array(false, true))")
        )
        affected = affected.unionByName(row_images)
    return lookup_join(affected, emails, ["email"]).selectExpr(
        *_HISTOGRAM_DIMENSIONS,
        "if(current, is_shared, was_shared) AS shared",
        "if(current, 1, -1) AS employees",
    )


def _build_histogram(entries: DataFrame) -> DataFrame:
    score = F.expr(f"risk_score + if(shared, {_DUPLICATE.weight}, 0)")
    return _aggregate_histogram(entries.withColumn("risk_score", score))


def _aggregate_histogram(entries: DataFrame) -> DataFrame:
    """Sum employee counts per bin, sorting by salary so range filters can skip most of each file."""
    bins = entries.groupBy(*_HISTOGRAM_DIMENSIONS).agg(
        F.sum("employees").alias("employees")
    )
    return bins.filter("employees <> 0").sortWithinPartitions("salary")


def _get_outlier_limits(moments: Moments) -> Limits:
    return moments.limits(_OUTLIER.check.deviations)


def _compute_totals(histogram: DataFrame, limits: Limits, sign: int = 1) -> DataFrame:
    """Return each bin's contribution to the totals under the given salary limits."""
    is_outlier = _OUTLIER.check.outside(histogram.schema, limits)
    score = F.col("risk_score") + F.when(is_outlier, _OUTLIER.weight).otherwise(0)
    scored = histogram.withColumn("risk_score", score)
    return with_weighted_metrics(scored, sign * F.col("employees")).select(
        *_TOTALS_SCHEMA.names
    )


def _publish_totals(
    version: Version, moments: Moments, partial_totals: DataFrame
) -> None:
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in _TOTALS_SCHEMA[2:]
    ]
    totals = partial_totals.groupBy("department", "risk_score").agg(*agg_exprs)
    version.replace("sums", totals.filter("employees > 0"))
    exact_sums = map(str, (moments.total, moments.squares))
    version.notes["salaries"] = [moments.count, *exact_sums, moments.scale]
