"""Change data capture (CDC) feed. Each row is a full post-update employee record or a delete."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, materialize

# Last-write-wins ordering of an employee's changes, with `change_id` as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")
# Change metadata stored with the record, for comparison against changes that arrive later.
CHANGE_HEADER = (*CHANGE_ORDER, "change_kind")


def is_delete() -> Column:
    return F.expr("change_kind = 'delete'")


def latest_changes(
    changes: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the header and `columns` of the latest change for each employee and `per` period.

    Uses an aggregation instead of a window, so an employee with many changes is reduced to one
    row per input partition before the shuffle. This also removes duplicate deliveries.
    """
    keys = ("employee_id", *per)
    payload = ", ".join(
        column for column in (*CHANGE_HEADER, *columns) if column not in keys
    )
    # Structs compare field by field, and the header starts with the CHANGE_ORDER columns.
    latest_change = F.expr(f"max(struct({payload})) AS winner")
    return changes.groupBy(*keys).agg(latest_change).selectExpr(*keys, "winner.*")


def filter_newer_changes(
    changes: DataFrame, applied: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each employee's latest change if it is newer than all their headers in `applied`."""
    matching_applied = lookup_join(
        applied, get_changed_ids(changes), ["employee_id"], "left_semi"
    )
    order_key = f"struct({', '.join(CHANGE_ORDER)})"
    latest_applied = matching_applied.groupBy("employee_id").agg(
        F.expr(f"max({order_key}) AS applied")
    )
    joined = latest_changes(changes, columns).join(
        latest_applied, "employee_id", "left"
    )
    return joined.filter(f"applied IS NULL OR {order_key} > applied").drop("applied")


def get_upsert_rows(latest: DataFrame) -> DataFrame:
    """Return the records to upsert: the latest changes without deletes or header columns."""
    return latest.filter(~is_delete()).drop(*CHANGE_HEADER)


def get_changed_ids(changes: DataFrame) -> Materialized:
    """Materialize the changed employee ids so a small set can be broadcast to avoid a shuffle."""
    return materialize(changes.select("employee_id").distinct())


def apply_changes(employees: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the employee table or a projection of it. All changes must postdate it."""
    changed_ids = get_changed_ids(changes).broadcast_if_small()
    unchanged = employees.join(changed_ids, "employee_id", "left_anti")
    return unchanged.unionByName(
        get_upsert_rows(latest_changes(changes, employees.columns))
    )


def feed_health(changes: DataFrame) -> DataFrame:
    """Summarize change counts, duplicate deliveries and lateness by received date.

    A change is late if it arrives after its event date, which revises that date's metrics.
    The maximum delay shows how long a daily window must stay open for late data.
    """
    deduplicated = changes.groupBy("change_id", "changed_at", "received_at").count()
    return deduplicated.groupBy(F.expr("to_date(received_at) AS received_on")).agg(
        F.expr("count(*) AS changes"),
        F.expr("sum(count - 1) AS repeated_deliveries"),
        F.expr("count_if(datediff(received_at, changed_at) > 0) AS late_changes"),
        F.expr("max(datediff(received_at, changed_at)) AS max_days_late"),
    )
