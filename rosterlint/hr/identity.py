"""Detect potential duplicate employees by shared emails, shared tax ids and similar names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.concurrency import run_concurrently
from rosterlint.functions.values import blank_to_null
from rosterlint.operators.components import connected_components, relabel
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, checkpoint, materialize
from rosterlint.operators.member_lists import list_members, list_members_in_parts
from rosterlint.operators.ranking import balanced_sort
from rosterlint.operators.similarity import similar_pairs


def _normalize_emails(employees: DataFrame) -> DataFrame:
    """Lowercase non-empty emails. Unlike the `duplicate_email` flag, the listings ignore case."""
    with_email = employees.filter(F.col("email") != "")
    return with_email.select(F.lower("email").alias("email"), "employee_id")


def duplicate_email_counts(employees: DataFrame) -> DataFrame:
    """Return each duplicate email, lowercased, with its employee count."""
    counts = (
        _normalize_emails(employees)
        .groupBy("email")
        .agg(F.count("*").alias("dup_count"))
    )
    return counts.filter(F.col("dup_count") > 1)


def duplicate_email_holders(employees: DataFrame) -> DataFrame:
    """Return one row per employee with a duplicate email.

    Unlike a list of ids, this scales to groups of any size.
    """
    return lookup_join(
        _normalize_emails(employees),
        duplicate_email_counts(employees),
        ["email"],
        "inner",
    )


def duplicate_email_groups(employees: DataFrame) -> DataFrame:
    """Return one row per duplicate email with comma-separated employee ids, largest group first.

    Lists are never truncated, so one that exceeds the 2 GB limit raises an error. Use
    `duplicate_email_parts` for such tables.
    """
    groups = list_members(_normalize_emails(employees), "email", "employee_id", ", ")
    ordered = balanced_sort(groups, F.desc("size"), "email")
    return ordered.toDF("email", "duplicate_count", "affected_employees")


def duplicate_email_parts(employees: DataFrame, ids_per_part: int = 1000) -> DataFrame:
    """Return the `duplicate_email_groups` lists in numbered parts, to support any group size."""
    emails = _normalize_emails(employees)
    parts = list_members_in_parts(emails, "email", "employee_id", ", ", ids_per_part)
    return parts.toDF("email", "duplicate_count", "part", "affected_employees")


def near_duplicates(employees: DataFrame) -> DataFrame:
    """Return all employee pairs with the same birth date and names within edit distance 2."""
    names = employees.select(
        F.col("employee_id").alias("id"),
        F.col("date_of_birth").alias("group"),
        F.lower(F.trim("full_name")).alias("text"),
    )
    pairs = similar_pairs(names.filter(F.isnotnull("group") & (F.col("text") != "")))
    return pairs.toDF(
        "employee_id_a", "employee_id_b", "date_of_birth", "edit_distance"
    )


def identity_clusters(employees: DataFrame) -> DataFrame:
    """Return employees linked by shared emails or tax ids, with their cluster's lowest id and size.

    Employees who share a value are linked to the lowest id among them (the hub), which avoids
    generating all pairs. Connected components runs on a graph of hubs only, with an edge for each
    employee who has two hubs.
    """
    match_keys = employees.select(
        "employee_id",
        F.when(F.col("email").contains("@"), F.lower("email")).alias("email"),
        F.lower(blank_to_null("pan_number")).alias("pan_number"),
    )
    hubs = run_concurrently(
        employees.sparkSession,
        {
            "email": lambda: _find_shared_value_hubs(match_keys, "email", "a"),
            "pan_number": lambda: _find_shared_value_hubs(
                match_keys, "pan_number", "b"
            ),
        },
    )
    with_hubs = match_keys
    for column, hub_lookup in hubs.items():
        with_hubs = lookup_join(with_hubs, hub_lookup, [column], keys_like=match_keys)
    linked = with_hubs.select(
        "employee_id", "a", "b", F.coalesce("a", "b").alias("cluster_id")
    )
    linked = checkpoint(linked.filter(F.isnotnull("cluster_id")))

    members = relabel(
        linked, "cluster_id", connected_components(linked.select("a", "b"))
    )
    cluster_sizes = members.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    with_sizes = lookup_join(members, cluster_sizes, ["cluster_id"], "inner")
    return with_sizes.select("employee_id", "cluster_id", "cluster_size")


def _find_shared_value_hubs(
    match_keys: DataFrame, column: str, hub_column: str
) -> Materialized:
    grouped = match_keys.filter(F.isnotnull(column)).groupBy(column)
    hubs = grouped.agg(
        F.min("employee_id").alias(hub_column), F.count("*").alias("holders")
    )
    return materialize(hubs.filter("holders > 1").drop("holders"))
