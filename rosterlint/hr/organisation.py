"""Resolve reporting chains and roll up risk by manager."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.values import blank_to_null
from rosterlint.hr.checks import at_level, level_counts
from rosterlint.operators.hierarchy import (
    LOOPING,
    HierarchyTraversal,
    traverse_to_roots,
    drop_leaves,
)
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.scoring import HIGH


def _build_manager_edges(
    employees: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    return employees.select(
        F.col("employee_id").alias("node"),
        blank_to_null("manager_id").alias("parent"),
        *extra_columns,
    )


def manager_team_risk(audited: DataFrame, employees: DataFrame) -> DataFrame:
    """Aggregate risk over direct reports per manager id, including ids with no employee record."""
    teams = (
        audited.filter(F.col("manager_id") != "")
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("team_size"),
            *level_counts(HIGH),
            F.sum("total_issues").alias("total_issues"),
            F.avg("risk_score").alias("avg_risk_score"),
        )
    )
    with_managers = teams.join(
        employees.selectExpr(
            "employee_id",
            "full_name AS manager_name",
            "employment_status AS manager_status",
        ),
        F.col("manager_id") == F.col("employee_id"),
        "left",
    )
    manager_found = F.isnotnull("employee_id").alias("manager_found")
    return with_managers.select(
        "manager_id",
        manager_found,
        "manager_name",
        "manager_status",
        *teams.columns[1:],
    )


def reporting_chains(employees: DataFrame) -> DataFrame:
    """Classify where each reporting chain ends: at a root, at a broken link, in or below a cycle.

    Only managers are traversed. A leaf employee's chain is their manager's plus one edge.
    """
    edges = _build_manager_edges(employees)
    traversal = traverse_to_roots(drop_leaves(edges))
    cycle_members = materialize(
        traversal.cycle_members().selectExpr("node", "'in_cycle' AS place")
    )
    chains = traversal.extend_to(edges).join(
        cycle_members.broadcast_if_small(), "node", "left"
    )
    terminates = F.col("ending") != LOOPING
    outcome = F.when(terminates, F.col("ending")).otherwise(
        F.coalesce("place", F.lit("below_cycle"))
    )
    return chains.select(
        F.col("node").alias("employee_id"),
        outcome.alias("outcome"),
        F.when(terminates, F.col("last")).alias("last_employee_id"),
        F.when(terminates, F.col("depth")).cast("int").alias("depth"),
    )


def org_risk_rollup(audited: DataFrame) -> DataFrame:
    """Roll up risk totals over each manager's direct and indirect reports.

    Totals propagate upwards by pointer jumping. The transitive closure is never built, so a deep
    hierarchy costs no more per iteration than a flat one.
    """
    edges = checkpoint(
        _build_manager_edges(audited, "risk_score", at_level(HIGH).alias("high"))
    )
    traversal = traverse_to_roots(drop_leaves(edges))
    direct_totals = edges.groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("org_size"),
        F.count_if("high").alias("high_risk"),
        F.sum("risk_score").alias("total_risk_score"),
        F.max("risk_score").alias("max_risk_score"),
    )
    # Sums that propagate around a cycle may overflow; those totals are replaced below.
    sum_exprs = [
        F.try_sum(name).alias(name)
        for name in ("org_size", "high_risk", "total_risk_score")
    ]
    totals = traversal.push_up(
        direct_totals, [*sum_exprs, F.max("max_risk_score").alias("max_risk_score")]
    )

    cycle_members = materialize(traversal.cycle_members()).broadcast_if_small()
    acyclic_totals = totals.join(cycle_members, "node", "left_anti")
    all_totals = acyclic_totals.unionByName(
        _rollup_cycle_members(edges, traversal, cycle_members)
    )
    return all_totals.withColumnRenamed("node", "employee_id")


def _rollup_cycle_members(
    edges: DataFrame, traversal: HierarchyTraversal, cycle_members: DataFrame
) -> DataFrame:
    """Roll up risk for each cycle member over all other employees in or below the cycle."""
    cyclic_chains = traversal.finished.frame.filter(F.col("ending") == LOOPING)
    in_or_below_cycle = lookup_join(
        edges, cyclic_chains.selectExpr("node AS parent", "cycle"), ["parent"], "inner"
    )
    score_counts = in_or_below_cycle.groupBy("cycle", "risk_score").agg(
        F.count("*").alias("people"), F.count_if("high").alias("high_people")
    )
    # There are few distinct scores, and two copies of each suffice to find the max without a member.
    score_copies = F.expr("array_repeat(risk_score, int(least(people, 2)))")
    cycle_totals = score_counts.groupBy("cycle").agg(
        F.sum("people").alias("people"),
        F.sum("high_people").alias("high_people"),
        F.sum(F.col("people") * F.col("risk_score")).alias("score"),
        F.sort_array(F.flatten(F.collect_list(score_copies)), asc=False).alias(
            "scores"
        ),
    )
    multi_employee_totals = cycle_totals.filter("people > 1")
    cycle_edges = edges.join(cycle_members, "node")
    return lookup_join(
        cycle_edges, multi_employee_totals, ["cycle"], "inner", keys_like=cycle_members
    ).selectExpr(
        "node",
        "people - 1 AS org_size",
        "high_people - int(high) AS high_risk",
        "score - risk_score AS total_risk_score",
        "get(scores, int(scores[0] = risk_score)) AS max_risk_score",
    )
