"""The eleven standard data-quality checks for employee records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.checks import Below, Duplicate, Mismatch, Missing, Outlier
from rosterlint.operators.scoring import (
    CLEAN,
    HIGH,
    LOW,
    MEDIUM,
    Rule,
    RuleSet,
    score_by_weighting,
)
from rosterlint.sources.tables import collect_config_rows

LEGAL_AGE = 18

# Email format accepted for scoring: Unicode letters, no subdomain and at most one trailing
# newline. Whitespace-only values also pass.
SCORING_EMAIL_PATTERN = (
    r"[\p{L}\p{N}_.+-]++@[\p{L}\p{N}_-]++\.[A-Za-z]{2,}\n?|\p{IsWhite_Space}+"
)

# Flag names and weights, in output column order.
STANDARD_RULES = RuleSet(
    (
        Rule("missing_email", 1, Missing("email")),
        Rule(
            "invalid_email",
            2,
            Mismatch("email", SCORING_EMAIL_PATTERN, missing_fails=True),
        ),
        Rule("missing_salary", 3, Missing("salary")),
        Rule("negative_salary", 4, Below("salary", 0)),
        Rule("missing_dept", 2, Missing("department")),
        Rule("underage_risk", 5, Below("age", LEGAL_AGE)),
        Rule("missing_dob", 1, Missing("date_of_birth")),
        Rule("missing_phone", 1, Missing("phone")),
        Rule("missing_pan", 1, Missing("pan_number")),
        Rule("duplicate_email", 2, Duplicate("email")),
        Rule("salary_outlier", 2, Outlier("salary", deviations=3)),
    )
)
ROW_RULES = STANDARD_RULES.row_local()
TABLE_RULES = STANDARD_RULES.table_wide()
FLAGS = STANDARD_RULES.names
TABLE_RULE_COLUMNS = tuple(rule.check.column for rule in TABLE_RULES.rules)

# Label -> flag for the issues shown in summary listings, in display order.
_MAIN_ISSUES = {
    "UNDERAGE": "underage_risk",
    "NEG SALARY": "negative_salary",
    "NO DEPT": "missing_dept",
    "BAD EMAIL": "invalid_email",
    "NO PAN": "missing_pan",
}

LEVEL_COLUMNS = {
    CLEAN: "clean_records",
    LOW: "low_risk",
    MEDIUM: "medium_risk",
    HIGH: "high_risk",
}


def audit(records: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add the standard flags, `risk_score`, `risk_level` and `total_issues` to each record.

    Two flags compare a record against the whole table. To audit a subset, pass the full table
    as `among`.
    """
    return STANDARD_RULES.audit(records, among=among)


def complete_audit(
    row_checked: DataFrame, among: DataFrame | None = None, reused: bool = False
) -> DataFrame:
    """Apply the table-wide rules and scoring to records that already have the `ROW_RULES` flags."""
    return STANDARD_RULES.score(
        TABLE_RULES.flag(row_checked, among=among, reused=reused)
    )


def audit_high_risk(records: DataFrame) -> DataFrame:
    """Return the HIGH rows of `audit`, pruning records that cannot reach HIGH before any join."""
    min_row_score = STANDARD_RULES.bands.high - sum(TABLE_RULES.weights.values())
    candidates = ROW_RULES.audit(records).filter(f"risk_score >= {min_row_score}")
    return complete_audit(candidates, among=records).filter(at_level(HIGH))


def audit_clean(records: DataFrame) -> DataFrame:
    """Return the CLEAN rows of `audit`, filtering per flag so ten predicates precede the join."""
    passes_all = " AND ".join(f"NOT {flag}" for flag in FLAGS)
    clean = STANDARD_RULES.flag(records).filter(passes_all)
    return STANDARD_RULES.score(clean.withColumns(dict.fromkeys(FLAGS, F.lit(False))))


def at_level(level: str) -> Column:
    return F.expr(f"risk_level = '{level}'")


def level_counts(*levels: str) -> list[Column]:
    """Return a count aggregate per risk level (all by default), aliased using `LEVEL_COLUMNS`."""
    return [
        F.expr(f"count_if(risk_level = '{level}') AS {LEVEL_COLUMNS[level]}")
        for level in levels or LEVEL_COLUMNS
    ]


def issues_detail() -> Column:
    """Return a record's main issue labels as a comma-separated string, empty if there are none."""
    labels = ", ".join(
        f"if({flag}, '{label}', NULL)" for label, flag in _MAIN_ISSUES.items()
    )
    return F.expr(f"concat_ws(', ', {labels}) AS issues_detail")


def policy_scores(audited: DataFrame, policies: DataFrame) -> DataFrame:
    """Score every record under each policy, defined by `(policy_name, check_name, weight)` rows.

    Weights for unknown flags are ignored, and flags without a weight are not counted.
    """
    weights_by_policy: dict[str, dict[str, int]] = {}
    for row in collect_config_rows(policies):
        weights = weights_by_policy.setdefault(row.policy_name, {})
        if row.check_name in FLAGS:
            weights[row.check_name] = row.weight
    flagged = audited.select(
        "employee_id", *FLAGS, F.col("risk_level").alias("standard_level")
    )
    return score_by_weighting(flagged, weights_by_policy, "policy_name").select(
        "policy_name",
        "employee_id",
        "risk_score",
        "risk_level",
        "total_issues",
        "standard_level",
    )
