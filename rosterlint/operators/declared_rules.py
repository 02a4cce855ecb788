"""Data quality rules configured in a table instead of in code.

A declaration has `rule_id`, `rule_set`, `rule_kind`, `field_name`, `match_pattern`, `threshold`
and `weight`. Invalid declarations are skipped and reported; they never fail the audit.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from rosterlint.functions.values import anchor_pattern
from rosterlint.operators.checks import Below, Duplicate, Mismatch, Missing, Outlier
from rosterlint.operators.scoring import Rule, RuleSet, score_by_weighting
from rosterlint.sources.tables import collect_config_rows

logger = logging.getLogger(__name__)

# Rule kind -> (check class, supported column type, required parameter).
_RULE_KINDS = {
    "missing": (Missing, DataType, None),
    "pattern": (Mismatch, StringType, "match_pattern"),
    "duplicate": (Duplicate, StringType, None),
    "below": (Below, NumericType, "threshold"),
    "outlier": (Outlier, NumericType, "threshold"),
}

_OUTCOME_TYPE = (
    "struct<rule_id: bigint, rule_set: string, rule_kind: string, field_name: string,"
    " skip_reason: string, failed_records: bigint>"
)


@dataclass(frozen=True)
class RuleDeclaration:
    """A row of the rule table, with either its parsed rule or the reason it was skipped."""

    row: Row
    rule: Rule | None
    skip_reason: str | None


def validate_rules(rules_df: DataFrame, schema: StructType) -> list[RuleDeclaration]:
    """Validate each declaration against the record schema, logging any that are skipped."""
    declarations = []
    for index, row in enumerate(collect_config_rows(rules_df)):
        if reason := _get_skip_reason(rules_df.sparkSession, row, schema):
            logger.warning(
                "Skipping rule %s of set %r: %s", row.rule_id, row.rule_set, reason
            )
            declarations.append(RuleDeclaration(row, None, reason))
            continue
        check_type, _, parameter = _RULE_KINDS[row.rule_kind]
        check = check_type(row.field_name, *([row[parameter]] if parameter else []))
        declarations.append(
            RuleDeclaration(row, Rule(f"_rule_{index}", row.weight, check), None)
        )
    return declarations


def audit_by_rule_set(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per record and `rule_set`, with its score, level and issue count."""
    declarations = validate_rules(rules_df, df.schema)
    weights_by_set = {declaration.row.rule_set: {} for declaration in declarations}
    for declaration in declarations:
        if rule := declaration.rule:
            weights_by_set[declaration.row.rule_set][rule.name] = rule.weight
    rules = _build_rule_set(declarations)
    return score_by_weighting(rules.flag(df), weights_by_set, "rule_set").drop(
        *rules.names
    )


def compute_rule_outcomes(df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return one row per declaration, with its skip reason or its failure count and rate."""
    declarations = validate_rules(rules_df, df.schema)
    outcomes = [
        F.struct(
            *[
                F.lit(decl.row[name])
                for name in ("rule_id", "rule_set", "rule_kind", "field_name")
            ],
            F.lit(decl.skip_reason),
            F.count_if(decl.rule.name) if decl.rule else F.lit(None),
        ).cast(_OUTCOME_TYPE)
        for decl in declarations
    ]
    flagged_df = _build_rule_set(declarations).flag(df)
    totals_df = flagged_df.agg(
        F.array(*outcomes).cast(f"array<{_OUTCOME_TYPE}>").alias("outcomes"),
        F.count("*").alias("records"),
    )
    per_rule_df = totals_df.select(F.inline("outcomes"), "records")
    failure_rate = F.try_divide("failed_records", "records")
    return per_rule_df.withColumn("failed_share", failure_rate).drop("records")


def _build_rule_set(declarations: list[RuleDeclaration]) -> RuleSet:
    return RuleSet(
        [declaration.rule for declaration in declarations if declaration.rule]
    )


def _get_skip_reason(spark: SparkSession, row: Row, schema: StructType) -> str | None:
    if row.rule_kind not in _RULE_KINDS:
        return "unknown_kind"
    if row.field_name not in schema.names:
        return "unknown_column"
    _, expected_type, parameter = _RULE_KINDS[row.rule_kind]
    if not isinstance(schema[row.field_name].dataType, expected_type):
        return "unsuitable_column"
    if parameter is None:
        return None
    value = row[parameter]
    if value is None:
        return "missing_parameter"
    is_valid = (
        _is_valid_java_regex(spark, value)
        if parameter == "match_pattern"
        else math.isfinite(value)
    )
    return None if is_valid else "invalid_parameter"


def _is_valid_java_regex(spark: SparkSession, pattern: str) -> bool:
    """Validate a regex on the JVM before any task uses it, as Java and Python syntax differ."""
    try:
        for regex in (pattern, anchor_pattern(pattern)):
            spark._jvm.java.util.regex.Pattern.compile(regex)
    except IllegalArgumentException:
        return False
    return True
