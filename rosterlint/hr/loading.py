"""Validate export lines before they are loaded into the employee table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.operators.bloom import apply_where, build_bloom_predicate
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import materialize, stage
from rosterlint.schema import EMPLOYEE_COLUMNS, LINE_COLUMNS
from rosterlint.sources.export import EMPLOYEE_EXPORT, ExportFormat

# Line-level reject reasons and their SQL conditions, in evaluation order.
_FAULTS = {
    "malformed": "malformed",
    "null_key": "employee_id IS NULL",
    "null_name": "full_name IS NULL",
    "bad_type": "mistyped",
}
_REPEATED_KEY = "repeated_key"
_KEY = ["employee_id"]


@dataclass(frozen=True)
class ValidationResult:
    """The `accepted` rows (one typed row per employee) and the `rejected` lines with reasons."""

    accepted: DataFrame
    rejected: DataFrame


def validate_lines(
    lines: DataFrame, export_format: ExportFormat = EMPLOYEE_EXPORT
) -> ValidationResult:
    """Enforce the primary key, the required name and the column types.

    Valid lines are deduplicated by id: the first is accepted and the rest reference it in
    `kept_line_id`. Issues that violate no constraint, such as a negative salary, are left for
    the audit.

    Each line is parsed once, and only lines with a potentially duplicate id are shuffled.
    """
    validated = _parse_with_reject_reason(
        lines, export_format, (*LINE_COLUMNS, *EMPLOYEE_COLUMNS)
    )
    return ValidationResult(
        validated.filter("reason IS NULL").selectExpr(*EMPLOYEE_COLUMNS),
        validated.filter("reason IS NOT NULL").selectExpr(
            *LINE_COLUMNS, "reason", "kept_line_id"
        ),
    )


def file_quality(
    lines: DataFrame, export_format: ExportFormat = EMPLOYEE_EXPORT
) -> DataFrame:
    """Count each file's data lines, lines accepted by `validate_lines`, and rejects by reason."""
    reject_counts = [
        F.expr(f"count_if(reason = '{reason}') AS {reason}")
        for reason in (*_FAULTS, _REPEATED_KEY)
    ]
    return (
        _parse_with_reject_reason(lines, export_format, ("line_id", "file_name", *_KEY))
        .groupBy("file_name")
        .agg(
            F.expr("count(*) AS data_lines"),
            F.expr("count_if(reason IS NULL) AS accepted"),
            *reject_counts,
            F.expr("count(reason) / count(*) AS rejected_share"),
        )
    )


def _parse_with_reject_reason(
    lines: DataFrame, export_format: ExportFormat, columns: Sequence[str]
) -> DataFrame:
    """Parse each data line and return `columns` with a reject `reason`, null if accepted."""
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in _FAULTS.items()
    )
    parsed = stage(
        export_format.scan(lines).selectExpr(*columns, f"CASE {cases} END AS fault")
    )
    valid_by_key = parsed.filter("fault IS NULL").groupBy(*_KEY)
    key_stats = valid_by_key.agg(
        F.expr("min(line_id) AS first_line"), F.expr("count(*) AS claims")
    )
    duplicate_keys = materialize(key_stats.filter("claims > 1").drop("claims"))
    if duplicate_keys.fits_in_memory():
        joined = lookup_join(parsed, duplicate_keys, _KEY)
    else:
        maybe_duplicate = F.isnull("fault") & build_bloom_predicate(
            duplicate_keys, _KEY
        )
        joined = apply_where(
            parsed,
            maybe_duplicate,
            lambda df: stage(lookup_join(df, duplicate_keys, _KEY)),
        )
    is_duplicate = "fault IS NULL AND line_id <> first_line"
    return joined.selectExpr(
        *columns,
        f"if({is_duplicate}, '{_REPEATED_KEY}', fault) AS reason",
        f"if({is_duplicate}, first_line, NULL) AS kept_line_id",
    )
