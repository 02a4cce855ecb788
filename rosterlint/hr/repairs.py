"""Suggest repairs for records with data quality issues. Stored records are never modified."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.values import anchor_pattern, age_in_years, true_labels
from rosterlint.hr.checks import LEGAL_AGE, audit
from rosterlint.hr.consistency import cross_field_conditions
from rosterlint.hr.listings import LISTING_EMAIL_PATTERN
from rosterlint.hr.salary_model import with_expected_salary
from rosterlint.operators.bloom import apply_where, build_bloom_predicate
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, checkpoint_summary, materialize
from rosterlint.operators.scoring import SCORE_COLUMNS
from rosterlint.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA

# Low-cardinality fields, where a difference in case or whitespace is a data entry error.
CATEGORY_FIELDS = ("gender", "department", "job_role", "employment_status")

_PERSONAL_FIELDS = ("email", "pan_number")
_REPAIRABLE_FIELDS = sorted(
    (*CATEGORY_FIELDS, *_PERSONAL_FIELDS, "age", "salary"), key=EMPLOYEE_COLUMNS.index
)
_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TAX_ID_PATTERN = "[A-Z]{5}[0-9]{4}[A-Z]"
# A derived age outside this range means the birth date is itself a placeholder or a typo.
_PLAUSIBLE_AGE_RANGE = (10, 100)
# Common salary entry errors and the factor that corrects each.
_SALARY_CORRECTION_FACTORS = {
    "wrong_sign": -1,
    "extra_zero": 0.1,
    "two_extra_zeros": 0.01,
    "monthly_pay": 12,
}
# A corrected salary must be within this factor of the expected salary.
_SALARY_TOLERANCE = 1.5


def spelling_variants(
    records: DataFrame, fields: Sequence[str] = CATEGORY_FIELDS
) -> DataFrame:
    """Find each `spelling` that differs from its `usual_spelling` only in case or whitespace.

    The usual spelling is the most frequent one. Reports compare strings exactly, so each variant
    appears in them as a separate group.
    """
    values = records.unpivot([], list(fields), "field_name", "spelling")
    counts = values.groupBy("field_name", "spelling").agg(
        F.count("*").alias("record_count")
    )
    single_spaced = F.trim(F.regexp_replace("spelling", f"{_WHITESPACE_PATTERN}+", " "))
    normalized = counts.withColumn("folded", F.lower(single_spaced))
    spellings = checkpoint_summary(normalized.filter("folded <> ''"))
    most_frequent = F.expr(
        "min_by(spelling, struct(-record_count, spelling)) AS usual_spelling"
    )
    canonical = spellings.groupBy("field_name", "folded").agg(
        most_frequent, F.count("*").alias("ways")
    )
    joined = lookup_join(
        spellings, canonical.filter("ways > 1"), ["field_name", "folded"], "inner"
    )
    variants = joined.filter("spelling <> usual_spelling")
    return variants.select("field_name", "spelling", "usual_spelling", "record_count")


def repair_suggestions(employees: DataFrame, audit_date: date) -> DataFrame:
    """Return one row per value with a likely correction inferred from the data, and the `reason`.

    `needs_review` is set where an incorrect suggestion would do harm: it changes a salary, clears
    the underage flag, or duplicates another employee's existing or suggested email or tax id.
    """
    variants = materialize(spelling_variants(employees))
    enriched = with_expected_salary(employees)
    for field in CATEGORY_FIELDS:
        spelling = F.when(F.col("field_name") == field, F.col("spelling")).alias(field)
        spelling_lookup = variants.select(
            spelling, F.col("usual_spelling").alias(f"usual_{field}")
        )
        enriched = lookup_join(enriched, spelling_lookup, [field], keys_like=employees)

    repair_rules = [
        *[
            (field, "usual_spelling", F.col(f"usual_{field}"))
            for field in CATEGORY_FIELDS
        ],
        (
            "email",
            "case_or_spacing",
            _normalize_field("email", F.lower, LISTING_EMAIL_PATTERN),
        ),
        (
            "pan_number",
            "case_or_spacing",
            _normalize_field("pan_number", F.upper, _TAX_ID_PATTERN),
        ),
        ("age", "from_birth_date", _age_from_birth_date(audit_date)),
        *[
            ("salary", reason, _rescale_salary(factor))
            for reason, factor in _SALARY_CORRECTION_FACTORS.items()
        ],
    ]
    suggestion_structs = [
        F.struct(
            F.expr(f"'{field}' AS field_name"),
            F.expr(f"string({field}) AS field_value"),
            value.cast("string").alias("suggested_value"),
            F.expr(f"'{reason}' AS reason"),
        )
        for field, reason, value in repair_rules
    ]
    exploded = enriched.select("employee_id", F.inline(F.array(*suggestion_structs)))
    suggestions = exploded.filter(
        "suggested_value <> '' AND suggested_value IS DISTINCT FROM field_value"
    )
    clears_underage = f"""field_name = 'age' AND try_cast(field_value AS int) < {LEGAL_AGE}
                          AND try_cast(suggested_value AS int) >= {LEGAL_AGE}"""
    return _flag_collisions(checkpoint(suggestions), employees).selectExpr(
        *exploded.columns,
        f"(collides OR field_name = 'salary' OR {clears_underage}) IS TRUE AS needs_review",
    )


def apply_repairs(employees: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Apply the suggested values and list each employee's `repaired_fields` in schema order."""
    pivot_exprs = [
        F.expr(f"max(if(field_name = '{name}', suggested_value, NULL)) AS new_{name}")
        for name in _REPAIRABLE_FIELDS
    ]
    joined = lookup_join(
        employees, suggestions.groupBy("employee_id").agg(*pivot_exprs), ["employee_id"]
    )
    repaired_columns = {
        name: F.coalesce(
            F.col(f"new_{name}").cast(EMPLOYEE_SCHEMA[name].dataType), name
        )
        for name in _REPAIRABLE_FIELDS
    }
    changed_fields = true_labels(
        {name: F.isnotnull(f"new_{name}") for name in _REPAIRABLE_FIELDS}
    )
    return joined.withColumns(repaired_columns).select(
        *employees.columns, F.concat_ws(", ", *changed_fields).alias("repaired_fields")
    )


def best_record_per_id(records: DataFrame) -> DataFrame:
    """Return the record with the lowest risk score for each id, with the id's `record_count`.

    This makes the id a unique key across the offices' records. Ties are broken by column values,
    so the result does not depend on row order. Only potentially duplicate ids are shuffled.
    """

    def select_lowest_risk(candidates: DataFrame) -> DataFrame:
        tiebreakers = ", ".join(
            column for column in EMPLOYEE_COLUMNS if column != "employee_id"
        )
        lowest_risk = F.expr(
            f"min(struct({', '.join(SCORE_COLUMNS)}, {tiebreakers})) AS best"
        )
        per_id = candidates.groupBy("employee_id").agg(
            lowest_risk, F.count("*").alias("rivals")
        )
        return per_id.select("employee_id", "best.*", "rivals")

    has_id = "employee_id <> ''"
    columns = (*EMPLOYEE_COLUMNS, *SCORE_COLUMNS)
    duplicate_ids = materialize(
        records.filter(has_id).groupBy("employee_id").count().filter("count > 1")
    )
    audited = audit(records).filter(has_id).selectExpr(*columns)
    deduplicated = apply_where(
        audited,
        build_bloom_predicate(duplicate_ids, ["employee_id"]),
        select_lowest_risk,
    )
    return deduplicated.selectExpr(*columns, "coalesce(rivals, 1) AS record_count")


def _flag_collisions(suggestions: DataFrame, employees: DataFrame) -> DataFrame:
    """Set `collides` on suggestions that would create a duplicate email or tax id."""
    join_keys = ["field_name", "suggested_value"]
    suggested = suggestions.filter(F.col("field_name").isin(*_PERSONAL_FIELDS)).select(
        *join_keys
    )
    existing = employees.unpivot([], list(_PERSONAL_FIELDS), *join_keys)
    grouped = (
        lookup_join(existing, suggested.distinct(), join_keys, "left_semi")
        .union(suggested)
        .groupBy(*join_keys)
    )
    collisions = grouped.agg(F.expr("count(*) > 1 AS collides")).filter("collides")
    return lookup_join(suggestions, collisions, join_keys)


def _normalize_field(
    field: str, convert_case: Callable[[str], Column], pattern: str
) -> Column:
    """Return the trimmed, case-normalized value if it matches `pattern`, else an empty string."""
    return F.regexp_extract(
        convert_case(field),
        anchor_pattern(
            rf"{_WHITESPACE_PATTERN}*({pattern})(?<!\n){_WHITESPACE_PATTERN}*"
        ),
        1,
    )


def _age_from_birth_date(audit_date: date) -> Column:
    age = age_in_years(F.col("date_of_birth"), F.lit(audit_date))
    needs_repair = F.isnull("age") | cross_field_conditions(audit_date)["age_mismatch"]
    return F.when(needs_repair & age.between(*_PLAUSIBLE_AGE_RANGE), age)


def _rescale_salary(factor: float) -> Column:
    corrected = F.expr(f"try_cast(salary * {factor} AS decimal(12,2))")
    ratio = F.expr(f"double(salary) * {factor} / expected_salary")
    return F.when(ratio.between(1 / _SALARY_TOLERANCE, _SALARY_TOLERANCE), corrected)
