"""Generate synthetic employees with known defects to test the audit without personal data."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlint.functions.draws import DeterministicRandom
from rosterlint.functions.quoting import quote_text

# Ranges and categories that synthetic values are sampled from.
_AGE_RANGE = (22, 58)
_AGES_AS_OF_YEAR = 2024
_SALARY_RANGE = (25_000, 150_000)
_JOIN_DATE_RANGE = (date(2015, 1, 1), date(2023, 12, 31))
_EXPIRY_DATE_RANGE = (date(2022, 1, 1), date(2025, 12, 31))
_GENDERS = ["Male", "Female", "Other"]
_STATUS_PERCENT = {"Active": 75, "Inactive": 15, "On Leave": 10}
_NUM_MANAGERS = 50
_MINOR_AGE_RANGE = (10, 17)
_EMAIL_PLACEHOLDER = "not_an_email"

_ROWS_PER_TASK = 5_000_000


@dataclass(frozen=True)
class DefectRates:
    """Per-defect thresholds: a defect is injected when the record's random draw is below its value.

    All defects except the tax id share one draw, so they cluster in the same records, as in real
    data. If two defects target one field, the blank takes precedence and the other applies to
    draws between the two thresholds.
    """

    blank_email: float = 0.05
    placeholder_email: float = 0.09
    blank_salary: float = 0.04
    negative_salary: float = 0.07
    blank_department: float = 0.06
    blank_phone: float = 0.03
    blank_birth_date: float = 0.03
    underage: float = 0.02
    blank_tax_id: float = 0.1


def format_synthetic_id(number: Column) -> Column:
    """Format an id as `EMP` plus at least 4 digits, or `X` plus base 36 if over 10 characters."""
    digits = F.lpad(number, F.greatest(F.length(number), F.lit(4)), F.lit("0"))
    base36_id = F.concat(F.lit("X"), F.conv(number, 10, 36))
    return F.when(number < 10_000_000, F.concat(F.lit("EMP"), digits)).otherwise(
        base36_id
    )


def synthesize_employees(
    spark: SparkSession, num_rows: int, seed: int, positions: Sequence[tuple[str, str]]
) -> DataFrame:
    """Generate valid employees numbered from 1, with `(department, role)` from `positions`."""
    if num_rows and not positions:
        raise ValueError(
            "Employees cannot be invented without a department and role to give them."
        )
    row_id = F.col("id")
    rng = DeterministicRandom(seed, row_id)

    def format_text(prefix: str, digits: Column, suffix: str = "") -> Column:
        return F.concat(F.lit(prefix), digits.cast("string"), F.lit(suffix))

    pairs = sorted({f"array({', '.join(map(quote_text, pair))})" for pair in positions})
    choices = F.expr(f"CAST(array({', '.join(pairs)}) AS array<array<string>>)")
    position = rng.element("position", choices)
    age = rng.whole("age", *_AGE_RANGE)
    birthday = (rng.whole("birth month", 1, 12), rng.whole("birth day", 1, 28))
    status = rng.weighted("status", _STATUS_PERCENT)
    columns = {
        "employee_id": format_synthetic_id(row_id),
        "full_name": format_text("Employee_", row_id),
        "age": age,
        "date_of_birth": F.make_date(_AGES_AS_OF_YEAR - age, *birthday),
        "gender": rng.element("gender", F.lit(_GENDERS)),
        "email": format_text("emp", row_id, "@example.com"),
        "phone": format_text("98", rng.whole("phone", 10**7, 10**8 - 1)),
        "department": position[0],
        "job_role": position[1],
        "join_date": rng.day("joined", *_JOIN_DATE_RANGE),
        "salary": rng.whole("salary", *_SALARY_RANGE).cast("decimal(12,2)"),
        "employment_status": status,
        "manager_id": F.when(
            row_id > _NUM_MANAGERS,
            format_synthetic_id(rng.whole("manager", 1, _NUM_MANAGERS)),
        ),
        "pan_number": format_text("ABCDE", rng.whole("tax id", 1000, 9999), "F"),
        "contract_expiry": F.when(
            status == "Inactive", rng.day("expiry", *_EXPIRY_DATE_RANGE)
        ),
    }
    num_partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // _ROWS_PER_TASK
    )
    return (
        spark.range(1, num_rows + 1, numPartitions=num_partitions)
        .withColumns(columns)
        .drop("id")
    )


def inject_defects(
    employees: DataFrame, seed: int, rates: DefectRates = DefectRates()
) -> DataFrame:
    """Inject defects into some records and add the `draw` and `pan_draw` that determine them."""
    rng = DeterministicRandom(seed, F.col("employee_id"))
    with_draws = employees.withColumns(
        {"draw": rng.fraction("defects"), "pan_draw": rng.fraction("tax id defect")}
    )
    # (rate, replacement) pairs for each field, in order of precedence.
    defects = {
        "email": [
            (rates.blank_email, ""),
            (rates.placeholder_email, _EMAIL_PLACEHOLDER),
        ],
        "salary": [
            (rates.blank_salary, None),
            (rates.negative_salary, -F.abs("salary")),
        ],
        "department": [(rates.blank_department, "")],
        "phone": [(rates.blank_phone, "")],
        "date_of_birth": [(rates.blank_birth_date, None)],
        "age": [(rates.underage, rng.whole("minor age", *_MINOR_AGE_RANGE))],
        "pan_number": [(rates.blank_tax_id, "")],
    }

    def apply_defects(field: str) -> Column:
        draw = F.col("pan_draw" if field == "pan_number" else "draw")
        value = F.col(field)
        for rate, replacement in reversed(defects[field]):
            value = F.when(draw < rate, replacement).otherwise(value)
        return value

    return with_draws.withColumns({field: apply_defects(field) for field in defects})
