"""Tests for synthetic employee distributions and audit detection of injected defects."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Mapping

import pytest
from pyspark.sql import functions as F

from rosterlint import audit
from rosterlint.hr.profiles import defect_profile
from rosterlint.hr.synthetic import (
    inject_defects,
    format_synthetic_id,
    synthesize_employees,
)
from rosterlint.jobs.exports import export_synthetic_employees
from rosterlint.sources.tables import read_table
from tests.compare import assert_same_rows

_ROW_COUNT = 12_000
_POSITIONS = [(f"Department {number % 7}", f"Role {number}") for number in range(28)]


@pytest.fixture(scope="module")
def invented(spark):
    return synthesize_employees(spark, _ROW_COUNT, 42, _POSITIONS)


def assert_matches_distribution(values: Iterable, expected: Mapping | Iterable) -> None:
    """Assert each count is within five standard deviations of expectation (uniform by default)."""
    weights = expected if isinstance(expected, Mapping) else dict.fromkeys(expected, 1)
    counts = Counter(values)
    assert counts.keys() == weights.keys()
    for value, weight in weights.items():
        probability = weight / sum(weights.values())
        stddev = math.sqrt(counts.total() * probability * (1 - probability))
        assert abs(counts[value] - counts.total() * probability) <= 5 * stddev


def test_synthetic_values_are_valid_and_match_distributions(invented):
    rows = invented.collect()
    for number, row in enumerate(rows, start=1):
        expected = (
            f"EMP{number:04d}",
            f"Employee_{number}",
            f"emp{number}@example.com",
        )
        assert (row.employee_id, row.full_name, row.email) == expected
        assert re.fullmatch(r"98\d{8} ABCDE\d{4}F", f"{row.phone} {row.pan_number}")
        assert row.date_of_birth.year == 2024 - row.age
        assert 25_000 <= row.salary == int(row.salary) <= 150_000
        assert (row.manager_id is None) == (number <= 50)
        assert (row.contract_expiry is None) == (row.employment_status != "Inactive")

    assert len(rows) == _ROW_COUNT
    assert_matches_distribution((row.age for row in rows), range(22, 59))
    assert_matches_distribution((row.date_of_birth.day for row in rows), range(1, 29))
    assert_matches_distribution((row.join_date.year for row in rows), range(2015, 2024))
    assert_matches_distribution(
        (row.gender for row in rows), ["Male", "Female", "Other"]
    )
    assert_matches_distribution(
        ((row.department, row.job_role) for row in rows), _POSITIONS
    )
    assert_matches_distribution(
        (row.manager_id for row in rows[50:]), [row[0] for row in rows[:50]]
    )
    status_weights = {"Active": 75, "Inactive": 15, "On Leave": 10}
    assert_matches_distribution((row.employment_status for row in rows), status_weights)


def test_audit_assigns_expected_score_to_each_defect_bucket(invented):
    # Map each bucket's upper bound on the shared random draw to the risk score of its defects.
    scores = {0.02: 15, 0.03: 10, 0.04: 8, 0.05: 9, 0.06: 10, 0.07: 8, 0.09: 4, 1: 0}
    rows = audit(inject_defects(invented, seed=42)).collect()
    buckets = [min(end for end in scores if row.draw < end) for row in rows]
    for row, bucket in zip(rows, buckets):
        assert row.risk_score == scores[bucket] + (row.pan_draw < 0.1)

    assert_matches_distribution(
        buckets, {end: end - start for start, end in zip([0, *scores], scores)}
    )
    joint_weights = {
        (True, True): 1,
        (True, False): 9,
        (False, True): 9,
        (False, False): 81,
    }
    assert_matches_distribution(
        ((row.draw < 0.1, row.pan_draw < 0.1) for row in rows), joint_weights
    )
    assert_matches_distribution(
        (row.age for row in rows if row.draw < 0.02), range(10, 18)
    )


def test_defects_depend_only_on_seed_and_id_and_preserve_other_fields(
    spark, awkward_dir
):
    employees_df = read_table(spark, awkward_dir, "hr_employees")
    originals = {row.employee_id: row.asDict() for row in employees_df.collect()}
    corrupted_rows = inject_defects(employees_df, seed=7).collect()
    for row in corrupted_rows:
        expected = originals[row.employee_id]
        defects = [
            (0.09, "email", "not_an_email"),
            (0.07, "salary", expected["salary"] and -abs(expected["salary"])),
            (0.06, "department", ""),
            (0.05, "email", ""),
            (0.04, "salary", None),
            (0.03, "phone", ""),
            (0.03, "date_of_birth", None),
            (0.02, "age", row.age),
        ]
        expected |= {field: value for rate, field, value in defects if row.draw < rate}
        expected |= {"pan_number": ""} if row.pan_draw < 0.1 else {}
        assert row[:-2] == tuple(expected.values())
    assert_same_rows(
        inject_defects(employees_df.repartition(5), seed=7), corrupted_rows
    )
    assert not set(corrupted_rows) & set(inject_defects(employees_df, seed=8).collect())


def test_export_contains_corrupted_rows_and_reports_defect_counts(spark, tmp_path):
    export, counts = export_synthetic_employees(
        spark, 500, 42, str(tmp_path), _POSITIONS
    )
    corrupted_df = inject_defects(
        synthesize_employees(spark, 500, 42, _POSITIONS), seed=42
    )
    assert_same_rows(
        export.rows, corrupted_df.drop("draw", "pan_draw").replace("", None)
    )
    assert counts == {"rows": 500, **defect_profile(export.rows).first().asDict()}
    second_export, _ = export_synthetic_employees(
        spark, 500, 42, str(tmp_path), _POSITIONS
    )
    assert_same_rows(second_export.rows, export.rows)


def test_synthesize_employees_requires_positions_unless_count_is_zero(spark):
    with pytest.raises(ValueError, match="department and role"):
        synthesize_employees(spark, 1, 42, [])
    assert synthesize_employees(spark, 0, 42, []).collect() == []


def test_ids_stay_within_ten_characters(spark):
    numbers = (7, 9_999_999, 10_000_000, 10**14)
    ids = (
        spark.range(1)
        .select([format_synthetic_id(F.lit(number)) for number in numbers])
        .first()
    )
    assert ids == ("EMP0007", "EMP9999999", "X5YC1S", "XZG3D62R5S")
