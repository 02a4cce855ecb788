"""Tests that approximate profiles match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from rosterlint.hr.salaries import PERCENTILES
from rosterlint.operators.sketches import (
    SKETCHES_PER_MERGE,
    profile_columns,
    find_frequent_values,
    approx_group_quantiles,
)
from rosterlint.plans import estimates
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.tables import read_table


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(spark, data_dir) -> list:
    return read_table(spark, data_dir, "hr_records").collect()


def get_non_empty_values(records: list, field: str) -> list:
    return [record[field] for record in records if record[field] not in (None, "")]


def test_field_profile(spark, data_dir, records):
    profile = estimates.approx_field_profile(spark, data_dir).collect()
    assert tuple(row.field_name for row in profile) == EMPLOYEE_COLUMNS
    for row in profile:
        values = get_non_empty_values(records, row.field_name)
        assert (row.row_count, row.missing_count) == (
            len(records),
            len(records) - len(values),
        )
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.03)


def test_salary_quantiles(spark, data_dir, records):
    salaries = defaultdict(list)
    for record in records:
        if (record.salary or 0) > 0:
            salaries[record.department or None].append(record.salary)
    quantile_rows = estimates.approx_salary_quantiles(spark, data_dir).collect()
    assert Counter(row.department for row in quantile_rows) == Counter(salaries.keys())
    for row in quantile_rows:
        sorted_values = sorted(salaries[row.department])
        assert row.salary_count == len(sorted_values)
        assert list(row[2:]) == sorted(row[2:])
        for name, quantile in PERCENTILES.items():
            ranks = range(
                bisect_left(sorted_values, row[name]) + 1,
                bisect_right(sorted_values, row[name]) + 1,
            )
            rank_error = min(
                abs(rank - quantile * len(sorted_values)) for rank in ranks
            )
            assert rank_error <= 0.005 * len(sorted_values) + 1


def test_frequent_values(spark, data_dir, records):
    fields = ("email", "phone", "pan_number", "manager_id")
    exact = Counter(
        (field, value)
        for field in fields
        for value in get_non_empty_values(records, field)
    )
    approx = {
        row[:2]: row[2]
        for row in estimates.frequent_field_values(spark, data_dir).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.005 * len(records)
    } <= approx.keys()
    for key, count in approx.items():
        assert exact[key] >= 0.004 * len(records)
        assert abs(count - exact[key]) <= 0.001 * len(records)


@pytest.mark.parametrize("bundle", [2, SKETCHES_PER_MERGE])
def test_error_bounds_hold_when_cardinality_exceeds_sketch_capacity(spark, bundle):
    value_expr = """CASE WHEN id % 200 = 0 THEN 'just frequent' WHEN id % 260 = 1 THEN 'just rare'
                    WHEN id > 800000 THEN 'late' ELSE string(id) END AS value"""
    df = spark.range(1_000_000, numPartitions=5).selectExpr(value_expr)
    frequent_df = find_frequent_values(
        df, ["value"], share=0.005, tolerance=0.001, bundle=bundle
    )
    counts = {row.field_value: row.approx_count for row in frequent_df.collect()}
    assert counts == pytest.approx({"just frequent": 5000, "late": 198_230}, abs=1000)
    assert profile_columns(df, bundle).first().approx_distinct == pytest.approx(
        792_926, rel=0.03
    )


def test_quantile_merge_weights_sketches_by_row_count(spark):
    ids_df = spark.range(100_000, numPartitions=5).filter("id < 20000 OR id % 10 = 0")
    df = ids_df.selectExpr("stack(2, 'full', id, 'void', bigint(NULL)) AS (key, value)")
    result_df = approx_group_quantiles(
        df, "key", "value", {"median": 0.5, "high": 0.9}, bundle=1
    )
    populated_group, all_null_group = result_df.orderBy("key").collect()
    sorted_values = [*range(20_000), *range(20_000, 100_000, 10)]
    assert populated_group["count"] == 28_000
    assert sorted_values.index(populated_group.median) == pytest.approx(14_000, abs=56)
    assert sorted_values.index(populated_group.high) == pytest.approx(25_200, abs=56)
    assert all_null_group == ("void", 0, None, None)
