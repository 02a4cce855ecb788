"""Tests for rule sets on non-employee tables, defined in code or in a config table."""

import logging
import math
from decimal import Decimal

import pytest

from rosterlint import (
    Below,
    Duplicate,
    Fails,
    Mismatch,
    Missing,
    Outlier,
    RiskBands,
    Rule,
    RuleSet,
)
from rosterlint.operators.declared_rules import audit_by_rule_set, compute_rule_outcomes
from rosterlint.sources import tables
from tests.builders import frame
from tests.compare import assert_same_rows


def get_failing_ids(df, check) -> list:
    flagged_df = RuleSet([Rule("failed", 1, check)]).flag(df)
    assert flagged_df.filter("failed IS NULL").isEmpty()
    return [row[0] for row in flagged_df.filter("failed").collect()]


def column(spark, data_type: str, values: list):
    return frame(spark, [(value,) for value in values], f"value {data_type}")


def test_custom_weights_and_risk_bands(spark):
    orders_df = frame(
        spark, [(1, "A", 5), (2, "A", -1), (3, None, None)], "id int, sku string, n int"
    )
    rules = RuleSet(
        [
            Rule("no_sku", 50, Missing("sku")),
            Rule("repeated_sku", 1, Duplicate("sku")),
            Rule("returned", 10, Fails("n < 0")),
        ],
        RiskBands(high=50, medium=11, low=2),
    )
    audited_df = rules.audit(orders_df).select(
        "id", "risk_score", "risk_level", "total_issues"
    )
    assert_same_rows(
        audited_df, [(1, 1, "CLEAN", 1), (2, 11, "MEDIUM", 2), (3, 50, "HIGH", 1)]
    )


def test_duplicate_rule_names_and_unordered_bands_are_rejected():
    with pytest.raises(ValueError, match="unique"):
        RuleSet([Rule("same", 1, Missing("a")), Rule("same", 1, Missing("b"))])
    with pytest.raises(ValueError, match="rise"):
        RiskBands(high=2, medium=5)


def test_names_and_patterns_support_special_characters(either_spark):
    rows = [("it's ${x}\\", 1), ("b", -1), ("b", 1)]
    df = frame(either_spark, rows, "`a.b c` string, `n``` int")
    rules = RuleSet(
        [
            Rule("odd text", 1, Mismatch("a.b c", r"it's [${x}]+\\")),
            Rule("seen.twice", 2, Duplicate("a.b c")),
            Rule("low`", 4, Below("n`", 0)),
            Rule("far", 8, Outlier("n`")),
        ]
    )
    assert sorted(row.risk_score for row in rules.audit(df).collect()) == [0, 3, 7]


def test_nan_and_infinity_are_flagged_only_as_missing(spark):
    df = column(
        spark, "double", [None, math.nan, math.inf, -math.inf, *[5.0] * 20, 0.5, 99.0]
    )
    assert len(get_failing_ids(df, Missing("value"))) == 4
    assert get_failing_ids(df, Below("value", 1)) == [0.5]
    assert get_failing_ids(df, Outlier("value")) == [99.0]


@pytest.mark.parametrize("base", ["0.07", "9999999000.01"])
def test_value_exactly_at_outlier_limit_passes(spark, base):
    def make_df_with_extremes(rows_at_mean: int):
        cents = [-3, *[0] * rows_at_mean, 3]
        return column(
            spark, "decimal(12,2)", [Decimal(base) + Decimal(n) / 100 for n in cents]
        )

    # With 17 rows at the mean, the sample standard deviation is exactly one cent.
    assert get_failing_ids(make_df_with_extremes(17), Outlier("value")) == []
    assert len(get_failing_ids(make_df_with_extremes(18), Outlier("value"))) == 2


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("int", []),
        ("int", [None]),
        ("int", [7]),
        ("bigint", [7] * 9),
        ("double", [0.1] * 30),
    ],
)
def test_constant_or_empty_column_has_no_outliers(spark, kind, values):
    assert (
        get_failing_ids(column(spark, kind, values), Outlier("value", deviations=0))
        == []
    )


def test_only_positive_values_are_outliers(spark):
    assert (
        get_failing_ids(column(spark, "int", [-1000, *[10] * 30]), Outlier("value"))
        == []
    )


def test_invalid_rule_declarations_are_skipped_and_reported(spark, caplog):
    declarations = {
        "unknown_kind": ("manual", "value", None, None),
        "unknown_column": ("missing", "other", None, None),
        "unsuitable_column": ("below", "value", None, 1.0),
        "missing_parameter": ("pattern", "value", None, None),
        "invalid_parameter": ("pattern", "value", "a)|(b", None),
        None: ("pattern", "value", "a|b", None),
    }
    rows = [
        (rule_id, "set", *fields, 3)
        for rule_id, fields in enumerate(declarations.values())
    ]
    rules_df = frame(spark, rows, tables.TABLE_SCHEMAS["audit_rules"])
    df = column(spark, "string", ["a", "ab", "", None])

    with caplog.at_level(logging.WARNING):
        scores = [row.risk_score for row in audit_by_rule_set(df, rules_df).collect()]
    assert scores == [0, 3, 0, 0]
    assert caplog.text.count("Skipping rule") == 5
    outcomes = compute_rule_outcomes(df, rules_df).orderBy("rule_id").collect()
    assert [row.skip_reason for row in outcomes] == list(declarations)
    assert outcomes[-1].failed_records == 1


def test_oversized_config_table_is_rejected(spark):
    with pytest.raises(ValueError, match="at most"):
        tables.collect_config_rows(spark.range(tables.MAX_CONFIG_ROWS + 1))


@pytest.mark.parametrize(
    ("usual", "extreme"), [(1.0, 1e200), (1e300, 1.7e308), (1e-300, 1e-200)]
)
def test_outlier_is_detected_at_any_magnitude(spark, usual, extreme):
    values = [(usual * (1 + i % 7),) for i in range(1000)] + [(extreme,)]
    rules = RuleSet([Rule("far_off", 1, Outlier("value"))])
    flagged_df = rules.flag(frame(spark, values, "value double"))
    assert flagged_df.filter("far_off").collect() == [(extreme, True)]
