"""Property-based tests for outlier limits, rounding and SQL quoting."""

from decimal import Decimal
from fractions import Fraction
from statistics import mean, variance

from hypothesis import given, settings
from hypothesis import strategies as st

from rosterlint.functions.quoting import quote_text
from rosterlint.functions.rounding import exact_ratio, round_half_even, round_half_up
from rosterlint.operators.moments import Moments
from tests.builders import frame

# Each example runs a Spark job, so batch many values into a small number of examples.
spark_test_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)
amounts = st.decimals("-9999999999.99", "9999999999.99", places=2) | st.decimals(
    0, 1, places=2
)


def compute_moments(values: list[Decimal]) -> Moments:
    exact_values = [Fraction(value) for value in values]
    return Moments(
        len(exact_values), sum(exact_values), sum(x**2 for x in exact_values), scale=2
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(amounts, min_size=2, max_size=30), st.sampled_from([0, 0.5, 1, 2.5, 3]))
def test_outlier_limits_are_exact_to_the_cent(values, deviations):
    limits = (compute_moments(values[:1]) + compute_moments(values[1:])).limits(
        deviations
    )
    exact_values = [Fraction(value) for value in values]
    for limit in (limits.low, limits.high):
        for value in (limit - Decimal("0.01"), limit, limit + Decimal("0.01")):
            squared_distance = (Fraction(value) - mean(exact_values)) ** 2
            is_outlier = squared_distance > Fraction(deviations) ** 2 * variance(
                exact_values
            )
            assert not variance(exact_values) or is_outlier != (
                limits.low <= value <= limits.high
            )


@spark_test_settings
@given(
    st.lists(st.tuples(amounts, st.sampled_from([1, 2, 8, 3, 10**12 + 1])), min_size=40)
)
def test_ratio_rounding_matches_exact_fractions(spark, pairs):
    ratio = exact_ratio("total", "count")
    rounded_df = frame(spark, pairs, "total decimal(12,2), count bigint").select(
        "*", round_half_up(ratio, 2), round_half_even(ratio, 2)
    )
    for total, count, half_up, half_even in rounded_df.collect():
        cents = Fraction(total) * 100 / count
        assert half_even == round(cents) / 100
        assert abs(half_up) == int(abs(cents) + Fraction(1, 2)) / 100


@spark_test_settings
@given(st.lists(st.text("\\'\"`${}%_u0024nZ\n\0é🙂"), min_size=40))
def test_quoted_text_round_trips(spark, texts):
    (actual,) = (
        spark.range(1).selectExpr(f"array({', '.join(map(quote_text, texts))})").first()
    )
    assert actual == texts
