"""Tests that source targets match exact arithmetic and that cube-method sampling meets them."""

from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from rosterlint.llm import cube
from rosterlint.llm.mixing import MixConfig, mix_sources, plan_mix
from rosterlint.llm.queries import MIX_CONFIG, source_mix
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, split


def sum_by_source(plan, value_fn) -> Counter:
    sums = Counter()
    for row in plan:
        sums[row.source] += value_fn(row)
    return sums


def compute_exact_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sources, cycle((5, 2, 1))))
    targets = {}
    while True:
        scale = Fraction(sizes.total() - sum(targets.values()), sum(weights.values()))
        over_cap = [
            source for source in weights if weights[source] * scale > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: float(weight * scale) for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del weights[source]


def assert_expected_targets(plan) -> dict:
    sizes = sum_by_source(plan, lambda row: row.size)
    targets = compute_exact_targets(sizes)
    assert all(row.source_size == sizes[row.source] for row in plan)
    assert {row.source: row.target for row in plan} == pytest.approx(targets, rel=1e-12)
    assert all(0 <= row.copies <= 3 for row in plan)
    return targets


@pytest.mark.parametrize(
    "sizes", [range(900, 0, -1), [7] * 50, [900, *[7] * 50], [0] * 9, [5]]
)
def test_flight_phase_preserves_totals_and_leaves_at_most_two_fractional_units(sizes):
    balance = np.stack([sizes, np.ones(len(sizes))])
    probs = np.full(len(sizes), 0.37)
    updated_probs = cube.run_flight_phase(probs, balance, np.random.default_rng(1))
    assert balance @ updated_probs == pytest.approx(balance @ probs)
    assert (
        np.count_nonzero(updated_probs % 1) <= 2
        and 0 <= updated_probs.min() <= updated_probs.max() <= 1
    )
    assert set(cube.run_landing_phase(updated_probs, balance)) <= {0, 1}


def test_flight_phase_preserves_inclusion_probabilities():
    balance = np.stack([np.arange(8, 0, -1) ** 2, np.ones(8)])
    probs = np.linspace(0.1, 0.8, 8)
    rng = np.random.default_rng(2)
    mean = np.mean(
        [cube.run_flight_phase(probs, balance, rng) for _ in range(2000)], axis=0
    )
    assert mean == pytest.approx(probs, abs=0.035)


@pytest.mark.parametrize("chance", [0.3, 0.7])
def test_sample_total_stays_within_tolerance_with_dominant_unit(chance):
    sizes = np.array([20_000, *range(550, 50, -10)])
    balance = np.stack([sizes, np.ones(len(sizes))])
    probs = np.full(len(sizes), chance)
    for seed in range(10):
        sample = cube.draw(probs, balance, np.random.default_rng(seed), tolerance=100)
        assert set(sample) == {0, 1} and sizes @ sample == pytest.approx(
            sizes @ probs, abs=100
        )


def test_skewed_source_is_balanced_across_blocks_regardless_of_partitioning(spark):
    sources = ["hot"] * 900 + ["b"] * 300 + ["a"] * 5 + [None] * 200
    rows = [
        (n, "w " * (1 + n * 7 % 60), None, source) for n, source in enumerate(sources)
    ]
    plan = plan_mix(
        make_documents(spark, rows), MIX_CONFIG, block_documents=32
    ).collect()
    targets = assert_expected_targets(plan)
    words = sum_by_source(plan, lambda r: r.size * r.copies)
    copies = sum_by_source(plan, lambda r: r.copies)
    assert words == pytest.approx(targets, abs=30)
    assert copies == pytest.approx(
        sum_by_source(plan, lambda r: r.target / r.source_size), abs=2
    )
    assert copies["a"] == 15
    assert_same_rows(
        plan_mix(make_documents(spark, rows[::-1], 7), MIX_CONFIG, block_documents=32),
        plan,
    )


def test_mixed_edge_case_rows_match_plan(odd_docs):
    plan = plan_mix(odd_docs, MIX_CONFIG).collect()
    expected_sizes = [
        (doc_id, source, len(split(text)))
        for doc_id, text, _, source in make_edge_case_rows()
    ]
    assert_same_rows([row[:3] for row in plan], expected_sizes)
    assert_expected_targets(plan)
    mixed = mix_sources(odd_docs, MIX_CONFIG)
    assert mixed.columns == odd_docs.columns
    sampled_rows = [
        (row.doc_id, row.source, len(split(row.text))) for row in mixed.collect()
    ]
    assert_same_rows(sampled_rows, [row[:3] for row in plan for _ in range(row.copies)])


def test_per_source_weights_apply_to_duplicate_rows(spark):
    rows = [
        (1, "w w", None, source)
        for source in ("a", None, "unnamed")
        for _ in range(100)
    ]
    plan = plan_mix(
        make_documents(spark, rows), MixConfig({"a": 4, None: 1}, budget=0.5)
    ).collect()
    assert sum_by_source(plan, lambda row: row.copies) == {
        "a": 120,
        None: 30,
        "unnamed": 0,
    }


def test_handles_empty_input_and_rejects_negative_weight(no_docs):
    assert mix_sources(no_docs, MIX_CONFIG).collect() == []
    with pytest.raises(ValueError):
        MixConfig({"a": -1})


def test_sample_corpus_meets_targets_within_tolerance(spark, sample_dir):
    plan = source_mix(spark, sample_dir).collect()
    assert sum_by_source(plan, lambda r: r.taken) == pytest.approx(
        assert_expected_targets(plan), rel=0.005
    )
