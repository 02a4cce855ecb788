"""Quality metrics match a Python reference, and hosts are filtered by smoothed failure rate."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rosterlint.llm.quality import (
    BetaPrior,
    drop_low_quality,
    evaluate_quality_by_host,
    measure,
)
from rosterlint.llm.queries import document_quality, read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    split,
)

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_metrics(doc_id, text, *_) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        doc_id,
        len(words),
        len("".join(words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_metrics_match_reference_for_edge_case_rows(odd_docs):
    quality_df = evaluate_quality_by_host(measure(odd_docs)).select(
        "doc_id", *METRIC_COLUMNS
    )
    assert_same_rows(
        quality_df, [compute_expected_metrics(*row) for row in make_edge_case_rows()]
    )


def test_repeat_counts_are_exact_despite_hash_collisions(spark):
    rows = [(n, make_random_text(n, n, vocabulary=4)) for n in range(60)] + [
        (60, make_random_text(0, 300_000))
    ]
    passage = make_random_text(1, 15)
    rows += [
        (61, f"{passage} {make_random_text(2, 30)} {passage}"),
        (62, f"{passage} {make_random_text(2, 29)} {passage}"),
    ]
    quality_df = evaluate_quality_by_host(
        measure(make_documents(spark, rows)).drop("text")
    )
    assert_same_rows(
        quality_df.select("doc_id", *METRIC_COLUMNS),
        [compute_expected_metrics(*row) for row in rows],
    )


def test_drops_low_quality_host_but_keeps_host_with_small_sample(either_spark):
    hosts = {f"good{n}": (36, 4) for n in range(12)}
    hosts |= {"spam": (10, 50), "small": (1, 2), None: (2, 30)}
    rows = [
        (
            None,
            make_random_text(n, 60) + (" ###" * 10 if n >= n_passing else ""),
            None,
            host,
        )
        for host, (n_passing, n_failing) in hosts.items()
        for n in range(n_passing + n_failing)
    ]
    retained_rows = drop_low_quality(make_documents(either_spark, rows)).collect()
    expected = {host: sum(counts) for host, counts in hosts.items() if host != "spam"}
    assert Counter(row.source for row in retained_rows) == expected


def test_beta_prior_fit_recovers_distribution_parameters(spark):
    rng = random.Random(1)
    sizes_and_rates = [
        (rng.randrange(5, 80), rng.betavariate(2, 8)) for _ in range(3000)
    ]
    host_counts = [
        (size, sum(rng.random() < rate for _ in range(size)))
        for size, rate in sizes_and_rates
    ]
    prior = BetaPrior.fit(
        spark.createDataFrame(host_counts, "host_documents int, host_failures int")
    )
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


def test_retained_rows_are_unchanged(odd_docs, no_docs):
    passing_rows = [
        row for row in odd_docs.collect() if not compute_expected_metrics(*row)[-1]
    ]
    assert_same_rows(
        drop_low_quality(odd_docs, F.upper("lang"), max_failure_rate=1), passing_rows
    )
    assert drop_low_quality(no_docs).collect() == []


def test_sample_corpus_metrics_match_reference_without_python_udfs_or_shuffles(
    spark, sample_dir, capsys
):
    docs_df = read_documents(spark, sample_dir)
    quality_df = document_quality(spark, sample_dir).select(
        "doc_id", *METRIC_COLUMNS, "kept"
    )
    expected = [compute_expected_metrics(*row) for row in docs_df.collect()]
    assert_same_rows(quality_df, [(*row, not row[-1]) for row in expected])
    measure(docs_df).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
