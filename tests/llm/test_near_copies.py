"""Tests that connected components and link counts match a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rosterlint.llm.near_copies import drop_near_duplicates, find_near_duplicates
from rosterlint.llm.queries import near_duplicate_groups, read_documents
from rosterlint.llm.rtree import RTree, count_vectors
from rosterlint.llm.shingles import profile_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    ascii_lower,
    make_edge_case_rows,
    make_random_text,
    split,
)


def cluster_brute_force(rows, width, threshold_pct):
    ids, shingle_sets = [row[0] for row in rows], []
    for words in (split(ascii_lower(row[1])) for row in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )
    components = {doc_id: {doc_id} for doc_id in ids}
    n_links = [0] * len(rows)
    candidates = [
        i for i, doc_id in enumerate(ids) if doc_id is not None and shingle_sets[i]
    ]
    for a, b in combinations(candidates, 2):
        min_size, max_size = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        overlap = (
            len(shingle_sets[a] & shingle_sets[b])
            if 100 * min_size >= threshold_pct * max_size
            else 0
        )
        if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
            n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
            merged = components[ids[a]] | components[ids[b]]
            components.update(dict.fromkeys(merged, merged))
    return [
        (i, len(shingles), min(components[i]), n)
        for i, shingles, n in zip(ids, shingle_sets, n_links)
    ]


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = split(text)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = [f"e{rng.randrange(30)}"] * rng.randrange(
            2
        )
    return " ".join(words)


def make_near_duplicate_clusters() -> list[tuple]:
    """Build a large cluster with outliers, a chain, small clusters, boilerplate and tiny-vocabulary texts."""
    rng = random.Random(7)
    texts = [
        apply_random_edits(make_random_text(0, 150), rng.randrange(7), rng)
        for _ in range(150)
    ] + [make_random_text(1, 120)]
    for _ in range(60):
        texts.append(apply_random_edits(texts[-1], 2, rng))
    texts += [
        apply_random_edits(make_random_text(2 + n % 30, 20 + n % 30 * 9), n % 5, rng)
        for n in range(100)
    ]
    texts += [
        f"{make_random_text(40, 60)} {make_random_text(100 + n, n % 12)}"
        for n in range(60)
    ]
    texts += [make_random_text(200 + n, 1 + n, vocabulary=2) for n in range(60)]
    return list(zip(rng.sample(range(5000), len(texts)), texts))


def make_templated_pages() -> list[tuple]:
    """Build templated pages that link directly, only through a shorter page, or not at all."""
    suffix_lengths = {0: range(14), 1: [8], 2: [2, 8], 3: [3], 4: [14, 15], 5: [1, 20]}
    page_specs = [
        (template, n) for template, lengths in suffix_lengths.items() for n in lengths
    ] * 6
    return [
        (i, f"{make_random_text(seed, 100)} {make_random_text(50 + i, n)}")
        for i, (seed, n) in enumerate(page_specs)
    ]


def test_rtree_prunes_unrelated_sets():
    shingle_sets = list(np.random.default_rng(0).integers(0, 2**62, (300, 200)))
    points = count_vectors(shingle_sets, 32)
    sizes = np.full(300, 200)
    ids = np.arange(300)
    candidates = RTree.load(points, sizes, ids).search(
        points, sizes, ids, Fraction(9, 10)
    )
    assert sorted(pair for leaf in candidates for pair in zip(*leaf)) == list(
        zip(ids, ids)
    )


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(3, 90, True), (2, 70, True), (5, 80, False)]
)
def test_clusters_spanning_many_pages_match_brute_force(
    shuffling_spark, width, percent, count_links
):
    docs = make_documents(shuffling_spark, make_near_duplicate_clusters())
    actual = find_near_duplicates(
        docs, width, percent / 100, count_links, 20, shard_bytes=20_000
    )
    expected = cluster_brute_force(make_near_duplicate_clusters(), width, percent)
    assert_same_rows(actual, [row if count_links else row[:3] for row in expected])


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(3, 90, True), (5, 80, False)]
)
def test_templated_pages_match_brute_force(spark, width, percent, count_links):
    docs = make_documents(spark, make_templated_pages())
    actual = find_near_duplicates(docs, width, percent / 100, count_links, page_sets=1)
    expected = cluster_brute_force(make_templated_pages(), width, percent)
    assert_same_rows(actual, [row if count_links else row[:3] for row in expected])


def test_documents_differing_only_in_unique_words_share_set_key(spark):
    rows = [
        (n, f"{make_random_text(0, 50)} visitor{n} {make_random_text(1, 50)}")
        for n in range(300)
    ]
    profiles = profile_documents(
        make_documents(spark, rows), 3, Fraction(9, 10), 20_000
    ).collect()
    assert len({row.set_key for row in profiles}) == 1
    assert {(row.n_shingles, len(row.shingles)) for row in profiles} == {(99, 96)}


def test_profiles_are_independent_of_max_fanout(spark):
    docs = make_documents(
        spark, [*make_near_duplicate_clusters(), *make_edge_case_rows()]
    )

    def collect_profiles(max_fanout: int) -> list[str]:
        profiles = profile_documents(docs, 3, Fraction(4, 5), 20_000, max_fanout)
        return sorted(map(repr, profiles.collect()))

    assert collect_profiles(max_fanout=4) == collect_profiles(max_fanout=100)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, "a b c d e f g h i j"),
        (2, "A b c d e f g h i"),
        (3, "b c d e f g h i j k"),
    ]
    actual = find_near_duplicates(
        make_documents(spark, rows), shingle_words=1, threshold=0.9
    )
    assert_same_rows(actual, [(1, 10, 1, 1), (2, 9, 1, 1), (3, 10, 3, 0)])


def test_many_identical_rows_are_distributed_across_shards(spark):
    duplicate_docs = spark.range(40_000).selectExpr(
        "7L AS doc_id", "'one and the same text' AS text"
    )
    profiles = profile_documents(duplicate_docs, 3, Fraction(9, 10), shard_bytes=10_000)
    assert "number" in profiles._jdf.queryExecution().optimizedPlan().toString()
    assert profiles.groupBy("doc_id", "n_shingles").count().collect() == [
        (7, 3, 40_000)
    ]


def test_handles_edge_case_rows(odd_docs):
    assert_same_rows(
        find_near_duplicates(odd_docs, 3, 0.9),
        cluster_brute_force(make_edge_case_rows(), 3, 90),
    )


def test_keeps_one_row_per_component(odd_docs):
    components = [row[2] for row in cluster_brute_force(make_edge_case_rows(), 5, 80)]
    expected = [*set(components) - {None}, *[None] * components.count(None)]
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert_same_rows([row[:1] for row in deduplicated], zip(expected))
    assert set(deduplicated) <= set(odd_docs.collect())


def test_handles_empty_input_and_rejects_invalid_threshold(no_docs):
    assert find_near_duplicates(no_docs).collect() == []
    with pytest.raises(ValueError):
        find_near_duplicates(no_docs, threshold=0)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_documents(spark, sample_dir).collect()
    assert_same_rows(
        near_duplicate_groups(spark, sample_dir), cluster_brute_force(rows, 3, 90)
    )
