"""Substring deduplication matches a brute-force dictionary lookup of every word window."""

import random

import duckdb
import pytest

from rosterlint.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from rosterlint.llm.routing import MAX_FANOUT
from rosterlint.llm.substrings import factorize, remove_repeated_passages
from rosterlint.llm.words import WordOffsets
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    split,
)


def deduplicate_substrings_brute_force(rows, width):
    def get_windows(text):
        words = split(text)
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text, *_ in rows:
        for window in get_windows(text) if doc_id is not None else ():
            min_doc_ids[window] = min(doc_id, min_doc_ids.get(window, doc_id))
    for doc_id, text, *_ in rows:
        duplicate_flags = [
            doc_id is not None and min_doc_ids[window] < doc_id
            for window in get_windows(text)
        ]
        removed_positions = {
            start + n
            for start, is_duplicate in enumerate(duplicate_flags)
            if is_duplicate
            for n in range(width)
        }
        retained_words = [
            word for i, word in enumerate(split(text)) if i not in removed_positions
        ]
        yield doc_id, len(split(text)), len(removed_positions), " ".join(retained_words)


def assert_matches_brute_force(deduplicated_df, rows, width):
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(split(r.text)))
        for r in deduplicated_df.collect()
    ]
    assert_same_rows(actual, deduplicate_substrings_brute_force(rows, width))


def test_factorize_finds_overlapping_matches():
    blocks = [(1, b"a b c d"), (2, b"c d e")]
    assert list(factorize(b"a b c d e f".split(), blocks, 3)) == [(0, 4, 1), (2, 5, 2)]


def test_factorize_does_not_match_across_block_boundaries():
    assert list(factorize(b"b c d e".split(), [(1, b"a b c"), (2, b"d e f")], 3)) == []


def test_hash_variants_agree_on_window_equality():
    word_offsets = WordOffsets([b"a b c d", b"x a  b\nc"])
    first_hashes, second_hashes = (
        word_offsets.windows(3, variant=variant)[0].tolist() for variant in (0, 1)
    )
    assert first_hashes[0] == first_hashes[3] and second_hashes[0] == second_hashes[3]
    assert len({*first_hashes, *second_hashes}) == 6


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (5, "a b c d"),
        (7, "x\n\na  b\tc d y\nz b c d"),
        (9, None),
        (3, "p q r p q r"),
    ]
    deduplicated_df = remove_repeated_passages(
        make_documents(spark, rows), window_words=3
    )
    assert {row.doc_id: (row.text, row.spans) for row in deduplicated_df.collect()} == {
        3: ("p q r p q r", []),
        5: ("a b c d", []),
        7: ("x\n\ny\nz ", [(1, 5, 5), (7, 10, 5)]),
        9: (None, []),
    }


@pytest.mark.parametrize(
    ("width", "vocabulary", "max_fanout"),
    [
        *[(*case, MAX_FANOUT) for case in [(1, 9000), (4, 9), (13, 2), (13, 9000)]],
        pytest.param(4, 9, 20, id="two hops"),
        pytest.param(13, 9000, 9, id="three hops"),
    ],
)
def test_texts_with_copied_passages_match_brute_force(
    shuffling_spark, width, vocabulary, max_fanout
):
    rng, texts = random.Random(width), []
    for seed in range(120):
        words = split(make_random_text(seed, rng.randrange(200), vocabulary))
        for source in rng.sample(texts, min(len(texts), seed % 4)):
            start = rng.randrange(len(source) + 1)
            insert_at = rng.randrange(len(words) + 1)
            words[insert_at:insert_at] = source[
                start : start + rng.choice([12, 13, 14, 90])
            ]
        texts.append(words + split(make_random_text(-1, 60)) * (seed % 3 == 0))
    rows = list(zip(rng.sample(range(-60, 60), 120), map(" ".join, texts)))
    docs_df = make_documents(shuffling_spark, rows, partitions=5)
    deduplicated_df = remove_repeated_passages(
        docs_df, width, bucket_bytes=300, max_fanout=max_fanout
    )
    assert_matches_brute_force(deduplicated_df, rows, width)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    deduplicated_df = remove_repeated_passages(odd_docs)
    assert deduplicated_df.columns == [*odd_docs.columns, "n_removed"]
    assert_matches_brute_force(deduplicated_df, make_edge_case_rows(), 13)
    assert remove_repeated_passages(no_docs).collect() == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(repeated_passages(spark, sample_dir), expected)
