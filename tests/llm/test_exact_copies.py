"""Tests that the cuckoo index has set semantics and duplicate groups match the reference SQL."""

import random
from hashlib import sha256

import duckdb

from rosterlint.llm.cuckoo import ContentStore, CuckooFilter
from rosterlint.llm.exact_copies import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from rosterlint.llm.queries import EXACT_COPY_GROUPS_SQL, exact_duplicate_groups
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, ascii_lower, make_edge_case_rows


def make_hashed_entry(number: int) -> tuple[bytes, bytes]:
    return sha256(b"%d" % number).digest(), b"%d" % number


def deduplicate_brute_force(rows):
    for doc_id, text, *_ in rows:
        group = [
            other_id
            for other_id, other_text, *_ in rows
            if ascii_lower(other_text) == ascii_lower(text)
        ]
        keep_id = max(set(group) - {None}, default=None)
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            ascii_lower(text).encode()
        ).digest()


def test_store_matches_set_after_inserts_deletes_and_resizes():
    rng = random.Random(1)
    store = ContentStore(nests=1)
    expected = set()
    for number in rng.choices(range(6000), k=20_000):
        if rng.random() < 0.7:
            entry = store.insert(*make_hashed_entry(number))
            assert bool(entry.copies) == (number in expected)
            entry.copies += 1
            expected.add(number)
        else:
            store.delete(*make_hashed_entry(number))
            expected.discard(number)
    assert sorted(int(entry.content) for entry in store.live_entries()) == sorted(
        expected
    )
    assert 1024 <= store.filter.nests <= 2048
    restored = CuckooFilter.from_fingerprints(store.filter.fingerprints.tobytes())
    assert all(restored.hits(make_hashed_entry(number)[0]) for number in expected)
    assert (
        sum(
            bool(restored.hits(make_hashed_entry(-number)[0]))
            for number in range(1, 20_000)
        )
        < 10
    )


def test_false_positive_does_not_merge_or_delete_entries():
    store, (digest, content) = ContentStore(), make_hashed_entry(1)
    colliding_digest = digest[:16] + bytes(16)
    original_entry = store.insert(digest, content)
    assert store.filter.hits(colliding_digest)
    store.delete(colliding_digest, b"other")
    assert store.insert(colliding_digest, b"other") is not original_entry
    assert store.insert(digest, content) is original_entry


def test_handles_edge_case_rows(odd_docs):
    expected = list(deduplicate_brute_force(make_edge_case_rows()))
    assert_same_rows(find_exact_duplicates(odd_docs), expected)
    deduplicated = drop_exact_duplicates(odd_docs).collect()
    assert set(deduplicated) <= set(odd_docs.collect())
    assert_same_rows(
        [row[:1] for row in deduplicated],
        {row[4]: row[1:2] for row in expected}.values(),
    )


def test_skewed_input_with_ties_is_deterministic_across_partitionings(shuffling_spark):
    rows = [(n // 6, f"t{n}" if n % 3 else "hot", None, f"s{n}") for n in range(300)]
    docs = make_documents(shuffling_spark, rows, partitions=8)
    assert_same_rows(find_exact_duplicates(docs), deduplicate_brute_force(rows))
    assert_same_rows(
        drop_exact_duplicates(docs), drop_exact_duplicates(docs.coalesce(1))
    )


def test_saved_index_supports_inserts_and_deletes(spark, tmp_path):
    initial_docs = make_documents(
        spark, [(1, "a"), (2, "A"), (3, "b"), (4, "c"), (5, None)]
    )
    index = TextIndex.build(initial_docs, buckets=5).save(str(tmp_path / "index"))
    index = index.insert(make_documents(spark, [(9, "B"), (0, "a"), (6, "d")]))
    index = index.delete(make_documents(spark, [(None, "C"), (None, "never seen")]))
    assert index.buckets == 5
    entries = index.entries.select("document.doc_id", "document.text", "copies")
    assert_same_rows(entries, [(2, "A", 3), (9, "B", 2), (6, "d", 1), (5, None, 1)])
    query_docs = make_documents(spark, list(enumerate(["", *"abcdefghijk"], start=10)))
    assert_same_rows(index.matches(query_docs), [(10, 5), (11, 2), (12, 9), (14, 6)])


def test_handles_empty_input(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(EXACT_COPY_GROUPS_SQL).fetchall()
    assert_same_rows(exact_duplicate_groups(spark, sample_dir), expected)
