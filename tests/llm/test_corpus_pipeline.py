"""Tests for each corpus pipeline stage, including edge-case and empty input."""

from collections import Counter

import corpus_pipeline
from rosterlint.operators.materialize import stage
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    make_random_text,
    add_conflicting_columns,
)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    clean_rows = [
        (n, make_random_text(n, 100), "en", "ab"[n % 2]) for n in range(100, 170)
    ]
    injected_rows = [
        (200, "too short", "en", "a"),
        (201, clean_rows[0][1].upper(), "en", "a"),
        (202, clean_rows[1][1] + " and more", "en", "b"),
    ]
    docs = add_conflicting_columns(
        make_documents(spark, clean_rows + injected_rows + make_edge_case_rows())
    )
    columns, id_counts = docs.columns, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stage(transform(spark, docs, str(tmp_path)))
        tracked_docs = docs.filter("doc_id BETWEEN 100 AND 300")
        id_counts[name] = Counter(row.doc_id for row in tracked_docs.collect())

    assert id_counts["quality_rules"] == Counter([*range(100, 170), 201, 202])
    assert id_counts["exact_dedup"] == Counter([*range(101, 170), 201, 202])
    assert id_counts["near_dedup"] == Counter([*range(101, 170), 201])
    assert (
        id_counts["mixing"] != id_counts["near_dedup"]
        and id_counts["mixing"].keys() <= id_counts["near_dedup"].keys()
    )
    assert max(id_counts["mixing"].values()) <= 3
    assert id_counts["packing"] == id_counts["mixing"]


def test_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.collect() == [] and "sequence_id" in packed.columns
