"""Packed sequences preserve the tokenizer's ids, and placements minimise the sum of squares."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rosterlint.llm import encoding
from rosterlint.llm.encoding import WordCache, read_tokenizer_file, text_encoder
from rosterlint.llm.packing import (
    SumOfSquaresPacker,
    pack_documents,
    assign_chunks_to_sequences,
)
from rosterlint.llm.queries import TOKENIZER, packed_chunks, read_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import make_documents, make_edge_case_rows, make_random_text

_EDGE_CASE_FRAGMENTS = [
    " ",
    "\n",
    " ",
    "\x85",
    "\x1c",
    "'s",
    "İ",
    "Σ",
    "́",
    "e",
    "7",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_buffer(read_tokenizer_file(TOKENIZER))


def expected_pieces(tokenizer, rows, longest):
    for doc_id, text, *_ in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), longest):
            yield doc_id, start, ids[start : start + longest].tobytes(), len(ids)


def assert_contiguous_and_get_fill_ratio(chunks, capacity) -> float:
    fill_levels = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == fill_levels[chunk.sequence_id]
        fill_levels[chunk.sequence_id] += chunk.length
    assert max(fill_levels.values()) <= capacity
    return sum(fill_levels.values()) / (len(fill_levels) * capacity)


def test_every_placement_minimises_the_sum_of_squares():
    def sum_of_squares(levels):
        return sum(n * n for level, n in Counter(levels).items() if 0 < level < 20)

    rng, packer, levels = random.Random(1), SumOfSquaresPacker(20), [0]
    for size in rng.choices(range(1, 21), k=200):
        candidate_bins = [i for i, level in enumerate(levels) if level + size <= 20]
        min_cost = min(
            sum_of_squares([*levels[:i], levels[i] + size, *levels[i + 1 :]])
            for i in candidate_bins
        )
        bin_index, level = packer.place(size)
        assert bin_index in candidate_bins and levels[bin_index] == level
        levels[bin_index] += size
        assert sum_of_squares(levels) == min_cost
        levels += [0] * (levels[-1] > 0)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_per_word_encoding_matches_full_text_encoding(tokenizer, texts):
    encoded = (
        text_encoder(read_tokenizer_file(TOKENIZER)).encode(pa.array(texts)).to_pylist()
    )
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_word_cache_evicts_rare_words_and_retains_frequent_words(monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_WORDS", 2)
    cache_misses = Counter()
    cache = WordCache(
        lambda words: cache_misses.update(words) or map(len, words), pa.int64()
    )
    for word in "abcdefgha":
        assert cache(pa.array([["the", word, "the"]])).to_pylist() == [[3, 1, 3]]
    assert (cache_misses["the"], cache_misses["a"]) == (1, 2)


@pytest.mark.parametrize("file", [TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip_through_packing(odd_docs, file):
    actual = []
    for sequence in pack_documents(
        odd_docs, file, 1, sequence_length=500, pad_id=7
    ).collect():
        ids = np.frombuffer(sequence.input_ids, "<u4")
        assert len(ids) == 500 and (ids[sequence.n_tokens :] == 7).all()
        for offset, length, doc_id, start in sequence.pieces:
            actual.append((doc_id, start, ids[offset : offset + length].tobytes()))
    expected_chunks = expected_pieces(
        Tokenizer.from_buffer(read_tokenizer_file(file)), make_edge_case_rows(), 500
    )
    assert_same_rows(actual, [chunk[:3] for chunk in expected_chunks])


def test_packing_uses_one_shuffle_and_is_independent_of_arrow_batch_size(spark):
    rows = [(n, make_random_text(n, n % 9)) for n in range(200)]
    small_batch_session = spark.newSession()
    small_batch_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    small_batch_session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "300")
    packed_df = pack_documents(
        make_documents(small_batch_session, rows), TOKENIZER, 1, sequence_length=128
    )
    assert (
        packed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("hashpartitioning")
        == 1
    )
    assert_same_rows(
        packed_df, pack_documents(make_documents(spark, rows), TOKENIZER, 1, 128)
    )


def test_sequence_assignment_is_disjoint_across_shards_and_deterministic(spark):
    chunks_df = spark.range(3000).selectExpr("id", "1 + id * 37 % 100 AS length")
    assignments = assign_chunks_to_sequences(
        chunks_df, shards=5, sequence_length=128
    ).collect()
    assert (
        len(assignments) == 3000
        and assert_contiguous_and_get_fill_ratio(assignments, 128) > 0.97
    )
    assert_same_rows(
        assign_chunks_to_sequences(
            chunks_df.repartition(3), shards=5, sequence_length=128
        ),
        assignments,
    )


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_documents(no_docs, TOKENIZER, end_id=1).collect() == []


def test_sample_corpus_packs_with_high_fill_ratio(spark, tokenizer, sample_dir):
    assignments = packed_chunks(spark, sample_dir).collect()
    chunks = expected_pieces(
        tokenizer, read_documents(spark, sample_dir).collect(), 2048
    )
    expected = [
        (doc_id, start, len(ids) // 4, zlib.crc32(ids), n)
        for doc_id, start, ids, n in chunks
    ]
    assert_same_rows([row[:5] for row in assignments], expected)
    assert assert_contiguous_and_get_fill_ratio(assignments, 2048) > 0.98
