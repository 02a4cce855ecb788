"""Token counts match the unigram encoders of Hugging Face Tokenizers and SentencePiece."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from rosterlint.llm.encoding import read_tokenizer_file
from rosterlint.llm.queries import SENTENCEPIECE_MODEL, read_documents, token_counts
from rosterlint.llm.token_counts import UnigramCounter, count_tokens, piece_scores
from tests.compare import assert_same_rows
from tests.llm.corpora import make_edge_case_rows


def make_unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    reserved = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    return Unigram(
        [*((piece, 0.0) for piece in reserved), *scores.items()], 0, byte_fallback
    )


@pytest.fixture(scope="module")
def processor() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL))


def expected_counts(processor, rows) -> list[tuple]:
    model = make_unigram_model(piece_scores(processor), byte_fallback=True)
    return [
        (row[0], len(model.tokenize(processor.normalize(row[1] or "")))) for row in rows
    ]


def test_tie_break_prefers_longer_last_piece():
    scores = {"a": -1, "b": -1, "c": -9, "d": -1, "cd": -1, "abc": -2}
    assert UnigramCounter(scores, byte_fallback=False).count("abcd") == len(
        ["a", "b", "cd"]
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-4, -1), min_size=1
    ),
    st.lists(st.text("ab▁é😀", max_size=14), min_size=1, max_size=3),
    st.booleans(),
)
def test_counts_match_full_tokenizer_for_any_vocabulary(scores, texts, byte_fallback):
    model = make_unigram_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count_all(texts)
    assert counts.to_pylist() == [len(model.tokenize(text)) for text in texts]


def test_counts_match_sentencepiece_unigram_mode(processor):
    # Appending these bytes to the serialized model sets the trainer's model type to unigram.
    unigram_processor = SentencePieceProcessor(
        model_proto=read_tokenizer_file(SENTENCEPIECE_MODEL) + b"\x12\2\x18\1"
    )
    texts = [
        "Counting pieces without listing them.",
        "Unbelievably thorough tokenization",
    ]
    counter = UnigramCounter(piece_scores(processor), byte_fallback=True)
    counts = counter.count_all([processor.normalize(text) for text in texts])
    assert counts.to_pylist() == [len(ids) for ids in unigram_processor.encode(texts)]


def test_handles_edge_case_rows_and_empty_input(processor, odd_docs, no_docs):
    counts_df = count_tokens(odd_docs, SENTENCEPIECE_MODEL).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, expected_counts(processor, make_edge_case_rows()))
    assert count_tokens(no_docs, SENTENCEPIECE_MODEL).collect() == []


def test_sample_corpus_counts_match_reference(spark, processor, sample_dir):
    rows = read_documents(spark, sample_dir).collect()
    assert_same_rows(token_counts(spark, sample_dir), expected_counts(processor, rows))
