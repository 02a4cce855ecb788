"""Tests for trigram profiles against a reference bind-and-bundle encoding, and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa

from rosterlint.llm.language import LanguageModel, sum_text_profiles, letter_vector
from rosterlint.llm.queries import document_languages, read_documents
from tests.llm.corpora import make_documents, make_edge_case_rows


def compute_expected_profile(text: str | None, dimensions: int) -> np.ndarray:
    code_points = [
        0,
        *(ord(char) if char.isalpha() else 0 for char in (text or "").lower()),
        0,
    ]
    profile = np.zeros(dimensions)
    for trigram in zip(code_points, code_points[1:], code_points[2:]):
        if trigram[1]:
            left, middle, right = (
                letter_vector(code_point, dimensions) for code_point in trigram
            )
            profile += np.roll(left, 2) * np.roll(middle, 1) * right
    return profile


def test_profiles_match_per_trigram_reference():
    large_alphabet = "".join(map(chr, range(0x4E00, 0x5600)))
    for texts in (
        ["Banana,  bandana!", None, "a", "", "12 ?", "Größe ж"],
        [large_alphabet, "b"],
    ):
        profiles = sum_text_profiles(
            pa.array(texts), np.arange(len(texts)), len(texts), 64
        )
        assert (
            profiles == [compute_expected_profile(text, 64) for text in texts]
        ).all()


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row.doc_id: row.lang for row in read_documents(spark, sample_dir).collect()
    }
    rows = document_languages(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )


def test_handles_edge_case_rows(spark, odd_docs):
    model = LanguageModel.fit(odd_docs)
    rows = model.predict(odd_docs).collect()
    assert model.languages == ["de", "en", "es", "fr"] and len(rows) == len(
        make_edge_case_rows()
    )
    for row in rows:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in model.languages and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert (
        LanguageModel.fit(make_documents(spark, make_edge_case_rows(), 1)).prototypes
        == model.prototypes
    ).all()


def test_ties_resolve_to_first_language(spark):
    docs = make_documents(spark, [(1, "same", "b"), (2, "same", "a"), (3, "123", "0")])
    model = LanguageModel.fit(docs)
    assert model.languages == ["a", "b"]
    assert {row[-2:] for row in model.predict(docs).collect()} == {("a", 1), ("und", 0)}


def test_model_fit_on_empty_input_predicts_undetermined(spark, no_docs):
    model = LanguageModel.fit(no_docs)
    assert model.predict(no_docs).collect() == []
    assert model.predict(make_documents(spark, [(1, "text")])).first()[-2:] == (
        "und",
        0,
    )
