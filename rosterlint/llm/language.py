"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram is encoded by rotating each letter
vector according to its position and multiplying them element-wise (binding). A text profile is the
sum of its trigram vectors (bundling), and a language prototype is the sum of its text profiles. The
model therefore stores one vector per language, regardless of corpus or alphabet size.
"""

import sys
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from hashlib import shake_128
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.llm.arrays import run_offsets, slice_by_bytes
from rosterlint.llm.frames import unique_column_name
from rosterlint.llm.tasks import SLICE_BYTES, Batches, map_batches, make_text_udf

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# Maximum number of texts and distinct trigrams per matrix multiplication when computing profiles.
_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """One L2-normalized prototype per language, sorted by language name in code-point order."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 2048) -> "LanguageModel":
        """Fit a model on the full `text` of every row with a non-null `lang`.

        Each task emits one partial sum per language. The sums are integers, so the model does not
        depend on partitioning. Languages whose texts contain no letters are excluded.
        """
        labelled_df = docs.filter("lang IS NOT NULL").select("lang", "text")
        labels = labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
        if len(labels) > MAX_LANGUAGES:
            raise ValueError(f"A model may hold at most {MAX_LANGUAGES:,} languages.")
        languages = sorted(row.lang for row in labels)
        sum_profiles = partial(
            _sum_language_profiles, languages=languages, dimensions=dimensions
        )
        sums_df = (
            map_batches(labelled_df, sum_profiles, "cell long, total long")
            .groupBy("cell")
            .sum("total")
        )
        prototypes = np.zeros((len(languages), dimensions))
        for flat_idx, total in sums_df.collect():
            prototypes.flat[flat_idx] = total
        nonzero_rows = np.flatnonzero(prototypes.any(axis=1))
        return cls(
            [languages[row] for row in nonzero_rows],
            _l2_normalize(prototypes[nonzero_rows]),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Predict each row's language from `text`, adding or replacing `lang_pred` and `score`.

        The score is the cosine similarity to the nearest prototype, clipped at 0. Ties go to the
        first language. Null texts and texts without letters get `und` with score 0, as do all
        texts if the model has no languages. Preserves every row and requires no shuffle.
        """
        result_type = "struct<lang_pred: string, score: double>"
        prediction = make_text_udf(docs.sparkSession, self._nearest, result_type)(
            "text"
        )
        temp_col = unique_column_name(docs, "nearest")
        fields = {field: F.col(temp_col)[field] for field in ("lang_pred", "score")}
        return docs.withColumn(temp_col, prediction).withColumns(fields).drop(temp_col)

    def _nearest(self, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        for start in range(0, len(texts) if self.languages else 0, _TEXT_BATCH_SIZE):
            batch = texts[start : start + _TEXT_BATCH_SIZE]
            profiles = sum_text_profiles(
                batch, np.arange(len(batch)), len(batch), self.prototypes.shape[1]
            )
            nonzero_rows = np.flatnonzero(profiles.any(axis=1))
            similarities = (
                _l2_normalize(profiles[nonzero_rows]) @ self.prototypes.T
            ).round(9)
            predictions[start + nonzero_rows] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[start + nonzero_rows] = similarities.max(axis=1).clip(0, 1)
        return pa.record_batch(
            {"lang_pred": predictions, "score": scores}
        ).to_struct_array()


@lru_cache(maxsize=8192)
def letter_vector(code_point: int, dimensions: int) -> np.ndarray:
    """Return a letter's +1/-1 vector, identical on every machine. Code point 0 is a word boundary."""
    digest = shake_128(code_point.to_bytes(4)).digest(dimensions)
    return (np.frombuffer(digest, np.int8) & 1) * np.int8(2) - np.int8(1)


def sum_text_profiles(
    texts: pa.Array, row_indices: np.ndarray, n_rows: int, dimensions: int
) -> np.ndarray:
    """Sum text profiles into a matrix, where `row_indices` gives the output row of each text."""
    alphabet, trigrams, trigram_rows, counts = _count_trigrams(
        texts, row_indices, n_rows
    )
    letter_vectors = np.stack(
        [letter_vector(code_point, dimensions) for code_point in alphabet.tolist()]
    )
    rotated = [np.roll(letter_vectors, shift, axis=1) for shift in (2, 1, 0)]
    offsets = run_offsets(trigrams)
    profiles = np.zeros((n_rows, dimensions))
    for start, stop in pairwise(
        [*range(0, len(offsets) - 1, _TRIGRAM_BATCH_SIZE), len(offsets) - 1]
    ):
        left, middle, right = np.unravel_index(
            trigrams[offsets[start:stop]], [len(alphabet)] * 3
        )
        trigram_vectors = rotated[0][left] * rotated[1][middle] * rotated[2][right]
        batch_slice = slice(offsets[start], offsets[stop])
        columns = np.repeat(np.arange(stop - start), np.diff(offsets[start : stop + 1]))
        frequencies = np.zeros((n_rows, stop - start), np.float32)
        frequencies[trigram_rows[batch_slice], columns] = counts[batch_slice]
        profiles += frequencies @ trigram_vectors.astype(np.float32)
    return profiles


def _count_trigrams(
    texts: pa.Array, row_indices: np.ndarray, n_rows: int
) -> tuple[np.ndarray, ...]:
    """Count letter-centred trigrams. Return the alphabet and sorted `(trigram, row, count)` arrays."""
    lowercase_texts = pc.utf8_lower(texts).fill_null("").to_pylist()
    joined_text = " ".join(["", *lowercase_texts, ""])
    code_points = _build_letter_table().take(
        np.frombuffer(joined_text.encode("utf-32-le"), "<u4")
    )
    is_used = np.bincount(code_points) > 0
    alphabet = np.flatnonzero(is_used)
    alphabet_size = len(alphabet)
    key_type = np.uint32 if alphabet_size**3 * n_rows < 2**32 else np.int64
    letter_ids = (np.cumsum(is_used) - 1).astype(key_type).take(code_points)
    keys = (
        (letter_ids[:-2] * alphabet_size + letter_ids[1:-1]) * alphabet_size
        + letter_ids[2:]
    ) * n_rows
    keys += np.repeat(
        row_indices.astype(key_type), [len(text) + 1 for text in lowercase_texts]
    )[:-1]
    keys, counts = np.unique(keys[letter_ids[1:-1] > 0], return_counts=True)
    return alphabet, *np.divmod(keys, n_rows), counts


@cache
def _build_letter_table() -> np.ndarray:
    """Build a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.int32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, 0).astype(
        np.intp
    )


def _sum_language_profiles(
    batches: Batches, languages: list[str], dimensions: int
) -> Batches:
    sums = np.zeros((len(languages), dimensions), np.int64)
    for batch in batches:
        labels = pc.index_in(batch["lang"], pa.array(languages, pa.string())).to_numpy()
        for batch_slice in slice_by_bytes(batch["text"], SLICE_BYTES // 2):
            unique_labels, row_indices = np.unique(
                labels[batch_slice], return_inverse=True
            )
            profiles = sum_text_profiles(
                batch["text"][batch_slice], row_indices, len(unique_labels), dimensions
            )
            sums[unique_labels] += profiles.astype(np.int64)
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        {"cell": nonzero_indices, "total": sums.flat[nonzero_indices]}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
