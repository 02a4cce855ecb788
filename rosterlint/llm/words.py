"""Split text into words on ASCII whitespace and hash word n-grams."""

from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rosterlint.llm.arrays import sizes_to_offsets

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
_SHORT_WORD_BYTES = 32
# The odd multipliers of the SplitMix64 generator.
_HASH_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(r"\S+"), 0)


def word_count(text: Column | str) -> Column:
    return F.size(split_words(text)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s{2,}|[\t-\r]", " "))


class WordOffsets:
    """Byte offsets of the words in a batch of texts.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` starts at `data[text_starts[t]]` and contains
    words `bounds[t]` (inclusive) to `bounds[t + 1]` (exclusive).
    """

    def __init__(self, texts: list[bytes]):
        self.data = b" ".join([b"", *texts, b" " * 8])
        byte_values = np.frombuffer(self.data, np.uint8)
        is_space = (byte_values == 0x20) | (
            (byte_values >= 0x09) & (byte_values <= 0x0D)
        )
        word_boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts = word_boundaries[::2].copy()
        self.ends = word_boundaries[1::2]
        self.text_starts = sizes_to_offsets([len(text) + 1 for text in texts]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        hashes = lengths.astype(np.uint64) * _HASH_STEP
        pending = slice(None)
        for offset in range(0, _SHORT_WORD_BYTES, 8):
            excess_bits = 8 * np.maximum(offset + 8 - lengths[pending], 0)
            chunk = uint64_view[self.starts[pending] + offset] << excess_bits.view(
                np.uint64
            )
            hashes[pending] = _mix64(hashes[pending] ^ chunk)
            pending = np.flatnonzero(lengths > offset + 8)
        for word_idx in pending.tolist():
            hashes[word_idx] = xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes

    def windows(
        self, width: int, whole_if_short: bool = False, variant: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return 64-bit hashes of each text's `width`-word n-grams, and their per-text offsets.

        With `whole_if_short`, a text with at least one but fewer than `width` words yields one
        n-gram. `variant` (0, 1 or 2) selects an independent hash of the same n-grams.
        """
        word_hashes = self.hashes
        word_counts = np.diff(self.bounds)
        ngram_hashes = word_hashes.copy()
        multiplier = (_HASH_STEP, *_MIX_MULTIPLIERS)[variant]
        for offset in range(1, width):
            ngram_hashes *= multiplier
            ngram_hashes[:-offset] += word_hashes[offset:]
        ngram_counts = np.maximum(word_counts - width + 1, 0)
        if whole_if_short:
            for text_idx in np.flatnonzero((word_counts > 0) & (ngram_counts == 0)):
                start, end = self.bounds[text_idx : text_idx + 2]
                ngram_hashes[start], ngram_counts[text_idx] = (
                    xxh3_64_intdigest(word_hashes[start:end].tobytes()),
                    1,
                )
        run_lengths = np.column_stack(
            [ngram_counts, word_counts - ngram_counts]
        ).ravel()
        valid_mask = np.repeat(np.tile([True, False], len(ngram_counts)), run_lengths)
        return ngram_hashes[valid_mask], sizes_to_offsets(ngram_counts)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to equal-width range buckets, preserving sort order."""
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
        np.min_scalar_type(n_buckets)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values ^= values >> 30
        values *= multiplier
    values ^= values >> 31
    return values
