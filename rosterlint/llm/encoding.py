"""Fast corpus tokenization using a per-word cache."""

import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rosterlint.llm.arrays import sizes_to_offsets, pack

TOKEN_ID = np.dtype("<u4")

_REMEMBERED_WORDS = 300_000
_LONGEST_REMEMBERED = 64
# Decay usage counts on every call so the cache adapts when the input language changes.
_FADING = 0.98
_WORDS_PER_CALL = 256
_SPACING_PROBE = " It's  a\tsmall,\n\nplain (12) test .\r\n\x0bEnd\x0cof it "


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `$TOKENIZER_DIR` if it is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Memoize a per-word function, caching results for the most frequent words in Arrow arrays."""

    def __init__(
        self, compute: Callable[[list[str]], Iterable], result_type: pa.DataType
    ):
        self._compute = compute
        self._words = pa.array([], pa.string())
        self._results = pa.array([], result_type)
        self._uses = np.zeros(0)

    def __call__(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Map each word in `word_lists` to its cached or newly computed result."""
        num_cached = len(self._words)
        input_words = word_lists.values.cast(pa.string())
        # Dictionary codes follow first appearance, so cached words keep their indices.
        encoded = pa.concat_arrays([self._words, input_words]).dictionary_encode()
        words = encoded.dictionary
        codes = encoded.indices[num_cached:]
        computed = self._compute(
            words[num_cached:].to_numpy(zero_copy_only=False).tolist()
        )
        results = pa.concat_arrays(
            [self._results, pa.array(computed, self._results.type)]
        )

        counts = np.bincount(codes, minlength=len(words)).astype(float)
        counts[:num_cached] += self._uses * _FADING
        keep_idx = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _LONGEST_REMEMBERED
        )
        if len(keep_idx) > _REMEMBERED_WORDS:
            keep_idx = np.sort(
                keep_idx[
                    np.argsort(counts[keep_idx], kind="stable")[-_REMEMBERED_WORDS:]
                ]
            )
        self._words, self._results, self._uses = (
            words.take(keep_idx),
            results.take(keep_idx),
            counts[keep_idx],
        )
        pa.default_memory_pool().release_unused()
        return pa.ListArray.from_arrays(word_lists.offsets, results.take(codes))


class TextEncoder:
    """Encode text as token ids with a `tokenizers` model, without adding special tokens.

    Tokenizers that split on whitespace and discard it run on distinct words only, which is several
    times faster. All other tokenizers run on the full text.
    """

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._encode_words, pa.binary())
        per_word_ids = b"".join(map(self._encode_text, _SPACING_PROBE.split()))
        self._ignores_spacing = per_word_ids == self._encode_text(_SPACING_PROBE)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of packed `TOKEN_ID`s. Nulls produce no tokens."""
        texts = texts.fill_null("")
        if self._ignores_spacing:
            return pc.binary_join(self._memo(pc.ascii_split_whitespace(texts)), b"")
        return pa.array(map(self._encode_text, texts.to_pylist()), pa.binary())

    def _encode_text(self, text: str) -> bytes:
        ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, TOKEN_ID).tobytes()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in batches to halve the cost, using token offsets to split ids by word."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoded = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = sizes_to_offsets([len(word) + 1 for word in batch])
            offsets = np.searchsorted(
                [start for start, _ in encoded.offsets], word_starts
            )
            yield from pack(np.array(encoded.ids, TOKEN_ID), offsets).to_numpy(
                zero_copy_only=False
            )


@lru_cache(maxsize=1)
def text_encoder(definition: bytes) -> TextEncoder:
    """Return the worker's cached encoder, so its word cache is reused across tasks."""
    return TextEncoder(definition)
