"""Count unigram tokenizer tokens without materializing them.

An Aho-Corasick automaton yields vocabulary matches ordered by end position. The Viterbi recursion
then needs only the best score and its token count at each position, with no lattice or backtracking.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from functools import lru_cache, partial
from operator import itemgetter

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rosterlint.llm.arrays import run_sums
from rosterlint.llm.encoding import WordCache, read_tokenizer_file
from rosterlint.llm.tasks import make_text_udf

# SentencePiece's space marker, and the penalty subtracted from the minimum score for unknowns.
_SPACE = "▁"
_UNKNOWN_PENALTY = 10.0

# (inclusive end position, (length, score, the character if unknown else None))
Match = tuple[int, tuple[int, float, str | None]]


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of a text.

    As in the reference tokenizers, ties at any position favor the longer last piece. With
    `byte_fallback`, an unknown character counts as one piece per UTF-8 byte; without it,
    consecutive unknown characters count as a single piece.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score, None))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._byte_fallback = byte_fallback
        self._memo = WordCache(partial(map, self.count), pa.int64())
        spans_words = any(_SPACE in piece.lstrip(_SPACE) for piece in scores)
        self._words_are_independent = _SPACE in scores and not spans_words

    def count(self, text: str) -> int:
        """Return the token count of one normalized text."""
        best = [(0.0, 0, None), *[(-math.inf, 0, None)] * len(text)]
        for end, (length, score, unknown_char) in self._matches(text):
            prefix_score, n_tokens, prev_unknown_char = best[end + 1 - length]
            if prefix_score + score > best[end + 1][0]:
                if unknown_char and self._byte_fallback:
                    n_tokens += len(unknown_char.encode())
                elif not (unknown_char and prev_unknown_char):
                    n_tokens += 1
                best[end + 1] = prefix_score + score, n_tokens, unknown_char
        return best[-1][1]

    def count_all(self, texts: list[str]) -> pa.Array:
        """Return each text's token count, caching per-word counts if no piece spans two words."""
        if not self._words_are_independent:
            return pa.array(map(self.count, texts), pa.int64())
        delimited = [
            text.replace(_SPACE, " " + _SPACE).replace(_SPACE + " ", _SPACE)
            for text in texts
        ]
        counts = self._memo(pc.split_pattern(pa.array(delimited, pa.string()), " "))
        return pa.array(run_sums(counts.values.to_numpy(), counts.offsets.to_numpy()))

    def _matches(self, text: str) -> Iterator[Match]:
        """Return matches ordered by end position, then by descending length."""
        vocab_matches = self._automaton.iter(text)
        if self._characters.issuperset(text):
            return vocab_matches
        unknown_matches = (
            (position, (1, self._unknown_score, character))
            for position, character in enumerate(text)
            if character not in self._characters
        )
        return heapq.merge(vocab_matches, unknown_matches, key=itemgetter(0))


def count_tokens(docs: DataFrame, model: str) -> DataFrame:
    """Add or replace `n_tokens`, the unigram token count of each full `text`.

    `model` is a SentencePiece file providing the normalization rules, pieces and scores. It is
    always treated as a unigram model: a BPE file is accepted, but its own encoder would merge
    differently. Scores are summed in double precision, and BOS/EOS tokens are not counted. Null or
    empty text has 0 tokens. All rows are returned, without a shuffle.
    """
    count_fn = partial(_count_slice, model=read_tokenizer_file(model))
    return docs.withColumn(
        "n_tokens", make_text_udf(docs.sparkSession, count_fn, "long")("text")
    )


def piece_scores(processor: SentencePieceProcessor) -> dict[str, float]:
    """Return the score of each piece, excluding control, byte, unknown and unused pieces."""
    reserved_checks = (
        processor.is_control,
        processor.is_byte,
        processor.is_unknown,
        processor.is_unused,
    )
    return {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(len(processor))
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }


@lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> tuple[SentencePieceProcessor, UnigramCounter]:
    processor = SentencePieceProcessor(model_proto=model)
    byte_fallback = processor.is_byte(processor.piece_to_id("<0x00>"))
    return processor, UnigramCounter(piece_scores(processor), byte_fallback)


def _count_slice(texts: pa.Array, model: bytes) -> pa.Array:
    processor, counter = _load_tokenizer(model)
    return counter.count_all(
        [processor.normalize(text or "") for text in texts.to_pylist()]
    )
