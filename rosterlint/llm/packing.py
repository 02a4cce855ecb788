"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

A document is split only if it exceeds the sequence length. Chunks are hash-partitioned into shards,
and each shard is packed online (Csirik et al., 2006), so a task tracks only its partially filled
sequences.
"""

import math
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.llm.arrays import (
    sizes_to_offsets,
    pack,
    positions_in_runs,
    run_offsets,
    run_sums,
    unpack,
)
from rosterlint.llm.encoding import TOKEN_ID, read_tokenizer_file, text_encoder
from rosterlint.llm.frames import row_hash
from rosterlint.llm.tasks import Batches, map_batches, map_groups, map_slices

SHARD_DOCUMENTS = 50_000

_SEQUENCE_SCHEMA = """sequence_id long, n_tokens long, input_ids binary,
                pieces array<struct<offset: long, length: long, doc_id: long, start: long>>"""


class SumOfSquaresPacker:
    """Online bin packer that minimizes the sum of squared open-bin counts across fill levels.

    This keeps a few bins open at many different fill levels, so most items can fill one exactly.
    Ties go to the highest fill level.
    """

    def __init__(self, capacity: int):
        self.capacity, self.n_windows = capacity, 0
        self._open = defaultdict(list)
        # Cost change when a bin leaves or enters each fill level. Empty and full bins cost nothing.
        self._leaving = np.array([0, *[np.inf] * capacity])
        self._entering = np.array([*[1.0] * capacity, 0])

    def place(self, size: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin's id and previous fill level."""
        max_level = self.capacity - size
        cost_deltas = self._leaving[: max_level + 1] + self._entering[size:]
        level = max_level - int(cost_deltas[::-1].argmin())
        if level:
            bin_id = self._open[level].pop()
            self._recount(level)
        else:
            bin_id, self.n_windows = self.n_windows, self.n_windows + 1
        if level < max_level:
            self._open[level + size].append(bin_id)
            self._recount(level + size)
        return bin_id, level

    def _recount(self, level: int) -> None:
        count = len(self._open[level])
        self._leaving[level] = 1 - 2 * count if count else np.inf
        self._entering[level] = 1 + 2 * count


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Pack documents into training sequences `(sequence_id, n_tokens, input_ids, pieces)`.

    Every token appears exactly once. `input_ids` holds `sequence_length` little-endian 32-bit ids,
    right-padded. `pieces` lists `(offset, length, doc_id, start)` per chunk, from which attention
    masks and position ids can be derived. Each sequence is assembled in the task that packed it,
    so token ids are shuffled only once.
    """
    chunks_df = chunk_documents(docs, tokenizer_path, end_id, sequence_length)
    assigned_df = assign_chunks_to_sequences(
        chunks_df, estimate_num_shards(docs), sequence_length
    )
    assemble = partial(_assemble_sequences, capacity=sequence_length, pad_id=pad_id)
    return map_batches(
        assigned_df.sortWithinPartitions("sequence_id", "offset"),
        assemble,
        _SEQUENCE_SCHEMA,
    )


def chunk_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks.

    Returns `(doc_id, start, length, doc_tokens, ids)`. `tokenizer_path` points to a `tokenizers`
    library file. Null or empty text yields only `end_id`. Rows with null or duplicate ids are
    chunked normally. Other columns are ignored, and empty input produces no chunks.
    """
    chunk_slice = partial(
        _chunk_slice,
        definition=read_tokenizer_file(tokenizer_path),
        end_id=end_id,
        longest=sequence_length,
    )
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_slices(
        docs.select(F.col("doc_id").cast("long"), "text"), chunk_slice, schema
    )


def estimate_num_shards(docs: DataFrame) -> int:
    """Choose a shard count low enough that each shard's unfilled sequences add little padding."""
    return max(math.ceil(docs.count() / SHARD_DOCUMENTS), 1)


def assign_chunks_to_sequences(
    chunks_df: DataFrame, shards: int, sequence_length: int = 2048
) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with a `length`. Offsets start at 0 and leave no gaps.

    Each shard packs its longest chunks first, breaking ties by row hash for deterministic results.
    Sequence ids are unique but not consecutive.
    """
    chunks_df = chunks_df.drop("sequence_id", "offset")
    schema = (
        StructType([*chunks_df.schema]).add("sequence_id", "long").add("offset", "long")
    )
    # Before packing, `sequence_id` holds the shard id, which is also the shard's first sequence id.
    sharded_df = chunks_df.withColumn(
        "sequence_id", F.pmod(row_hash(chunks_df), F.lit(shards))
    )
    pack_shard = partial(_pack_shard, shards=shards, capacity=sequence_length)
    return map_groups(
        sharded_df,
        "sequence_id",
        pack_shard,
        schema,
        [F.desc("length"), row_hash(chunks_df)],
    )


def _chunk_slice(
    batch: pa.RecordBatch, definition: bytes, end_id: int, longest: int
) -> pa.RecordBatch:
    ids, doc_offsets = unpack(text_encoder(definition).encode(batch["text"]), TOKEN_ID)
    ids = np.insert(ids, doc_offsets[1:], end_id)
    doc_tokens = np.diff(doc_offsets) + 1
    n_chunks = -(-doc_tokens // longest)
    row_indices = np.repeat(np.arange(len(batch)), n_chunks)
    starts = positions_in_runs(sizes_to_offsets(n_chunks)) * longest
    lengths = np.minimum(doc_tokens[row_indices] - starts, longest)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[row_indices],
            "ids": pack(ids, sizes_to_offsets(lengths)),
        }
    )


def _pack_shard(shard: int, batches: Batches, shards: int, capacity: int) -> Batches:
    packer = SumOfSquaresPacker(capacity)
    for batch in batches:
        bin_ids, offsets = zip(*map(packer.place, batch["length"].to_pylist()))
        sequence_ids = pa.array(np.array(bin_ids) * shards + shard)
        assigned = batch.drop_columns("sequence_id").append_column(
            "sequence_id", sequence_ids
        )
        yield assigned.append_column("offset", pa.array(offsets))


def _assemble_sequences(batches: Batches, capacity: int, pad_id: int) -> Batches:
    for chunks in _rebatch_by_sequence(batches):
        sequence_offsets = run_offsets(chunks["sequence_id"].to_numpy())
        n_tokens = run_sums(chunks["length"].to_numpy(), sequence_offsets)
        padded_ids = np.full((len(n_tokens), capacity), pad_id, TOKEN_ID)
        padded_ids[np.arange(capacity) < n_tokens[:, None]] = unpack(
            chunks["ids"], TOKEN_ID
        )[0]
        chunk_metadata = chunks.select(
            ["offset", "length", "doc_id", "start"]
        ).to_struct_array()
        yield pa.record_batch(
            {
                "sequence_id": chunks["sequence_id"].take(sequence_offsets[:-1]),
                "n_tokens": n_tokens,
                "input_ids": pack(
                    padded_ids, np.arange(len(sequence_offsets)) * capacity
                ),
                "pieces": pa.ListArray.from_arrays(sequence_offsets, chunk_metadata),
            }
        )


def _rebatch_by_sequence(batches: Batches) -> Batches:
    """Rebatch rows, buffering each batch's last sequence in case it continues in the next batch."""
    pending = []
    for batch in batches:
        chunks = pa.concat_batches([*pending, batch])
        last_start = run_offsets(chunks["sequence_id"].to_numpy())[-2]
        pending = [chunks[last_start:]]
        if last_start:
            yield chunks[:last_start]
    yield from pending
