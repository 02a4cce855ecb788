"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into overlapping blocks, and each word window is indexed under its block in the
earliest document that contains it. Each document is joined to only the blocks indexed for its
windows and greedily factorized against them. Factors at least one window long are duplicates.

Each input slice resolves its own duplicates and indexes a window only once, as does every bucket
on the window's route. As a result, even a passage shared by a third of the corpus creates neither
a hot key in the index nor a hot block.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from rosterlint.llm.arrays import (
    pack,
    positions_in_runs,
    run_offsets,
    encode_utf8,
    unpack,
)
from rosterlint.llm.frames import (
    estimate_num_buckets,
    stage_and_cleanup_shuffle,
    switched_on,
    unique_column_name,
)
from rosterlint.llm.routing import MAX_FANOUT, Hop
from rosterlint.llm.tasks import Batches, map_groups, map_slices, make_text_udf
from rosterlint.llm.words import WordOffsets

BUCKET_BYTES = 8 * 1024 * 1024

_WINDOWS_PER_BLOCK = 64
# An index entry is a window hash with its block id in the low bits. If a text has more blocks than
# those bits can represent, the ids wrap around and all blocks sharing an id are fetched together.
_BLOCK_BITS = 16
_BLOCK_ID_LIMIT = 1 << _BLOCK_BITS
_ENTRY_HASH_BITS = 64 - _BLOCK_BITS
# A separate routing hash selects the bucket, so every bit of the entry hash helps distinguish
# entries within a bucket, regardless of the number of buckets.
_ENTRIES_SCHEMA = "sender long, bucket long, entries binary, routes binary, holders binary, links binary"

# Shuffled rows may land in different slices when a task is retried. These settings make Spark
# detect the mismatch instead of mixing buckets from both attempts.
_SHUFFLE_CHECKSUM_SETTINGS = (
    "spark.sql.shuffle.orderIndependentChecksum.enabled",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch",
)

_LINK_DTYPE = np.dtype([("doc_id", "<i8"), ("source_id", "<i8"), ("block", "<i4")])
_DEDUP_RESULT_TYPE = """struct<text: string, n_words: long, n_removed: long,
                    spans: array<struct<start: long, end: long, source_id: long>>>"""
_SPAN_TYPE = pa.struct(
    [("start", pa.int64()), ("end", pa.int64()), ("source_id", pa.int64())]
)

Span = tuple[int, int, int]


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    bucket_bytes: int = BUCKET_BYTES,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Remove from each `text` the word windows that also occur under a smaller `doc_id`.

    Windows are matched against the original input, and the remaining text keeps its whitespace.
    Every row is returned with these columns, replacing any of the same names:

    n_words, n_removed  number of words in the input text, and how many were removed
    spans               `(start, end, source_id)` for each run of removed words, where `end` is
                        exclusive and `source_id` is an earlier document containing the run's start

    Null text stays null and has zero words. Duplicates within a text, or between rows with the same
    id, are preserved. Rows with a null id are excluded from matching. Empty input produces empty
    output.

    Matches are verified against the actual words before removal. The index is hash-based, so
    collisions hide a few windows per billion; an adjacent window normally retrieves their block.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    hop = Hop.first(estimate_num_buckets(texts, bucket_bytes), max_fanout)
    with switched_on(docs.sparkSession, *_SHUFFLE_CHECKSUM_SETTINGS):
        links = stage_and_cleanup_shuffle(
            _link_to_earlier_blocks(texts, window_words, hop)
        )
    join_key, blocks_col, result_col = (
        unique_column_name(docs, name) for name in ("owner", "blocks", "parsed")
    )
    references = _fetch_blocks(texts, links, window_words).toDF(join_key, blocks_col)
    dedup_udf = make_text_udf(
        docs.sparkSession,
        partial(_deduplicate_texts, width=window_words),
        _DEDUP_RESULT_TYPE,
    )
    fields = ("text", "n_words", "n_removed", "spans")
    return (
        docs.join(references, F.col("doc_id").eqNullSafe(F.col(join_key)), "left")
        .withColumn(result_col, dedup_udf("text", blocks_col))
        .withColumns({field: F.col(result_col)[field] for field in fields})
        .drop(join_key, blocks_col, result_col)
    )


def factorize(
    words: list[bytes], blocks: Sequence[tuple[int, bytes]], width: int
) -> Iterator[Span]:
    """Yield `(start, end, source_id)` for each greedy factor of at least `width` words.

    A standard greedy parse resumes at the end of a factor and would miss a match starting inside
    it. This parse resumes at the first window that crosses the factor's end, so factors may overlap.
    """
    dictionary, source_ids = [], []
    for source_id, block in blocks:
        dictionary += [*block.split(), None]
        source_ids += [source_id] * (len(dictionary) - len(source_ids))
    window_positions = dict(zip(_sliding_windows(dictionary, width), count()))
    end = 0
    for start, match_pos in enumerate(
        map(window_positions.get, _sliding_windows(words, width))
    ):
        if match_pos is not None and start + width > end:
            end = start + width
            while (
                end < len(words) and words[end] == dictionary[match_pos + end - start]
            ):
                end += 1
            yield start, end, source_ids[match_pos]


def _sliding_windows(words: list, width: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(width)))


def _link_to_earlier_blocks(texts: DataFrame, width: int, hop: Hop) -> DataFrame:
    """Return `(doc_id, source_id, block)` links covering each document's duplicate windows.

    Each bucket processes its rows in sender order, so a retried task produces identical output.
    """
    build_index = partial(_index_slice, width=width, hop=hop)
    entries = map_slices(
        texts.filter("doc_id IS NOT NULL"), build_index, _ENTRIES_SCHEMA
    )
    while not hop.is_last:
        hop = hop.onward()
        entries = map_groups(
            entries,
            "bucket",
            partial(_relay_entries, hop=hop),
            _ENTRIES_SCHEMA,
            ["sender"],
        )
    schema = "doc_id long, source_id long, block int"
    return map_groups(entries, "bucket", _link_bucket, schema, ["sender"]).distinct()


def _index_slice(batch: pa.RecordBatch, width: int, hop: Hop) -> pa.RecordBatch:
    words = WordOffsets(encode_utf8(batch["text"]))
    hashes, offsets = words.windows(width)
    routes = words.windows(width, variant=1)[0] >> 32
    doc_ids = batch["doc_id"].to_numpy()
    block_ids = (
        positions_in_runs(offsets) // _WINDOWS_PER_BLOCK & _BLOCK_ID_LIMIT - 1
    ).view(np.uint64)
    sender = xxh3_64_intdigest(doc_ids.tobytes(), seed=int(hashes.sum())) >> 1
    window_doc_ids = np.repeat(doc_ids, np.diff(offsets))
    return _partition_entries(
        sender,
        hashes << _BLOCK_BITS | block_ids,
        routes,
        window_doc_ids,
        np.empty(0, _LINK_DTYPE),
        hop,
    )


def _relay_entries(sender: int, batches: Batches, hop: Hop) -> Batches:
    bucket = pa.Table.from_batches(batches)
    entries, doc_ids, resolved_links = _unpack_bucket(bucket)
    routes, _ = unpack(bucket["routes"], np.uint32)
    yield _partition_entries(
        sender, entries, routes.astype(np.uint64), doc_ids, resolved_links, hop
    )


def _partition_entries(
    sender: int,
    entries: np.ndarray,
    routes: np.ndarray,
    doc_ids: np.ndarray,
    resolved_links: np.ndarray,
    hop: Hop,
) -> pa.RecordBatch:
    """Deduplicate windows and partition them by bucket, forwarding the links resolved so far."""
    keys = routes << _ENTRY_HASH_BITS | entries >> _BLOCK_BITS
    digits = hop.digits(routes << 32)
    duplicate_idx, earliest_idx = _find_duplicate_keys(keys, doc_ids)
    distinct_idx = np.delete(np.arange(len(keys)), duplicate_idx)
    distinct_idx = distinct_idx[np.argsort(digits[distinct_idx], kind="stable")]
    runs = run_offsets(digits[distinct_idx])
    next_routes = pa.nulls(len(runs) - 1, pa.binary())
    if not hop.is_last:
        next_routes = pack(routes[distinct_idx].astype(np.uint32), runs)

    text_order = np.argsort(duplicate_idx)
    new_links = _build_links(
        entries, doc_ids, duplicate_idx[text_order], earliest_idx[text_order]
    )
    links = np.concatenate([resolved_links, new_links[run_offsets(new_links)[:-1]]])
    return pa.record_batch(
        {
            "sender": np.full(len(runs) - 1, sender, np.int64),
            "bucket": hop.buckets(sender, digits[distinct_idx[runs[:-1]]]),
            "entries": pack(entries[distinct_idx], runs),
            "routes": next_routes,
            "holders": pack(doc_ids[distinct_idx], runs),
            "links": pack(links, np.linspace(0, len(links), len(runs), dtype=np.int64)),
        }
    )


def _unpack_bucket(bucket: pa.Table) -> list[np.ndarray]:
    dtypes = {"entries": np.uint64, "holders": np.int64, "links": _LINK_DTYPE}
    return [unpack(bucket[name], dtype)[0] for name, dtype in dtypes.items()]


def _link_bucket(_: int, batches: Batches) -> Batches:
    entries, doc_ids, resolved_links = _unpack_bucket(pa.Table.from_batches(batches))
    new_links = _build_links(
        entries, doc_ids, *_find_duplicate_keys(entries >> _BLOCK_BITS, doc_ids)
    )
    links = np.concatenate([resolved_links, new_links])
    yield pa.record_batch({name: links[name].copy() for name in _LINK_DTYPE.names})


def _find_duplicate_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicates and, for each, the index of its key's earliest occurrence.

    The earliest occurrence is the first with the smallest document id, and is not a duplicate.
    """
    order = np.argsort(keys)
    sizes = np.diff(run_offsets(keys[order]))
    order, sizes = order[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]

    def min_per_key(values: np.ndarray) -> np.ndarray:
        return np.repeat(np.minimum.reduceat(values, np.cumsum(sizes) - sizes), sizes)

    has_min_doc_id = doc_ids[order] == min_per_key(doc_ids[order])
    earliest_idx = min_per_key(np.where(has_min_doc_id, order, len(keys)))
    return order[order != earliest_idx], earliest_idx[order != earliest_idx]


def _build_links(
    entries: np.ndarray,
    doc_ids: np.ndarray,
    duplicate_idx: np.ndarray,
    earliest_idx: np.ndarray,
) -> np.ndarray:
    links = np.empty(len(duplicate_idx), _LINK_DTYPE)
    links["doc_id"], links["source_id"] = doc_ids[duplicate_idx], doc_ids[earliest_idx]
    links["block"] = entries[earliest_idx] % _BLOCK_ID_LIMIT
    return links[links["source_id"] < links["doc_id"]]


def _fetch_blocks(texts: DataFrame, links: DataFrame, width: int) -> DataFrame:
    """Return `(doc_id, blocks)`, with at most one block per window of the document.

    This join on `texts` is null-safe, like the join used for parsing, so both share one shuffle.
    """
    block_requests = links.groupBy("source_id").agg(
        F.collect_set("block").alias("numbers")
    )
    sources = texts.join(block_requests, F.col("doc_id").eqNullSafe(F.col("source_id")))
    schema = "source_id long, block int, words binary"
    blocks = map_slices(sources, partial(_extract_blocks, width=width), schema)
    linked_blocks = links.join(blocks, ["source_id", "block"])
    return linked_blocks.groupBy("doc_id").agg(
        F.collect_list(F.struct("source_id", "words"))
    )


def _extract_blocks(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    blocks = set()
    columns = (batch[name].to_pylist() for name in ("source_id", "numbers"))
    for text, source_id, block_ids in zip(encode_utf8(batch["text"]), *columns):
        words = text.split()
        starts = range(0, len(words) - width + 1, _WINDOWS_PER_BLOCK)
        blocks.update(
            (
                source_id,
                block_id,
                b" ".join(words[start : start + _WINDOWS_PER_BLOCK + width - 1]),
            )
            for block_id in block_ids
            for start in starts[block_id::_BLOCK_ID_LIMIT]
        )
    block_type = pa.struct(
        [("source_id", pa.int64()), ("block", pa.int32()), ("words", pa.binary())]
    )
    return pa.RecordBatch.from_struct_array(pa.array(sorted(blocks), block_type))


def _deduplicate_texts(texts: pa.Array, references: pa.Array, width: int) -> pa.Array:
    encoded = encode_utf8(texts)
    words = WordOffsets(encoded)
    spans = [[] for _ in encoded]
    for row, blocks in enumerate(references.to_pylist()):
        if blocks:
            latest_first = sorted(
                (tuple(block.values()) for block in blocks), reverse=True
            )
            spans[row] = _merge_spans(
                factorize(encoded[row].split(), latest_first, width)
            )
            starts = words.starts[words.bounds[row] : words.bounds[row + 1]]
            encoded[row] = _remove_spans(
                encoded[row], starts - words.text_starts[row], spans[row]
            )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    result = {
        "text": pa.array(encoded, pa.binary(), mask=is_null).view(pa.string()),
        "n_words": np.diff(words.bounds),
        "n_removed": [
            sum(end - start for start, end, _ in row_spans) for row_spans in spans
        ],
        "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
    }
    return pa.record_batch(result).to_struct_array()


def _merge_spans(factors: Iterator[Span]) -> list[Span]:
    spans = []
    for start, end, source_id in factors:
        if spans and start <= spans[-1][1]:
            start, _, source_id = spans.pop()
        spans.append((start, end, source_id))
    return spans


def _remove_spans(text: bytes, word_starts: np.ndarray, spans: list[Span]) -> bytes:
    """Remove the words in each span from the text, along with their trailing whitespace."""
    offsets = np.append(word_starts, len(text))
    bounds = [
        0,
        *(offsets[word_idx] for span in spans for word_idx in span[:2]),
        len(text),
    ]
    return b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
