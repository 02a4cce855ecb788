"""Word shingle sets and their rarest-first prefixes, used to find near-duplicate candidates.

Under a global ordering of shingles, two similar sets must share one of their first few shingles.
This is the prefix filter (Bayardo et al., 2007), ordered here by corpus frequency. A document whose
prefix shingles occur nowhere else has no near duplicate, which prunes most of a corpus up front.

Frequencies are computed without creating a row per shingle. The corpus is partitioned into shards.
Each shard sends its distinct shingles and their counts to buckets as packed arrays, and each bucket
responds with one byte per shingle, in request order. On multi-hop routes, intermediate buckets
merge requests before forwarding them, so even the most frequent shingle arrives once per sender.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from rosterlint.llm.arrays import (
    sizes_to_offsets,
    pack,
    run_offsets,
    run_sums,
    encode_utf8,
    unpack,
)
from rosterlint.llm.frames import estimate_num_buckets
from rosterlint.llm.routing import MAX_FANOUT, Hop
from rosterlint.llm.rtree import count_vectors
from rosterlint.llm.tasks import Batches, map_groups, ship_library
from rosterlint.llm.words import WordOffsets
from rosterlint.operators.materialize import stage
from rosterlint.operators.skew import find_hot_keys

COUNT_VECTOR_DIMS = 64

_RANK_REQUEST_SCHEMA = "asker long, bucket long, keys binary, counts binary"
_RANK_RESPONSE_SCHEMA = "asker long, bucket long, ranks binary"
_PROFILE_SCHEMA = """doc_id long, n_shingles long, set_key binary,
              prefix array<long>, point array<int>, shingles array<long>"""


def profile_documents(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    shard_bytes: int,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Return `doc_id` and `n_shingles` for every row. Near-duplicate candidates also get:

    shingles  64-bit shingle hashes, excluding those known to be unique to the row
    prefix    the subset of `shingles` in the document's prefix
    point     count vector of `shingles`, with `COUNT_VECTOR_DIMS` dimensions
    set_key   128-bit digest of `shingles` and `n_shingles`, which fully determine the row's links
    """
    ship_library(docs.sparkSession)
    n_shards = estimate_num_buckets(docs, shard_bytes)
    hop = Hop.first(n_shards, max_fanout)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    if find_hot_keys(texts, ["doc_id"]) is not None:
        # Salt identical rows so they do not skew one shard. Materializing keeps the salt stable.
        texts = stage(texts.withColumn("number", F.monotonically_increasing_id()))
    shard_id = F.pmod(F.xxhash64(*texts.columns), F.lit(n_shards))
    sharded = texts.select(shard_id.alias("shard"), "doc_id", "text").groupBy("shard")

    def request_ranks(shard: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            _build_shingle_sets(shard, shingle_words)[0], return_counts=True
        )
        return _build_rank_requests(shard["shard"][0].as_py(), shingles, counts, hop)

    def build_profiles(shard: pa.Table, responses: pa.Table) -> pa.Table:
        return _profile_shard(shard, responses, shingle_words, threshold)

    responses = _resolve_rank_requests(
        sharded.applyInArrow(request_ranks, _RANK_REQUEST_SCHEMA), hop
    )
    return sharded.cogroup(responses.groupBy("asker")).applyInArrow(
        build_profiles, _PROFILE_SCHEMA
    )


def _build_shingle_sets(shard: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles as one flat array, with per-text offsets."""
    words = WordOffsets(encode_utf8(pc.ascii_lower(shard["text"])))
    shingles, offsets = words.windows(width, whole_if_short=True)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def _build_rank_requests(
    sender: int, shingles: np.ndarray, counts: np.ndarray, hop: Hop
) -> pa.Table:
    """Pack sorted distinct shingles into one request per bucket, truncating keys on the last hop.

    Collisions between truncated keys can only overestimate a shingle's frequency, and the prefix
    filter is exact under any global ordering.
    """
    digits = hop.digits(shingles)
    runs = run_offsets(digits)
    return pa.table(
        {
            "asker": np.full(len(runs) - 1, sender, np.int64),
            "bucket": hop.buckets(sender, digits[runs[:-1]]),
            "keys": pack(shingles.astype(np.uint32) if hop.is_last else shingles, runs),
            "counts": pack(np.minimum(counts, 255).astype(np.uint8), runs),
        }
    )


def _resolve_rank_requests(requests: DataFrame, hop: Hop) -> DataFrame:
    """Return one response row for each request row sent on this hop."""
    if hop.is_last:
        return map_groups(
            requests, "bucket", _compute_frequency_ranks, _RANK_RESPONSE_SCHEMA
        )

    def forward_requests(asked: pa.Table) -> pa.Table:
        shingles, inverse = np.unique(
            unpack(asked["keys"], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(inverse, unpack(asked["counts"], np.uint8)[0])
        return _build_rank_requests(
            asked["bucket"][0].as_py(), shingles, counts, hop.onward()
        )

    by_bucket = requests.groupBy("bucket")
    responses = _resolve_rank_requests(
        by_bucket.applyInArrow(forward_requests, _RANK_REQUEST_SCHEMA), hop.onward()
    )
    return by_bucket.cogroup(responses.groupBy("asker")).applyInArrow(
        _relay_rank_responses, _RANK_RESPONSE_SCHEMA
    )


def _relay_rank_responses(asked: pa.Table, replies: pa.Table) -> pa.Table:
    shingles, offsets = unpack(asked["keys"], np.uint64)
    ranks = pack(_lookup_shingle_ranks(shingles, replies), offsets)
    return asked.select(["asker", "bucket"]).append_column("ranks", ranks)


def _lookup_shingle_ranks(shingles: np.ndarray, responses: pa.Table) -> np.ndarray:
    """Look up each shingle's rank in the responses for the sorted distinct shingles."""
    distinct_ranks, _ = unpack(responses.sort_by("bucket")["ranks"], np.uint8)
    order = np.argsort(shingles)
    ranks = np.empty(len(shingles), np.uint8)
    ranks[order] = np.repeat(distinct_ranks, np.diff(run_offsets(shingles[order])))
    return ranks


def _compute_frequency_ranks(_: int, batches: Batches) -> Batches:
    """Compute each key's log-scaled frequency. Rank 0 means the key occurs in only one row."""
    requests = pa.Table.from_batches(batches)
    keys, offsets = unpack(requests["keys"], np.uint32)
    counts, _ = unpack(requests["counts"], np.uint8)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32)
    runs = run_offsets(indexed_keys >> 32)
    log_counts = np.minimum(8 * np.log2(run_sums(counts[order], runs)), 255).astype(
        np.uint8
    )
    ranks = np.empty(len(keys), np.uint8)
    ranks[order] = np.repeat(log_counts, np.diff(runs))
    responses = requests.select(["asker", "bucket"]).append_column(
        "ranks", pack(ranks, offsets)
    )
    yield from responses.to_batches()


def _profile_shard(
    shard: pa.Table, responses: pa.Table, width: int, threshold: Fraction
) -> pa.Table:
    shingles, offsets = _build_shingle_sets(shard, width)
    ranks = _lookup_shingle_ranks(shingles, responses)
    sizes = np.diff(offsets)
    n_unique = run_sums(ranks == 0, offsets)
    max_distance = 1 - threshold
    prefix_sizes = np.minimum(
        sizes * max_distance.numerator // max_distance.denominator + 1, sizes
    )
    is_candidate = (n_unique < prefix_sizes) & shard["doc_id"].is_valid().to_numpy()
    sets, prefixes, keys = [], [], []
    for row in np.flatnonzero(is_candidate):
        row_slice = slice(offsets[row], offsets[row + 1])
        is_shared = ranks[row_slice] > 0
        shared = shingles[row_slice][is_shared].view(np.int64)
        rarest_first = np.argsort(ranks[row_slice][is_shared], kind="stable")
        sets.append(shared)
        prefixes.append(shared[rarest_first[: prefix_sizes[row] - n_unique[row]]])
        keys.append(xxh3_128_digest(shared.tobytes(), seed=int(sizes[row])))

    scatter = partial(_scatter_with_nulls, chosen=is_candidate)
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_shingles": sizes,
            "set_key": scatter(keys, pa.binary()),
            "prefix": scatter(prefixes, pa.list_(pa.int64())),
            "point": scatter(
                list(count_vectors(sets, COUNT_VECTOR_DIMS)), pa.list_(pa.int32())
            ),
            "shingles": scatter(sets, pa.list_(pa.int64())),
        }
    )


def _scatter_with_nulls(
    values: list, kind: pa.DataType, chosen: np.ndarray
) -> pa.Array:
    """Return an array with `values` where the `chosen` mask is true and nulls elsewhere."""
    return pa.array(values, kind).take(pa.array(np.cumsum(chosen) - 1, mask=~chosen))
