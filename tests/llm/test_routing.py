"""Equal hashes are routed to the same bucket from any source, and fanout is bounded."""

import numpy as np
import pytest

from rosterlint.llm.routing import MAX_FANOUT, Hop

HASHES = np.sort(np.random.default_rng(0).integers(0, 2**64, 600_000, np.uint64))


def trace_route(hop: Hop, source: int, hash_value: int) -> list[int]:
    bucket = int(hop.buckets(source, hop.digits(np.array([hash_value], np.uint64)))[0])
    return (
        [bucket]
        if hop.is_last
        else [bucket, *trace_route(hop.onward(), bucket, hash_value)]
    )


@pytest.mark.parametrize(
    ("buckets", "max_fanout", "fanout", "hops"),
    [
        (1, 2, 1, 1),
        (16, 16, 16, 1),
        (17, 16, 5, 2),
        (256, 16, 16, 2),
        (1000, 10, 10, 3),
    ],
)
def test_final_bucket_depends_only_on_hash(buckets, max_fanout, fanout, hops):
    first_hop = Hop.first(buckets, max_fanout)
    assert first_hop == Hop(fanout, hops)
    for hash_value in (0, 2**64 - 1, *HASHES[::50_000].tolist()):
        (final_bucket,) = {
            trace_route(first_hop, source, hash_value)[-1]
            for source in range(-40, 1000, 7)
        }
        assert 0 <= final_bucket < fanout**hops


def test_hashes_stay_batched_and_hot_key_is_spread_with_millions_of_buckets():
    first_hop = Hop.first(12_500_000)
    assert first_hop.hops == 2 and first_hop.fanout <= MAX_FANOUT
    assert len(HASHES) / len(np.unique(first_hop.digits(HASHES))) > 150
    intermediate_buckets = [
        trace_route(first_hop, source, 12345)[0]
        for source in range(3 * first_hop.fanout)
    ]
    assert np.unique(intermediate_buckets, return_counts=True)[1].max() == 3


def test_digits_are_monotonic_in_hash_within_source_bucket():
    first_hop = Hop.first(900, 30)
    bucket_hashes = HASHES[first_hop.digits(HASHES) == 7]
    digits = first_hop.onward().digits(bucket_hashes).tolist()
    assert digits == sorted(digits) and set(digits) == set(range(30))


def test_rejects_fanout_too_small_to_reach_all_buckets():
    with pytest.raises(ValueError):
        Hop.first(2, max_fanout=1)
