"""Tests for operator correctness and partition balance when one key holds a third of the rows."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from rosterlint.operators.bloom import FILTER_BYTES_SETTING, build_bloom_predicate
from rosterlint.operators.episodes import find_flag_episodes
from rosterlint.operators.joins import KeySet, lookup_join
from rosterlint.operators.materialize import materialize
from rosterlint.operators.member_lists import list_members, list_members_in_parts
from rosterlint.operators.ranking import balanced_sort, top_per_group
from rosterlint.operators.skew import find_hot_keys
from tests.builders import frame
from tests.compare import assert_same_rows

_ROW_COUNT = 90_000


def skewed_df(spark):
    """Build a DataFrame with one-third hot-key rows, one-sixth null keys and the rest rare keys."""
    key = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 5000) END AS key"
    return spark.range(_ROW_COUNT, numPartitions=16).selectExpr("id", key)


def lookup_df(spark):
    return spark.range(3000).selectExpr(
        "if(id = 0, 'hot', string(id)) AS key", "-id AS found"
    )


def get_largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def fixed_partitions(shuffling_spark):
    shuffling_spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield shuffling_spark
    shuffling_spark.conf.unset("spark.sql.adaptive.enabled")


def test_detects_hot_keys_including_null(spark):
    df = skewed_df(spark)
    hot_keys_df = df.filter(find_hot_keys(df, ["key"])).select("key").distinct()
    assert_same_rows(hot_keys_df, [("hot",), (None,)])
    assert find_hot_keys(df, ["key", "id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(either_spark, how):
    df = skewed_df(either_spark)
    right_df = lookup_df(either_spark)
    assert_same_rows(
        lookup_join(df, right_df, ["key"], how), df.join(right_df, "key", how)
    )


@pytest.mark.parametrize(
    "filter_bytes", [100_000, 2000, 8], ids=["roomy", "crowded", "overfull"]
)
def test_key_set_matches_semi_and_anti_joins(either_spark, filter_bytes):
    df = skewed_df(either_spark).select("key", "id")
    keys_df = lookup_df(either_spark).select("key")
    either_spark.conf.set(FILTER_BYTES_SETTING, filter_bytes)
    try:
        key_set = KeySet(keys_df)
    finally:
        either_spark.conf.unset(FILTER_BYTES_SETTING)
    assert_same_rows(key_set.matching(df), df.join(keys_df, "key", "left_semi"))
    for reused in (False, True):
        assert_same_rows(
            key_set.others(df, reused), df.join(keys_df, "key", "left_anti")
        )


def test_shuffled_lookup_join_balances_identical_rows(fixed_partitions):
    df = skewed_df(fixed_partitions).select("key")
    right_df = lookup_df(fixed_partitions)
    assert get_largest_partition_share(df.join(right_df, "key", "left")) > 1 / 3
    assert get_largest_partition_share(lookup_join(df, right_df, ["key"])) < 1 / 4


def test_balanced_sort_distributes_ties_across_partitions(fixed_partitions):
    df = skewed_df(fixed_partitions).select("key")
    assert get_largest_partition_share(balanced_sort(df, "key")) < 1 / 4
    assert balanced_sort(df, "key").collect() == df.orderBy("key").collect()


@pytest.mark.parametrize("count", [3, 1500])
def test_top_per_group_is_exact_for_small_and_large_limits(spark, count):
    top_df = top_per_group(skewed_df(spark), ["key"], [F.desc("id")], count).filter(
        "key = 'hot'"
    )
    expected = [
        (_ROW_COUNT - 3 * position, position) for position in range(1, count + 1)
    ]
    assert_same_rows(top_df.select("id", "position"), expected)


def members(spark):
    return (
        skewed_df(spark)
        .filter("key IS NOT NULL")
        .selectExpr("key", "string(id) AS member")
    )


def test_member_lists_are_complete_and_sorted(either_spark):
    df = members(either_spark)
    expected = defaultdict(list)
    for key, member in sorted(df.collect()):
        expected[key].append(member)

    full_lists = [(key, len(ids), "|".join(ids)) for key, ids in expected.items()]
    assert_same_rows(list_members(df, "key", "member", "|"), full_lists)
    parts = [
        (key, len(ids), start // 7 + 1, "|".join(ids[start : start + 7]))
        for key, ids in expected.items()
        for start in range(0, len(ids), 7)
    ]
    assert_same_rows(
        list_members_in_parts(df, "key", "member", "|", part_size=7), parts
    )


def test_list_members_raises_when_max_bytes_is_exceeded(spark):
    with pytest.raises(ValueError, match="in parts"):
        list_members(members(spark), "key", "member", "|", max_bytes=100_000)


@pytest.mark.parametrize(("filter_bytes", "most_strangers"), [(1 << 20, 0.02), (64, 1)])
def test_bloom_filter_keeps_matches_and_limits_false_positives(
    spark, filter_bytes, most_strangers
):
    session = spark.newSession()
    session.conf.set(FILTER_BYTES_SETTING, str(filter_bytes))
    df = session.range(_ROW_COUNT)
    filtered_df = df.filter(
        build_bloom_predicate(materialize(df.filter("id % 10 = 0")), ["id"])
    )
    assert filtered_df.filter("id % 10 = 0").count() == _ROW_COUNT / 10
    assert filtered_df.filter("id % 10 > 0").count() <= _ROW_COUNT * most_strangers


def compute_episodes_reference(events: list[tuple], flags: list[str]) -> list[tuple]:
    episodes = []
    for key, history in groupby(sorted(set(events)), lambda event: event[0]):
        history = list(history)
        for col_index, flag in enumerate(flags, start=2):
            runs = [
                (is_set, next(run)[1])
                for is_set, run in groupby(history, itemgetter(col_index))
            ]
            ends = [start for _, start in runs[1:]] + [None]
            spans = [(start, end) for (is_set, start), end in zip(runs, ends) if is_set]
            episodes += [
                (key, flag, number, *span) for number, span in enumerate(spans, start=1)
            ]
    return episodes


def test_flag_episodes_match_reference_for_hot_keys(spark):
    rng = Random(8)
    flags = ["flickers", "slow", "always", "never"]
    keys = rng.choices(
        ["busy"] * 300 + ["hectic"] * 200 + list(map(str, range(300))), k=60_000
    )
    events = [
        (key, time, rng.random() < 0.1, time % 25_000 > 9000, True, False)
        for time, key in enumerate(keys)
    ]
    events += [events[keys.index("busy")]] * 15_000
    schema = "key string, time int, " + ", ".join(f"{flag} boolean" for flag in flags)
    df = frame(spark, events, schema)
    assert df.filter(find_hot_keys(df, ["key"])).select("key").distinct().count() == 2

    episodes_df = find_flag_episodes(df, "key", ["time"], flags, "time")
    assert_same_rows(episodes_df, compute_episodes_reference(events, flags))
