"""An exact similarity self-join on strings within an edit distance of two.

Strings are only compared within blocks of bounded size. A small group is a single block. A large
group is blocked by string length, and oversized blocks are split by the pigeonhole principle (Li,
Deng, Wang and Feng, "Pass-Join", VLDB 2011): two edits leave at least two of a string's four
segments intact. For each choice of two edited segments, strings are assigned to a sub-block keyed
by the other two. The edited segments form the same problem at half the length, so splitting
repeats while a block is oversized. There are no false negatives, and long common prefixes or
suffixes do not degrade the blocking.
"""

from itertools import combinations
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.bits import pack_bits
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, materialize
from rosterlint.operators.skew import get_shuffle_partitions

# Maximum rows compared pairwise in a whole group and in one block of a large group. The block
# limit is lower because each string is replicated to many blocks.
GROUP_SIZE = 1024
BLOCK_SIZE = 256
TILE_SIZE = 256

_MAX_EDITS = 2
_NUM_SEGMENTS = 4

# Bitmask of the characters in a string: one bit each for a-z and 0-9, plus 27 bits shared by all
# non-ASCII characters. An edit sets at most one bit and clears at most one, so the mask prunes
# most candidates far more cheaply than computing the edit distance.
_ASCII_CHAR_MASK_SQL = pack_bits(
    f"contains(text, '{char}')" for char in ascii_lowercase + digits
)
_NON_ASCII_CHAR_MASK_SQL = """aggregate(split(if(octet_length(text) > length(text), text, NULL), ''), 0L,
    (bits, letter) -> bits | if(ascii(letter) < 128, 0, shiftleft(1L, 36 + ascii(letter) % 27)))"""
_CHAR_MASK_SQL = f"{_ASCII_CHAR_MASK_SQL} | coalesce({_NON_ASCII_CHAR_MASK_SQL}, 0)"
_CHAR_MASK_FILTER_SQL = f"""bit_count(a.letters & ~b.letters) <= {_MAX_EDITS}
                       AND bit_count(b.letters & ~a.letters) <= {_MAX_EDITS}"""
# With a threshold, Spark exits early and returns -1 if the distance exceeds it.
_EDIT_DISTANCE_SQL = f"levenshtein(a.text, b.text, {_MAX_EDITS})"


def similar_pairs(
    df: DataFrame,
    group_size: int = GROUP_SIZE,
    block_size: int = BLOCK_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Match non-null `(id, group, text)` rows as `(id_a, id_b, group, distance)`, `id_a < id_b`."""
    sizes_df = df.groupBy("group").count()
    large_groups = materialize(
        sizes_df.filter(F.col("count") > group_size).select("group")
    )
    if not large_groups.rows:
        return _pairs_in_small_groups(df)
    small_df, large_df = (
        lookup_join(df, large_groups, ["group"], how)
        for how in ("left_anti", "left_semi")
    )
    return _pairs_in_small_groups(small_df).unionByName(
        _pairs_in_large_groups(large_df, block_size, tile_size)
    )


def _join_candidates(
    left_df: DataFrame, right_df: DataFrame, block_keys: list[str]
) -> DataFrame:
    """Pair rows `a` and `b` per block, filtered by character mask. Blocks are spread over tasks."""
    return (
        left_df.alias("a")
        .join(right_df.hint("merge").alias("b"), block_keys)
        .filter(_CHAR_MASK_FILTER_SQL)
    )


def _pairs_in_small_groups(df: DataFrame) -> DataFrame:
    with_mask_df = df.selectExpr("*", f"{_CHAR_MASK_SQL} AS letters")
    matches_df = _join_candidates(with_mask_df, with_mask_df, ["group"]).filter(
        f"a.id < b.id AND {_EDIT_DISTANCE_SQL} >= 0"
    )
    return matches_df.selectExpr(
        "a.id AS id_a", "b.id AS id_b", "group", f"{_EDIT_DISTANCE_SQL} AS distance"
    )


def _pairs_in_large_groups(df: DataFrame, block_size: int, tile_size: int) -> DataFrame:
    """Deduplicate strings before matching, then expand only the matches back to ID pairs."""
    counts_df = df.groupBy("group", "text").agg(F.expr("count(*) AS copies"))
    # Block splitting multiplies the rows, so use more partitions than their current size needs.
    repartitioned_df = counts_df.repartition(
        get_shuffle_partitions(df), "group", "text"
    )
    texts_df = checkpoint(
        repartitioned_df.selectExpr("*", f"{_CHAR_MASK_SQL} AS letters")
    )
    duplicates_df = texts_df.filter("copies > 1").selectExpr(
        "group",
        "struct(text, copies) AS a",
        "struct(text, copies) AS b",
        "0 AS distance",
    )
    matches_df = checkpoint(
        _find_similar_texts(texts_df, block_size).unionByName(duplicates_df)
    )
    return _expand_to_id_pairs(df, matches_df, tile_size)


def _find_similar_texts(texts_df: DataFrame, block_size: int) -> DataFrame:
    """Return `(group, a, b, distance)` for pairs of similar but distinct strings.

    A block holds strings of one base length, marked `home`, and probe strings up to two characters
    `longer`. `rest` is the part of a string that can still differ within its block. Once it is no
    longer than the maximum edit distance, all `home` strings match and splitting stops.
    """
    exploded_df = texts_df.selectExpr(
        "*", f"explode(sequence(0, {_MAX_EDITS})) AS longer"
    )
    entries_df = exploded_df.selectExpr(
        "*",
        "xxhash64(group, length(text) - longer) AS block",
        "text AS rest",
        "longer = 0 AS home",
    )
    matches_df = None
    while True:
        blocks_df = (
            entries_df.filter(f"length(rest) - longer > {_MAX_EDITS}")
            .groupBy("block")
            .agg(F.expr("count(*) AS entries"), F.expr("bool_or(home) AS inhabited"))
        )
        large_blocks = materialize(
            blocks_df.filter(F.col("entries") > block_size).drop("entries")
        )
        small_df = (
            lookup_join(entries_df, large_blocks, ["block"], "left_anti")
            if large_blocks.rows
            else entries_df
        )
        matches_df = (
            _match_within_blocks(small_df)
            if matches_df is None
            else matches_df.unionByName(_match_within_blocks(small_df))
        )
        if not large_blocks.rows:
            return matches_df.distinct()
        to_split_df = lookup_join(entries_df, large_blocks, ["block"], "inner").filter(
            "inhabited"
        )
        entries_df = _split_blocks(checkpoint(to_split_df.drop("inhabited")))


def _enumerate_edit_layouts(length_diff: int) -> list[tuple[int, int, int]]:
    """List `(first, second, growth)` layouts: two edited segments and the first's length change.

    Each segment grows or shrinks by at most one character. Adjacent segments form a single span
    whose inner boundary does not matter, which also covers two edits within one segment.
    """
    layouts = []
    for first, second in combinations(range(_NUM_SEGMENTS), 2):
        length_deltas = [delta for delta in (0, 1, -1) if abs(length_diff - delta) <= 1]
        if second == first + 1:
            length_deltas = length_deltas[:1]
        layouts += [(first, second, delta) for delta in length_deltas]
    return layouts


def _split_blocks(entries_df: DataFrame) -> DataFrame:
    """Assign each entry to one sub-block per edit layout."""

    def layouts_sql(length_diff: int) -> str:
        template = "struct({} AS first, {} AS second, {} AS growth)"
        return f"array({', '.join(template.format(*layout) for layout in _enumerate_edit_layouts(length_diff))})"

    def segment_start_sql(segment: str) -> str:
        return f"int(({segment}) * (length(rest) - longer) div {_NUM_SEGMENTS})"

    def substring_sql(start: str, end: str) -> str:
        return f"substring(rest, {start} + 1, {end} - {start})"

    layouts_by_length = ", ".join(
        layouts_sql(length_diff) for length_diff in range(_MAX_EDITS + 1)
    )
    segmented_df = entries_df.selectExpr(
        "*", f"inline(array({layouts_by_length})[longer])"
    ).selectExpr(
        "*",
        f"{segment_start_sql('first')} AS first_start",
        f"{segment_start_sql('first + 1')} + growth AS first_end",
        f"{segment_start_sql('second')} + growth AS second_start",
        f"{segment_start_sql('second + 1')} + longer AS second_end",
    )
    intact = [
        ("0", "first_start"),
        ("first_end", "second_start"),
        ("second_end", "length(rest)"),
    ]
    edited = [("first_start", "first_end"), ("second_start", "second_end")]
    intact, edited = (
        [F.expr(substring_sql(*span)) for span in spans] for spans in (intact, edited)
    )
    sub_blocks_df = segmented_df.filter(
        "first_start <= first_end AND second_start <= second_end"
    ).withColumns(
        {
            "block": F.xxhash64("block", "first", "second", *intact),
            "rest": F.concat(*edited),
            "home": F.expr("home AND growth = 0"),
        }
    )
    return sub_blocks_df.selectExpr(*entries_df.columns)


def _match_within_blocks(entries_df: DataFrame) -> DataFrame:
    """Match each block's `home` strings against its other entries, cheapest filter first."""
    matches_df = _join_candidates(
        entries_df.filter("home"), entries_df, ["block", "group"]
    ).filter(
        f"""(NOT b.home OR a.text < b.text) AND levenshtein(a.rest, b.rest, {_MAX_EDITS}) >= 0
            AND {_EDIT_DISTANCE_SQL} > 0"""
    )
    left_sql = "struct(a.text, a.copies)"
    right_sql = "struct(b.text, b.copies)"
    return matches_df.selectExpr(
        "group",
        f"least({left_sql}, {right_sql}) AS a",
        f"greatest({left_sql}, {right_sql}) AS b",
        f"{_EDIT_DISTANCE_SQL} AS distance",
    )


def _expand_to_id_pairs(
    df: DataFrame, matches_df: DataFrame, tile_size: int
) -> DataFrame:
    """Expand pairs of matching strings into pairs of row IDs.

    IDs are hashed into tiles of about `tile_size` to avoid skew, so that the pairs for a very
    frequent string are generated by many tasks.
    """

    def tile_count(count_col: str) -> Column:
        return F.ceil(F.col(count_col) / tile_size)

    matched_texts_df = matches_df.select(
        "group", F.inline(F.array("a", "b"))
    ).distinct()
    matched_rows_df = lookup_join(df, matched_texts_df, ["group", "text"], "inner")
    tile_id = F.pmod(F.xxhash64("id"), tile_count("copies")) + 1
    tiles_df = matched_rows_df.groupBy("group", "text", tile_id.alias("tile")).agg(
        F.collect_list("id").alias("ids")
    )
    pairs_df = matches_df
    for side in ("a", "b"):
        tile_ids = F.explode(
            F.sequence(F.lit(1).cast("long"), tile_count(f"{side}.copies"))
        )
        exploded_df = pairs_df.select("*", f"{side}.text", tile_ids.alias("tile"))
        # Force a shuffle: a broadcast would leave all tile pairs of a frequent string in one task.
        joined_df = exploded_df.join(tiles_df.hint("merge"), ["group", "text", "tile"])
        pairs_df = joined_df.withColumnRenamed("ids", f"ids_{side}").drop(
            "text", "tile"
        )
    id_pairs_df = pairs_df.withColumn("one", F.explode("ids_a")).withColumn(
        "other", F.explode("ids_b")
    )
    return id_pairs_df.filter("distance > 0 OR one < other").selectExpr(
        "least(one, other) AS id_a", "greatest(one, other) AS id_b", "group", "distance"
    )
