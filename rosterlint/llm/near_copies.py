"""Exact Jaccard similarity self-join on word shingles, using an R-tree of count vectors.

A single tree over the whole corpus would prune poorly and be too large for one task, so its upper
levels are distributed:

1. Prefix filtering drops sets that share no prefix shingle with another set. Equal-sized sets that
   differ only in shingles unique to them (e.g. templated pages) have the same links and are merged.
2. Sets that share a prefix shingle form a cell. Each set is assigned to the block (`home`) of its
   largest cell, which co-locates near-duplicates without chaining unrelated sets together.
3. Each block is split into bounded-size pages. A page is a subtree with a bounding box.
4. Two pages are compared only if their blocks share a cell and their bounding boxes allow a match.
   One task then queries one page's R-tree with the other's points and verifies the candidate pairs.

Each pair of sets is compared in at most one task, and tasks emit one row per set, so pairs are
never shuffled. In an oversized block, sets close to one anchor form a core that needs no internal
comparisons, so a large cluster of near-duplicates is processed in linear time.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlint.llm.frames import row_hash, stage_and_cleanup_shuffle, row_as_struct
from rosterlint.llm.routing import MAX_FANOUT
from rosterlint.llm.rtree import find_similar_pairs, meets_threshold
from rosterlint.llm.shingles import COUNT_VECTOR_DIMS, profile_documents
from rosterlint.llm.tasks import Batches, map_batches
from rosterlint.operators.components import connected_components, relabel
from rosterlint.operators.joins import lookup_join, salted_join

SHARD_BYTES = 6 * 1024 * 1024
SETS_PER_PAGE = 512

# Number of shingles per page slot. Each set occupies at least one slot.
_SHINGLES_PER_PLACE = 512
_EDGE_SCHEMA = "set_key binary, node long, root long, n_links long"


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    page_sets: int = SETS_PER_PAGE,
    shard_bytes: int = SHARD_BYTES,
    max_fanout: int = MAX_FANOUT,
) -> DataFrame:
    """Cluster near-duplicates and return `(doc_id, n_shingles, component_id, n_links)` per row.

    Each text is represented by its set of `shingle_words`-word shingles, with A-Z lowercased. A
    shorter text is a single shingle. Two rows are linked if their Jaccard similarity is at least
    `threshold`. `component_id` is the smallest id in the connected component, and `n_links` is the
    number of other rows linked directly. `count_links=False` omits `n_links`, which allows larger
    cores and is faster.

    Rows with null text or no words have no links. Rows with a null id have no links and a null
    component. Rows that share an id belong to the same component. Other columns are ignored, and
    empty input produces empty output. Shingles are compared by their 64-bit hashes.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError("A shingle needs a word, and the threshold must be in (0, 1].")
    min_similarity = Fraction(threshold).limit_denominator(10**6)
    profiles_df = profile_documents(
        docs, shingle_words, min_similarity, shard_bytes, max_fanout
    )
    profiles_df = stage_and_cleanup_shuffle(
        profiles_df.withColumn("row", F.monotonically_increasing_id())
    )
    sets_df = _deduplicate_shingle_sets(profiles_df)
    # Jaccard distance is a metric, so sets within half the maximum distance of an anchor all match.
    core_threshold = (1 + min_similarity) / 2 if count_links else min_similarity
    blocked_df = _assign_blocks(sets_df, profiles_df)
    paged_df = _assign_pages(
        _flag_core_sets(blocked_df, core_threshold, page_sets), page_sets
    )
    links_df = stage_and_cleanup_shuffle(
        _link_paged_sets(paged_df, min_similarity).unionByName(
            _link_core_sets(paged_df)
        )
    )

    link_counts_df = (
        _link_identical_sets(sets_df, min_similarity)
        .unionByName(links_df.drop("root"))
        .filter("n_links > 0")
        .groupBy("set_key", "node")
        .agg(F.sum("n_links").alias("n_links"))
    )
    doc_links_df = lookup_join(
        profiles_df.select("doc_id", "n_shingles", "set_key"),
        link_counts_df,
        ["set_key"],
    )
    edges_df = links_df.selectExpr("node AS a", "root AS b").union(
        doc_links_df.select("doc_id", "node")
    )
    initial_df = doc_links_df.selectExpr(
        "doc_id",
        "n_shingles",
        "doc_id AS component_id",
        "coalesce(n_links, 0L) AS n_links",
    )
    labelled_df = relabel(
        initial_df, "component_id", connected_components(edges_df)
    ).select(*initial_df.columns)
    return labelled_df if count_links else labelled_df.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each component, plus all rows with a null id.

    Rows are returned unchanged. Ties on the smallest id are broken by a hash of the whole row.
    """
    components_df = find_near_duplicates(
        docs, shingle_words, threshold, count_links=False
    )
    duplicate_ids_df = stage_and_cleanup_shuffle(
        components_df.filter("doc_id IS NOT NULL")
        .groupBy("doc_id", F.expr("doc_id = component_id AS stays"))
        .count()
        .filter("count > 1 OR NOT stays")
    )
    keyed_df = docs.select(row_as_struct(), "doc_id", row_hash(docs).alias("tie"))
    unique_df = lookup_join(
        keyed_df, duplicate_ids_df.select("doc_id"), ["doc_id"], "left_anti"
    )
    tied_ids_df = duplicate_ids_df.filter("stays").select("doc_id")
    if tied_ids_df.isEmpty():
        return unique_df.select("document.*")
    tied_rows_df = lookup_join(keyed_df, tied_ids_df, ["doc_id"], "left_semi")
    deduplicated_df = tied_rows_df.groupBy("doc_id").agg(
        F.max_by("document", "tie").alias("document")
    )
    return unique_df.select("document.*").union(deduplicated_df.select("document.*"))


def _deduplicate_shingle_sets(profiles_df: DataFrame) -> DataFrame:
    first_exprs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "prefix", "point", "shingles")
    ]
    return (
        profiles_df.filter("set_key IS NOT NULL")
        .groupBy("set_key")
        .agg(
            F.min("row").alias("set_id"),
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            F.first(F.array_size("shingles")).cast("long").alias("n_shared"),
            *first_exprs,
        )
    )


def _link_identical_sets(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Count links among rows merged into the same set. Either all pairs match or none do."""
    size = F.col("n_shingles")
    linked_df = sets_df.filter(
        meets_threshold(F.col("n_shared"), size, size, threshold)
    )
    return linked_df.selectExpr("set_key", "node", "copies - 1 AS n_links")


def _assign_blocks(sets_df: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Keep sets with shared `cells` and set `home` to the minimum set id of their largest cell."""
    postings_df = sets_df.select("set_id", F.explode("prefix").alias("cell"))
    cells_df = postings_df.groupBy("cell").agg(
        F.count("*").alias("cell_size"), F.min("set_id").alias("home")
    )
    shared_cells_df = stage_and_cleanup_shuffle(cells_df.filter("cell_size > 1"))
    staged_cells_df = profiles_df.select(F.explode("prefix").alias("cell"))
    assignments_df = (
        salted_join(
            postings_df, shared_cells_df, ["cell"], "inner", keys_like=staged_cells_df
        )
        .groupBy("set_id")
        .agg(
            F.max(F.struct("cell_size", "home")).alias("largest"),
            F.collect_list("cell").alias("cells"),
        )
    )
    blocked_df = sets_df.drop("prefix").join(
        assignments_df.select("set_id", "largest.*", "cells"), "set_id"
    )
    return stage_and_cleanup_shuffle(blocked_df)


def _flag_core_sets(
    sets_df: DataFrame, core_threshold: Fraction, page_sets: int
) -> DataFrame:
    """Split oversized blocks into sub-blocks (`district`): the `core` near the anchor and the rest."""
    oversized_df = (
        sets_df.filter(F.col("cell_size") > page_sets).select("home").distinct()
    )
    anchors_df = sets_df.select("set_id", "node", "n_shingles", "shingles")
    anchors_df = anchors_df.toDF("home", "anchor", "anchor_size", "anchor_shingles")
    with_anchor_df = lookup_join(
        sets_df, lookup_join(anchors_df, oversized_df, ["home"], "left_semi"), ["home"]
    )
    overlap = F.array_size(F.array_intersect("shingles", "anchor_shingles")).cast(
        "long"
    )
    is_core = meets_threshold(
        overlap, F.col("n_shingles"), F.col("anchor_size"), core_threshold
    )
    flagged_df = with_anchor_df.withColumn("core", F.coalesce(is_core, F.lit(False)))
    return flagged_df.withColumn("district", F.expr("2 * home + int(core)")).drop(
        "anchor_shingles"
    )


def _assign_pages(sets_df: DataFrame, page_sets: int) -> DataFrame:
    effective_size = F.greatest(F.col("n_shingles"), F.lit(_SHINGLES_PER_PLACE))
    sub_blocks_df = sets_df.groupBy("district", "core").agg(
        F.ceil(F.sum(effective_size) / (page_sets * _SHINGLES_PER_PLACE)).alias(
            "n_pages"
        ),
        F.sum("copies").alias("district_rows"),
    )
    with_counts_df = lookup_join(
        sets_df, sub_blocks_df.filter("core OR n_pages > 1").drop("core"), ["district"]
    )
    page_idx = F.pmod(F.xxhash64("set_key"), F.coalesce("n_pages", F.lit(1)))
    return with_counts_df.withColumn(
        "page", F.struct("district", page_idx.alias("part"))
    )


def _link_core_sets(paged_df: DataFrame) -> DataFrame:
    return paged_df.filter("core").selectExpr(
        "set_key", "node", "anchor AS root", "district_rows - copies AS n_links"
    )


def _link_paged_sets(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    upper_bounds_sql = ", ".join(
        f"max(point[{dim}])" for dim in range(COUNT_VECTOR_DIMS)
    )
    pages_df = stage_and_cleanup_shuffle(
        sets_df.groupBy("page", "core").agg(
            F.expr(f"array({upper_bounds_sql}) AS corner"),
            F.min("n_shingles").alias("smallest"),
            F.expr(
                "collect_list(struct(set_key, node, copies, n_shingles, shingles)) AS sets"
            ),
        )
    )
    within_page_df = pages_df.filter("NOT core AND size(sets) > 1").select("sets")
    cross_page_df = (
        _find_candidate_page_pairs(sets_df, pages_df, threshold)
        .join(pages_df.select("page", "sets"), "page")
        .join(
            pages_df.selectExpr("page AS other_page", "sets AS other_sets"),
            "other_page",
        )
        .select("sets", "other_sets")
    )
    tiles_df = cross_page_df.unionByName(within_page_df, allowMissingColumns=True)
    return map_batches(
        tiles_df, partial(_join_tiles, threshold=threshold), _EDGE_SCHEMA
    )


def _find_candidate_page_pairs(
    sets_df: DataFrame, pages_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one `(page, other_page)` row per pair of distinct pages that may contain a match."""
    postings_df = sets_df.select(
        F.explode("cells").alias("cell"), "district", "core"
    ).distinct()
    postings_df = stage_and_cleanup_shuffle(postings_df)
    sub_block_pairs_df = (
        postings_df.join(
            postings_df.selectExpr("cell", "district AS other_district"), "cell"
        )
        .filter("district < other_district OR (district = other_district AND NOT core)")
        .select("district", "other_district")
        .distinct()
    )
    bounds_df = pages_df.select("page.district", "page", "corner", "smallest")
    other_bounds_df = bounds_df.toDF(*[f"other_{name}" for name in bounds_df.columns])
    max_overlap = F.expr(
        "aggregate(zip_with(corner, other_corner, (a, b) -> least(a, b)), 0L, (sum, n) -> sum + n)"
    )
    return (
        sub_block_pairs_df.join(bounds_df, "district")
        .join(other_bounds_df, "other_district")
        .filter("page < other_page")
        .filter(
            meets_threshold(
                max_overlap, F.col("smallest"), F.col("other_smallest"), threshold
            )
        )
        .select("page", "other_page")
    )


def _join_tiles(batches: Batches, threshold: Fraction) -> Batches:
    for batch in batches:
        tiles = zip(batch["sets"], batch["other_sets"])
        yield pa.concat_batches(
            [_join_tile(a.values, b.values, threshold) for a, b in tiles]
        )


def _join_tile(
    page: pa.StructArray, other_page: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Join a page to itself or `other_page`. Return each matched set's local root and link count."""
    records = page if other_page is None else pa.concat_arrays([page, other_page])
    left = np.arange(len(page))
    right = left if other_page is None else np.arange(len(page), len(records))
    shingles = records.field("shingles")
    hashes = shingles.values.to_numpy()
    sets = [
        hashes[start:stop] for start, stop in pairwise(shingles.offsets.to_pylist())
    ]
    src, dst = find_similar_pairs(
        sets, records.field("n_shingles").to_numpy(), left, right, threshold
    )

    nodes = records.field("node").to_numpy()
    copies = records.field("copies").to_numpy()
    n_links = np.bincount(src, copies[dst], len(sets)) + np.bincount(
        dst, copies[src], len(sets)
    )
    columns = {
        "set_key": records.field("set_key"),
        "node": nodes,
        "root": nodes[_label_connected_components(src, dst, len(sets))],
        "n_links": n_links.astype(np.int64),
    }
    return pa.record_batch(columns).filter(n_links > 0)


def _label_connected_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
