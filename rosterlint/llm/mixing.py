"""Mix data sources to target weights using balanced sampling.

A source's sampling rate (target size / source size) is the expected number of copies of each of its
documents. The integer part is the guaranteed copy count, and the fractional part is the probability
of one extra copy. The cube method samples the extra copies so that each source meets both its
target word count and its expected document count.

The flight phase runs on bounded-size blocks of each source and leaves at most two undecided
documents per block. These are regrouped into fewer blocks and the process repeats until a single
block remains, which also runs the landing phase.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterlint.llm import cube
from rosterlint.llm.frames import repeat_rows, row_hash, row_as_struct
from rosterlint.llm.tasks import ship_library
from rosterlint.llm.words import word_count
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint, checkpoint_summary, stage

BLOCK_DOCUMENTS = 4096
# Resample a source's final block if it misses the target by more than this fraction.
TOLERANCE = 0.005


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    weights      a mapping of source name to weight (unlisted sources get 0), or a sequence of
                 weights assigned round-robin to sources in code-point order, nulls last
    budget       total output word count, as a multiple of the corpus word count
    max_repeats  maximum copies per document; any shortfall caused by this cap is redistributed
                 across the other sources by weight
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self):
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0 or self.budget < 0 or self.max_repeats < 1:
            raise ValueError(
                "A recipe needs weights, nothing negative, and at least one repeat."
            )


def plan_mix(
    docs: DataFrame, config: MixConfig, block_documents: int = BLOCK_DOCUMENTS
) -> DataFrame:
    """Return `(doc_id, source, size, source_size, target, copies)` per row, with sizes in words.

    The plan is deterministic for the same rows and seed, regardless of row order or partitioning.
    Null is treated as its own source, and null text has size 0. Sources with no words get no
    copies. Duplicate rows are sampled separately, and empty input produces an empty plan.

    Documents are never split, so a very small source may miss its target by more than `TOLERANCE`.
    """
    sampled_df = _sample_copy_counts(docs, config, block_documents)
    return sampled_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the input rows unchanged, each repeated according to its `plan_mix` copy count."""
    # Use two plain numeric columns as the join key so the join can reuse the deduplication shuffle.
    join_keys = ["id_hash", "row_hash"]
    id_hash = F.xxhash64("doc_id").alias("id_hash")
    copy_counts_df = (
        _sample_copy_counts(docs, config, BLOCK_DOCUMENTS)
        .filter("copies > 0")
        .groupBy(id_hash, "row_hash")
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_df = docs.select(row_as_struct(), id_hash, row_hash(docs).alias("row_hash"))
    sampled_df = keyed_df.dropDuplicates(join_keys).join(copy_counts_df, join_keys)
    return repeat_rows(sampled_df, "copies", "copy").select("document.*")


def _sample_copy_counts(
    docs: DataFrame, config: MixConfig, block_documents: int
) -> DataFrame:
    if block_documents < 4:
        raise ValueError("A block must hold at least four documents.")
    size_col = word_count("text").alias("size")
    hash_col = row_hash(docs).alias("row_hash")
    distinct_df = stage(docs.groupBy("doc_id", "source", size_col, hash_col).count())
    # Wrap the source in a struct to make the join key null-safe.
    rows_df = repeat_rows(distinct_df, "count", "repeat").withColumn(
        "origin", F.struct("source")
    )
    sources_df = checkpoint_summary(
        rows_df.groupBy("origin").agg(
            F.sum("size").alias("source_size"), F.expr("count(*) AS n_rows")
        )
    )
    with_targets_df = lookup_join(
        rows_df,
        _compute_targets(_assign_weights(sources_df, config.weights), config),
        ["origin"],
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    candidates_df = with_targets_df.select(
        *["doc_id", "source", "row_hash", "size", "source_size", "n_rows", "target"],
        F.floor(rate).alias("whole"),
        (rate - F.floor(rate)).alias("chance"),
        F.xxhash64(F.lit(config.seed), "row_hash", "repeat").alias("lot"),
    )
    max_source_rows = sources_df.agg(F.max("n_rows")).first()[0] or 0
    sampled_df = _run_cube_sampling(candidates_df, max_source_rows, block_documents)
    return sampled_df.withColumn(
        "copies", F.col("whole") + F.col("chance").cast("long")
    )


def _assign_weights(sources_df: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        weight_exprs = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*weight_exprs, F.lit(0.0)))
    # Sources can be high-cardinality (e.g. web hosts), so number them per range partition.
    partitioned_df = sources_df.repartitionByRange(source.asc_nulls_last())
    partitioned_df = checkpoint(
        partitioned_df.withColumn("range", F.spark_partition_id())
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("range").orderBy(source.asc_nulls_last())
    )
    weight_idx = ((F.col("before") + local_rank - 1) % len(weights)).cast("int")
    weight = F.get(F.array(*[F.lit(float(value)) for value in weights]), weight_idx)
    with_offsets_df = partitioned_df.join(F.broadcast(offsets_df), "range")
    return checkpoint_summary(
        with_offsets_df.select(*sources_df.columns, weight.alias("weight"))
    )


def _compute_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the word budget by weight, iterating until it is spent or every source is capped."""
    cap = (F.col("source_size") * config.max_repeats).cast("double")
    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = allocation > cap
        total_words, capped_words, uncapped_weight, n_capped = sources_df.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38,18)"))),
            F.count_if(is_capped),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources_df.withColumn("target", F.least(allocation, cap))
        allocation = (
            F.col("weight")
            * (config.budget * total_words - capped_words)
            / float(uncapped_weight)
        )
        prev_n_capped = n_capped


def _run_cube_sampling(
    candidates_df: DataFrame, max_source_rows: int, block_documents: int
) -> DataFrame:
    ship_library(candidates_df.sparkSession)
    decided_dfs, rows_per_block = [], block_documents
    while True:
        n_blocks = F.ceil(F.col("n_rows") / rows_per_block)
        blocked_df = candidates_df.withColumns(
            {"block": F.pmod("lot", n_blocks), "lands": n_blocks == 1}
        )
        sampled_df = stage(
            blocked_df.groupBy("source", "block").applyInArrow(
                _sample_block, blocked_df.schema
            )
        )
        decided_dfs.append(sampled_df.filter("chance IN (0, 1)"))
        if rows_per_block >= max_source_rows:
            return reduce(DataFrame.union, decided_dfs)
        candidates_df = sampled_df.filter("chance NOT IN (0, 1)")
        rows_per_block *= block_documents // 2


def _sample_block(block: pa.Table) -> pa.Table:
    block = block.sort_by([("size", "descending"), ("lot", "ascending")])
    balancing_vars = np.stack([block["size"].to_numpy(), np.ones(len(block))])
    rng = np.random.default_rng([block["lot"][0].as_py() % 2**64, len(block)])
    probs = block["chance"].to_numpy()
    if block["lands"][0].as_py():
        probs = cube.draw(
            probs, balancing_vars, rng, TOLERANCE * block["target"][0].as_py()
        )
    else:
        probs = cube.run_flight_phase(probs, balancing_vars, rng)
    column_idx = block.column_names.index("chance")
    return block.set_column(column_idx, block.field(column_idx), pa.array(probs))
