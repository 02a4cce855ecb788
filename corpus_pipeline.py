"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last return input
rows unmodified, with the same schema. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterlint.llm.exact_copies import drop_exact_duplicates
from rosterlint.llm.frames import stage_and_cleanup_shuffle
from rosterlint.llm.mixing import mix_sources
from rosterlint.llm.near_copies import drop_near_duplicates
from rosterlint.llm.quality import drop_low_quality
from rosterlint.llm.queries import MIX_CONFIG, packing_layout, read_documents


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive documents, and sources where most documents fail a rule."""
    return drop_low_quality(docs, host="source")


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each row zero to three times."""
    return mix_sources(docs, MIX_CONFIG)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeats, into 2,048-token sequences. Return one row per segment."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, staging each result as Parquet for the next."""
    docs = read_documents(spark, sf_dir)
    for _, stage_fn in STAGES:
        docs = stage_and_cleanup_shuffle(stage_fn(spark, docs, sf_dir))
    return docs
