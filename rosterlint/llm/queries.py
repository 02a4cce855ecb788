"""Queries that run the corpus operators with production settings on tables in a data directory.

Each query reports on a whole table and returns digests instead of texts and token ids.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlint.llm.credentials import CREDENTIAL_RULES, scan_credentials
from rosterlint.llm.exact_copies import find_exact_duplicates
from rosterlint.llm.language import LanguageModel
from rosterlint.llm.mixing import MixConfig, plan_mix
from rosterlint.llm.near_copies import find_near_duplicates
from rosterlint.llm.packing import (
    estimate_num_shards,
    chunk_documents,
    assign_chunks_to_sequences,
)
from rosterlint.llm.quality import evaluate_quality_by_host, measure
from rosterlint.llm.substrings import remove_repeated_passages
from rosterlint.llm.token_counts import count_tokens
from rosterlint.llm.words import normalize_whitespace
from rosterlint.sources.tables import table_path

# Tokenizer files in `$TOKENIZER_DIR`, and the token id appended to each packed document.
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.0, max_repeats=3)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def token_counts(
    spark: SparkSession, data_dir: str, model: str = SENTENCEPIECE_MODEL
) -> DataFrame:
    """Count unigram tokens per document, for token budgets and length filters."""
    return count_tokens(read_documents(spark, data_dir), model).select(
        "doc_id", "n_tokens"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return plan_mix(docs, MIX_CONFIG).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the labels to measure accuracy."""
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its document- and host-level filter results."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return evaluate_quality_by_host(measure(docs).drop("text")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        *["base_failed", "kept", "host_failure_rate", "host_rejected"],
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return word counts and a text digest after removing 13-grams found in earlier documents."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return remove_repeated_passages(docs, window_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalize_whitespace("text"), 256).alias("kept_sha256"),
    )


REPEATED_PASSAGES_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
tokens AS MATERIALIZED (
    SELECT row_no, doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS phrase, count(*) OVER ahead AS width FROM tokens
    WINDOW ahead AS (PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
judged AS (
    SELECT *, (width = 13 AND min(doc_id) OVER (PARTITION BY phrase) < doc_id) IS TRUE AS seen
    FROM windows),
covered AS (
    SELECT row_no, place, word,
           bool_or(seen) OVER (PARTITION BY row_no ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (row_no) GROUP BY row_no, doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's group and link count at 90% similarity of three-word shingles."""
    return find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def leaked_credentials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of standalone findings, plus all finding spans."""
    standalone_kinds = [rule.name for rule in CREDENTIAL_RULES if not rule.needs]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return scan_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_findings(name)).cast("long").alias(f"n_{name}")
            for name in standalone_kinds
        ],
        F.sha2(format_spans(filter_findings(*standalone_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.expr("bigint(size(filter(findings, found -> found.linked))) AS n_linked"),
    )


def packed_chunks(
    spark: SparkSession, data_dir: str, tokenizer: str = TOKENIZER
) -> DataFrame:
    """Return the position of each document chunk in the packed 2,048-token sequences."""
    return packing_layout(read_documents(spark, data_dir), tokenizer)


def packing_layout(docs: DataFrame, tokenizer: str = TOKENIZER) -> DataFrame:
    """Assign chunks to sequences, replacing token ids with a checksum to avoid shuffling them."""
    chunks = chunk_documents(docs, tokenizer, EOS_TOKEN_ID).selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return assign_chunks_to_sequences(chunks, estimate_num_shards(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group size and retained id, ignoring ASCII case."""
    return find_exact_duplicates(read_documents(spark, data_dir)).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


EXACT_COPY_GROUPS_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM folded WINDOW same AS (PARTITION BY content)
"""
