"""Exact deduplication using a hash-bucketed index with cuckoo filters.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as empty. The
row with the largest `doc_id` is retained. Null ids rank lowest, and ties are broken by a hash of
the full row.

The index is the deduplicated corpus itself, bucketed by SHA-256 digest, with one filter per bucket.
Each input batch is deduplicated before the shuffle to limit skew: even a text that makes up a third
of the corpus is shuffled once per batch, and a bucket holds only its distinct texts in memory.
"""

from dataclasses import dataclass
from hashlib import sha256
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.llm.arrays import encode_utf8
from rosterlint.llm.cuckoo import ContentStore, CuckooFilter
from rosterlint.llm.frames import (
    estimate_num_buckets,
    row_hash,
    stage_and_cleanup_shuffle,
    row_as_struct,
)
from rosterlint.llm.tasks import Batches, map_batches, map_groups, make_text_udf
from rosterlint.operators.joins import lookup_join

BUCKET_BYTES = 16 * 1024 * 1024

_STORED, _INSERT, _DELETE = range(3)


@dataclass(frozen=True)
class TextIndex:
    """An index with one `(document, digest, copies, bucket, filter)` entry per distinct text.

    `document` is the full retained row. One entry in each bucket stores that bucket's `filter`.
    The index is immutable: `insert` and `delete` return a new one.
    """

    entries: DataFrame
    buckets: int

    @classmethod
    def build(cls, docs: DataFrame, buckets: int | None = None) -> "TextIndex":
        """Index a corpus. If it will grow, set `buckets` to one per `BUCKET_BYTES` of text."""
        buckets = buckets or estimate_num_buckets(docs, BUCKET_BYTES)
        return cls(_apply_changes(_build_changes(docs, _INSERT), buckets), buckets)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextIndex":
        entries = spark.read.parquet(path)
        return cls(entries, entries.schema["bucket"].metadata["buckets"])

    def save(self, path: str) -> "TextIndex":
        """Write the index to `path`, which must not exist, and return the reloaded index."""
        self.entries.withMetadata("bucket", {"buckets": self.buckets}).write.parquet(
            path
        )
        return self.load(self.entries.sparkSession, path)

    def insert(self, docs: DataFrame) -> "TextIndex":
        """Upsert rows with the same schema by text. If the ids tie, the existing row is kept."""
        return self._changed(_build_changes(docs, _INSERT))

    def delete(self, docs: DataFrame) -> "TextIndex":
        """Delete the texts in `docs`, including all duplicates. Unindexed texts are ignored."""
        return self._changed(_build_changes(docs, _DELETE))

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return `(doc_id, match_id)` for each row whose text is in the index.

        Only digests are shuffled to probe the filters, and only hits are compared with stored text.
        """
        hashed = docs.select("doc_id", "text", _digest_column(docs).alias("digest"))
        probes = (
            hashed.select("digest")
            .distinct()
            .withColumn("bucket", _bucket_id(self.buckets))
        )
        filters = self.entries.select("bucket", "filter").filter(
            F.col("filter").isNotNull()
        )
        combined = filters.unionByName(probes, allowMissingColumns=True)
        hits = map_groups(
            combined, "bucket", _probe_bucket, "digest binary", [F.isnull("filter")]
        )
        indexed = self.entries.selectExpr(
            "digest", "document.doc_id AS match_id", "document.text AS match_text"
        )
        candidates = lookup_join(indexed, hits, ["digest"], "left_semi")
        joined = lookup_join(hashed, candidates, ["digest"], "inner")
        return joined.filter(_ascii_lower("text") == _ascii_lower("match_text")).select(
            "doc_id", "match_id"
        )

    def _changed(self, changes: DataFrame) -> "TextIndex":
        existing = self.entries.selectExpr(
            "document", "0L AS tie", "digest", "copies", f"{_STORED} AS action"
        )
        entries = _apply_changes(existing.unionByName(changes), self.buckets)
        return TextIndex(stage_and_cleanup_shuffle(entries), self.buckets)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, keep_id, group_size, kept, digest)` for every row, including duplicates.

    Repeated rows each count towards `group_size`, and all rows whose id equals `keep_id` are marked
    `kept`. Only `doc_id` and `text` are read. Empty input produces an empty result.
    """
    entries = TextIndex.build(docs.select("doc_id", "text")).entries
    groups = entries.filter("copies > 1").selectExpr(
        "digest", "copies", "document.doc_id AS keeper"
    )
    digests = stage_and_cleanup_shuffle(
        docs.select("doc_id", _digest_column(docs).alias("digest"))
    )
    keep_id = F.when(F.isnull("copies"), F.col("doc_id")).otherwise(F.col("keeper"))
    return lookup_join(digests, groups, ["digest"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return one unmodified row per distinct text, using a single shuffle."""
    return TextIndex.build(docs).entries.select("document.*")


def _normalize_to_bytes(texts: pa.Array) -> list[bytes]:
    return encode_utf8(pc.ascii_lower(texts))


def _ascii_lower(column_name: str) -> Column:
    return F.translate(
        F.coalesce(column_name, F.lit("")), ascii_uppercase, ascii_lowercase
    )


def _compute_digests(texts: pa.Array) -> pa.Array:
    return pa.array(
        [sha256(content).digest() for content in _normalize_to_bytes(texts)],
        pa.binary(),
    )


def _digest_column(docs: DataFrame) -> Column:
    return make_text_udf(docs.sparkSession, _compute_digests, "binary")("text")


def _bucket_id(buckets: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(buckets))


def _build_changes(docs: DataFrame, action: int) -> DataFrame:
    df = docs.select(row_as_struct(), row_hash(docs).alias("tie"))
    schema = StructType([*df.schema]).add("digest", "binary").add("copies", "long")
    return map_batches(df, _deduplicate_within_batches, schema).withColumn(
        "action", F.lit(action)
    )


def _deduplicate_within_batches(batches: Batches) -> Batches:
    for batch in batches:
        documents = batch["document"]
        keys = pa.table(
            {
                "digest": _compute_digests(documents.field("text")),
                "doc_id": documents.field("doc_id"),
                "tie": batch["tie"],
                "row": range(len(batch)),
            }
        )
        sorted_keys = keys.sort_by([("doc_id", "descending"), ("tie", "descending")])
        groups = sorted_keys.group_by("digest", use_threads=False).aggregate(
            [("row", "first"), ("row", "count")]
        )
        for chunk in groups.to_batches():
            deduplicated = batch.take(chunk["row_first"]).append_column(
                "digest", chunk["digest"]
            )
            yield deduplicated.append_column("copies", chunk["row_count"])


def _apply_changes(changes: DataFrame, buckets: int) -> DataFrame:
    bucketed = changes.withColumn("bucket", _bucket_id(buckets))
    schema = StructType([*bucketed.drop("tie", "action").schema]).add(
        "filter", "binary"
    )
    sort_order = ["action", F.desc("document.doc_id"), F.desc("tie")]
    return map_groups(bucketed, "bucket", _update_bucket, schema, sort_order)


def _update_bucket(bucket: int, batches: Batches) -> Batches:
    store = ContentStore()
    buffered_docs = []
    num_buffered = 0
    for batch in batches:
        documents, selected_rows = batch["document"], []
        changes = zip(
            documents.field("doc_id").to_pylist(),
            _normalize_to_bytes(documents.field("text")),
            *(batch[name].to_pylist() for name in ("digest", "copies", "action")),
        )
        for row, (doc_id, content, digest, copies, action) in enumerate(changes):
            if action == _DELETE:
                store.delete(digest, content)
                continue
            entry = store.insert(digest, content)
            entry.copies += copies
            if entry.row is None or _is_higher_id(doc_id, entry.doc_id):
                entry.doc_id, entry.row = doc_id, num_buffered + len(selected_rows)
                selected_rows.append(row)
        buffered_docs.append(documents.take(pa.array(selected_rows, pa.int64())))
        num_buffered += len(selected_rows)
    if entries := store.live_entries():
        yield pa.record_batch(
            {
                "document": pa.concat_arrays(buffered_docs).take(
                    [entry.row for entry in entries]
                ),
                "digest": [entry.digest for entry in entries],
                "copies": [entry.copies for entry in entries],
                "bucket": [bucket] * len(entries),
                "filter": [
                    store.filter.fingerprints.tobytes(),
                    *[None] * (len(entries) - 1),
                ],
            }
        )


def _is_higher_id(doc_id: int | None, other_id: int | None) -> bool:
    return doc_id is not None and (other_id is None or doc_id > other_id)


def _probe_bucket(_: int, batches: Batches) -> Batches:
    """Yield digests that match the filter, which is in the first row unless the bucket is empty."""
    cuckoo = CuckooFilter(nests=1)
    for batch in batches:
        if serialized_filter := batch["filter"][0].as_py():
            cuckoo = CuckooFilter.from_fingerprints(serialized_filter)
        hits = [
            digest
            for digest in batch["digest"].drop_null().to_pylist()
            if cuckoo.hits(digest)
        ]
        yield pa.record_batch({"digest": pa.array(hits, pa.binary())})
