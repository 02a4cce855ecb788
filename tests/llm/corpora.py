"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "document",
        "words",
        "lines",
        "hashed",
        "suspects",
        "host",
        "kept",
        "n_words",
        "count",
    ),
    *(
        "digest",
        "copies",
        "tie",
        "bucket",
        "row",
        "owner",
        "blocks",
        "parsed",
        "spans",
        "shard",
    ),
    *(
        "size",
        "target",
        "row_hash",
        "identity",
        "nearest",
        "score",
        "findings",
        "n_tokens",
    ),
    *("length", "offset", "sequence_id", "component_id", "host_failure_rate", "a.b c"),
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def make_random_text(seed: int, n_words: int, vocabulary: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls in each column, empty and long texts, odd whitespace, ties and duplicates."""
    base_text = make_random_text(1, 80)
    long_text = make_random_text(2, 30_000)
    return [
        (1, base_text, "en", "a"),
        (1, base_text, "en", "a"),
        (2, base_text.upper(), None, None),
        (3, " \t" + base_text.replace(" ", "\r\n\x0b ", 9) + "\x0c", "en", "b"),
        (4, None, "en", "a"),
        (5, "", "de", ""),
        (6, " \n\t ", None, "only blanks"),
        (7, long_text, "en", "a"),
        (8, long_text[: len(long_text) // 2] + " " + base_text, "en", "Z"),
        (9, "x" * 100_000, "de", "é"),
        (10, "no break here \x1c\x00 \x85 😀 École İ ΟΔΟΣ é ́", "fr", None),
        (11, "no break here \x1c\x00 \x85 😀 école İ ΟΔΟΣ é ́", "fr", "😀"),
        (12, "la " * 500, "es", "b"),
        (13, "la " * 20, "es", "b"),
        (14, "one two", "en", "￿"),
        (14, make_random_text(3, 60), "en", "b"),
        (15, "ONE  two", "en", "b"),
        (16, "12 + 30 = 42 #|<>\nsame\n \n \nsame\nsame ", "en", "a"),
        (None, base_text, "en", "a"),
        (None, make_random_text(4, 70), None, None),
        (None, None, None, None),
        (-(2**63), make_random_text(3, 60), "en", "b"),
        (2**63 - 1, make_random_text(4, 70), "en", "b"),
    ]


def make_documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text, lang, source)` tuples; omitted columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def add_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )
