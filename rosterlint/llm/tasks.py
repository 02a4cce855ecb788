"""Helpers for running Arrow functions on size-bounded batches inside Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path
from threading import Lock
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.llm.arrays import run_offsets, slice_by_bytes
from rosterlint.sources.filesystem import write_file
from rosterlint.sources.scratch import new_scratch_path

Batches = Iterable[pa.RecordBatch]

# Processing a slice of text takes about twenty times its size in memory.
SLICE_BYTES = 4 * 1024 * 1024

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was loaded from an archive."""
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        with ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        archive_path = new_scratch_path(spark, "library") + ".zip"
        write_file(spark, archive_path, buffer.getvalue())
        spark.sparkContext.addPyFile(archive_path)
        _shipped_contexts.add(spark.sparkContext)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` in slices sized by its first (text) argument."""

    def apply_to_slices(texts: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, SLICE_BYTES)
        return pa.concat_arrays(
            [
                func(texts[rows], *(array[rows] for array in other_arrays))
                for rows in slices
            ]
        )

    ship_library(spark)
    return F.arrow_udf(apply_to_slices, result_type)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_slices(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Slice each batch by the byte size of its `text` column and apply `func` to each slice."""

    def apply_to_slices(batches: Batches) -> Batches:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], SLICE_BYTES):
                yield func(batch[rows])

    return map_batches(docs, apply_to_slices, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[int, Batches], Batches],
    schema: StructType | str,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Group rows by an integer key and stream each group through `func`, sorted by `order_by`."""

    def apply_to_groups(batches: Batches) -> Batches:
        for key_value, group in groupby(
            _split_batches_by_key(batches, key), lambda batch: batch[key][0].as_py()
        ):
            yield from func(key_value, group)

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        apply_to_groups,
        schema,
    )


def _split_batches_by_key(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch[key].to_numpy()).tolist()):
            yield batch[start:stop]
