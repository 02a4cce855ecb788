"""Incrementally updated tables, published together atomically as releases.

Each table is a stack of layers, as in an LSM tree. An update writes one new layer and compacts into
it the most recent layers that are not much larger. A table of n rows therefore has about log n
layers, and each row is rewritten about log n times, regardless of the number of updates.
"""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.operators.materialize import materialize
from rosterlint.sources.datasets import empty_dataset, read_dataset, write_dataset
from rosterlint.sources.filesystem import qualify_path, read_file, write_file
from rosterlint.sources.releases import Releases

LAYER = "_layer"

_CONTENTS = "_contents.json"
_GROWTH = 2


@dataclass(frozen=True)
class Version:
    """A snapshot of all tables. `release` is None if nothing has been published yet.

    `layers` maps each table to its `(release, row count)` pairs, oldest first. `notes` holds a small
    amount of job metadata, which is published with the tables.
    """

    spark: SparkSession
    folder: str
    release: str | None = None
    layers: dict[str, list[tuple[str, int]]] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def stacked(self, name: str, schema: StructType, min_layer: int = 0) -> DataFrame:
        """Union a table's layers, tagging each row with its `LAYER` index (higher is newer)."""
        layer_dfs = [
            read_dataset(self.spark, f"{self.folder}/{release}/{name}", schema)
            for release, _ in self.layers.get(name, [])[min_layer:]
        ] or [empty_dataset(self.spark, schema)]
        tagged_dfs = (
            df.withColumn(LAYER, F.lit(i)) for i, df in enumerate(layer_dfs, min_layer)
        )
        return reduce(DataFrame.union, tagged_dfs)

    def read(self, name: str, schema: StructType) -> DataFrame:
        return self.stacked(name, schema).drop(LAYER)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the stored data."""
        self.layers[name] = []
        return self._push(name, rows)

    def add(
        self,
        name: str,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append rows as a new layer. `combine` reduces the `stacked` rows during compaction."""
        if layers := self.layers.setdefault(name, []):
            incoming = materialize(rows)
            num_retained = len(layers)
            if not incoming.rows:
                return
            rows, row_count = incoming.frame, incoming.rows
            while num_retained and layers[num_retained - 1][1] <= _GROWTH * row_count:
                num_retained -= 1
                row_count += layers[num_retained][1]
            if num_retained < len(layers):
                new_layer = rows.withColumn(LAYER, F.lit(len(layers)))
                merged = self.stacked(name, rows.schema, num_retained).unionByName(
                    new_layer
                )
                rows = (combine(merged) if combine else merged).select(rows.columns)
                del layers[num_retained:]
        self._push(name, rows)

    def releases_in_use(self) -> set[str]:
        return {
            f"{self.folder}/{name}"
            for layers in self.layers.values()
            for name, _ in layers
        }

    def _push(self, name: str, rows: DataFrame) -> DataFrame:
        stored = write_dataset(rows, f"{self.folder}/{self.release}/{name}")
        self.layers[name].append((self.release, stored.count()))
        return stored


class LayeredTables:
    """A versioned set of tables under `folder`. See `Releases` for `keep`."""

    def __init__(self, spark: SparkSession, folder: str, keep: int | None = None):
        self._spark = spark
        self._folder = qualify_path(spark, folder)
        self._releases = Releases(spark, folder, keep)

    def latest(self) -> Version:
        release = self._releases.latest()
        if release is None:
            return Version(self._spark, self._folder)
        return self._version(
            release, *json.loads(read_file(self._spark, f"{release}/{_CONTENTS}"))
        )

    @contextmanager
    def advance(self, before: Version) -> Iterator[Version]:
        """Yield the next version for modification, and publish it if the block succeeds."""
        with self._releases.publish(lambda: after.releases_in_use()) as release:
            after = self._version(release, *deepcopy((before.layers, before.notes)))
            yield after
            manifest = json.dumps([after.layers, after.notes])
            write_file(self._spark, f"{release}/{_CONTENTS}", manifest.encode())

    def _version(self, release: str, layers: dict, notes: dict) -> Version:
        return Version(
            self._spark, self._folder, release.rpartition("/")[2], layers, notes
        )
