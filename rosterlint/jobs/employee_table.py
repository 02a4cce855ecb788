"""An employee table maintained by incremental merges instead of full reloads.

The base table is written once. Each merge adds a layer of changes that supersede all earlier ones.
Deletes are kept as tombstones so that a late-arriving older change cannot restore a deleted row.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.hr.changes import (
    CHANGE_HEADER,
    get_changed_ids,
    latest_changes,
    filter_newer_changes,
    get_upsert_rows,
)
from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import Materialized, checkpoint, materialize
from rosterlint.schema import CHANGE_SCHEMA, EMPLOYEE_SCHEMA
from rosterlint.sources.datasets import read_dataset, write_dataset
from rosterlint.sources.layers import LayeredTables, Version
from rosterlint.sources.releases import Releases

_KEY_COLUMNS = ["employee_id"]
_CHANGES = "changes"
_HEADER_FIELDS = [CHANGE_SCHEMA[name] for name in CHANGE_HEADER]


@dataclass(frozen=True)
class Snapshot:
    """The table state after a merge. Jobs may store derived tables in the same `version`."""

    start: DataFrame
    version: Version

    def changes(self) -> DataFrame:
        """Return each changed employee's latest change, possibly along with superseded ones."""
        return self.version.read(
            _CHANGES, StructType([*self.start.schema, *_HEADER_FIELDS])
        )

    def rows(self) -> DataFrame:
        """Return one row per current employee."""
        return self._overlay(self.start, self.changes())

    def rows_with(self, lookup: Materialized) -> DataFrame:
        """Return the current rows matching `lookup`. Other rows are scanned but never shuffled."""
        join_keys = lookup.frame.columns
        changes = self.changes()
        base_matches = lookup_join(self.start, lookup, join_keys, "left_semi")
        ids = lookup
        if join_keys != _KEY_COLUMNS:
            base_matches = checkpoint(base_matches)
            change_matches = lookup_join(changes, lookup, join_keys, "left_semi")
            ids = get_changed_ids(
                base_matches.select(*_KEY_COLUMNS).union(
                    change_matches.select(*_KEY_COLUMNS)
                )
            )
        current = self._overlay(
            base_matches, lookup_join(changes, ids, _KEY_COLUMNS, "left_semi")
        )
        return lookup_join(current, lookup, join_keys, "left_semi")

    def _overlay(self, employees: DataFrame, changes: DataFrame) -> DataFrame:
        unchanged = employees.join(changes, _KEY_COLUMNS, "left_anti")
        if len(self.version.layers.get(_CHANGES, [])) > 1:
            changes = latest_changes(changes, self.start.columns)
        return unchanged.unionByName(get_upsert_rows(changes))


@dataclass(frozen=True)
class MergeResult:
    """Snapshots before and after a merge, and the applied changes (None for the first merge)."""

    before: Snapshot
    after: Snapshot
    winners: Materialized | None

    def touched_rows(self) -> DataFrame:
        """Return the changed employees' rows before (`current` is false) and after the merge."""
        old_rows = self.before.rows_with(self.winners.select(*_KEY_COLUMNS)).withColumn(
            "current", F.lit(False)
        )
        new_rows = get_upsert_rows(self.winners.frame).withColumn(
            "current", F.lit(True)
        )
        return checkpoint(old_rows.unionByName(new_rows))


class EmployeeTable:
    """The table stored under `folder`. Merges are idempotent and independent of order and batching.

    Pass `schema` to track a subset of columns. `keep` controls retention, as in `Releases`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType = EMPLOYEE_SCHEMA,
        keep: int | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._starts = Releases(spark, f"{folder}/start")
        self._merges = LayeredTables(spark, f"{folder}/merges", keep)

    def create_if_absent(self, employees: DataFrame) -> None:
        """Write the base table if it does not exist. Its rows count as older than any change."""
        if self._starts.latest() is None:
            with self._starts.publish() as release:
                write_dataset(
                    employees.selectExpr(*self._schema.names), f"{release}/employees"
                )

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot."""
        base_table = read_dataset(
            self._spark, f"{self._starts.current()}/employees", self._schema
        )
        return Snapshot(base_table, self._merges.latest())

    def merge(self, changes: DataFrame) -> Snapshot:
        """Apply a batch of changes atomically. An interrupted merge leaves the table unchanged."""
        with self.merging(changes) as result:
            return result.after

    @contextmanager
    def merging(self, changes: DataFrame) -> Iterator[MergeResult]:
        """Stage a merge and publish it on exit, along with anything the caller added to `after`."""
        before = self.snapshot()
        columns = self._schema.names
        deduplicate = partial(latest_changes, columns=columns)
        newer_changes = None
        if before.version.release:
            newer_changes = materialize(
                filter_newer_changes(changes, before.changes(), columns)
            )
        with self._merges.advance(before.version) as version:
            version.add(
                _CHANGES,
                newer_changes.frame if newer_changes else deduplicate(changes),
                deduplicate,
            )
            yield MergeResult(before, Snapshot(before.start, version), newer_changes)
