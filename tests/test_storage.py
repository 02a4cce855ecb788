"""Tests for lossless writes, atomic output replacement and checkpointing to shared storage."""

import csv
from datetime import date
from itertools import pairwise
from pathlib import Path
from random import Random
from threading import Barrier
from unittest.mock import Mock

import pytest

from rosterlint.concurrency import run_concurrently
from rosterlint.jobs.exports import export_employees
from rosterlint.operators.materialize import checkpoint, materialize, stage
from rosterlint.schema import EMPLOYEE_SCHEMA, EXPORT_HEADINGS
from rosterlint.sources.catalog import create_database, recreate_table
from rosterlint.sources.filesystem import resolve_hadoop_path
from rosterlint.sources.layers import LayeredTables
from rosterlint.sources.releases import Releases
from rosterlint.sources.scratch import get_checkpoint_folder
from tests.builders import employee, frame
from tests.compare import assert_same_rows


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # Generate random text from tokens that CSV writers and readers commonly mishandle.
    tokens = [
        " ",
        "\t",
        "\n",
        "\r",
        "\r\n",
        '"',
        '""',
        "'",
        ",",
        "\\",
        "#",
        "N/A",
        "é",
        "🙂",
        "a",
    ]
    rng = Random(3)

    def fuzz() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(0, 4)))

    records = [
        employee(n, employee_id=fuzz(), full_name=fuzz(), phone=fuzz())
        for n in range(3000)
    ]
    records += [
        employee(1, full_name="long\n" * 20_000, salary="-9999999999.99", age=-(2**31)),
        employee(
            2, date_of_birth=date(1, 1, 1), join_date=date(1582, 10, 10), salary=0
        ),
        *[dict.fromkeys(records[0])] * 2,
    ]
    export = export_employees(frame(spark, records), str(tmp_path / "not" / "there"))

    expected = [
        [None if value == "" else value for value in row.values()] for row in records
    ]
    assert_same_rows(export.rows, expected)
    csv_rows = []
    for path in Path(export.location.removeprefix("file:")).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert tuple(header) == EXPORT_HEADINGS
        csv_rows += rows
    assert sorted(row[1] for row in csv_rows) == sorted(
        row["full_name"] or "" for row in records
    )


def test_export_replaces_previous_export(spark, tmp_path):
    export_employees(frame(spark, [employee(1), employee(2)]), str(tmp_path))
    second_export = export_employees(frame(spark, []), str(tmp_path))
    assert second_export.location.startswith(Releases(spark, str(tmp_path)).current())
    assert second_export.rows.count() == 0


def test_uncommitted_release_is_never_current(spark, tmp_path):
    store = Releases(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        store.current()
    with store.publish() as first_release:
        assert store.latest() is None
    with pytest.raises(InterruptedError), store.publish() as aborted_release:
        raise InterruptedError
    assert store.current() == first_release
    with store.publish() as second_release:
        assert second_release != aborted_release
    assert store.current() == second_release


def test_retention_only_deletes_releases_from_same_writer(spark, tmp_path):
    def publish(store: Releases) -> str:
        with store.publish() as release:
            return Path(release).name

    prior_release = publish(Releases(spark, str(tmp_path)))
    stream_store = Releases(spark, str(tmp_path), keep=2)
    own_releases = [publish(stream_store) for _ in range(4)]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        prior_release,
        *own_releases[-2:],
    ]


def test_layers_are_compacted_and_survive_release_cleanup(spark, tmp_path):
    tables = LayeredTables(spark, str(tmp_path), keep=1)
    schema = spark.range(0).schema
    for start, end in pairwise([0, *range(100, 110)]):
        with tables.advance(tables.latest()) as version:
            version.add("numbers", spark.range(start, end))
    assert_same_rows(tables.latest().read("numbers", schema), spark.range(109))
    releases, sizes = zip(*tables.latest().layers["numbers"])
    assert sizes == (100, 8, 1)
    assert sorted(path.name for path in tmp_path.iterdir()) == list(releases)


def test_checkpoints_are_marked_for_deletion_on_exit(spark):
    checkpoint_dir = Path(get_checkpoint_folder(spark).removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.glob("rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    (new_dir,) = set(checkpoint_dir.glob("rdd-*")) - existing_dirs
    file_system, path = resolve_hadoop_path(spark, f"file:{new_dir}")
    assert file_system.cancelDeleteOnExit(path) and checkpointed_df.count() == 3


def test_managed_table_is_never_dropped(spark, tmp_path):
    create_database(spark, "someone_elses", str(tmp_path / "catalog"))
    spark.range(3).write.saveAsTable("someone_elses.staff")
    with pytest.raises(ValueError, match="not an external table"):
        recreate_table(
            spark, "someone_elses", "staff", EMPLOYEE_SCHEMA, str(tmp_path / "files")
        )
    assert spark.table("someone_elses.staff").count() == 3
    with pytest.raises(ValueError, match="plain"):
        create_database(spark, "a; DROP DATABASE b", str(tmp_path))


@pytest.mark.parametrize("staged", [False, True])
def test_materialize_reports_uncompressed_size(spark, staged):
    df = spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    materialized = materialize(df, {"small": "id < 10"}, staged)
    assert (materialized.rows, materialized.counts) == (100, {"small": 10})
    assert materialized.size_in_bytes > 100 * 10_000
    assert_same_rows(materialized.frame, df)


def test_staged_tables_are_written_under_checkpoint_dir(spark):
    (file,) = stage(spark.range(1, numPartitions=1)).inputFiles()
    assert get_checkpoint_folder(spark).removeprefix("file:") in file


def test_cluster_never_falls_back_to_local_checkpoint_dir():
    mock_spark = Mock(**{"sparkContext.master": "yarn", "conf.get.return_value": None})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared"
    get_checkpoint_folder(mock_spark)
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_concurrent_actions_inherit_isolated_local_properties(spark):
    sc, write_barrier = spark.sparkContext, Barrier(2)
    sc.setLocalProperty("owner", "caller")

    def set_owner(name: str) -> tuple[str, str]:
        inherited = sc.getLocalProperty("owner")
        sc.setLocalProperty("owner", name)
        write_barrier.wait(timeout=60)
        return inherited, sc.getLocalProperty("owner")

    results = run_concurrently(
        spark, {"a": lambda: set_owner("a"), "b": lambda: set_owner("b")}
    )
    assert results == {"a": ("caller", "a"), "b": ("caller", "b")}
