"""Tests that streaming jobs match batch results across restarts, replays and small batches."""

import re
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterlint.jobs.employee_table import Snapshot
from rosterlint.plans import streams
from rosterlint.plans.registry import get_equivalent_sql
from rosterlint.sources import layers
from rosterlint.sources.tables import stream_table
from rosterlint.streaming import ingest, monitoring
from tests.awkward import make_edge_case_tables
from tests.builders import (
    make_change,
    csv_line,
    employee,
    make_export_lines,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows

_TABLES = make_edge_case_tables(seed=2)
_STATEFUL_STREAMS = [streams.stream_duplicate_emails, streams.stream_department_risk]
_MONITORING_STREAMS = [
    streams.stream_high_risk_alerts,
    streams.stream_daily_issue_counts,
]


def write_input_batch(data_dir: Path, batch: int, of: int) -> str:
    """Append one batch of change feed records and export lines to the input tables."""
    if batch == 0:
        write_tables(data_dir, hr_employees=_TABLES["hr_employees"])
    rows_by_table = {
        name: _TABLES[name][batch::of] for name in ("hr_changes", "hr_export_lines")
    }
    return write_tables(data_dir, **rows_by_table)


def delete_checkpoint_commit(folder: Path, batch: int) -> None:
    """Delete a batch's commit files to simulate a crash between its write and its commit."""
    for commit in list(folder.glob(f"**/commits/*{batch}*")):
        commit.unlink()


@pytest.mark.parametrize(
    "job", [*_STATEFUL_STREAMS, *_MONITORING_STREAMS, streams.stream_export_ingest]
)
def test_job_resumes_and_replays_batch_idempotently(spark, tmp_path, job):
    output = tmp_path / "output"
    for batch in range(3):
        data_dir = write_input_batch(tmp_path / "tables", batch, of=3)
        if batch == 2:
            delete_checkpoint_commit(output, batch=1)
        assert_matches_sql(
            job(spark, data_dir, str(output)), get_equivalent_sql(job), data_dir
        )


@pytest.mark.parametrize("job", [*_STATEFUL_STREAMS, *_MONITORING_STREAMS])
def test_interrupted_batch_is_applied_exactly_once(
    shuffling_spark, tmp_path, monkeypatch, job
):
    def fail_write(*_):
        raise InterruptedError

    output = str(tmp_path / "output")
    job(shuffling_spark, write_input_batch(tmp_path / "tables", 0, of=2), output)
    data_dir = write_input_batch(tmp_path / "tables", 1, of=2)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(layers, "write_file", fail_write)
        job(shuffling_spark, data_dir, output)
    assert_matches_sql(
        job(shuffling_spark, data_dir, output), get_equivalent_sql(job), data_dir
    )


@pytest.mark.parametrize(
    "job", [*_STATEFUL_STREAMS, *_MONITORING_STREAMS, streams.stream_export_ingest]
)
def test_job_output_is_readable_before_first_input_file(spark, tmp_path, job):
    write_tables(tmp_path, files=0, hr_changes=[], hr_export_lines=[])
    data_dir = write_tables(tmp_path, hr_employees=_TABLES["hr_employees"])
    result_df = job(spark, data_dir)
    write_tables(tmp_path, hr_changes=[], hr_export_lines=[])
    assert_matches_sql(result_df, get_equivalent_sql(job), data_dir)


def test_resolved_duplicate_email_is_retracted(spark, tmp_path):
    tables_dir = tmp_path / "tables"
    output = str(tmp_path / "output")
    write_tables(
        tables_dir, hr_employees=[employee(number, email="x") for number in (1, 2, 3)]
    )
    steps = [
        (make_change(1, 1, "2025-02-01", "delete"), [("x", 2, "E0002")]),
        (make_change(2, 3, "2025-03-01"), []),
        (make_change(3, 3, "2025-01-01", email="x"), []),
    ]
    for change, expected in steps:
        data_dir = write_tables(tables_dir, hr_changes=[change])
        assert_same_rows(
            streams.stream_duplicate_emails(spark, data_dir, output), expected
        )


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (
            monitoring.start_alerts,
            monitoring.read_alerts,
            streams.STREAM_HIGH_RISK_ALERTS_SQL,
        ),
        (
            monitoring.start_daily_issue_counts,
            monitoring.read_daily_issue_counts,
            streams.STREAM_DAILY_ISSUE_COUNTS_SQL,
        ),
    ],
    ids=["alerts", "daily_issue_counts"],
)
def test_stateless_query_counts_late_changes_once(
    spark, awkward_dir, tmp_path, start, read, sql
):
    feed = stream_table(spark, awkward_dir, "hr_changes", files_per_batch=1)
    query = start(feed, str(tmp_path))
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert_matches_sql(read(spark, str(tmp_path)), sql, awkward_dir)


def test_redelivered_changes_are_deduplicated_before_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        monitoring, "materialize", spy := Mock(wraps=monitoring.materialize)
    )
    change = make_change(1, 1, "2025-02-01", age=15, salary=-1)
    feed = stream_table(
        spark, write_tables(tmp_path, hr_changes=[change] * 30_000), "hr_changes"
    )
    query = monitoring.start_alerts(feed, str(tmp_path / "output"))
    query.awaitTermination()
    assert monitoring.read_alerts(spark, str(tmp_path / "output")).count() == 1
    with redirect_stdout(StringIO()) as plan:
        spy.call_args.args[0].explain()
    assert re.search(r"Exchange.*\n.*HashAggregate\(keys=", plan.getvalue())
    assert "Arrow" not in plan.getvalue()


@pytest.mark.parametrize("job", _STATEFUL_STREAMS)
def test_small_batch_on_hot_email_is_processed_incrementally(
    spark, tmp_path, monkeypatch, job
):
    employees = [
        employee(n, email="n/a" if n % 3 else f"{n // 6}@x", salary=n)
        for n in range(900)
    ]
    initial = [
        make_change(n, n, "2025-01-01", email=employees[n]["email"]) for n in range(200)
    ]
    tables_dir = tmp_path / "tables"
    output = tmp_path / "output"
    job(
        spark,
        write_tables(tables_dir, hr_employees=employees, hr_changes=initial),
        str(output),
    )

    lookup_columns = []
    original_rows_with = Snapshot.rows_with

    def spy_rows_with(snapshot, values):
        lookup_columns.extend(values.frame.columns)
        return original_rows_with(snapshot, values)

    monkeypatch.setattr(Snapshot, "rows_with", spy_rows_with)
    changes = [
        make_change(200, 500, "2025-02-01", "delete"),
        make_change(201, 999, "2025-02-01", email="n/a"),
    ]
    data_dir = write_tables(tables_dir, hr_changes=changes)
    assert_matches_sql(
        job(spark, data_dir, str(output)), get_equivalent_sql(job), data_dir
    )
    assert lookup_columns == ["employee_id"]
    written_files = (output / "merges" / "release-000002").glob("*/*.parquet")
    assert 0 < sum(pq.read_metadata(file).num_rows for file in written_files) < 12


def test_running_queries_process_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path, files=0, hr_export_lines=[])
    output = str(tmp_path / "output")
    lines_df = stream_table(spark, data_dir, "hr_export_lines")
    queries = [
        ingest.start_ingest(lines_df, output, every="1 second"),
        ingest.start_file_counts(spark, output, every="1 second"),
    ]
    try:
        for batch in range(2):
            write_input_batch(tmp_path, batch, of=2)
            for query in queries:
                query.processAllAvailable()
            file_counts_df = ingest.read_file_tally(spark, output)
            assert_matches_sql(
                file_counts_df, streams.STREAM_EXPORT_INGEST_SQL, data_dir
            )
    finally:
        for query in queries:
            query.stop()


def test_ingest_keeps_records_and_quarantines_malformed_lines(spark, tmp_path):
    lines = make_export_lines(
        {"a.csv": [csv_line(employee(1, age=15)), "", 'E2,"unclosed']}
    )
    output = str(tmp_path / "output")
    streams.stream_export_ingest(
        spark, write_tables(tmp_path, hr_export_lines=lines), output
    )
    (record,) = ingest.read_records(spark, output).collect()
    assert (record.employee_id, record.underage_risk, record.risk_score) == (
        "E0001",
        True,
        5,
    )
    assert_same_rows(
        ingest.read_quarantine(spark, output), [(4, "a.csv", 4, 'E2,"unclosed')]
    )
