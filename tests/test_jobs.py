"""Tests for the batch jobs: published output, idempotency and failure recovery."""

from datetime import UTC, datetime
from random import Random
from unittest.mock import Mock
from uuid import uuid4

import pytest

from rosterlint.hr import reports
from rosterlint.jobs import database, report
from rosterlint.jobs.employee_table import EmployeeTable
from rosterlint.operators import joins
from rosterlint.operators.materialize import BROADCAST_BYTES_SETTING
from rosterlint.plans.history import EMPLOYEE_UPSERT_SQL
from rosterlint.plans.registry import get_equivalent_sql, discover_queries
from rosterlint.schema import CHANGE_SCHEMA, LINE_SCHEMA
from rosterlint.sources.datasets import FILE_FORMATS
from rosterlint.sources.releases import Releases
from rosterlint.sources.tables import read_table, table_path
from tests.builders import (
    AUDIT_DATE,
    HEADER,
    make_change,
    csv_line,
    employee,
    make_export_lines,
    frame,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_same_rows


def stop(*_):
    raise InterruptedError


@pytest.fixture
def export_file(tmp_path) -> str:
    records = [
        employee(1),
        employee(2, age=16, department=None),
        employee(2, email="b@b.test"),
    ]
    path = tmp_path / "office.csv"
    path.write_text("\n".join([HEADER, *map(csv_line, records), '"unclosed']) + "\n")
    return str(path)


@pytest.fixture
def audit_database(spark, tmp_path) -> database.AuditDatabase:
    return database.AuditDatabase(
        spark, f"audit_{uuid4().hex}", str(tmp_path / "database")
    )


def test_published_report_tables_match_reference_sql(
    either_spark, awkward_dir, tmp_path
):
    records_df = read_table(either_spark, awkward_dir, "hr_records")
    published = report.audit_records(records_df, str(tmp_path), AUDIT_DATE)
    assert len(published.tables) == 9
    for name, table_df in published.tables.items():
        assert_matches_sql(
            table_df, get_equivalent_sql(discover_queries()[name]), awkward_dir
        )


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_report_can_be_written_in_each_format(spark, tmp_path, file_format):
    records_df = frame(
        spark, [employee(1, full_name='Two\nlines, "quoted"'), employee(2, phone=None)]
    )
    published = report.audit_records(records_df, str(tmp_path), AUDIT_DATE, file_format)
    row_counts = dict(published.manifest.collect())
    assert (
        row_counts["audit_log"],
        row_counts["clean_records"],
        row_counts["high_risk_records"],
    ) == (2, 1, 0)
    assert_same_rows(
        published.tables["audit_log"], reports.audit_log(published.audited)
    )


def test_interrupted_report_preserves_previous_release(
    spark, export_file, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "report")
    first_report = report.audit_export(spark, export_file, output_dir, AUDIT_DATE)
    assert first_report.summary == (3, 2, 0, 0, 1, 2)
    assert_same_rows(
        first_report.tables["quarantine"], [(5, "office.csv", 5, '"unclosed')]
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(report, "write_manifest", stop)
        report.audit_export(spark, export_file, output_dir, AUDIT_DATE)
    assert Releases(spark, output_dir).current() == first_report.folder

    second_report = report.audit_export(spark, export_file, output_dir, AUDIT_DATE)
    assert (
        Releases(spark, output_dir).current()
        == second_report.folder
        != first_report.folder
    )
    assert_same_rows(second_report.manifest, first_report.manifest)


def test_database_job_queries_loaded_table(audit_database, awkward_dir, tmp_path):
    spark = audit_database.spark
    source_path = table_path(awkward_dir, "hr_export_lines")
    row_counts = dict(
        audit_database.audit_export(source_path, AUDIT_DATE, "lines").collect()
    )
    loaded_rows = spark.table(f"{audit_database.name}.hr_employees").collect()
    loaded_dir = write_tables(tmp_path / "loaded", hr_employees=loaded_rows)

    query_names = row_counts.keys() - {"employees", "results", "rejected_lines"}
    assert len(query_names) == 12
    for name in query_names:
        stored_df = spark.read.parquet(f"{audit_database.latest_audit()}/{name}")
        assert_matches_sql(
            stored_df, get_equivalent_sql(discover_queries()[name]), loaded_dir
        )
    results_df = spark.table(f"{audit_database.name}.hr_audit_results")
    assert_matches_sql(
        results_df, get_equivalent_sql(discover_queries()["audit_results"]), loaded_dir
    )


def test_interrupted_database_job_leaves_no_partial_writes(
    audit_database, export_file, monkeypatch
):
    def get_loaded_ids() -> list[str]:
        employees_df = audit_database.spark.table(f"{audit_database.name}.hr_employees")
        return sorted(row.employee_id for row in employees_df.collect())

    initial_lines = make_export_lines({"earlier.csv": [csv_line(employee(9))]})
    audit_database.load(frame(audit_database.spark, initial_lines, LINE_SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(database, "write_manifest", stop)
        audit_database.audit_export(export_file, AUDIT_DATE)
    assert get_loaded_ids() == ["E0009"]
    audit_database.audit_export(export_file, AUDIT_DATE)
    assert get_loaded_ids() == ["E0001", "E0002"]


def test_results_table_applies_defaults_and_enforces_column_lengths(
    spark, audit_database
):
    audit_database.store(frame(spark, []), datetime.now(UTC))
    table_name = f"{audit_database.name}.hr_audit_results"
    spark.sql(f"INSERT INTO {table_name} (employee_id) VALUES ('E1')")
    row = spark.table(table_name).first()
    assert (row.risk_score, row.total_issues, row.missing_email) == (0, 0, False)
    assert row.audit_date is not None
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(f"INSERT INTO {table_name} (employee_id) VALUES ('E0123456789')")


def test_refresh_updates_indirectly_affected_employees_and_is_idempotent(
    spark, audit_database
):
    january = datetime(2025, 1, 15, tzinfo=UTC)
    july = datetime(2025, 7, 15, tzinfo=UTC)
    employees_df = frame(
        spark, [employee(2, email="u1@example.com"), *map(employee, (1, 3, 4))]
    )
    changes = [
        make_change(1, 2, "2025-02-01", "delete"),
        make_change(2, 5, "2025-02-01", "insert", email="u3@example.com"),
        make_change(3, 4, "2025-02-01", full_name="Renamed"),
    ]
    changes_df = frame(spark, changes, CHANGE_SCHEMA)
    audit_database.store(employees_df, january)
    for _ in range(2):
        audit_database.refresh(changes_df, july)
        refreshed_df = audit_database.results()
        assert_same_rows(
            refreshed_df.selectExpr(
                "employee_id", "duplicate_email", "action", "month(audit_date)"
            ),
            [
                ("E0001", False, "updated", 7),
                ("E0003", True, "updated", 7),
                ("E0004", False, "unchanged", 1),
                ("E0005", True, "inserted", 7),
            ],
        )
        stored_df = spark.table(f"{audit_database.name}.hr_audit_results")
        assert_same_rows(stored_df, refreshed_df.drop("action"))


def test_tables_stay_consistent_across_loads_refreshes_and_interruptions(
    audit_database, monkeypatch
):
    spark = audit_database.spark
    now = datetime.now(UTC)

    def get_stored_ids() -> list[list[int]]:
        table_names = (
            f"{audit_database.name}.{name}"
            for name in ("hr_employees", "hr_audit_results")
        )
        return [
            sorted(int(row[0][1:]) for row in spark.table(name).collect())
            for name in table_names
        ]

    def refresh(*batch: dict) -> list[list[int]]:
        audit_database.refresh(frame(spark, batch, CHANGE_SCHEMA), now)
        return get_stored_ids()

    audit_database.store(frame(spark, map(employee, (1, 2, 3))), now)
    insert_change = make_change(1, 9, "2025-03-01", "insert")
    delete_change = make_change(2, 1, "2025-03-01", "delete")
    assert refresh(insert_change, delete_change) == [[2, 3, 9]] * 2
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(database, "make_folder", stop)
        refresh(make_change(3, 2, "2025-04-01", "delete"))
    assert refresh(make_change(4, 1, "2025-02-01")) == [[2, 3, 9]] * 2

    audit_database.load(
        frame(spark, make_export_lines({"a.csv": [csv_line(employee(5))]}), LINE_SCHEMA)
    )
    assert get_stored_ids() == [[5], []]
    assert refresh(insert_change) == [[5, 9]] * 2


# The second broadcast threshold fits the batch's ids, but not its full records.
@pytest.mark.parametrize(("broadcast_bytes", "most_shuffled"), [(-1, 200), (10_000, 0)])
def test_large_batch_excludes_unchanged_rows_from_shuffle_joins(
    spark, tmp_path, monkeypatch, broadcast_bytes, most_shuffled
):
    session = spark.newSession()
    now = datetime.now(UTC)
    session.conf.set(BROADCAST_BYTES_SETTING, broadcast_bytes)
    audit_db = database.AuditDatabase(session, f"audit_{uuid4().hex}", str(tmp_path))
    audit_db.store(frame(session, map(employee, range(3000))), now)
    deletes = [make_change(n, n, "2025-02-01", "delete") for n in range(50)]
    updates = [make_change(n, n, "2025-02-01", phone=None) for n in range(50, 100)]
    salted_join_spy = Mock(wraps=joins.salted_join)
    monkeypatch.setattr(joins, "salted_join", salted_join_spy)
    audit_db.refresh(frame(session, deletes + updates, CHANGE_SCHEMA), now)

    shuffled_row_counts = [
        call.args[0].count() for call in salted_join_spy.call_args_list
    ]
    assert max(shuffled_row_counts, default=0) <= most_shuffled
    expected = [
        employee(n, phone=None) if n < 100 else employee(n) for n in range(50, 3000)
    ]
    assert_same_rows(audit_db.employees(), frame(session, expected))
    assert_same_rows(
        audit_db.results().select("employee_id", "missing_phone"),
        [(record["employee_id"], record["phone"] is None) for record in expected],
    )


def test_merge_is_idempotent_and_independent_of_order_and_batching(
    either_spark, awkward_dir, tmp_path
):
    changes = read_table(either_spark, awkward_dir, "hr_changes").collect()
    Random(2).shuffle(changes)
    table = EmployeeTable(either_spark, str(tmp_path))
    for batch in (changes[:100], [], changes[200:], changes[:100], changes[100:200]):
        table.create_if_absent(read_table(either_spark, awkward_dir, "hr_employees"))
        table.merge(frame(either_spark, batch, CHANGE_SCHEMA))
    assert_matches_sql(table.snapshot().rows(), EMPLOYEE_UPSERT_SQL, awkward_dir)


def test_late_update_and_interrupted_merge_do_not_restore_deleted_row(spark, tmp_path):
    table = EmployeeTable(spark, str(tmp_path))
    table.create_if_absent(frame(spark, [employee(1), employee(2)]))
    table.merge(
        frame(spark, [make_change(1, 1, "2025-03-01", "delete")], CHANGE_SCHEMA)
    )
    table.merge(frame(spark, [make_change(2, 1, "2025-02-01")], CHANGE_SCHEMA))
    reinsert_df = frame(
        spark, [make_change(3, 1, "2025-03-01", "insert")], CHANGE_SCHEMA
    )
    with pytest.raises(InterruptedError), table.merging(reinsert_df):
        stop()
    assert table.snapshot().rows().count() == 1
    assert table.merge(reinsert_df).rows().count() == 2
