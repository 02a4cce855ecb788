"""End-to-end CLI tests, from generating an export to auditing it."""

import json

import pytest

from rosterlint.cli import main
from rosterlint.jobs.employee_table import EmployeeTable
from rosterlint.plans.registry import discover_queries
from rosterlint.plans.streams import (
    STREAM_DUPLICATE_EMAILS_SQL,
    STREAM_EXPORT_INGEST_SQL,
)
from rosterlint.streaming.ingest import read_file_tally
from rosterlint.streaming.shared_emails import read_shared_emails
from tests.builders import HEADER, make_change, csv_line, employee, write_tables
from tests.compare import assert_matches_sql


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments: object) -> dict:
        main([str(argument) for argument in arguments])
        return json.loads(capsys.readouterr().out)

    return run_command


def test_report_and_database_commands_accept_generated_export(run, tmp_path):
    export = run(
        "generate", tmp_path / "export", "--rows", 300, "--position", "Sales", "Clerk"
    )
    report = run("report", export["folder"], tmp_path / "report", "--format", "csv")
    database = run(
        "database", export["folder"], tmp_path / "database", "--database", "trial"
    )
    assert export["rows"] == report["total_employees"] == database["employees"] == 300
    assert export["underage_employees"] == database["underage_compliance"] > 0
    assert export["bad_salaries"] == report["high_risk"]


def test_refresh_applies_changes_and_repair_cleans_records(run, tmp_path):
    (tmp_path / "office.csv").write_text("\n".join([HEADER, csv_line(employee(1))]))
    database_args = (tmp_path / "database", "--database", "refreshed")
    load_result = run("database", tmp_path / "*.csv", *database_args, "--email-parts")
    assert load_result["duplicate_email_parts"] == 0
    tables_dir = write_tables(
        tmp_path / "tables",
        hr_changes=[make_change(1, 2, "2025-02-01", "insert")],
        hr_employees=[employee(1, email=" pat@example.com")],
    )
    refresh_result = run("refresh", f"{tables_dir}/hr_changes.parquet", *database_args)
    assert (refresh_result["inserted"], refresh_result["unchanged"]) == (1, 1)
    repair_result = run(
        "repair", tables_dir, tmp_path / "repair", "--date", "2025-01-01"
    )
    assert (
        repair_result["before"]["clean_records"],
        repair_result["after"]["clean_records"],
    ) == (0, 1)


def test_named_queries_run_on_a_landed_export(run, tmp_path):
    lines = [HEADER, csv_line(employee(1, age=15)), csv_line(employee(1)), '"unclosed']
    (tmp_path / "office.csv").write_text("\n".join(lines))
    tables_dir = run("land", tmp_path / "office.csv", tmp_path / "tables")["folder"]
    expected_row_counts = {"csv_scan": 3, "threshold_flags": 2, "underage_records": 1}
    for name, expected in expected_row_counts.items():
        assert (
            run("query", name, tables_dir, "--output", tmp_path / name)["rows"]
            == expected
        )


def test_query_uses_audit_date_and_publishes_result(run, awkward_dir, tmp_path):
    def count_expired(audit_date: str) -> int:
        options = ("--output", tmp_path, "--date", audit_date)
        return run("query", "expired_contracts", awkward_dir, *options)["rows"]

    assert count_expired("2019-01-01") == 0 < count_expired("2019-01-02")


def test_query_store_option_persists_tables(run, spark, awkward_dir, tmp_path):
    options = ("--store", tmp_path / "table", "--output", tmp_path / "result")
    result = run("query", "employee_upsert", awkward_dir, *options)
    snapshot = EmployeeTable(spark, str(tmp_path / "table")).snapshot()
    assert snapshot.rows().count() == result["rows"]


@pytest.mark.parametrize(
    ("job", "read", "sql"),
    [
        ("ingest", read_file_tally, STREAM_EXPORT_INGEST_SQL),
        ("shared-emails", read_shared_emails, STREAM_DUPLICATE_EMAILS_SQL),
    ],
    ids=["ingest", "shared-emails"],
)
def test_stream_processes_all_available_files(
    run, spark, awkward_dir, tmp_path, job, read, sql
):
    result = run("stream", job, awkward_dir, tmp_path, "--files-per-batch", 2)
    assert_matches_sql(read(spark, result["folder"]), sql, awkward_dir)


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()
