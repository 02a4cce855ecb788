"""Tests for header-based column mapping and multiline CSV values. All files are synthetic."""

import csv
from random import Random

from rosterlint.jobs.exports import export_employees
from rosterlint.jobs.report import audit_export
from rosterlint.operators import running
from rosterlint.schema import EMPLOYEE_COLUMNS, EXPORT_HEADINGS, LINE_SCHEMA
from rosterlint.sources import records
from rosterlint.sources.delivery import read_delivery
from rosterlint.sources.headers import check_headers
from rosterlint.sources.tables import read_table
from tests.builders import AUDIT_DATE, HEADER, csv_line, employee, frame
from tests.compare import assert_same_rows


def test_round_trips_any_column_order_and_line_endings(
    either_spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(running, "CHUNK_SPAN", 14)
    rng = Random(5)
    fragments = ["\n", "\n", "\r", "\r\n", '"', '""', ",", "a", " "]
    expected = []
    for file_index, line_ending in enumerate(["\r\n", "\n", "\r\n"]):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(401)
        ]
        employees = [
            employee(n, full_name=texts[n], phone=texts[n + 1]) for n in range(400)
        ]
        columns = rng.sample([*EMPLOYEE_COLUMNS, "office"], 16)
        (tmp_path / str(file_index)).mkdir()
        with open(
            tmp_path / f"{file_index}/staff.csv", "w", newline="", encoding="utf-8-sig"
        ) as file:
            quoting = csv.QUOTE_ALL if file_index else csv.QUOTE_MINIMAL
            writer = csv.DictWriter(
                file, columns, lineterminator=line_ending, quoting=quoting
            )
            writer.writerows(
                [{column: column.title() for column in columns}, *employees]
            )
        expected += [record.values() for record in employees]

    delivery = read_delivery(either_spark, str(tmp_path))
    parsed_df = delivery.export_format.scan(delivery.lines)
    assert_same_rows(parsed_df.select(*EMPLOYEE_COLUMNS), expected)


def test_rejects_invalid_files_and_quarantines_malformed_records(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(records, "MAX_RECORD_LINES", 3)
    row1, row2, row3 = (csv_line(employee(number)) for number in (1, 2, 3))
    files = {
        "a.csv": [
            HEADER,
            row1,
            'E8,"two\nlines"!,30',
            HEADER,
            "",
            row2,
            'E9,"open\nto the end',
        ],
        "b.csv": [
            HEADER.replace(",Manager_ID", ""),
            row3.replace("Active,,", "Active,"),
        ],
        "c.csv": [row1, row2],
        "d.csv": [HEADER.replace("Salary", "Pay"), row1],
        "e.csv": [HEADER, '"stray', row3, row3, row3],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    report = audit_export(
        spark, f"{tmp_path}/*.csv", str(tmp_path / "report"), AUDIT_DATE
    )
    audited_df = report.audited.select(*EMPLOYEE_COLUMNS)
    assert_same_rows(
        audited_df, [employee(number).values() for number in (1, 2, 3, 3, 3, 3)]
    )
    assert_same_rows(
        report.tables["quarantine"].drop("line_id"),
        [
            ("a.csv", 3, files["a.csv"][2]),
            ("a.csv", 8, files["a.csv"][-1]),
            ("e.csv", 2, '"stray'),
        ],
    )
    rejected_files = [
        ("c.csv", "absent", ", ".join(EMPLOYEE_COLUMNS)),
        ("d.csv", "different", "salary"),
    ]
    assert_same_rows(report.tables["refused_files"], rejected_files)


def test_export_report_audits_each_record_once(spark, sample_dir, tmp_path):
    records_df = read_table(spark, sample_dir, "hr_records")
    assert not records_df.filter("contains(full_name, '\\n')").isEmpty()
    export = export_employees(records_df, str(tmp_path / "export"))
    report = audit_export(spark, export.location, str(tmp_path / "report"), AUDIT_DATE)
    columns = ("employee_id", "age", "salary")
    assert_same_rows(report.audited.select(*columns), export.rows.select(*columns))


def test_check_headers_classifies_each_header_variant(spark):
    swapped_header = ",".join(
        [EXPORT_HEADINGS[1], EXPORT_HEADINGS[0], *EXPORT_HEADINGS[2:]]
    )
    all_columns = ", ".join(EMPLOYEE_COLUMNS)
    lines = [
        ("ok", 1, "\ufeff" + HEADER.upper().replace("AGE,", '"AGE",', 1)),
        ("ok", 2, swapped_header + ",more"),
        ("swapped", 1, swapped_header),
        ("padded", 1, HEADER.replace("Email", " Email")),
        ("doubled", 1, HEADER + ",Age"),
        ("broken", 1, '"' + HEADER),
        ("beheaded", 2, HEADER),
    ]
    lines_df = frame(
        spark, [(line_id, *line) for line_id, line in enumerate(lines)], LINE_SCHEMA
    )
    assert_same_rows(
        check_headers(lines_df, EMPLOYEE_COLUMNS),
        [
            ("ok", "ok", "", "", 1),
            ("swapped", "reordered", "", "employee_id, full_name", 0),
            ("padded", "different", "email", "", 0),
            ("doubled", "different", "", "", 0),
            ("broken", "absent", all_columns, "", 0),
            ("beheaded", "absent", all_columns, "", 1),
        ],
    )
