"""Tests for CSV export parsing, checked against a character-by-character reference parser.

The input lines are synthetic, and most are intentionally corrupted.
"""

import gzip
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest

from rosterlint.hr.loading import validate_lines
from rosterlint.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, LINE_SCHEMA
from rosterlint.sources.delivery import read_delivery
from rosterlint.sources.export import EMPLOYEE_EXPORT, NULL_MARKERS, ExportFormat
from rosterlint.sources.lines import read_lines
from tests.builders import HEADER, csv_line, employee, make_export_lines, frame
from tests.compare import assert_same_rows


def split_line_reference(line: str) -> list[str] | None:
    fields, state = [""], "start"
    for character in line:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields.append("")
            state = "start"
        elif character == '"' and state != "bare":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif state == "closed":
            return None
        else:
            fields[-1] += character
            state = "bare"
    return (
        None
        if state == "quoted" or len(fields) > 15
        else fields + [""] * (15 - len(fields))
    )


def read_slowly(text: str, kind: str) -> object:
    if text in ("", *NULL_MARKERS):
        return None
    if kind == "integer" and re.fullmatch("-?[0-9]+", text):
        return int(text) if -(2**31) <= int(text) < 2**31 else None
    if kind == "decimal" and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        in_range = abs(Decimal(text)) < Decimal("9999999999.995")
        return (
            Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if in_range else None
        )
    if kind == "date" and re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        try:
            return date.fromisoformat(text)
        except ValueError:
            return None
    return text if kind == "string" else None


def parse_line_reference(line: str) -> tuple:
    fields = split_line_reference(line)
    type_names = [field.dataType.typeName() for field in EMPLOYEE_SCHEMA]
    return (*map(read_slowly, fields or [""] * 15, type_names), fields is None)


def make_random_line(rng: Random) -> str:
    fragments = [
        "",
        "NA",
        "null",
        "none",
        "-",
        "7",
        "007",
        ".",
        ".005",
        "2147483647",
        "9999999999.99",
    ]
    fragments += [
        "2024-02-29",
        "1900-02-29",
        "1582-10-10",
        "0001-01-01",
        "9999-12-31",
        "e3",
        "+",
        "T",
    ]
    fragments += [" ", "\\", "\r", "\0", "é", "🙂", " "]

    def make_field() -> str:
        text = "".join(rng.choices(fragments, k=rng.choice([1, 1, 2, 3])))
        if rng.random() < 0.2:
            return '"' + text + rng.choice(["", "", ",", '""', '"",""']) + '"'
        return text + rng.choices(["", '"', '""', '"x'], [60, 1, 1, 1])[0]

    return ",".join(make_field() for _ in range(rng.choice([2, 11, 15, 15, 15, 16])))


def create_lines_df(spark, texts):
    return frame(spark, make_export_lines({"office.csv": texts}), LINE_SCHEMA)


def test_random_lines_match_reference_parser(spark):
    rng = Random(5)
    texts = [make_random_line(rng) for _ in range(4000)]
    parsed_df = EMPLOYEE_EXPORT.scan(create_lines_df(spark, texts))
    expected = [(text, *parse_line_reference(text)) for text in texts]
    assert_same_rows(
        parsed_df.select("line_text", *EMPLOYEE_COLUMNS, "malformed"), expected
    )


def test_long_lines_and_values_are_not_truncated(spark):
    long_name = 'a,"' * 200_000
    well_formed_line = csv_line(
        employee(1, full_name=long_name),
        salary="0" * 60 + "1." + "9" * 60,
        age="9" * 60,
    )
    parsed_df = EMPLOYEE_EXPORT.scan(
        create_lines_df(spark, [well_formed_line, '"",' * 200_000, '"' + "x" * 10**6])
    )
    assert parsed_df.select("full_name", "salary", "age", "malformed").collect() == [
        (long_name, 2, None, False),
        (None, None, None, True),
        (None, None, None, True),
    ]


def test_null_markers_are_configurable(spark):
    lines_df = create_lines_df(
        spark, [csv_line(employee(1, phone="NA", gender="won't say", manager_id="M"))]
    )
    counts_df = ExportFormat(markers=("won't say",)).marker_counts(lines_df)
    assert_same_rows(
        counts_df, [("gender", "won't say", 1), ("contract_expiry", "", 1)]
    )


def test_each_line_is_accepted_or_rejected_with_first_validation_error(either_spark):
    expected_reasons = {
        '"unclosed': "malformed",
        csv_line(employee(1), employee_id="NULL", full_name=""): "null_key",
        csv_line(employee(1), full_name="", age="old"): "null_name",
        csv_line(employee(1), age="old"): "bad_type",
        csv_line(employee(1, salary=-5, email="broken")): None,
        csv_line(employee(1)): "repeated_key",
        csv_line(employee(1), employee_id="e0001"): None,
        HEADER: "bad_type",
    }
    result = validate_lines(create_lines_df(either_spark, expected_reasons))
    accepted_df = result.accepted.select("employee_id", "salary")
    assert_same_rows(accepted_df, [("E0001", -5), ("e0001", 50_000)])
    kept_line_ids = {"repeated_key": 6}
    expected_rejected = [
        (text, reason, kept_line_ids.get(reason))
        for text, reason in expected_reasons.items()
        if reason
    ]
    assert_same_rows(
        result.rejected.select("line_text", "reason", "kept_line_id"), expected_rejected
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    names = ("a.csv", "b + 100%.csv", "c.csv.gz", "d.csv")
    files = {
        name: [f"{name},{n}" if n % 7 else "" for n in range(401)] for name in names
    }
    (tmp_path / names[0]).write_text("\n".join([HEADER, *files[names[0]]]) + "\n")
    (tmp_path / names[1]).write_text("\r\n".join([HEADER, *files[names[1]]]))
    (tmp_path / names[2]).write_bytes(
        gzip.compress("\n".join([HEADER, *files[names[2]]]).encode())
    )
    (tmp_path / names[3]).write_text(
        "\n".join([HEADER, *files[names[3]]]), encoding="utf-8-sig"
    )
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "900")
    small_split_session.conf.set("spark.sql.files.openCostInBytes", "0")
    expected_df = frame(spark, make_export_lines(files), LINE_SCHEMA)
    assert_same_rows(read_lines(small_split_session, str(tmp_path)), expected_df)


def test_rejects_unknown_source_format(spark, tmp_path):
    with pytest.raises(ValueError, match="source_format"):
        read_delivery(spark, str(tmp_path), "xlsx")
