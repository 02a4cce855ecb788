"""Builders for small test rows and tables. All names, addresses and numbers are synthetic."""

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rosterlint.schema import EMPLOYEE_COLUMNS, EMPLOYEE_SCHEMA, EXPORT_HEADINGS
from rosterlint.sources.tables import TABLE_SCHEMAS, table_path

AUDIT_DATE = date(2025, 1, 1)
HEADER = ",".join(EXPORT_HEADINGS)


def employee_id(number: int) -> str:
    return f"E{number:04d}"


def employee(number: int, **changed: object) -> dict:
    """Build an employee record that passes every check, then apply the overrides in `changed`."""
    record = {
        "employee_id": employee_id(number),
        "full_name": f"Person {number}",
        "age": 30,
        "date_of_birth": date(1994, 6, 15),
        "gender": "Other",
        "email": f"u{number}@example.com",
        "phone": f"000{number:09d}",
        "department": "Sales",
        "job_role": "Clerk",
        "join_date": date(2020, 3, 1),
        "salary": 50_000,
        "employment_status": "Active",
        "manager_id": None,
        "pan_number": f"ABCDE{number:04d}F",
        "contract_expiry": None,
        **changed,
    }
    if record["salary"] is not None:
        record["salary"] = Decimal(str(record["salary"]))
    return record


def make_change(
    change_id: int, number: int, timestamp: str, kind: str = "update", **changed: object
) -> dict:
    """Build a change feed row whose `received_at` equals its `changed_at`."""
    key_fields = {"employee_id": employee_id(number)}
    record = key_fields if kind == "delete" else employee(number, **changed)
    changed_at = datetime.fromisoformat(timestamp)
    metadata = {
        "change_id": change_id,
        "changed_at": changed_at,
        "received_at": changed_at,
    }
    return {**metadata, "change_kind": kind, **record}


def csv_line(record: Mapping, quoting: int = csv.QUOTE_MINIMAL, **written: str) -> str:
    """Serialize a record as a CSV export line, overriding fields with the strings in `written`."""
    fields = {**record, **written}
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(
        fields[column] for column in EMPLOYEE_COLUMNS
    )
    return buffer.getvalue().removesuffix("\r\n")


def make_export_lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build numbered export lines from each file's name and data lines, prepending the header."""
    lines = [
        {"file_name": name, "line_no": number, "line_text": text}
        for name, data_lines in files.items()
        for number, text in enumerate([HEADER, *data_lines], start=1)
    ]
    return [{"line_id": line_id, **line} for line_id, line in enumerate(lines, start=1)]


def _to_arrow_table(rows: Sequence[Mapping | Sequence], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(
    spark: SparkSession,
    rows: Iterable[Mapping | Sequence],
    schema: StructType | str = EMPLOYEE_SCHEMA,
) -> DataFrame:
    """Create a DataFrame from dicts or tuples, using the employee schema by default."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(list(rows), schema), schema)


def write_tables(
    data_dir: Path, files: int = 1, **tables: Sequence[Mapping | Sequence]
) -> str:
    """Append each table's rows under `data_dir`, round-robin across `files` new Parquet files."""
    for name, rows in tables.items():
        table_dir = Path(table_path(str(data_dir), name))
        table_dir.mkdir(parents=True, exist_ok=True)
        n_existing = len(list(table_dir.iterdir()))
        for part in range(files):
            # Write, then rename, so a running stream never reads a partial file.
            pq.write_table(
                _to_arrow_table(rows[part::files], TABLE_SCHEMAS[name]),
                table_dir / "_new",
            )
            (table_dir / "_new").rename(
                table_dir / f"part-{n_existing + part:03d}.parquet"
            )
    return str(data_dir)
