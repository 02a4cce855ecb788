"""Validation of CSV headers against the expected columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlint.functions.csv_fields import split_fields
from rosterlint.functions.quoting import quote_text


def describe_headers(headers: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare the header in `line_text` with the expected columns, adding:

    header_width, positions  field count, and each column's first position (1-based, 0 if missing)
    status                   `absent` if no column matches, `different` if any are missing, extra
                             or duplicated, and otherwise `reordered` or `ok`
    missing_columns          expected columns that are not in the header
    misplaced_columns        columns that are present, but not at their expected position
    """
    name_literals = list(map(quote_text, columns))
    expected = f"array({', '.join(name_literals)})"
    misplaced = ", ".join(
        f"if(array_contains(named, {name}) AND NOT get(named, {index}) <=> {name}, {name}, NULL)"
        for index, name in enumerate(name_literals)
    )
    return headers.withColumn("named", _parse_header_names()).selectExpr(
        *headers.columns,
        "size(named) AS header_width",
        f"transform({expected}, name -> int(array_position(named, name))) AS positions",
        f"""CASE WHEN NOT arrays_overlap(named, {expected}) THEN 'absent'
                 WHEN sort_array(named) <> sort_array({expected}) THEN 'different'
                 WHEN named <> {expected} THEN 'reordered' ELSE 'ok' END AS status""",
        f"array_join(array_except({expected}, named), ', ') AS missing_columns",
        f"concat_ws(', ', {misplaced}) AS misplaced_columns",
    )


def check_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Check whether each file can safely be parsed by position, and count its repeated headers."""
    # Run a cheap substring check first to avoid splitting every line.
    is_full_header = F.lower("line_text").contains(columns[-1]) & (
        F.size(F.array_except(F.lit(list(columns)), _parse_header_names())) == 0
    )
    files = lines.groupBy("file_name").agg(
        F.count_if(is_full_header).alias("full_headers")
    )
    first_lines = lines.filter("line_no = 1").groupBy("file_name")
    headers = first_lines.agg(F.min_by("line_text", "line_id").alias("line_text"))
    return describe_headers(
        files.join(headers, "file_name", "left"), columns
    ).selectExpr(
        *("file_name", "status", "missing_columns", "misplaced_columns"),
        "full_headers - int(missing_columns = '') AS repeated_headers",
    )


def _parse_header_names() -> Column:
    """Split a line into lowercase fields. Null or badly quoted lines yield an empty array."""
    fields = split_fields(F.lower(F.regexp_replace("line_text", r"\A\uFEFF", "")))
    return F.coalesce(fields, F.array())
