"""Parse CSV exports with a header row into typed records, flagging bad lines instead of failing."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.functions.csv_fields import (
    split_fields,
    type_violation,
    parse_typed_value,
)
from rosterlint.functions.quoting import quote_name, quote_text
from rosterlint.schema import DECLARED_EMPLOYEE_SCHEMA, LINE_COLUMNS

# Strings that spreadsheets and data tools use to represent null in exports.
NULL_MARKERS = (
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return F.expr("line_no <> 1 AND line_text <> ''")


def _raw_column_name(name: str) -> str:
    return f"{name}_as_written"


@dataclass(frozen=True)
class ExportFormat:
    """The schema and null markers used to parse an export.

    Columns are matched by position. With `by_header`, each line must instead include its file's
    `header_width` and the 1-based `positions` of the columns in that file.
    """

    declared: StructType = DECLARED_EMPLOYEE_SCHEMA
    markers: tuple[str, ...] = NULL_MARKERS
    by_header: bool = False

    def scan(self, lines_df: DataFrame) -> DataFrame:
        """Parse the data lines, skipping headers and empty lines."""
        return self.parse(lines_df.filter(is_data_line()))

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse each line into typed columns, keeping the raw text and adding two error flags.

        `malformed`: the line has too many fields or invalid quoting, and its columns are null.
        `mistyped`: a value is too long, or is an unparseable number or date and was set to null.
        """
        typed_df = self._typed(lines_df).withColumn("mistyped", self._mistyped())
        columns = (*LINE_COLUMNS, *self.declared.names, "malformed", "mistyped")
        return typed_df.selectExpr(*map(quote_name, columns))

    def type_violations(self, lines_df: DataFrame, key: str) -> DataFrame:
        """Return one row per value that violates its declared type, with its record's `key`."""
        exploded_violations = F.posexplode(F.array(*self._violations())).alias(
            "position", "violation"
        )
        violations_df = self._typed(lines_df.filter(is_data_line())).select(
            "*", exploded_violations
        )
        raw_value = F.expr("fields[position] AS field_value")
        return violations_df.filter("violation IS NOT NULL").select(
            "line_id", key, self._field_name(), raw_value, "violation"
        )

    def marker_counts(self, lines_df: DataFrame) -> DataFrame:
        """Count the occurrences of each null marker per column, including empty fields."""
        split_df = self._split(lines_df.filter(is_data_line())).filter(
            "fields IS NOT NULL"
        )
        position_expr = f"explode(sequence(0, {len(self.declared) - 1})) AS position"
        tokens_df = split_df.selectExpr("fields", position_expr).selectExpr(
            "position", "coalesce(get(fields, position), '') AS token"
        )
        counts_df = (
            tokens_df.filter(self._is_marker("token"))
            .groupBy("position", "token")
            .count()
        )
        return counts_df.select(
            self._field_name(), "token", F.expr("count AS occurrences")
        )

    def _field_name(self) -> Column:
        names = ", ".join(map(quote_text, self.declared.names))
        return F.expr(f"array({names})[position] AS field_name")

    def _is_marker(self, expr: str) -> str:
        """Build a SQL predicate for null markers. The length check skips the lookup for most values."""
        markers = ("", *self.markers)
        max_bytes = max(len(marker.encode()) for marker in markers)
        marker_literals = ", ".join(map(quote_text, markers))
        return f"octet_length({expr}) <= {max_bytes} AND {expr} IN ({marker_literals})"

    def _split(self, lines_df: DataFrame) -> DataFrame:
        """Add `fields`: an array of raw values, at most one per column; null for malformed lines."""
        # Exploding a one-element array prevents the optimizer from inlining the split into every
        # filter on a parsed column.
        split_df = lines_df.withColumn(
            "fields", F.explode(F.array(split_fields(F.col("line_text"))))
        )
        max_fields = len(self.declared)
        ordered_fields = "fields"
        if self.by_header:
            field_lookups = (
                f"get(fields, positions[{i}] - 1)" for i in range(len(self.declared))
            )
            max_fields = "header_width"
            ordered_fields = f"array({', '.join(field_lookups)})"
        fields_expr = f"if(array_size(fields) <= {max_fields}, {ordered_fields}, NULL)"
        return split_df.withColumn("fields", F.expr(fields_expr))

    def _typed(self, lines_df: DataFrame) -> DataFrame:
        """Add the `malformed` flag, plus a raw and a typed column for each declared field."""
        raw_columns = [
            f"if({self._is_marker(f'get(fields, {position})')}, NULL, get(fields, {position}))"
            f" AS {quote_name(_raw_column_name(name))}"
            for position, name in enumerate(self.declared.names)
        ]
        raw_df = self._split(lines_df).selectExpr(
            "*", "fields IS NULL AS malformed", *raw_columns
        )
        return raw_df.withColumns(
            {
                field.name: parse_typed_value(
                    _raw_column_name(field.name), field.dataType
                )
                for field in self.declared
            }
        )

    def _violations(self) -> list[Column]:
        return [
            type_violation(_raw_column_name(field.name), field)
            for field in self.declared
        ]

    def _mistyped(self) -> Column:
        return F.coalesce(*self._violations()).isNotNull()


EMPLOYEE_EXPORT = ExportFormat()
