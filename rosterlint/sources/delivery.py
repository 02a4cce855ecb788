"""Read a delivery of CSV files into raw records ready for parsing."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import checkpoint
from rosterlint.schema import EMPLOYEE_COLUMNS, LINE_SCHEMA
from rosterlint.sources.datasets import read_dataset
from rosterlint.sources.export import EMPLOYEE_EXPORT, ExportFormat
from rosterlint.sources.headers import describe_headers
from rosterlint.sources.lines import read_lines
from rosterlint.sources.records import FILE_KEY, assemble_records

SOURCE_FORMATS = ("csv", "positional", "lines")

# No check reads this column, so a file may omit it.
_OPTIONAL_COLUMN = "manager_id"


@dataclass(frozen=True)
class Delivery:
    """Raw `lines` (one row per record), their format, and tables of rejected input (`set_aside`)."""

    lines: DataFrame
    export_format: ExportFormat = EMPLOYEE_EXPORT
    set_aside: dict[str, DataFrame] = field(default_factory=dict)


def read_delivery(
    spark: SparkSession, location: str, source_format: str = "csv"
) -> Delivery:
    """Read the files under `location` using one of three source formats.

    csv         Columns are matched by each file's header, ignoring case and order. Quoted values
                may span lines. Unknown columns and repeated headers are skipped. A file missing
                a required column yields no records and is listed in `refused_files`.
    positional  Every line after the header is one record, with its columns in schema order.
    lines       Like positional, but reads the raw lines from a Parquet landing table.
    """
    if source_format == "csv":
        return _build_delivery_by_header(
            assemble_records(read_lines(spark, location, keep_returns=True))
        )
    if source_format == "positional":
        return Delivery(read_lines(spark, location))
    if source_format == "lines":
        return Delivery(read_dataset(spark, location, LINE_SCHEMA))
    raise ValueError(
        f"source_format must be one of {SOURCE_FORMATS}, not {source_format!r}."
    )


def _build_delivery_by_header(records_df: DataFrame) -> Delivery:
    records_df = records_df.withColumn("file", F.expr(FILE_KEY))
    headers_df = checkpoint(
        describe_headers(records_df.filter("line_no = 1"), EMPLOYEE_COLUMNS)
    )
    has_required_columns = F.col("missing_columns").isin("", _OPTIONAL_COLUMN)
    layouts_df = headers_df.filter(has_required_columns).selectExpr(
        "file", "header_width", "positions", "line_text AS header"
    )
    lines_df = lookup_join(records_df, layouts_df, ["file"], "inner").filter(
        "line_text <> header"
    )
    rejected_df = headers_df.filter(~has_required_columns).select(
        "file_name", "status", "missing_columns"
    )
    export_format = ExportFormat(by_header=True)
    return Delivery(
        lines_df.drop("file", "header"), export_format, {"refused_files": rejected_df}
    )
