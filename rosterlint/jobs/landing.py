"""Ingest a CSV export into the Parquet tables that the named queries read."""

from pyspark.sql import SparkSession

from rosterlint.hr.loading import validate_lines
from rosterlint.schema import EMPLOYEE_COLUMNS
from rosterlint.sources.datasets import write_dataset
from rosterlint.sources.delivery import read_delivery
from rosterlint.sources.lines import read_lines
from rosterlint.sources.releases import Releases
from rosterlint.sources.tables import table_path


def land_export(
    spark: SparkSession, source: str, output_folder: str, source_format: str = "csv"
) -> str:
    """Publish the export's raw lines, typed records and valid employees; return the folder."""
    delivery = read_delivery(spark, source, source_format)
    records = delivery.export_format.scan(delivery.lines).filter("NOT malformed")
    tables = {
        "hr_export_lines": (
            read_lines(spark, source) if source_format == "csv" else delivery.lines
        ),
        "hr_records": records.select(*EMPLOYEE_COLUMNS),
        "hr_employees": validate_lines(delivery.lines, delivery.export_format).accepted,
        **delivery.set_aside,
    }
    with Releases(spark, output_folder).publish() as data_dir:
        for name, table in tables.items():
            write_dataset(table, table_path(data_dir, name))
    return data_dir
