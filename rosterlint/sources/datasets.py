"""Read and write file-based datasets with options chosen for lossless round trips."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterlint.concurrency import run_concurrently
from rosterlint.functions.quoting import quote_name, quote_text

FILE_FORMATS = ("parquet", "csv", "json", "orc")

# By default, Spark trims values, escapes with a backslash and rewrites line endings.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A multiline CSV file is not splittable and is read by one task, so cap the records per file.
_WRITE_OPTIONS = {
    "csv": {**_CSV_DIALECT, "emptyValue": "", "maxRecordsPerFile": 1_000_000}
}
_READ_OPTIONS = {"csv": {**_CSV_DIALECT, "multiLine": True, "mode": "FAILFAST"}}


def read_dataset(
    spark: SparkSession, location: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a dataset written by `write_dataset`. In CSV, empty strings are read back as null."""
    options = _READ_OPTIONS.get(file_format, {})
    return spark.read.load(location, format=file_format, schema=schema, **options)


def empty_dataset(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) {quote_name(field.name)}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).filter(F.lit(False))


def write_dataset(
    frame: DataFrame, location: str, file_format: str = "parquet", **options: object
) -> DataFrame:
    """Write a DataFrame to `location`, which must not exist, and return the data read back."""
    frame.write.save(
        location, format=file_format, **_WRITE_OPTIONS.get(file_format, {}) | options
    )
    return read_dataset(frame.sparkSession, location, frame.schema, file_format)


def write_datasets(
    frames: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> dict[str, DataFrame]:
    """Write the DataFrames concurrently, one per subfolder, and return the data read back."""
    write_tasks = {
        name: partial(write_dataset, frame, f"{folder}/{name}", file_format)
        for name, frame in frames.items()
    }
    return run_concurrently(next(iter(frames.values())).sparkSession, write_tasks)


def write_manifest(
    datasets: Mapping[str, DataFrame], folder: str, file_format: str = "parquet"
) -> DataFrame:
    """Write a `(dataset, row_count)` manifest, counting the rows in each dataset's files."""
    tagged_dfs = [
        frame.selectExpr(f"{tag} AS tag") for tag, frame in enumerate(datasets.values())
    ]
    entries = ", ".join(
        f"struct({quote_text(name)} AS dataset, count_if(tag = {tag}) AS row_count)"
        for tag, name in enumerate(datasets)
    )
    counts_df = reduce(DataFrame.union, tagged_dfs).selectExpr(
        f"array({entries}) AS entries"
    )
    return write_dataset(
        counts_df.select(F.inline("entries")), f"{folder}/manifest", file_format
    )
