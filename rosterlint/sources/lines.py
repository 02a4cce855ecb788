"""Read CSV files as numbered lines, so that every finding can be traced to a file and line."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlint.operators.joins import lookup_join
from rosterlint.operators.materialize import stage

_FILE_SPLIT_COLUMNS = ["file_path", "file_block_start"]
# A compact numeric join key per file split keeps even a million splits small enough to broadcast.
_BLOCK_KEYS = ["task", "block"]
# Spark returns URL-encoded paths in which "+" is literal, so escape it before decoding.
_FILE_NAME_SQL = "url_decode(replace(substring_index(file_path, '/', -1), '+', '%2B'))"


def read_lines(
    spark: SparkSession, location: str, keep_returns: bool = False
) -> DataFrame:
    """Read all files under a location as `(line_id, file_name, line_no, line_text)` rows.

    With `keep_returns`, lines are split on line feeds only and carriage returns are preserved.
    """
    separator = "\n" if keep_returns else None
    return _number_lines(
        spark.read.text(location, lineSep=separator, recursiveFileLookup=True)
    )


def _number_lines(raw_lines: DataFrame) -> DataFrame:
    """Number lines within each file, and globally in file path order.

    A large file is read as many splits. Each task numbers its own lines, so the cumulative sums
    only process one row per split. The lines are staged first, because two scans of the same
    files are not guaranteed to produce the same splits.
    """
    staged = stage(
        raw_lines.selectExpr(
            "_metadata.file_path",
            "_metadata.file_block_start",
            "spark_partition_id() AS task",
            "monotonically_increasing_id() AS counter",
            "value AS line_text",
        )
    ).withColumn("block", F.xxhash64(*_FILE_SPLIT_COLUMNS))
    split_stats = staged.groupBy(*_FILE_SPLIT_COLUMNS, *_BLOCK_KEYS).agg(
        F.count("*").alias("lines"), F.max("counter").alias("last_counter")
    )
    last_line_id = F.sum("lines").over(Window.orderBy(*_FILE_SPLIT_COLUMNS))
    last_line_no = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets = split_stats.select(
        *_BLOCK_KEYS,
        (last_line_id - F.col("last_counter")).alias("id_shift"),
        (last_line_no - F.col("last_counter")).alias("number_shift"),
    )
    return lookup_join(staged, offsets, _BLOCK_KEYS).selectExpr(
        "counter + id_shift AS line_id",
        f"{_FILE_NAME_SQL} AS file_name",
        "counter + number_shift AS line_no",
        "line_text",
    )
