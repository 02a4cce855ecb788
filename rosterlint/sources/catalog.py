"""Register published files as external catalog tables for SQL users."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rosterlint.functions.quoting import quote_text


def _quote_identifier(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(f"{name!r} is not a plain database or table name.")
    return f"`{name}`"


def create_database(spark: SparkSession, database: str, location: str) -> None:
    name = _quote_identifier(database)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {quote_text(location)}")


def drop_table(spark: SparkSession, database: str, table: str) -> None:
    """Drop an external table if it exists, leaving its files in place.

    Raise ValueError for a managed table: it belongs to someone else and would lose its data.
    """
    name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} exists and is not an external table; it is left as it is."
            )
        spark.sql(f"DROP TABLE {name}")


def recreate_table(
    spark: SparkSession,
    database: str,
    table: str,
    schema: StructType,
    location: str,
    defaults: Mapping[str, str] | None = None,
) -> DataFrame:
    """Drop and recreate an external table over the Parquet files at `location`."""
    drop_table(spark, database, table)
    name = f"{_quote_identifier(database)}.{_quote_identifier(table)}"
    default_clauses = {
        column: f" DEFAULT {value}" for column, value in (defaults or {}).items()
    }
    columns_ddl = ", ".join(
        f"{_quote_identifier(field.name)} {field.dataType.simpleString()}{default_clauses.get(field.name, '')}"
        for field in schema
    )
    spark.sql(
        f"CREATE TABLE {name} ({columns_ddl}) USING parquet LOCATION {quote_text(location)}"
    )
    return spark.table(name)
