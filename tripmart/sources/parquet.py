"""Readers for Parquet exports, with one `<table>.parquet` file or subdirectory per table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.sources.schemas import DECLARED_TABLES

# Snapshot time of an export's operational tables; its feeds contain the subsequent changes.
FIRST_LOAD = datetime(2026, 1, 1)


def table_path(source_dir: str, table_name: str) -> str:
    return f"{source_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema. No file is opened until an action runs."""
    return spark.read.schema(DECLARED_TABLES[table_name].schema).parquet(
        table_path(source_dir, table_name)
    )


def read_tables(
    spark: SparkSession, source_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read each of the given tables with its declared schema."""
    return [read_table(spark, source_dir, table_name) for table_name in table_names]


class ParquetSource:
    """A Parquet export used as the source for staging loads."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = str(location)

    def extract(self, table_name: str) -> DataFrame:
        """Read a full table, inferring the schema from its files."""
        return self.spark.read.parquet(table_path(self.location, table_name))
