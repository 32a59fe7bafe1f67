"""Parquet storage in Spark's native bucketed layout, for shuffle-free joins.

Spark keeps bucketing metadata only in its catalog, so a directory is temporarily registered as an
external table while writing to it or planning a read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripmart.operators import blocks
from tripmart.storage.folder import Folder
from tripmart.storage.table import writer


@dataclass(frozen=True)
class BucketSpec:
    key: Sequence[str]
    count: int

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition by the bucket key so that each task writes one bucket to a single file."""
        return df.repartition(self.count, *self.key)

    def deal_load(self, df: DataFrame, row_count: int) -> DataFrame:
        """Repartition like `deal`, for a load of `row_count` rows written directly, without a join."""
        if not blocks.should_use_blocks(row_count, self.count):
            return self.deal(df)
        return blocks.shuffle_in_blocks(
            blocks.with_hash_partition(df, self.key, self.count), self.count
        )

    def save(self, df: DataFrame, path: str) -> None:
        location = Folder(df.sparkSession, path).absolute()
        with _temporary_table_name(df.sparkSession) as table_name:
            bucketed_writer = writer(df).bucketBy(self.count, *self.key)
            bucketed_writer.saveAsTable(table_name, format="parquet", path=location)

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        schema_ddl = schema.toNullable().toDDL()
        with _temporary_table_name(folder.spark) as table_name:
            folder.spark.sql(
                f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.key)}) INTO {self.count} BUCKETS LOCATION :folder",
                {"folder": folder.absolute()},
            )
            return folder.spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tripmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
