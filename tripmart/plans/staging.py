"""Extract and load: full, unchanged copies of the operational tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmart.plans.journal import RunJournal
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.schemas import OPERATIONAL_TABLES
from tripmart.storage.merged import MergedTable
from tripmart.storage.table import Version


class Source(Protocol):
    """A source of operational tables: a Parquet export or a database."""

    location: str

    def extract(self, name: str) -> DataFrame:
        """Read a full table, preserving the source's column names, order and types."""


def load_table(
    source: Source, warehouse: Warehouse, name: str, journal: RunJournal
) -> DataFrame:
    """Overwrite a staging table from the source and register it as the view `stg_<name>`.

    Staging mirrors the source, so new source columns are passed through. The load fails, leaving
    the previous version in place, if a declared column is missing or has the wrong type, or if a
    primary key column contains a null.
    """
    table_spec = OPERATIONAL_TABLES[name]
    table = warehouse.staging(name)

    def extract_and_load() -> Version:
        df = source.extract(name)
        table_spec.check(df.schema)
        rules = {
            f"null in required column {key}": F.col(key).isNull()
            for key in table_spec.key
        }
        return table.replace(df, reject=rules)

    return register_staging_view(
        name, journal.table_step(f"load_{name}", table, extract_and_load).read()
    )


def load_tables(
    source: Source,
    warehouse: Warehouse,
    names: Iterable[str] = tuple(OPERATIONAL_TABLES),
    journal: RunJournal | None = None,
) -> dict[str, DataFrame]:
    """Load tables concurrently. A failure is raised only after the other loads have finished."""
    names = list(names)
    journal = journal or warehouse.journal(source=source.location)
    load_tasks = [
        partial(load_table, source, warehouse, name, journal) for name in names
    ]
    return dict(zip(names, run_concurrently(warehouse.spark, *load_tasks)))


def read_staged_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the seven staging tables, including merged changes, and register a view for each."""
    tables = {name: open_staged_table(warehouse, name) for name in OPERATIONAL_TABLES}
    return {
        name: register_staging_view(name, table.rows())
        for name, table in tables.items()
    }


def open_staged_table(warehouse: Warehouse, name: str) -> MergedTable:
    """Open a staging table as a merge target for incremental changes between full loads."""
    return MergedTable(warehouse.staging(name), OPERATIONAL_TABLES[name].key)


def register_staging_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temp view `stg_<name>` and return it."""
    df.createOrReplaceTempView(f"stg_{name}")
    return df


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each column's position, type, null count and max length in one scan per table."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    column_stats = []
    for position, field in enumerate(df.schema, start=1):
        column = df[position - 1]
        is_string = isinstance(field.dataType, StringType)
        max_length = F.max(F.length(column)) if is_string else F.lit(None).cast("int")
        column_stats.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(position).alias("ordinal_position"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name in OPERATIONAL_TABLES[name].key).alias("is_required"),
                F.count_if(column.isNull()).alias("null_count"),
                max_length.alias("max_length"),
            )
        )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
