"""Persisted SCD Type 2 history of a source table, such as customers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions.dates import timestamp_ntz_literal
from tripmart.operators import history
from tripmart.operators.history import VALID_FROM, VALID_TO
from tripmart.operators.skew import deduplicate_if_skewed
from tripmart.plans.warehouse import Warehouse
from tripmart.sources.feeds import extract_times
from tripmart.sources.parquet import FIRST_LOAD, read_tables
from tripmart.sources.schemas import CUSTOMERS, SourceTable
from tripmart.storage.table import Version


class Snapshot:
    """SCD2 table, one row per version: entity columns, `updated_at`, `valid_from` and `valid_to`.

    Open and closed versions are stored separately. A merge reads and rewrites only the open ones,
    so its cost doesn't grow with the length of the history. A null key, or conflicting rows for
    one key in one run, causes the whole batch to be rejected and leaves the history unchanged.
    """

    def __init__(self, warehouse: Warehouse, entity: SourceTable = CUSTOMERS) -> None:
        self.table = warehouse.snapshots(entity.name)
        self.entity = entity

    def last_run(self) -> datetime:
        """Return the time of the latest fully merged run, or `datetime.min` if there is none."""
        last_run = self.table.mark("last_run")
        return datetime.fromisoformat(last_run) if last_run else datetime.min

    def merge_run(self, df: DataFrame, run_time: datetime) -> Version:
        """Merge the source table as of `run_time`, unless already merged. Keys must be unique."""
        if run_time <= self.last_run():
            return self.table.current()
        return self._merge(observations_at(df, run_time), run_time, unique=True)

    def catch_up(self, extracts: DataFrame) -> None:
        """Merge all extracts newer than the last merged run, committing each one separately."""
        observations = observations_after(extracts, self.last_run(), self.entity)
        for run_time in extract_times(extracts):
            if run_time > self.last_run():
                self._merge(
                    observations.filter(
                        F.col(VALID_FROM) == timestamp_ntz_literal(run_time)
                    ),
                    run_time,
                )

    def merge_sightings(self, observations: DataFrame) -> Version:
        """Merge observations from any number of runs, or from a partial run, in a single pass."""
        return self._merge(observations)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> Version:
        """Replace all versions, including closed ones, with `transform(versions)`."""
        base_version = self.table.current()
        return self.table.write(
            base_version, transform(base_version.read()), _section_predicates()
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _merge(
        self,
        observations: DataFrame,
        run_time: datetime | None = None,
        unique: bool = False,
    ) -> Version:
        key_columns = self.entity.key
        columns = self.entity.columns
        base_version = self.table.latest()
        observations = observations.select(*columns, VALID_FROM)
        if base_version:
            observations = history.union_new_observations(
                base_version.read("open"), observations, key_columns
            )
        versions = history.build_scd2_versions(observations, key_columns, unique)

        reject_rules = {f"null in {name}": F.col(name).isNull() for name in key_columns}
        reject_rules[f"a {', '.join(key_columns)} repeated within one run"] = F.col(
            VALID_TO
        ) == F.col(VALID_FROM)
        return self.table.write(
            base_version,
            versions.select(
                *columns, F.col(VALID_FROM).alias("updated_at"), VALID_FROM, VALID_TO
            ),
            _section_predicates(),
            keep=("closed",),
            reject=reject_rules,
            marks={"last_run": run_time.isoformat()} if run_time else None,
        )


def observations_at(df: DataFrame, run_time: datetime) -> DataFrame:
    """Convert a table's rows to observations valid from `run_time`."""
    return df.withColumn(VALID_FROM, timestamp_ntz_literal(run_time))


def observations_after(
    extracts: DataFrame, start_time: datetime, entity: SourceTable = CUSTOMERS
) -> DataFrame:
    """Convert rows extracted after `start_time` to observations."""
    new_extracts = extracts.filter(
        F.col("extracted_at") > timestamp_ntz_literal(start_time)
    )
    return deduplicate_if_skewed(new_extracts, entity.key).withColumnRenamed(
        "extracted_at", VALID_FROM
    )


def union_observations(
    initial_load: DataFrame, extracts: DataFrame, start_time: datetime
) -> DataFrame:
    """Union the initial customer load, taken at `start_time`, with all later extracts."""
    return observations_at(initial_load, start_time).unionByName(
        observations_after(extracts, start_time)
    )


def read_observations(
    spark: SparkSession,
    source_dir: str,
    attributes: Sequence[str] = tuple(CUSTOMERS.attributes),
) -> DataFrame:
    """Read all customer observations from a Parquet export, with the given attributes."""
    columns = [*CUSTOMERS.key, *attributes]
    customers, extracts = read_tables(
        spark, source_dir, "customers", "customer_extracts"
    )
    return union_observations(
        customers.select(*columns),
        extracts.select(*columns, "extracted_at"),
        FIRST_LOAD,
    )


def _section_predicates() -> dict[str, Column]:
    return {"open": F.col(VALID_TO).isNull(), "closed": F.lit(True)}
