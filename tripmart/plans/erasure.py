"""Erase customers' personal data, which the SCD2 history would otherwise retain indefinitely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.plans.snapshot import Snapshot
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.schemas import CUSTOMER_EXTRACTS, CUSTOMERS
from tripmart.storage.scratch import materialize


def erase_customers(warehouse: Warehouse, customer_ids: DataFrame) -> list[str]:
    """Set all attributes of these customers to null in staging, the history and the dimension.

    IDs, versions and surrogate keys are preserved, so the facts need no rebuild. The job is
    idempotent; rerun it to recover from an interruption. The customers must also be erased from
    the source, or the next extract will restore their data.

    Returns the paths of old copies that no table references any more. The library never deletes
    data written by another run, so the erasure is complete only once the caller has removed them.
    """
    erasure_requests = materialize(
        customer_ids.select("customer_id").distinct().withColumn("_erased", F.lit(True))
    )
    staging_table = warehouse.staging(CUSTOMERS.name)
    snapshot = Snapshot(warehouse)
    dimension = warehouse.mart("dim_customer")

    def nullify_attributes(df: DataFrame) -> DataFrame:
        masked_columns = {
            name: F.when(F.isnull("_erased"), F.col(name))
            for name in CUSTOMERS.attributes
        }
        return (
            df.join(erasure_requests, "customer_id", "left")
            .withColumns(masked_columns)
            .select(*df.columns)
        )

    def erase_from_staging() -> None:
        if staging_table.latest():
            staging_table.replace(nullify_attributes(staging_table.read()))

    def erase_from_history() -> None:
        if snapshot.table.latest():
            snapshot.rewrite(nullify_attributes)

    def erase_from_dimension() -> None:
        if warehouse.has_release():
            release = warehouse.release()
            erased_version = dimension.replace(
                nullify_attributes(release[dimension.name].read())
            )
            warehouse.publish(release | {dimension.name: erased_version})
        elif dimension.latest():
            dimension.replace(nullify_attributes(dimension.read()))

    with warehouse.journal().alerting("erase_customers"):
        run_concurrently(
            warehouse.spark,
            erase_from_staging,
            erase_from_history,
            erase_from_dimension,
        )

    existing_tables = [
        table for table in (staging_table, snapshot.table, dimension) if table.latest()
    ]
    stale_paths = [
        path
        for table in existing_tables
        for path in table.superseded(table.current().number)
    ]
    extract_inbox = warehouse.inbox("customer_history") / CUSTOMER_EXTRACTS.name
    return stale_paths + [extract_inbox.path] * extract_inbox.exists()
