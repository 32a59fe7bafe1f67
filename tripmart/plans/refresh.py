"""Propagate booking changes through staging to the published star schema, without a new extract."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tripmart.operators.changes import revisions
from tripmart.plans.serving import register_star
from tripmart.plans.staging import open_staged_table
from tripmart.plans.star import Star, rebuild_star
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently


def refresh_from_changes(
    warehouse: Warehouse, flight_changes: DataFrame, hotel_changes: DataFrame
) -> Star:
    """Merge both feeds into staging, then rebuild and publish the star schema and update its views.

    Staging retains each booking's latest change, including deletes, so replayed and late-arriving
    changes are safe. Rerun an interrupted refresh to complete it.
    """

    def merge_into_staging(table_name: str, changes: DataFrame) -> None:
        with warehouse.journal().alerting(f"merge_{table_name}"):
            open_staged_table(warehouse, table_name).merge(revisions(changes))

    run_concurrently(
        warehouse.spark,
        partial(merge_into_staging, "flight_bookings", flight_changes),
        partial(merge_into_staging, "hotel_bookings", hotel_changes),
    )
    star = rebuild_star(warehouse)
    register_star(warehouse)
    return star
