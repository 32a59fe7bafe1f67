"""Incrementally update bookings, the hotel fact and daily totals from change feeds (CDC)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.measures import sum_booking_metrics
from tripmart.operators.changes import (
    BATCH,
    IS_DELETED,
    LAST_CHANGE,
    revisions,
    get_effective_revisions,
)
from tripmart.operators.ranges import with_dense_key
from tripmart.plans.bookings import (
    BOOKING_KEY,
    compute_daily_metrics,
    aggregate_daily_bookings,
    union_bookings_with_keys,
    compute_daily_deltas,
)
from tripmart.plans.facts import HOTEL_FACT_COLUMNS, with_stay_keys
from tripmart.plans.warehouse import Warehouse
from tripmart.session import run_concurrently
from tripmart.sources.feeds import (
    month_received,
    get_pending_months,
    filter_by_months_received,
)
from tripmart.sources.schemas import HOTEL_BOOKINGS
from tripmart.storage.merged import CHANGED, LOADED, MergedTable
from tripmart.storage.scratch import materialize, materialize_with_metrics


def catch_up(bookings: MergedTable, changes: DataFrame) -> None:
    """Merge a change feed month by month, skipping months merged since the last full load."""
    current_version = bookings.table.current()
    merged_months = (
        current_version.marks.get("months", {})
        if current_version.row_count(CHANGED)
        else {}
    )
    for month, batch_size in get_pending_months(changes, merged_months).items():
        merged_months = {**merged_months, month: batch_size}
        bookings.merge(
            revisions(filter_by_months_received(changes, month)),
            {"months": merged_months},
        )


class LiveHotelFact:
    """An incrementally updated hotel fact table with stable surrogate keys.

    `customers` and `hotels` map each ID to its dimension key.
    """

    KEY = "hotel_booking_key"

    def __init__(
        self, warehouse: Warehouse, customers: DataFrame, hotels: DataFrame
    ) -> None:
        self.fact = MergedTable(
            warehouse.live("fct_hotel_bookings"), HOTEL_BOOKINGS.key
        )
        self._customers = customers
        self._hotels = hotels

    def start(self, bookings: DataFrame) -> None:
        """Initialize the fact table from a full load if it does not exist."""
        if self.fact.table.latest() is None:
            fact_df = self._keyed(bookings)
            self.fact.start(
                with_dense_key(
                    fact_df, self.KEY, HOTEL_BOOKINGS.key, keys_from=bookings
                )
            )

    def merge(self, changes: DataFrame) -> None:
        """Merge a batch of changes. New trips get surrogate keys above the highest assigned so far.

        A deleted trip's key is retained on its tombstone, so it is never reused for another trip.
        """
        current_version = self.fact.table.current()
        batch_df = revisions(changes).withColumn(BATCH, F.lit(current_version.number))
        existing_keys = self.fact.revisions().select(
            *HOTEL_BOOKINGS.key, self.KEY, LAST_CHANGE
        )
        effective_df = get_effective_revisions(
            existing_keys, batch_df, HOTEL_BOOKINGS.key
        ).select(f"before.{self.KEY}", *HOTEL_BOOKINGS.columns, LAST_CHANGE, IS_DELETED)
        is_new = F.col(self.KEY).isNull() & ~F.col(IS_DELETED)
        pending_df, metrics = materialize_with_metrics(
            effective_df, new=F.count_if(is_new)
        )

        # Before the first merge, the highest assigned key equals the initial load's row count.
        max_key = current_version.marks.get(
            "keys_given", current_version.row_count(LOADED)
        )
        inserts_df = pending_df.filter(is_new).drop(self.KEY)
        keyed_df = pending_df.filter(~is_new).unionByName(
            with_dense_key(inserts_df, self.KEY, HOTEL_BOOKINGS.key, after=max_key)
        )
        self.fact.merge(
            self._keyed(keyed_df, self.KEY, LAST_CHANGE, IS_DELETED),
            {"keys_given": max_key + metrics["new"]},
        )

    def read(self) -> DataFrame:
        """Return one row per stay, excluding deleted stays."""
        return self.fact.rows()

    def _keyed(self, stays: DataFrame, *extra_columns: str) -> DataFrame:
        keyed_df = with_stay_keys(stays, self._customers, self._hotels)
        return keyed_df.select(*HOTEL_FACT_COLUMNS, *extra_columns)


class LiveDailyTotals:
    """Daily totals, updated incrementally for late, rescheduled, repriced and cancelled bookings.

    `flights` and `hotels` are the full load that the change feeds apply to. It is read once, into
    a bucketed table of each booking's date and price. New effective changes are first written to
    a ledger, each with the date and price that it replaces. Month by month, those bookings are then
    subtracted from their old day's totals and added to their new day's. The totals and bookings
    tables each checkpoint their ledger position, so a failure between any two writes loses no data.
    """

    DAY = ("full_date", "booking_type")

    def __init__(
        self, warehouse: Warehouse, flights: DataFrame, hotels: DataFrame
    ) -> None:
        self.bookings = MergedTable(warehouse.live("booking_days"), BOOKING_KEY)
        self.ledger = warehouse.live("booking_ledger")
        self.totals = warehouse.live("ledger_totals")
        self._full_load = (flights, hotels)

    def catch_up(self, flight_changes: DataFrame, hotel_changes: DataFrame) -> None:
        """Apply the unprocessed monthly batches from both change feeds."""
        cdc_columns = ("change_id", "change_type", "received_at")
        changes = union_bookings_with_keys(flight_changes, hotel_changes, *cdc_columns)
        recorded_months = self.ledger.mark("months") or {}
        ledger_consumers = (self._update_totals, self._update_bookings)
        pending_months, *_ = run_concurrently(
            changes.sparkSession,
            lambda: get_pending_months(changes, recorded_months),
            *ledger_consumers,
        )
        if pending_months:
            checkpoint = {
                "months": recorded_months | pending_months,
                "newest": list(pending_months),
            }
            self.ledger.replace(
                self.entries(filter_by_months_received(changes, *pending_months)),
                marks=checkpoint,
            )
            run_concurrently(changes.sparkSession, *ledger_consumers)

    def read(self) -> DataFrame:
        """Return booking count, revenue and mean price for each day and type that has bookings."""
        return compute_daily_metrics(self.totals.read())

    def entries(self, changes: DataFrame) -> DataFrame:
        """Build ledger entries for `changes`, skipping those already recorded or superseded."""
        incoming_df = revisions(changes.withColumn(BATCH, month_received()))
        return get_effective_revisions(
            self.bookings.revisions(), incoming_df, BOOKING_KEY
        )

    def _update_bookings(self) -> None:
        bookings_version = self.bookings.start(
            union_bookings_with_keys(*self._full_load)
        )
        ledger = self.ledger.latest()
        if ledger and bookings_version.marks.get("reached") != ledger.number:
            self.bookings.merge(ledger.read(), {"reached": ledger.number})

    def _update_totals(self) -> None:
        """Restate the totals for each ledger month that has not been applied yet."""
        totals = self.totals.latest() or self.totals.replace(
            aggregate_daily_bookings(*self._full_load).withColumn(
                "restated_in", F.lit(None).cast("date")
            ),
            marks={"reached": [0, ""]},
        )
        ledger = self.ledger.latest()
        ledger_months = ledger.marks["newest"] if ledger else []
        if pending_months := [
            month
            for month in ledger_months
            if [ledger.number, month] > totals.marks["reached"]
        ]:
            deltas = (
                compute_daily_deltas(ledger.read())
                .groupBy(BATCH, *self.DAY)
                .agg(*sum_booking_metrics())
            )
            deltas = materialize(deltas)
            for month in pending_months:
                restated_df = self._restated(deltas.filter(F.col(BATCH) == month))
                self.totals.replace(
                    restated_df, marks={"reached": [ledger.number, month]}
                )

    def _restated(self, deltas: DataFrame) -> DataFrame:
        """Apply a batch's deltas to the affected days, leaving other days unchanged."""
        totals_df = self.totals.read()
        group_key = F.struct(*self.DAY)
        affected_keys = deltas.select(group_key.alias("touched"))
        revenue = F.when(F.col("priced_bookings") > 0, F.col("total_revenue"))
        restated_df = (
            totals_df.join(affected_keys, group_key == F.col("touched"), "left_semi")
            .unionByName(deltas, allowMissingColumns=True)
            .groupBy(*self.DAY)
            .agg(*sum_booking_metrics(), F.max(BATCH).alias("restated_in"))
            .filter(F.col("total_bookings") > 0)
            .withColumn("total_revenue", revenue)
        )
        return totals_df.join(
            affected_keys, group_key == F.col("touched"), "left_anti"
        ).unionByName(restated_df)
