"""Live streaming jobs that update an existing warehouse from files in `<inbox_dir>/<table>`."""

from __future__ import annotations

from tripmart.plans.warehouse import Warehouse
from tripmart.sources import schemas
from tripmart.storage.folder import Folder
from tripmart.streaming import loads, monitors, pairs
from tripmart.streaming.inputs import LIVE, StreamInput
from tripmart.streaming.stream import Feed, StreamingJob


class LiveStreams:
    """Factory for live jobs. Each continues from the warehouse's full load or from a backfill."""

    def __init__(self, warehouse: Warehouse, inbox_dir: str) -> None:
        self._warehouse = warehouse
        self._inbox = Folder(warehouse.spark, inbox_dir)

    def daily_totals(self) -> StreamingJob:
        bookings = map(
            self._arriving, (schemas.FLIGHT_BOOKINGS, schemas.HOTEL_BOOKINGS)
        )
        return loads.daily_totals(self._warehouse, *bookings)

    def flight_bookings(self) -> StreamingJob:
        changes = self._arriving(schemas.FLIGHT_CHANGES)
        return loads.booking_upserts(self._warehouse, changes, "flight_bookings")

    def hotel_bookings(self) -> StreamingJob:
        changes = self._arriving(schemas.HOTEL_CHANGES)
        return loads.booking_upserts(self._warehouse, changes, "hotel_bookings")

    def customer_history(self) -> StreamingJob:
        return loads.customer_history(
            self._warehouse, self._arriving(schemas.CUSTOMER_EXTRACTS)
        )

    def sold_seats(self) -> StreamingJob:
        return loads.sold_seats(self._warehouse, self._arriving(schemas.FLIGHT_CHANGES))

    def hourly_activity(self) -> StreamingJob:
        return monitors.hourly_activity(
            self._warehouse, self._arriving(schemas.FLIGHT_CHANGES)
        )

    def sliding_airline_price(self) -> StreamingJob:
        changes = self._arriving(schemas.FLIGHT_CHANGES)
        return monitors.sliding_airline_price(self._warehouse, changes)

    def flight_hotel_pairs(self) -> StreamingJob:
        changes = map(self._arriving, (schemas.FLIGHT_CHANGES, schemas.HOTEL_CHANGES))
        return pairs.flight_hotel_pairs(self._warehouse, *changes)

    def _arriving(self, table: schemas.SourceTable) -> Feed:
        return lambda job_name: StreamInput(self._warehouse, job_name, table).open(
            LIVE, self._inbox / table.name
        )
