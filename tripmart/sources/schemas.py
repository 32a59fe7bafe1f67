"""Schemas and primary keys of the operational tables and their feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
STRING, BOOLEAN = StringType(), BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong data type."""


@dataclass(frozen=True)
class SourceTable:
    """A source table definition. Only the `key` columns are guaranteed to be non-null."""

    name: str
    key: tuple[str, ...]
    types: dict[str, DataType]

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def attributes(self) -> list[str]:
        """The non-key column names."""
        return [name for name in self.types if name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                StructField(name, dtype, name not in self.key)
                for name, dtype in self.types.items()
            ]
        )

    def check(self, actual_schema: StructType) -> None:
        """Raise `SchemaMismatchError` on missing columns or wrong types. Extra columns are allowed."""
        actual_types = {field.name: field.dataType for field in actual_schema}
        mismatches = [
            f"column {name} is {actual_types[name].simpleString() if name in actual_types else 'missing'}, "
            f"declared as {dtype.simpleString()}"
            for name, dtype in self.types.items()
            if actual_types.get(name) != dtype
        ]
        if mismatches:
            raise SchemaMismatchError(f"{self.name}: {'; '.join(mismatches)}")


AIRCRAFTS = SourceTable(
    "aircrafts",
    key=("aircraft_id",),
    types={
        "aircraft_id": STRING,
        "aircraft_name": STRING,
        "aircraft_iata": STRING,
        "aircraft_icao": STRING,
    },
)
AIRLINES = SourceTable(
    "airlines",
    key=("airline_id",),
    types={
        "airline_id": BIGINT,
        "airline_name": STRING,
        "country": STRING,
        "airline_iata": STRING,
        "airline_icao": STRING,
        "alias": STRING,
    },
)
AIRPORTS = SourceTable(
    "airports",
    key=("airport_id",),
    types={
        "airport_id": BIGINT,
        "airport_name": STRING,
        "city": STRING,
        "latitude": DOUBLE,
        "longitude": DOUBLE,
    },
)
CUSTOMERS = SourceTable(
    "customers",
    key=("customer_id",),
    types={
        "customer_id": BIGINT,
        "customer_first_name": STRING,
        "customer_family_name": STRING,
        "customer_gender": STRING,
        "customer_birth_date": DATE,
        "customer_country": STRING,
        "customer_phone_number": BIGINT,
    },
)
HOTEL = SourceTable(
    "hotel",
    key=("hotel_id",),
    types={
        "hotel_id": BIGINT,
        "hotel_name": STRING,
        "hotel_address": STRING,
        "city": STRING,
        "country": STRING,
        "hotel_score": DOUBLE,
    },
)
FLIGHT_BOOKINGS = SourceTable(
    "flight_bookings",
    key=("trip_id", "flight_number", "seat_number"),
    types={
        "trip_id": BIGINT,
        "flight_number": STRING,
        "seat_number": STRING,
        "customer_id": BIGINT,
        "airline_id": BIGINT,
        "aircraft_id": STRING,
        "airport_src": BIGINT,
        "airport_dst": BIGINT,
        "departure_time": STRING,
        "departure_date": DATE,
        "flight_duration": STRING,
        "travel_class": STRING,
        "price": INT,
    },
)
HOTEL_BOOKINGS = SourceTable(
    "hotel_bookings",
    key=("trip_id",),
    types={
        "trip_id": BIGINT,
        "customer_id": BIGINT,
        "hotel_id": BIGINT,
        "check_in_date": DATE,
        "check_out_date": DATE,
        "price": INT,
        "breakfast_included": BOOLEAN,
    },
)


def _define_extract_feed(table: SourceTable, name: str) -> SourceTable:
    """Define a feed of subsequent full snapshots of `table`, each with its extraction timestamp."""
    return SourceTable(
        name, (*table.key, "extracted_at"), {**table.types, "extracted_at": TIMESTAMP}
    )


def _define_change_feed(table: SourceTable, name: str) -> SourceTable:
    """Define a CDC feed of inserts, updates and deletes, sequenced by ascending `change_id`."""
    cdc_columns = {
        "change_id": BIGINT,
        "change_type": STRING,
        "changed_at": TIMESTAMP,
        "received_at": TIMESTAMP,
    }
    return SourceTable(name, ("change_id",), {**cdc_columns, **table.types})


# Feeds have at-least-once delivery: rows with the same key are exact duplicates.
CUSTOMER_EXTRACTS = _define_extract_feed(CUSTOMERS, "customer_extracts")
HOTEL_EXTRACTS = _define_extract_feed(HOTEL, "hotel_extracts")
FLIGHT_CHANGES = _define_change_feed(FLIGHT_BOOKINGS, "flight_booking_changes")
HOTEL_CHANGES = _define_change_feed(HOTEL_BOOKINGS, "hotel_booking_changes")

OPERATIONAL_TABLES = {
    table.name: table
    for table in (
        AIRCRAFTS,
        AIRLINES,
        AIRPORTS,
        CUSTOMERS,
        HOTEL,
        FLIGHT_BOOKINGS,
        HOTEL_BOOKINGS,
    )
}
FEEDS = {
    table.name: table
    for table in (CUSTOMER_EXTRACTS, HOTEL_EXTRACTS, FLIGHT_CHANGES, HOTEL_CHANGES)
}
DECLARED_TABLES = OPERATIONAL_TABLES | FEEDS
