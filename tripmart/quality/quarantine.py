"""Quarantine invalid bookings, with rejection reasons, before they reach the fact tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.lookup import lookup_join
from tripmart.plans.warehouse import Warehouse
from tripmart.quality.reconciliation import ReconciliationError
from tripmart.sources.schemas import FLIGHT_BOOKINGS
from tripmart.storage.table import Table


@dataclass(frozen=True)
class ValidatedBookings:
    """Persisted validation output: accepted rows unchanged, and rejected rows plus `reasons`."""

    accepted: DataFrame
    rejected: DataFrame


def screen_flights(
    warehouse: Warehouse, flights: DataFrame, customers: DataFrame
) -> ValidatedBookings:
    rules = {
        "missing_date": F.col("departure_date").isNull(),
        "same_airport": F.col("airport_src") == F.col("airport_dst"),
    }
    return _validate_and_store(
        warehouse.checked("flight_bookings"), flights, customers, rules
    )


def validate_stays(
    warehouse: Warehouse, stays: DataFrame, customers: DataFrame
) -> ValidatedBookings:
    rules = {
        "missing_date": F.col("check_in_date").isNull()
        | F.col("check_out_date").isNull(),
        "reversed_stay": F.col("check_out_date") < F.col("check_in_date"),
    }
    return _validate_and_store(
        warehouse.checked("hotel_bookings"), stays, customers, rules
    )


def get_rejected_bookings(
    flights: ValidatedBookings, stays: ValidatedBookings
) -> DataFrame:
    """Return the key and rejection reasons of every quarantined booking."""
    rejected_df = flights.rejected.withColumn(
        "booking_type", F.lit("flight")
    ).unionByName(
        stays.rejected.withColumn("booking_type", F.lit("hotel")),
        allowMissingColumns=True,
    )
    return rejected_df.select("booking_type", *FLIGHT_BOOKINGS.key, "reasons")


def _validate_and_store(
    table: Table,
    bookings: DataFrame,
    customers: DataFrame,
    extra_rules: Mapping[str, Column],
) -> ValidatedBookings:
    """Write accepted and rejected bookings in one pass so the two outputs stay consistent."""
    rules = {
        "bad_price": F.col("price").isNull() | (F.col("price") <= 0),
        "unknown_customer": F.col("known").isNull(),
        **extra_rules,
    }
    reasons = F.concat_ws(",", *[F.when(rules[name], name) for name in sorted(rules)])
    known_customers = customers.select("customer_id", F.lit(True).alias("known"))
    version = table.write(
        table.latest(),
        lookup_join(bookings, known_customers, "customer_id").select(
            *bookings.columns, reasons.alias("reasons")
        ),
        {"accepted": F.col("reasons") == "", "quarantine": F.lit(True)},
    )
    if version.row_count() != (input_count := bookings.count()):
        raise ReconciliationError(
            f"{table.name}: screened {version.row_count()} of {input_count} rows"
        )
    return ValidatedBookings(
        version.read("accepted").drop("reasons"), version.read("quarantine")
    )
