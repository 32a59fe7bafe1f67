"""Generate a small export with known patterns for the models to learn, mixed with edge-case rows.

Fares depend on duration and class, demand peaks on Fridays, long round trips tend to include a
hotel booking, and customers only use airports in their own region.
"""

from __future__ import annotations

import random
from datetime import date, timedelta

from tests import odd_rows

REGIONS = [range(first_id, first_id + 12) for first_id in (100, 200, 300)]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(0)
    rows_by_table = odd_rows.generate_tables()
    rows_by_table["airports"] += [
        {"airport_id": id_} for region in REGIONS for id_ in region
    ]
    # Drop price outliers: a holdout ticket costing billions would dominate the mean absolute error.
    rows_by_table["flight_bookings"] = [
        row
        for row in rows_by_table["flight_bookings"][:150]
        if (row["price"] or 0) < 10_000
    ]

    days = [date(2024, 12, 1) + timedelta(offset) for offset in range(500)]
    start_dates = [day for day in days for _ in range(9 if day.weekday() == 4 else 2)]
    for trip_id, start_date in enumerate(start_dates, start=1_000):
        customer_id = rng.randrange(1_000, 1_600)
        nights = rng.choice([0, 7])
        rows_by_table["flight_bookings"] += _make_flight_bookings(
            rng, trip_id, customer_id, start_date, nights
        )
        if rng.random() < (0.7 if nights else 0.1):
            rows_by_table["hotel_bookings"].append(
                {"trip_id": trip_id, "check_in_date": start_date}
            )
    return rows_by_table


def _make_flight_bookings(
    rng: random.Random, trip_id: int, customer_id: int, start_date: date, nights: int
) -> list[dict]:
    origin, *other_airports = REGIONS[customer_id % len(REGIONS)]
    destination = rng.choice(other_airports)
    legs = [
        (origin, destination, start_date),
        (destination, origin, start_date + timedelta(nights)),
    ][: 2 if nights else 1]
    hours = destination - origin
    is_business = customer_id % 4 == 0
    return [
        {
            "trip_id": trip_id,
            "flight_number": f"A{airport_src}",
            "seat_number": f"{seat}A",
            "customer_id": customer_id,
            "airport_src": airport_src,
            "airport_dst": airport_dst,
            "departure_date": departure_date,
            "flight_duration": f"{hours}h 00m",
            "travel_class": "business" if is_business else "economy",
            "price": int(
                60 * hours * (3 if is_business else 1) * rng.uniform(0.8, 1.2)
            ),
        }
        for airport_src, airport_dst, departure_date in legs
        for seat in range(3 if customer_id % 5 == 0 else 1)
    ]
