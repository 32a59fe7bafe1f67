"""Generate a small export of edge-case data that satisfies the source's primary key constraints.

All names, addresses and phone numbers are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta

AGENCY_CUSTOMER_ID = 7
MAX_ID = 2**63 - 1

# The last two sort differently by code point than by UTF-16 code unit.
TEXTS = [None, "", " ", "Ana", "ana", "Ana ", "é", "é", "O'Neil\n\t", "�", "🌴"]
COUNTRIES = [None, "", "Norland", "NORLAND", "Sudland"]
PRICES = [None, 0, -40, 2**31 - 1, -(2**31), *range(90, 130)]
TIMES = [
    None,
    "",
    "24:00:00",
    "7:00:00",
    "06:00:00\n",
    *["06:00:00", "09:30:15", "23:59:59"] * 9,
]
DURATIONS = [
    None,
    "n/a",
    "2h 5m",
    " 02:05",
    "100:00",
    *["2h 05m", "02:05", "0:99", "00h 00m"] * 9,
]
CLASSES = [None, "", "Business ", "business", "business", *["economy"] * 8]
CHANGE_TYPES = ["insert", "insert", "insert", "update", "delete", "DELETE", ""]

AIRCRAFT_IDS = ["9", "10", "010", "abc", "ABC", "", "�", "🌴"]
AIRLINE_IDS = [-1, 0, *range(2, 28, 2), MAX_ID]
CUSTOMER_IDS = [-MAX_ID, 0, AGENCY_CUSTOMER_ID, *range(10, 100, 3), MAX_ID]
LATER_CUSTOMER_IDS = [5, 50, 500]
HOTEL_IDS = [-3, *range(1, 40, 2), MAX_ID]
TRIP_IDS = [-MAX_ID, 0, *range(2**32, 2**32 + 300, 2), MAX_ID]
COORDINATES = {
    1: (48.1, 11.6),
    2: (-48.1, -168.4),
    3: (90.0, 180.0),
    4: (48.1, 11.6),
    5: (120.0, 30.0),
    6: (None, 8.0),
    7: (math.nan, 0.0),
    MAX_ID: (0.0, -0.0),
}

TRAVEL_DAYS = [
    None,
    date(2020, 12, 31),
    date(2021, 1, 3),
    date(2024, 2, 29),
    date(2025, 2, 1),
    *[date(2025, 12, 30) + timedelta(days) for days in range(4)] * 4,
    *[date(2026, month, day) for month in (2, 3) for day in (1, 2)],
]
# The first two runs are at or before the initial load, and the last two are a microsecond apart.
RUN_TIMES = [
    datetime(2025, 12, 1),
    datetime(2026, 1, 1),
    datetime(2026, 2, 1),
    datetime(2026, 3, 1, 0, 0, 0, 1),
    datetime(2026, 3, 1, 0, 0, 0, 2),
]
CHANGE_TIMES = [
    datetime(2026, 1, 30, 23, 59, 59, 999_999),
    datetime(2026, 1, 31),
    datetime(2026, 2, 1),
    datetime(2026, 2, 1, 0, 0, 0, 1),
    datetime(2026, 3, 8, 2, 30),
]
DELAYS = [
    timedelta(seconds=seconds)
    for seconds in (-0.5, 0, 59.9, 3600, 3600.000001, 500_000)
]


def generate_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all declared tables, keyed by table name."""
    rng = random.Random(seed)
    customers = [_make_customer(rng, id_) for id_ in CUSTOMER_IDS]
    hotels = [_make_hotel(rng, id_) for id_ in HOTEL_IDS]
    seat_keys = list(dict.fromkeys(_make_seat_key(rng) for _ in range(1500)))
    return {
        "aircrafts": [_make_aircraft(rng, id_) for id_ in AIRCRAFT_IDS],
        "airlines": [_make_airline(rng, id_) for id_ in AIRLINE_IDS],
        "airports": [_make_airport(rng, id_) for id_ in COORDINATES],
        "customers": customers,
        "hotel": hotels,
        "flight_bookings": [
            _make_flight_booking(rng, seat_key) for seat_key in seat_keys[30:]
        ],
        "hotel_bookings": [
            _make_hotel_booking(rng, trip_id) for trip_id in TRIP_IDS[::2]
        ]
        + _make_invalid_date_stays(),
        "customer_extracts": _make_extracts(
            rng,
            customers + [_make_customer(rng, id_) for id_ in LATER_CUSTOMER_IDS],
            _make_customer,
        ),
        "hotel_extracts": _make_extracts(
            rng, [*hotels, _make_hotel(rng, 2)], _make_hotel
        ),
        "flight_booking_changes": _make_changes(
            rng,
            [_make_flight_booking(rng, rng.choice(seat_keys[:80])) for _ in range(200)],
        ),
        "hotel_booking_changes": _make_changes(
            rng,
            [_make_hotel_booking(rng, rng.choice(TRIP_IDS[:40])) for _ in range(120)],
        ),
    }


def _make_aircraft(dice: random.Random, id_: str) -> dict:
    return {
        "aircraft_id": id_,
        "aircraft_name": dice.choice(TEXTS),
        "aircraft_iata": id_,
    }


def _make_airline(dice: random.Random, id_: int) -> dict:
    name, alias = dice.choices(TEXTS, k=2)
    country = dice.choice(COUNTRIES)
    return {"airline_id": id_, "airline_name": name, "country": country, "alias": alias}


def _make_airport(dice: random.Random, id_: int) -> dict:
    latitude, longitude = COORDINATES[id_]
    city = dice.choice(TEXTS)
    return {
        "airport_id": id_,
        "city": city,
        "latitude": latitude,
        "longitude": longitude,
    }


def _make_customer(dice: random.Random, id_: int) -> dict:
    birth_dates = [
        None,
        date(1, 1, 1),
        date(1906, 6, 1),
        date(2026, 1, 1),
        *[date(1980, 5, 5)] * 4,
    ]
    return {
        "customer_id": id_,
        "customer_first_name": dice.choice(TEXTS),
        "customer_family_name": dice.choice(
            [None, "", "Lind", "LIND ", "lind", "x" * 5000]
        ),
        "customer_gender": dice.choice([None, "", "F", "M"]),
        "customer_birth_date": dice.choice(birth_dates),
        "customer_country": dice.choice(COUNTRIES),
        "customer_phone_number": dice.choice(
            [None, 0, 0, -1, -1, *range(10**12, 10**12 + 25)]
        ),
    }


def _make_hotel(dice: random.Random, id_: int) -> dict:
    return {
        "hotel_id": id_,
        "hotel_name": dice.choice(TEXTS),
        "hotel_address": dice.choice([None, "", "1 Mill Road", "2 Mill Road\n" * 300]),
        "city": dice.choice([None, "Aldby", "ALDBY"]),
        "country": dice.choice(COUNTRIES),
        "hotel_score": dice.choice([None, math.nan, math.inf, 0.0, 8.5]),
    }


def _make_seat_key(dice: random.Random) -> tuple[int, str, str]:
    flight_number = dice.choice(["", "A1", "a1", "A10", "�", "🌴"])
    return _skewed_choice(dice, 0, TRIP_IDS), flight_number, f"{dice.randrange(99)}A"


def _make_flight_booking(dice: random.Random, seat_key: tuple[int, str, str]) -> dict:
    airport_ids = [None, 99, *COORDINATES, 1, 2, 2, 3]
    return {
        **dict(zip(("trip_id", "flight_number", "seat_number"), seat_key)),
        "customer_id": _random_customer_id(dice),
        "airline_id": _skewed_choice(dice, 2, [None, 99, *AIRLINE_IDS]),
        "aircraft_id": dice.choice([None, "Abc", "9 ", *AIRCRAFT_IDS]),
        "airport_src": _skewed_choice(dice, 1, airport_ids),
        "airport_dst": _skewed_choice(dice, 2, airport_ids),
        "departure_time": dice.choice(TIMES),
        "departure_date": dice.choice(TRAVEL_DAYS),
        "flight_duration": dice.choice(DURATIONS),
        "travel_class": dice.choice(CLASSES),
        "price": dice.choice(PRICES),
    }


def _make_hotel_booking(dice: random.Random, trip_id: int) -> dict:
    return {
        "trip_id": trip_id,
        "customer_id": _random_customer_id(dice),
        "hotel_id": _skewed_choice(dice, 1, [None, 2, 98, *HOTEL_IDS]),
        "check_in_date": dice.choice(TRAVEL_DAYS),
        "check_out_date": dice.choice(TRAVEL_DAYS),
        "price": dice.choice(PRICES),
        "breakfast_included": dice.choice([None, True, False]),
    }


def _make_invalid_date_stays() -> list[dict]:
    reversed_stay = {
        "check_in_date": date(2026, 9, 1),
        "check_out_date": date(2019, 1, 1),
    }
    return [{"trip_id": 1, "hotel_id": 1, "price": 70, **reversed_stay}, {"trip_id": 3}]


def _random_customer_id(dice: random.Random) -> int | None:
    return _skewed_choice(
        dice, AGENCY_CUSTOMER_ID, [None, 999, *CUSTOMER_IDS, *LATER_CUSTOMER_IDS]
    )


def _skewed_choice(
    dice: random.Random, hot_key: int, others: list[int | None]
) -> int | None:
    return hot_key if dice.random() < 1 / 3 else dice.choice(others)


def _make_extracts(dice: random.Random, rows: list[dict], row_factory) -> list[dict]:
    """Build an extract per run, with some rows missing, duplicated or changed in one attribute."""
    extracts = []
    for run_time in RUN_TIMES:
        for row in rows:
            key_column, *attributes = row
            column = dice.choice(attributes)
            change = (
                {column: row_factory(dice, row[key_column])[column]}
                if dice.random() < 0.4
                else {}
            )
            extracts += [{**row, **change, "extracted_at": run_time}] * dice.choice(
                [0, 1, 1, 1, 2]
            )
    return _with_duplicates(dice, extracts)


def _make_changes(dice: random.Random, bookings: list[dict]) -> list[dict]:
    """Build CDC events whose IDs are uncorrelated with event time and arrival time."""
    changes = []
    for change_id, booking in enumerate(bookings, start=-20):
        changed_at = dice.choice(CHANGE_TIMES)
        envelope = {
            "change_id": change_id,
            "change_type": dice.choice(CHANGE_TYPES),
            "changed_at": changed_at,
            "received_at": changed_at + dice.choice(DELAYS),
        }
        changes += [{**envelope, **booking}] * dice.choice([1, 1, 2])
    return _with_duplicates(dice, changes)


def _with_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rows[-1:] * (len(rows) // 2)
    return dice.sample(rows, len(rows))
