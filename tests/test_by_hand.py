"""Small test cases with expected results calculated by hand from each job's requirements."""

from datetime import date, datetime

import pytest

from tests.compare import assert_same_rows
from tests.rows import write_export
from tripmart.catalog import all_jobs


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job_name, expected, **tables):
        assert_same_rows(
            all_jobs()[job_name](spark, write_export(tmp_path, **tables)).collect(),
            expected,
        )

    return assert_job_output


def may(day):
    return date(2026, 5, day)


def make_flight_booking(trip_id, price=None, day=may(1), **overrides):
    defaults = {
        "flight_number": "A1",
        "seat_number": "1A",
        "airline_id": 1,
        "travel_class": "economy",
    }
    return {
        **defaults,
        "trip_id": trip_id,
        "price": price,
        "departure_date": day,
        **overrides,
    }


def make_leg(trip_id, origin, destination, departure_time, price=None, **overrides):
    schedule = {
        "departure_time": f"{departure_time}:00",
        "flight_duration": "1h 30m",
        "flight_number": departure_time,
    }
    return make_flight_booking(
        trip_id,
        price,
        airport_src=origin,
        airport_dst=destination,
        **schedule | overrides,
    )


def make_hotel_booking(trip_id, check_in_day, check_out_day, price=None, **overrides):
    stay_dates = {
        "check_in_date": may(check_in_day),
        "check_out_date": may(check_out_day),
    }
    return {
        "trip_id": trip_id,
        "customer_id": 1,
        "hotel_id": 1,
        "price": price,
        **stay_dates,
        **overrides,
    }


def make_change(change_id, change_type, booking, day=1):
    timestamps = dict.fromkeys(
        ("changed_at", "received_at"), datetime(2026, 4, day, 12)
    )
    return {"change_id": change_id, "change_type": change_type, **timestamps, **booking}


LEGS = [
    # Two passengers fly from 1 to 2. One continues to 3 and 4, with layovers of 30 and 0 minutes.
    make_leg(1, 1, 2, "08:00", 100),
    make_leg(1, 1, 2, "08:00", 90, seat_number="1B", flight_duration="01:30"),
    make_leg(1, 2, 3, "10:00", 50),
    make_leg(1, 3, 4, "11:30"),
    # Neither a return flight nor a layover of 24 hours and 1 minute counts as a connection.
    make_leg(2, 1, 2, "08:00", 10),
    make_leg(2, 2, 1, "10:00"),
    make_leg(3, 1, 2, "08:00", 20),
    make_leg(3, 2, 3, "09:31", 5, day=may(2)),
    make_leg(3, 3, 4, "12:00", 7, day=may(2), flight_duration="soon"),
]


def test_flight_connections(check):
    check("flight_connections", [(2, 1, 30.0), (3, 1, 0.0)], flight_bookings=LEGS)


def test_origin_destination_demand(check):
    expected = [
        (1, 4, 1, 0, 2, 240, 300.0),
        (1, 2, 2, 2, 2, 30, 90.0),
        (2, 1, 1, 1, 1, None, 90.0),
        (2, 3, 1, 1, 1, 5, 90.0),
    ]
    check("origin_destination_demand", expected, flight_bookings=LEGS)


def test_trip_summary(check):
    flights = [
        make_flight_booking(1, 100),
        make_flight_booking(1, -10, seat_number="2A"),
        make_flight_booking(1, None, may(9), flight_number="B"),
    ]
    expected = [
        (1, "flight_and_hotel", 3, 2, may(1), may(9), 3, 90, 60, 150),
        (2, "flight_only", 1, 1, None, None, None, 0, 0, 0),
        (3, "hotel_only", 0, 0, may(4), may(6), -2, 0, 0, 0),
    ]
    stays = [make_hotel_booking(1, 2, 5, 60), make_hotel_booking(3, 6, 4)]
    flights.append(make_flight_booking(2, day=None))
    check("trip_summary", expected, flight_bookings=flights, hotel_bookings=stays)


def test_fare_index_ignores_route_mix_shift(check):
    base_date = date(2025, 3, 1)
    later_date = date(2026, 3, 1)
    sales = [
        (2, 80, base_date),
        (2, 120, base_date),
        (3, 400, base_date),
        (3, 0, base_date),
        (4, 900, may(1)),
    ]
    sales += [
        (3, 440, later_date),
        (3, 440, later_date),
        (2, 110, later_date),
        (4, 900, later_date),
    ]
    flights = [
        make_leg(trip_id, 1, destination, "08:00", price, day=day)
        for trip_id, (destination, price, day) in enumerate(sales)
    ]
    expected = [(2025, 3, 3, 3, 100.0), (2026, 3, 4, 3, 110.0), (2026, 5, 1, 0, None)]
    check("fare_index_like_for_like", expected, flight_bookings=flights)


def test_hotel_nightly_occupancy(check):
    stays = [
        make_hotel_booking(1, 1, 3, 101),
        make_hotel_booking(2, 2, 4, -5),
        make_hotel_booking(3, 6, 6, 9),
        make_hotel_booking(4, 1, 2, 9, hotel_id=2),
    ]
    nights = [(may(1), 1, 50.5), (may(2), 2, 50.5), (may(3), 1, None)]
    hotels = [{"hotel_id": 1, "city": "Aldby"}]
    expected = [(None, "Aldby", *night) for night in nights]
    check("hotel_nightly_occupancy", expected, hotel_bookings=stays, hotel=hotels)


def test_double_booked_seats(check):
    flights = [
        make_flight_booking(3, 30, customer_id=8),
        make_flight_booking(1, 100, customer_id=8),
        make_flight_booking(2),
    ]
    flights += [
        make_flight_booking(4, 9, may(2)),
        make_flight_booking(5, 9, seat_number="1a"),
    ]
    flights += [
        make_flight_booking(6, airline_id=None),
        make_flight_booking(7, airline_id=None),
    ]
    check(
        "double_booked_seats",
        [(1, "A1", may(1), "1A", 3, 1, 1, 30)],
        flight_bookings=flights,
    )


def test_overlapping_hotel_stays(check):
    stays = [
        make_hotel_booking(1, 1, 9),
        make_hotel_booking(2, 2, 3),
        make_hotel_booking(3, 3, 4),
        make_hotel_booking(4, 9, 10),
        make_hotel_booking(5, 5, 5),
    ]
    stays.append(make_hotel_booking(6, 1, 9, customer_id=2))
    expected = [
        (1, 1, may(1), may(9), 2),
        (2, 1, may(2), may(3), 1),
        (3, 1, may(3), may(4), 1),
    ]
    check("overlapping_hotel_stays", expected, hotel_bookings=stays)


def test_source_key_audit(spark, tmp_path):
    hotels = [
        (1, "Aldby"),
        (1, "Aldby"),
        (2, "Aldby"),
        (2, None),
        (2, None),
        (None, "Corby"),
    ]
    export_dir = write_export(
        tmp_path, hotel=[{"hotel_id": id_, "city": city} for id_, city in hotels]
    )
    audit_df = all_jobs()["source_key_audit"](spark, export_dir).filter(
        "total_rows > 0"
    )
    assert_same_rows(audit_df.collect(), [("hotel", 6, 1, 3, 1)])


def test_deleted_customers(check):
    january, february, march = (datetime(2026, month, 1) for month in (1, 2, 3))
    extracts = [(2, february), (3, march), (4, february), (4, march)]
    check(
        "vanished_customers",
        [(1, january, 2, may(7)), (2, february, 0, None)],
        customers=[{"customer_id": id_} for id_ in (1, 2, 3)],
        customer_extracts=[
            {"customer_id": id_, "extracted_at": extracted_at}
            for id_, extracted_at in extracts
        ],
        flight_bookings=[make_flight_booking(1, customer_id=1)],
        hotel_bookings=[make_hotel_booking(1, 7, 9)],
    )


TABLES_WITH_CHANGES = {
    "flight_bookings": [
        make_flight_booking(1, 100),
        make_flight_booking(2, 40),
        make_flight_booking(3, 7, may(2)),
    ],
    "flight_booking_changes": [
        make_change(11, "update", make_flight_booking(1, 120, date(2026, 6, 3))),
        make_change(10, "update", make_flight_booking(1, 999), day=2),
        *[make_change(12, "delete", make_flight_booking(2, 40), day=2)] * 2,
        make_change(13, "delete", make_flight_booking(3, 7, may(2)), day=2),
        *[make_change(14, "insert", make_flight_booking(3, 7, may(2)), day=20)] * 2,
    ],
}


def test_daily_volume_restatement(check):
    expected = [
        (may(1), "flight", 2, 0, 140, 0),
        (date(2026, 6, 3), "flight", 0, 1, 0, 120),
    ]
    check("daily_volume_restatement", expected, **TABLES_WITH_CHANGES)


def test_airline_cancellation_rate(check):
    expected = [(1, 2026, 5, 2, 1, 40, 0.5), (1, 2026, 6, 1, 0, 0, 0.0)]
    check("airline_cancellation_rate", expected, **TABLES_WITH_CHANGES)


def test_booking_pace(check):
    june = date(2026, 6, 1)
    pace_rows = [
        (1, may(1), 2, -1, 47, 23.5),
        (1, june, 1, 1, 120, 120.0),
        (2, june, 1, 0, 120, 120.0),
    ]
    pace_rows += [(20, may(1), 1, 1, 7, 7.0), (20, june, 1, 0, 120, 120.0)]
    check(
        "booking_pace",
        [(date(2026, 4, day), "flight", *rest) for day, *rest in pace_rows],
        **TABLES_WITH_CHANGES,
    )


def test_ticket_price_by_lead_time(check):
    sales = [(7, 100), (1, 300), (8, 80), (8, 0)]
    changes = [
        make_change(
            trip_id, "insert", make_flight_booking(trip_id, price, date(2026, 4, day))
        )
        for trip_id, (day, price) in enumerate(sales)
    ]
    changes += [
        changes[0],
        make_change(8, "insert", make_flight_booking(8, 5, date(2025, 1, 1))),
    ]
    changes.append(make_change(9, "update", make_flight_booking(0, 1)))
    expected = [
        ("economy", 0, 2, 200.0),
        ("economy", 1, 1, 80.0),
        ("economy", -1, 1, 5.0),
    ]
    check("ticket_price_by_lead_time", expected, flight_booking_changes=changes)
