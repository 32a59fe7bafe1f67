"""Tests for date dimension conventions and timetable parsing."""

from datetime import date

from pyspark.sql import functions as F

from tests.rows import make_df, values
from tripmart.functions import dates, timetable
from tripmart.plans.dimensions import dim_date


def build_dim_date(spark, departures=(), stays=()):
    flights = [{"departure_date": day} for day in departures]
    stays = [{"check_in_date": start, "check_out_date": end} for start, end in stays]
    return dim_date(
        make_df(spark, "flight_bookings", flights),
        make_df(spark, "hotel_bookings", stays),
    )


def test_dim_date_uses_iso_weeks_sunday_as_zero_and_padded_names(spark):
    saturday, sunday, monday = (date(2010, 1, day) for day in (2, 3, 4))
    assert values(build_dim_date(spark, [monday, None, saturday])) == [
        (20100102, saturday, 6, "Saturday ", 2, 53, 1, "January  ", 1, 2010, True),
        (20100103, sunday, 0, "Sunday   ", 3, 53, 1, "January  ", 1, 2010, True),
        (20100104, monday, 1, "Monday   ", 4, 1, 1, "January  ", 1, 2010, False),
    ]


def test_dim_date_covers_exact_range_and_keys_round_trip(spark):
    dates_df = build_dim_date(
        spark, [date(2010, 1, 2)], [(date(2019, 1, 1), date(2019, 1, 31))]
    )
    assert dates_df.count() == 3317
    parsed_df = dates_df.select(dates.date_from_key("date_key").alias("day"))
    assert values(parsed_df) == values(dates_df, "full_date")


def test_dim_date_is_empty_for_reversed_date_range(spark):
    assert build_dim_date(spark, stays=[(date(2026, 1, 9), date(2026, 1, 1))]).isEmpty()


def test_duration_parsing_requires_full_match(spark):
    expected = {
        "2h 05m": 125,
        "02:05": 125,
        "0:99": 99,
        "2h 5m": None,
        "02:05\n": None,
        "": None,
    }
    text = F.col("text")
    df = spark.createDataFrame([(duration,) for duration in expected], "text string")
    minutes = F.when(timetable.is_duration(text), timetable.duration_minutes(text))
    assert dict(df.select(text, minutes).collect()) == expected
