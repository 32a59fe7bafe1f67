"""Helpers for splitting extract and change feeds into batches by arrival time.

Only batch metadata is collected to the driver: one entry per extract run or calendar month.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.functions.dates import timestamp_ntz_literal


def extract_times(extracts: DataFrame) -> list[datetime]:
    """Return the feed's distinct extraction timestamps in ascending order."""
    return sorted(
        extracted_at
        for (extracted_at,) in extracts.select("extracted_at").distinct().collect()
    )


def extract_at(extracts: DataFrame, extracted_at: datetime) -> DataFrame:
    """Return the deduplicated snapshot taken at `extracted_at`."""
    return (
        extracts.filter(F.col("extracted_at") == timestamp_ntz_literal(extracted_at))
        .drop("extracted_at")
        .distinct()
    )


def latest_extract(extracts: DataFrame) -> DataFrame:
    """Return the latest snapshot, or an empty DataFrame if the feed has no extracts."""
    return extract_at(
        extracts, extracts.agg(F.max("extracted_at")).first()[0] or datetime.min
    )


def month_received() -> Column:
    """Return `received_at` truncated to the first day of its month."""
    return F.trunc(F.col("received_at").cast("date"), "month")


def get_pending_months(
    changes: DataFrame, processed_counts: Mapping[str, int]
) -> dict[str, int]:
    """Return the row count of each unprocessed month in a change feed, in chronological order.

    Months are keyed by their first day. A month is pending whenever its row count differs from
    `processed_counts`, so it is safe to merge a month before it has ended.
    """
    monthly_counts = sorted(changes.groupBy(month_received()).count().collect())
    return {
        str(month): count
        for month, count in monthly_counts
        if processed_counts.get(str(month)) != count
    }


def filter_by_months_received(changes: DataFrame, *months: str) -> DataFrame:
    """Return the changes received in the given months."""
    # Unlike the month predicate, this range filter is pushed down to the scan and can skip files.
    first_month, last_month = (
        F.lit(month).cast("timestamp_ntz") for month in (min(months), max(months))
    )
    in_range = F.col("received_at").between(
        first_month, last_month + F.expr("INTERVAL 1 MONTH")
    )
    return changes.filter(
        in_range & month_received().isin([F.to_date(F.lit(m)) for m in months])
    )
