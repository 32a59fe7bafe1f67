"""Registry of the library's jobs, reports and streams, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.analytics import jobs as analytics_jobs
from tripmart.models import jobs as model_jobs
from tripmart.plans import jobs as plan_jobs
from tripmart.plans.star import row_counts
from tripmart.quality import jobs as quality_jobs
from tripmart.reports import jobs as report_jobs
from tripmart.reports import leaders, prices, summary, volume
from tripmart.streaming import jobs as streaming_jobs
from tripmart.streaming.live import LiveStreams

JOB_MODULES = (
    plan_jobs,
    report_jobs,
    quality_jobs,
    analytics_jobs,
    model_jobs,
    streaming_jobs,
)

# Each report takes the star schema tables, keyed by name.
REPORTS = {
    "daily_volume": volume.daily_volume,
    "monthly_price": prices.monthly_ticket_price,
    "monthly_airline_price": prices.monthly_airline_price,
    "monthly_hotel_price": prices.monthly_hotel_price,
    "travel_class": prices.travel_classes,
    "top_airlines": leaders.top_airlines,
    "top_hotels": leaders.top_hotels,
    "top_routes": leaders.top_routes,
    "key_insights": summary.key_insights,
    "customer_versions": summary.customer_versions,
    "row_counts": row_counts,
}

STREAMS = {
    name: method
    for name, method in vars(LiveStreams).items()
    if not name.startswith("_")
}


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the `jobs` modules' public functions. Each takes a session and a Parquet export."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and inspect.getmodule(job) is module
        and not name.startswith("_")
    }


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
