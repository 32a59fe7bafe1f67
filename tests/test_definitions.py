"""Verify that every job with a SQL definition returns exactly the same result as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from tests.compare import assert_matches_sql
from tests.rows import get_physical_plan, planned_as_if_large
from tripmart.catalog import all_jobs
from tripmart.definitions import load_sql_definition, has_sql_definition
from tripmart.session import changed_settings

JOBS = all_jobs()
JOBS_WITH_SQL = [name for name in JOBS if has_sql_definition(name)]


def check(spark, name, export):
    is_ordered = name.startswith("report_") and name != "report_key_insights"
    result_df = JOBS[name](spark, export)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
    assert_matches_sql(result_df, load_sql_definition(name), export, is_ordered)


@pytest.fixture(scope="module", params=["odd_export", "sample_export", "empty_export"])
def checks(request, spark):
    """Run the selected checks on one export concurrently, since small jobs are mostly idle."""
    export = request.getfixturevalue(request.param)
    selected_ids = {item.name.partition("[")[2] for item in request.session.items}
    job_names = [
        name for name in JOBS_WITH_SQL if f"{request.param}-{name}]" in selected_ids
    ]
    with ExitStack() as stack, ThreadPoolExecutor(max_workers=4) as pool:
        if request.param == "odd_export":
            stack.enter_context(planned_as_if_large(spark))
            dst_timezone_conf = {"spark.sql.session.timeZone": "America/St_Johns"}
            stack.enter_context(changed_settings(spark, dst_timezone_conf))
        return {name: pool.submit(check, spark, name, export) for name in job_names}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_WITH_SQL))
def test_jobs_without_sql_definition_handle_empty_tables(spark, empty_export, name):
    expected_count = 56 if name == "daily_volume_forecast" else 0
    assert len(JOBS[name](spark, empty_export).collect()) == expected_count
