"""Build, check and query a travel booking warehouse."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tripmart.catalog import REPORTS, STREAMS, all_jobs, get_doc_summary
from tripmart.plans import staging, star
from tripmart.plans.erasure import erase_customers
from tripmart.plans.export import export_star
from tripmart.plans.refresh import refresh_from_changes
from tripmart.plans.run import run_warehouse, take_snapshot
from tripmart.plans.serving import run_query
from tripmart.plans.warehouse import Warehouse
from tripmart.quality import reconciliation
from tripmart.session import session_builder
from tripmart.sources.connection import Connection
from tripmart.sources.database import DatabaseSource
from tripmart.sources.parquet import ParquetSource, read_tables
from tripmart.sources.schemas import FLIGHT_CHANGES, HOTEL_CHANGES, OPERATIONAL_TABLES
from tripmart.streaming.live import LiveStreams

log = logging.getLogger("tripmart")

Options = argparse.Namespace


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 0 if it succeeded, so a scheduler can act on it."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        if (result := options.command(options)) is not None:
            _write_or_show(result, options)
    except Exception as error:
        log.error(
            "%s failed: %s", options.command.__name__, error, exc_info=options.traceback
        )
        return 1
    return 0


def run(options: Options) -> DataFrame:
    """Load all tables, snapshot the customers, and rebuild and publish the star."""
    return star.row_counts(
        run_warehouse(_source(options), _warehouse(options), options.run_time)
    )


def load(options: Options) -> DataFrame:
    """Only replace staging tables with copies of the source's."""
    names = options.table or OPERATIONAL_TABLES
    return star.row_counts(
        staging.load_tables(_source(options), _warehouse(options), names)
    )


def snapshot(options: Options) -> DataFrame:
    """Only merge the staged customers into their history."""
    history = take_snapshot(_warehouse(options), options.run_time)
    return star.row_counts({"customer_history": history})


def rebuild(options: Options) -> DataFrame:
    """Only rebuild and publish the star from staging and the customer history."""
    return star.row_counts(star.rebuild_star(_warehouse(options)))


def refresh(options: Options) -> DataFrame:
    """Merge both change feeds into staging, then rebuild and publish the star."""
    feeds = read_tables(
        _get_spark_session(), options.changes, FLIGHT_CHANGES.name, HOTEL_CHANGES.name
    )
    return star.row_counts(refresh_from_changes(_warehouse(options), *feeds))


def reconcile(options: Options) -> DataFrame:
    """Fail unless the published star accounts for every staged booking and price."""
    warehouse = _warehouse(options)
    with warehouse.journal().alerting("reconcile"):
        return reconciliation.reconcile(
            staging.read_staged_tables(warehouse), warehouse.star()
        )


def report(options: Options) -> DataFrame:
    """Run a business report on the published star, for all time or for a period of travel."""
    return REPORTS[options.name](
        _warehouse(options).star(options.since, options.through)
    )


def sql(options: Options) -> DataFrame:
    """Run SQL on the published star (final.<table>) and on staging (stg_<table>)."""
    warehouse = _warehouse(options)
    staging.read_staged_tables(warehouse)
    return run_query(warehouse, options.query)


def export(options: Options) -> None:
    """Copy the published star into the database that TRIPMART_TARGET_* names."""
    export_star(_warehouse(options))


def erase(options: Options) -> None:
    """Erase customers' personal data, and list the folders of earlier copies to be deleted."""
    warehouse = _warehouse(options)
    for path in erase_customers(
        warehouse, warehouse.spark.read.parquet(options.customers)
    ):
        print(path)


def stream(options: Options) -> DataFrame:
    """Let a streaming job process the files that have landed since it last ran."""
    warehouse = _warehouse(options)
    with warehouse.journal(inbox=options.inbox).alerting(f"stream_{options.name}"):
        opened = STREAMS[options.name](LiveStreams(warehouse, options.inbox))
        if options.every:
            opened.follow(options.every).awaitTermination()
        else:
            opened.catch_up()
    return opened.read()


def alerts(options: Options) -> None:
    """Print one JSON line for each failure so far, oldest first."""
    for alert in _warehouse(options).alerts():
        print(json.dumps(alert))


def superseded(options: Options) -> None:
    """List the data folders that only old versions of tables still use. Nothing is deleted."""
    for path in _warehouse(options).superseded(options.keep):
        print(path)


def jobs(_options: Options) -> None:
    """List the jobs that run straight on a Parquet export."""
    for name, function in all_jobs().items():
        print(f"{name:<33}{get_doc_summary(function)}")


def job(options: Options) -> DataFrame:
    """Run one of those jobs."""
    function = all_jobs()[options.name]
    arguments = {"warehouse_dir": options.warehouse} if options.warehouse else {}
    if not arguments.keys() <= inspect.signature(function).parameters.keys():
        raise ValueError(f"{options.name} stores nothing and takes no --warehouse")
    return function(_get_spark_session(), options.source, **arguments)


def _get_spark_session() -> SparkSession:
    spark = session_builder().getOrCreate()
    width = "spark.sql.shuffle.partitions"
    # Spark's default is meant for a cluster, and a stream's state is never coalesced.
    if (
        spark.sparkContext.master.startswith("local")
        and spark.conf.get(width, None) is None
    ):
        spark.conf.set(width, spark.sparkContext.defaultParallelism)
    return spark


def _warehouse(options: Options) -> Warehouse:
    return Warehouse(_get_spark_session(), options.warehouse)


def _source(options: Options) -> staging.Source:
    spark = _get_spark_session()
    if options.source:
        return ParquetSource(spark, options.source)
    return DatabaseSource(spark, Connection.from_environment("TRIPMART_SOURCE"))


def _write_or_show(rows: DataFrame, options: Options) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    stored, loading, timed, tabular = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    stored.add_argument(
        "--warehouse", required=True, help="the folder of the warehouse"
    )
    loading.add_argument(
        "--source",
        help="a Parquet export; without it, the database that TRIPMART_SOURCE_* names",
    )
    timed.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="names the run and dates new customer versions; repeat it to resume (default: now)",
    )
    tabular.add_argument(
        "--output", help="write all rows to this new folder as Parquet"
    )
    tabular.add_argument(
        "--show", type=int, default=50, help="else print this many (default: 50)"
    )

    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__)
    parser.add_argument(
        "--traceback", action="store_true", help="show where a failure happened"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        text = get_doc_summary(command)
        added = commands.add_parser(
            command.__name__, help=text, description=text, parents=shared
        )
        added.set_defaults(command=command)
        return added

    add(run, loading, stored, timed, tabular)
    add(load, loading, stored, tabular).add_argument(
        "--table",
        action="append",
        choices=OPERATIONAL_TABLES,
        help="repeatable (default: all)",
    )
    add(snapshot, stored, timed, tabular)
    add(rebuild, stored, tabular)
    add(refresh, stored, tabular).add_argument(
        "--changes", required=True, help="a Parquet export with both change feeds"
    )
    add(reconcile, stored, tabular)
    reporting = add(report, stored, tabular)
    reporting.add_argument("name", choices=REPORTS)
    reporting.add_argument(
        "--since", type=date.fromisoformat, help="the first day of travel"
    )
    reporting.add_argument(
        "--through", type=date.fromisoformat, help="the last day of travel"
    )
    add(sql, stored, tabular).add_argument("query")
    add(export, stored)
    add(erase, stored).add_argument(
        "--customers", required=True, help="a Parquet table with the column customer_id"
    )
    streaming = add(stream, stored, tabular)
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--inbox", required=True, help="holds a folder of files per feed"
    )
    streaming.add_argument(
        "--every", help="keep running and look this often, like '1 minute'"
    )
    add(alerts, stored)
    add(superseded, stored).add_argument(
        "--keep",
        type=int,
        default=2,
        help="versions and releases still in use (default: 2)",
    )
    add(jobs)
    single = add(job, tabular)
    single.add_argument("name", choices=all_jobs(), metavar="NAME")
    single.add_argument("--source", required=True, help="a Parquet export")
    single.add_argument(
        "--warehouse", help="where the job stores tables (default: scratch space)"
    )
    return parser
