"""Expose the published star schema to analysts as SQL views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripmart.plans.months import TRAVEL_MONTH
from tripmart.plans.warehouse import Warehouse
from tripmart.storage.folder import Folder
from tripmart.storage.table import Version

MONTHLY_PRICES_SQL = """
    SELECT year, month_name, month, avg(price) AS avg_ticket_price, count(*) AS total_bookings
    FROM final.fct_flight_bookings
    JOIN final.dim_date ON departure_date_key = date_key
    GROUP BY year, month_name, month
    ORDER BY year, month
"""


def run_query(warehouse: Warehouse, query: str) -> DataFrame:
    """Register the latest release as `final.<table>` views in this session and run `query`."""
    register_star(warehouse)
    return warehouse.spark.sql(query)


def register_star(warehouse: Warehouse, schema: str = "final") -> None:
    """Create or replace a view `<schema>.<table>` for each table in the latest release.

    The views are created in the session catalog, so a metastore also exposes them to other
    applications. They stay pinned to this release until they are registered again.
    """
    spark = warehouse.spark
    location = (warehouse.root / "catalog").absolute()
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {_quote_identifier(schema)} LOCATION :folder",
        {"folder": location},
    )
    for name, version in warehouse.release().items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(schema)}.{name} AS {_build_select_sql(version)}"
        )


def _build_select_sql(version: Version) -> str:
    fields = [field for field in version.schema if field.name != TRAVEL_MONTH]
    if paths := [
        Folder(version.folder.spark, path).absolute() for path in version.paths()
    ]:
        columns = ", ".join(_quote_identifier(field.name) for field in fields)
        return " UNION ALL ".join(
            f"SELECT {columns} FROM parquet.{_quote_identifier(path)}" for path in paths
        )
    null_columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {_quote_identifier(f.name)}"
        for f in fields
    ]
    return f"SELECT {', '.join(null_columns)} WHERE false"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
