"""Reference SQL that defines the expected output of each job.

Each package keeps these queries in its `sql` directory, written in DuckDB's dialect against views
named after the source tables. They favour clear correctness over speed, and the tests validate
the Spark jobs against them. A `$name` placeholder expands to the query in `name.sql`.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the query for `name` with all placeholders expanded."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each `$name` placeholder in `statement` with the corresponding subquery."""
    template = Template(statement)
    return template.substitute(
        {
            name: f"(\n{load_sql_definition(name)})"
            for name in template.get_identifiers()
        }
    )
