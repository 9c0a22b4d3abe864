"""List a lake's tables, register them as SQL views and export them to databases."""

from collections.abc import Iterable
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.errors import MissingSourceError
from flightlake.operators.counts import row_counts
from flightlake.sources.jdbc import Database
from flightlake.sources.tables import Lake, Table

_VIEW_REGISTRATION_LOCK = Lock()


def table_inventory(lake: Lake, layers: Iterable[str] | None = None) -> DataFrame:
    """Return the exact row count of every committed table in ``layers``, sorted by name."""
    parts = F.split("table_name", r"\.")
    return (
        row_counts(
            {name: table.read() for name, table in _tables(lake, layers).items()}
        )
        .select(parts[0].alias("schemaname"), parts[1].alias("tablename"), "row_count")
        .orderBy("schemaname", "tablename")
    )


def register_views(lake: Lake, layers: Iterable[str] | None = None) -> list[str]:
    """Make the finished tables available to SQL as ``gold.airline_performance`` and so on.

    They become views in the session's catalog, so dropping one never touches the data.
    Returns their names.
    """
    tables = _tables(lake, layers)
    for table in tables.values():
        table.create_view()
    return list(tables)


def run_sql_queries(
    lake: Lake, queries: Iterable[str], layers: Iterable[str] | None = None
) -> list[DataFrame]:
    """Run SQL queries against the lake's tables. Safe when other lakes share the session."""
    with _VIEW_REGISTRATION_LOCK:
        register_views(lake, layers)
        return [lake.spark.sql(query) for query in queries]


def export_tables(lake: Lake, layers: Iterable[str], database: Database) -> None:
    """Overwrite ``<layer>_<table>`` in the database for each committed table in ``layers``."""
    for name, table in _tables(lake, layers).items():
        database.replace(name.replace(".", "_"), table.read())


def _tables(lake: Lake, layers: Iterable[str] | None) -> dict[str, Table]:
    tables = lake.tables(layers)
    if not tables:
        raise MissingSourceError(f"No finished table lies in {lake.root}")
    return tables
