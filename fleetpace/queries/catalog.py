"""Look up named queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from fleetpace.queries import (
    daily,
    fleet,
    intake,
    live,
    predictions,
    reports,
    statistics,
    store,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    intake,
    daily,
    statistics,
    store,
    reports,
    weather,
    fleet,
    predictions,
    live,
)
_SQL_FOLDER = resources.files(__package__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def with_shared_definitions(statement: str) -> str:
    """Wrap a DuckDB statement so it can use the segments, fixes, legs and records in ``shared_definitions.sql``."""
    return f"{(_SQL_FOLDER / 'shared_definitions.sql').read_text()}\nSELECT * FROM (\n{statement}\n)"


def load_expected_sql(name: str) -> str | None:
    """Return a query's reference DuckDB SQL, or None if absent. The SQL reads views named after the input tables."""
    sql_file = _SQL_FOLDER / f"{name}.sql"
    return with_shared_definitions(sql_file.read_text()) if sql_file.is_file() else None
