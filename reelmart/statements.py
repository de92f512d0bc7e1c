"""Lookup of the reference DuckDB SQL for a report or job."""

from collections.abc import Callable
from importlib import import_module
from importlib.util import find_spec


def get_sql_statement(query: Callable) -> str | None:
    """Return the SQL for a query with its default arguments, or None if it has no SQL equivalent.

    The SQL is the constant with the query's upper-cased name in the sibling `_sql` module.
    """
    module_name = f"{query.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(import_module(module_name), query.__name__.upper(), None)
