"""Query registry for the command line."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    behaviour,
    dashboards,
    data_tests,
    diagnostics,
    estimates,
    incremental,
    landing,
    models,
    monitoring,
    streams,
)

MODULES = (
    models,
    landing,
    data_tests,
    incremental,
    dashboards,
    monitoring,
    diagnostics,
    behaviour,
    estimates,
    streams,
)


def find_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
