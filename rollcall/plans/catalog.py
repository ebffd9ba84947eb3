"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans import (
    analytics,
    audits,
    collection,
    ingestion,
    learning,
    monitors,
    people,
    steps,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    collection,
    ingestion,
    upkeep,
    analytics,
    audits,
    people,
    monitors,
    learning,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
