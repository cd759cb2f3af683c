"""Registry of all predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from groundswell.queries import (
    counts,
    history,
    lake,
    models,
    monitoring,
    records,
    social,
    streams,
    text,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        records,
        text,
        counts,
        trends,
        history,
        lake,
        streams,
        social,
        monitoring,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
