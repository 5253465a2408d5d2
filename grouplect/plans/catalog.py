"""Registry of all predefined queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from grouplect.plans import (
    content,
    estimates,
    graph,
    groups,
    ingest,
    learning,
    popularity,
    streams,
    support,
    tables,
    targets,
    text,
    vocabulary,
)

_MODULES = (
    ingest,
    text,
    groups,
    vocabulary,
    popularity,
    support,
    targets,
    content,
    graph,
    tables,
    streams,
    estimates,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
