"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tastemap.plans import (
    collaborative,
    deliveries,
    evaluation,
    features,
    graph,
    matrix,
    models,
    similarity,
    streams,
    suggestions,
)

_QUERY_MODULES = (
    similarity,
    collaborative,
    models,
    suggestions,
    evaluation,
    features,
    matrix,
    graph,
    deliveries,
    streams,
)


@dataclass(frozen=True)
class Query:
    """A query function and its reference SQL, if any."""

    run: Callable[..., DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The summary line of the query's docstring."""
        return inspect.getdoc(self.run).splitlines()[0].replace(":func:", "")

    def takes(self, parameter: str) -> bool:
        """Return whether the query accepts the given parameter, such as ``output`` or ``interval``."""
        return parameter in inspect.signature(self.run).parameters


def all_queries() -> dict[str, Query]:
    """Discover every public function in the query modules that returns a DataFrame."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
