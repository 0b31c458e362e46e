"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kinrank.plans import (
    answers,
    changes,
    checklist,
    diversity,
    estimates,
    quality,
    relatives,
    results,
    sightings,
    streams,
)

_MODULES = [
    sightings,
    relatives,
    answers,
    results,
    diversity,
    quality,
    changes,
    streams,
    checklist,
    estimates,
]


@dataclass(frozen=True)
class Query:
    """A query function with its description and optional reference SQL."""

    run: Callable[[SparkSession, str], DataFrame]
    purpose: str
    sql: str | None


QUERIES = {
    name: Query(
        member, inspect.getdoc(member), getattr(module, f"{name.upper()}_SQL", None)
    )
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
    if not name.startswith("_")
}
