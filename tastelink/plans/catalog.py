"""Discover the named queries available to the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tastelink.plans import (
    audiences,
    exports,
    factors,
    live,
    matrix,
    neighbors,
    quality,
)

Query = Callable[..., DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (exports, matrix, audiences, neighbors, quality, factors, live)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
