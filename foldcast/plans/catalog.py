"""Catalog of named queries, used by the CLI and by tests that cover every query."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foldcast.plans.flats import queries as flats
from foldcast.plans.houses import queries as houses
from foldcast.plans.loss_logs import queries as loss_logs
from foldcast.plans.posts import queries as posts
from foldcast.plans.uploads import queries as uploads


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each domain's ``queries`` module, keyed by name."""
    return {
        name: function
        for module in (flats, houses, posts, uploads, loss_logs)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
