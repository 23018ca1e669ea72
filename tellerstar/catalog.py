"""Registry of named queries: the public ``(spark, location)`` functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerstar.analytics import queries as analytics
from tellerstar.identity import queries as identity
from tellerstar.models import queries as models
from tellerstar.plans import queries as plans
from tellerstar.quality import queries as quality
from tellerstar.streaming import queries as streaming


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name and ordered by package."""
    return {
        name: function
        for module in (plans, quality, analytics, identity, models, streaming)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
