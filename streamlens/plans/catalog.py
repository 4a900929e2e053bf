"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamlens.plans import (
    click_landing,
    click_totals,
    click_windows,
    monitoring,
    profiles,
    publishing,
    site,
)

_MODULES = (
    click_totals,
    click_landing,
    click_windows,
    profiles,
    publishing,
    monitoring,
    site,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
