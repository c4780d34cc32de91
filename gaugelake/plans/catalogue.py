"""Registry of all plans, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugelake.plans import (
    analytics,
    ingest,
    learning,
    live,
    quality,
    service,
    topic,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (ingest, live, analytics, service, topic, quality, upkeep, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
