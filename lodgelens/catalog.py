"""Job registry. A job takes a SparkSession, a directory and options, and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "lodgelens.plans.reports.jobs",
    "lodgelens.plans.deliveries.jobs",
    "lodgelens.plans.listings.jobs",
    "lodgelens.plans.market.jobs",
    "lodgelens.plans.availability.jobs",
    "lodgelens.plans.neighbourhoods.jobs",
    "lodgelens.plans.amenities.jobs",
    "lodgelens.plans.maps.jobs",
    "lodgelens.plans.alternatives.jobs",
    "lodgelens.plans.keywords.jobs",
    "lodgelens.plans.updates.jobs",
    "lodgelens.plans.learning.jobs",
    "lodgelens.streaming.bookings",
    "lodgelens.streaming.supply",
)


def jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
