"""Registry of job functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from demandcast.plans import (
    baselines,
    catalogue,
    datasets,
    delivery,
    families,
    features,
    holidays,
    ingest,
    neighbours,
    profiles,
    reissue,
    trees,
)
from demandcast.streaming import catch_up

_MODULES = (
    ingest,
    catalogue,
    profiles,
    families,
    holidays,
    datasets,
    features,
    baselines,
    neighbours,
    trees,
    delivery,
    reissue,
    catch_up,
)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in ``modules``, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = discover_jobs(*_MODULES)
