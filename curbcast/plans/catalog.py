"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from curbcast.plans import (
    analysis,
    arima,
    baselines,
    dashboard,
    end_to_end,
    experiments,
    features,
    ingest,
    maintenance,
    quality,
    streams,
    trees,
)

_JOB_MODULES = (
    ingest,
    quality,
    features,
    analysis,
    baselines,
    arima,
    trees,
    experiments,
    dashboard,
    maintenance,
    streams,
    end_to_end,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
