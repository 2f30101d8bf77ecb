"""Plan discovery for the command-line interface."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from harborspark.plans import (
    anomalies,
    cargo,
    devices,
    ingest,
    operations,
    reports,
    serving,
    state,
    streams,
)

PLAN_MODULES = (
    streams,
    ingest,
    anomalies,
    state,
    reports,
    serving,
    operations,
    cargo,
    devices,
)


def discover_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return the plan modules' functions whose first parameters are ``(spark, folder)``, by name."""
    return {
        name: function
        for module in PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
