"""Registry of ready-to-run jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.plans import (
    cleaning,
    engagement,
    market,
    models,
    money,
    quality,
    questions,
    star,
    streams,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        cleaning,
        star,
        questions,
        quality,
        engagement,
        money,
        market,
        models,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
