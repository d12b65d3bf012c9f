"""Registry of the reports and built-in jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from jobdeck.config import queries as config
from jobdeck.history import queries as history
from jobdeck.learning import queries as learning
from jobdeck.maintenance import queries as maintenance
from jobdeck.plans import queries as plans
from jobdeck.sqltext import queries as sqltext
from jobdeck.streaming import queries as streaming

Report = Callable[..., DataFrame]

_REPORT_PARAMETERS = (["spark", "data_dir"], ["spark", "data_dir", "output_dir"])


def reports() -> dict[str, Report]:
    """Discover the functions in the ``queries`` modules that match a report signature, keyed by name."""
    return {
        name: function
        for module in (
            plans,
            config,
            history,
            sqltext,
            maintenance,
            streaming,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and _get_parameter_names(function) in _REPORT_PARAMETERS
    }


def writes_tables(report: Report) -> bool:
    """Return whether the report takes an ``output_dir``, meaning that it writes its own tables."""
    return "output_dir" in _get_parameter_names(report)


def _get_parameter_names(function: Report) -> list[str]:
    return list(inspect.signature(function).parameters)
