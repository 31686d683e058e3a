"""Ready-to-run queries. Each takes ``spark`` and ``data_dir``, a directory of input tables, and returns a DataFrame.

Plans that write output also take a ``work_dir`` for their tables and reports. Reusing a ``work_dir`` resumes
from its stored state. If it is omitted, the plan starts from scratch under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from bytetally.plans import (
    audits,
    collection,
    cost,
    modelling,
    records,
    spend,
    streams,
    tables,
    usage,
)

_PLAN_MODULES = (
    collection,
    records,
    tables,
    cost,
    spend,
    usage,
    audits,
    streams,
    modelling,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans by name. A plan is any public function defined in one of the plan modules."""
    return {
        name: function
        for module in _PLAN_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
