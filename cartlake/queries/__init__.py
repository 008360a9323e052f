"""Ready-to-run queries: each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is a lakehouse or an extract of raw Parquet tables. Queries that persist tables
write to the lakehouse at `output_dir` or, by default, to a scratch lakehouse under
`spark.checkpoint.dir` that exists for the lifetime of the application.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cartlake.queries import (
    analytics,
    bronze,
    gold,
    models,
    quality,
    reports,
    silver,
    streams,
)


def catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (
            bronze,
            silver,
            gold,
            reports,
            quality,
            analytics,
            streams,
            models,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
