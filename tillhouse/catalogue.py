"""Registry of all queries that run on a directory of extracts.

A query is a public function in a package's ``queries`` module. It takes a SparkSession and the directory path
and returns a DataFrame.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.deliveries import queries as deliveries
from tillhouse.incremental import queries as incremental
from tillhouse.learning import queries as learning
from tillhouse.plans import queries as plans
from tillhouse.previews import queries as previews
from tillhouse.quality import queries as quality
from tillhouse.registers import queries as registers
from tillhouse.serving import queries as serving

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in package order."""
    return {
        name: function
        for module in (
            plans,
            serving,
            deliveries,
            quality,
            incremental,
            analytics,
            learning,
            registers,
            previews,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
