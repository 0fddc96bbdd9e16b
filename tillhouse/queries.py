"""Registry of query entry points by name. Each takes a SparkSession and a folder of extracts and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import queries as customers
from tillhouse.incremental import queries as incremental
from tillhouse.marts import queries as marts
from tillhouse.models import queries as models
from tillhouse.plans import queries as plans
from tillhouse.quality import queries as quality
from tillhouse.reports import queries as reports
from tillhouse.rules import queries as rules
from tillhouse.star import queries as star

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        plans,
        incremental,
        star,
        marts,
        quality,
        reports,
        rules,
        customers,
        models,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
