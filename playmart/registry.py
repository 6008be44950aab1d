"""Registry of all queries that run against a dataset directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playmart.analytics import queries as analytics
from playmart.maintenance import queries as maintenance
from playmart.models import queries as models
from playmart.plans import queries as plans
from playmart.quality import queries as quality
from playmart.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (plans, quality, maintenance, analytics, streaming, models)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
