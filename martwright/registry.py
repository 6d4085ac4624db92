"""Registry of queries by name. A query takes a session and a dataset directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.hosts import queries as hosts
from martwright.plans.ledger import queries as ledger
from martwright.plans.profiles import queries as profiles
from martwright.plans.reviews import queries as reviews
from martwright.plans.star import queries as star
from martwright.plans.synthetic import queries as synthetic
from martwright.plans.warehouse import queries as warehouse
from martwright.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Register every public function defined in these modules as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        profiles,
        star,
        ledger,
        warehouse,
        reviews,
        hosts,
        synthetic,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
