"""Registry of the query modules' public functions, keyed by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from lossbook.queries import (
    features,
    history,
    loads,
    losses,
    modelling,
    scenarios,
    scorecards,
    streams,
    updates,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (
        loads,
        history,
        losses,
        scenarios,
        features,
        scorecards,
        modelling,
        updates,
        streams,
    )
    for name, member in vars(module).items()
    if isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
