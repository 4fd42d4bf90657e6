"""Helpers for caching Column expressions and preventing repeated evaluation in Spark."""

import functools
from collections.abc import Callable

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def built_once(build: Callable) -> Callable:
    """Cache the expressions from ``build``, keyed by its hashable arguments. Callers must not mutate the result.

    Every Column operation is a JVM call, and a large expression takes hundreds. Columns are
    immutable, so they can be reused across all jobs and batches in a SparkContext.
    """
    cached_build = functools.lru_cache(lambda _context, *args: build(*args))

    @functools.wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def evaluate_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns through a single-row generator so the optimizer cannot inline them.

    Catalyst otherwise inlines a column's expression into the filters and lambdas that use it. Inside a
    lambda it is then evaluated once per array element, which turns a linear pass into a quadratic one.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
