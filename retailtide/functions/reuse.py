"""Helpers that avoid rebuilding or re-evaluating expensive expressions."""

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql.functions import array, inline, struct

Built = TypeVar("Built")


def evaluate_once(**columns: Column) -> Column:
    """Select expressions so that each is evaluated once per row.

    Spark inlines a projected expression into every filter on it, including null checks inferred
    from joins. Wrapping the expressions in a single-row generator blocks that predicate pushdown.
    """
    return inline(
        array(struct(*(value.alias(name) for name, value in columns.items())))
    )


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds columns, for the lifetime of the SparkContext.

    Every column operator makes a Py4J call into the JVM, which adds up for wide schemas.
    """
    cached_build = lru_cache(lambda context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: object) -> Built:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
