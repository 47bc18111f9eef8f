"""Helpers for embedding small array literals in a query plan and searching them with built-ins."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, when


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array that Spark constant-folds into one literal, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def count_below(value: Column, sorted_values: Sequence, element_type: str) -> Column:
    """Count the ``sorted_values`` (ascending) that are less than ``value``, using binary search."""
    bounds = constant_array(sorted_values, element_type)
    steps = [1 << power for power in reversed(range(len(sorted_values).bit_length()))]

    def advance(count: Column, step: Column) -> Column:
        return when(get(bounds, count + step - 1) < value, count + step).otherwise(
            count
        )

    return aggregate(constant_array(steps, "int"), lit(0), advance)
