"""Array expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    element_at,
    flatten,
    lit,
    sequence,
    size,
)

_BLOCK_SIZE = 32


def array_scan(
    values: Column,
    initial: Column,
    step: Callable[[Column, Column], Column],
    state_type: str,
) -> Column:
    """Fold a non-empty array from ``initial`` and return the state after each element.

    Appending copies the array, so states are collected in small blocks to keep cost near linear.
    """

    def scan_block(blocks: Column, offset: Column) -> Column:
        previous_state = F.slice(element_at(blocks, -1), -1, 1)
        states = aggregate(
            F.slice(values, offset, _BLOCK_SIZE),
            previous_state,
            lambda acc, x: concat(acc, array(step(element_at(acc, -1), x))),
        )
        return concat(blocks, array(F.slice(states, 2, _BLOCK_SIZE)))

    offsets = sequence(lit(1), size(values), lit(_BLOCK_SIZE))
    initial_blocks = array(array(initial)).cast(f"array<array<{state_type}>>")
    return F.slice(
        flatten(aggregate(offsets, initial_blocks, scan_block)), 2, size(values)
    )
