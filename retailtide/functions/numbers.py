"""Numeric expressions that return null instead of raising, with or without ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

_DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"
_INTEGER_LIMITS = {"int": 2.0**31, "bigint": 2.0**63}


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a string as a double, or null unless it is a finite decimal number."""
    return when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is zero or either operand is null."""
    return try_divide(numerator.cast("double"), denominator)


def price_ratio(price: Column, base_price: Column) -> Column:
    """Return the ratio of two prices, or null unless both are positive."""
    return when((price > 0) & (base_price > 0), safe_ratio(price, base_price))


def safe_downcast(value: Column, data_type: str) -> Column:
    """Downcast a double to ``int``, ``bigint`` or ``float``, returning null on overflow.

    Integers are rounded half to even, whereas a plain cast would truncate.
    """
    if data_type == "float":
        return finite_or_null(value.cast("float"))
    rounded = rint(value)
    limit = _INTEGER_LIMITS[data_type]
    return when((rounded >= -limit) & (rounded < limit), rounded).cast(data_type)


def clip(value: Column, limit: float) -> Column:
    """Clip a value to ``[-limit, limit]``, preserving nulls."""
    return when(F.abs(value) > limit, signum(value) * limit).otherwise(value)
