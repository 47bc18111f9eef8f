"""Transform quotes into rows for the tick and daily history tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from retailtide.functions.indicators import MONEY_UNIT, build_indicator_columns
from retailtide.functions.numbers import safe_downcast
from retailtide.functions.reuse import built_once
from retailtide.schemas import DAILY_HISTORY, TICK_HISTORY, Table

# Stored column name -> source column in the feed, where the two differ.
_TICK_MEASURES = {"last_price": "close", "last_percent": "close_percent"}
_BAR_MEASURES = {
    "last": "close",
    "last_percent": "close_percent",
    "close": "final",
    "close_percent": "final_percent",
    "up_level": "day_ul",
    "down_level": "day_ll",
}


def with_indicators(quotes: DataFrame, unit: float = MONEY_UNIT) -> DataFrame:
    """Add the six unrounded indicators to typed feed rows."""
    return quotes.withColumns(build_indicator_columns(unit))


def build_tick_rows(quotes: DataFrame) -> DataFrame:
    """Convert quotes to the tick history schema: last price, cumulative volume and indicators."""
    return cast_to_table_schema(
        _copy_columns(with_indicators(quotes), _TICK_MEASURES), TICK_HISTORY
    )


def build_daily_rows(quotes: DataFrame) -> DataFrame:
    """Convert closing snapshot quotes to the daily history schema, without average volume."""
    return cast_to_table_schema(
        _copy_columns(with_indicators(quotes), _BAR_MEASURES), DAILY_HISTORY
    )


def cast_to_table_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns present in ``df``, downcasting doubles to the table's types."""
    input_cols = set(df.columns)
    return df.select(
        *(
            _cast_to_stored_type(name, data_type)
            for name, data_type in table.columns.items()
            if name in input_cols
        )
    )


def _copy_columns(df: DataFrame, column_map: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {target: col(source) for target, source in column_map.items()}
    )


@built_once
def _cast_to_stored_type(name: str, data_type: str) -> Column:
    if data_type in ("int", "bigint", "float"):
        return safe_downcast(col(name), data_type).alias(name)
    return col(name)
