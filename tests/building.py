"""Builders for small synthetic test rows and tables."""

import datetime
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from retailtide.schemas import Table

BLOCK_TRADE = "بلوکی"
FUND = "صندوق قابل معامله"

FIRST_DAY = datetime.date(2024, 5, 1)

_ARROW_TYPES = {
    "int": "int32",
    "bigint": "int64",
    "date": "date32",
    "timestamp_ntz": "timestamp[us]",
}


def day(number: int) -> datetime.date:
    return FIRST_DAY + datetime.timedelta(days=number)


def make_timestamp(time: str, day_number: int = 0) -> datetime.datetime:
    return datetime.datetime.combine(day(day_number), datetime.time.fromisoformat(time))


def make_download_time(time: str, day_number: int = 0) -> str:
    """Return ``make_timestamp(time, day_number)`` as a Jalali string (first 20 days only)."""
    return f"1403-02-{12 + day_number} {time}"


def quote(
    ticker: str | None = "A", when: str = "10:00:00", day_number: int = 0, **changes
) -> dict:
    """Build a raw feed row at its upper price limit.

    The defaults give buyer power 2, per-capita buy 30, per-capita sell 15 and money inflow 300.
    """
    return {
        "ticker": ticker,
        "download": make_download_time(when, day_number),
        "time": "10:00:00",
        "trade_type": "عادی",
        "market": "بورس",
        "open": 10_000.0,
        "high": 10_500.0,
        "low": 9_900.0,
        "close": 10_500.0,
        "close_percent": 5.0,
        "final": 10_000.0,
        "final_percent": 0.0,
        "day_ul": 10_500.0,
        "day_ll": 9_500.0,
        "volume": 1_000_000.0,
        "vol_buy_r": 900_000.0,
        "vol_sell_r": 600_000.0,
        "no_buy_r": 30.0,
        "no_sell_r": 40.0,
        "vol_buy_i": 100_000.0,
        "vol_sell_i": 400_000.0,
        "eps": 100.0,
    } | changes


def tick(
    ticker: str = "A", when: str = "10:00:00", day_number: int = 0, **values
) -> dict:
    return {"ticker": ticker, "ts": make_timestamp(when, day_number)} | values


def bar(ticker: str = "A", day_number: int = 0, **changes) -> dict:
    """Build a daily bar that counts as a screen hit by default."""
    return {
        "ticker": ticker,
        "date": day(day_number),
        "i_buy_pow": 2.0,
        "i_buy_per_capita": 30,
        "i_sell_per_capita": 15,
        "open": 100,
        "high": 104,
        "low": 99,
        "last": 103,
        "close": 102,
        "up_level": 105,
        "down_level": 95,
        "volume": 1000,
    } | changes


def make_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the table's schema, filling missing columns with nulls."""
    schema = pa.schema(
        {name: _ARROW_TYPES.get(dtype, dtype) for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema)


def write_table(
    output_dir: Path, table: Table, rows: Iterable[dict], name: str | None = None
) -> str:
    """Write the rows to a Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table, rows), output_dir / f"{name or table.name}.parquet"
    )
    return str(output_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as sorted tuples, nulls first, or as scalars for a single column."""
    rows = [tuple(row) for row in df.select(*columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return rows if len(columns) > 1 else [value for value, in rows]
