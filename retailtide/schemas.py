"""Explicit table schemas. Tables are never read with schema inference."""

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition: name, columns with their Spark types, and an optional unique key.

    ``dated_by`` names the column whose date the store uses to partition the table.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    dated_by: str | None = None

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {data_type}" for name, data_type in self.columns.items()
        )


TICK_KEY = ("ticker", "ts")
BAR_KEY = ("ticker", "date")

FEED_TEXT_COLUMNS = ("ticker", "download", "time", "trade_type", "market")

# In the feed, ``close`` is the last traded price and ``final`` is the official closing price.
MEASURE_COLUMNS = (
    "open",
    "high",
    "low",
    "close",
    "close_percent",
    "final",
    "final_percent",
    "day_ul",
    "day_ll",
    "volume",
    "vol_buy_r",
    "vol_sell_r",
    "no_buy_r",
    "no_sell_r",
    "vol_buy_i",
    "vol_sell_i",
    "eps",
)

FEED_COLUMNS = dict.fromkeys(FEED_TEXT_COLUMNS, "string") | dict.fromkeys(
    MEASURE_COLUMNS, "double"
)

TYPED_FEED_COLUMNS = {
    "ticker": "string",
    "ts": "timestamp_ntz",
    "date": "date",
    "time_sec": "int",
    "trade_type": "string",
    "market": "string",
} | dict.fromkeys(MEASURE_COLUMNS, "double")

FLOW_VALUE_COLUMNS = {
    "i_buy_pow": "float",
    "i_buy_per_capita": "int",
    "i_sell_per_capita": "int",
    "i_entered_money": "int",
}

# In a bar, ``last`` is the last traded price and ``close`` is the official closing price.
BAR_VALUE_COLUMNS = {
    "i_buy_pow": "float",
    "i_buy_per_capita": "int",
    "i_sell_per_capita": "int",
    "last": "int",
    "last_percent": "float",
    "close": "int",
    "close_percent": "float",
    "volume": "bigint",
    "i_entered_money": "int",
    "eps": "int",
    "i_buy_ratio": "float",
    "i_sell_ratio": "float",
    "open": "int",
    "high": "int",
    "low": "int",
    "up_level": "int",
    "down_level": "int",
}

MARKET_SNAPSHOTS = Table("market_snapshots", FEED_COLUMNS | {"name": "string"})

FEED_FILES = Table(
    "feed_files",
    {
        "file_id": "bigint",
        "landed_at": "timestamp_ntz",
        "format": "string",
        "body": "string",
    },
    key=("file_id",),
)

LEGACY_TICKS = Table(
    "legacy_ticks",
    {"ticker": "string", "ts": "timestamp_ntz", "last_price": "int"}
    | FLOW_VALUE_COLUMNS
    | {"i_buy_ratio": "float", "i_sell_ratio": "float"},
    key=TICK_KEY,
    dated_by="ts",
)

TICK_HISTORY = Table(
    "tick_history",
    {**LEGACY_TICKS.columns, "last_percent": "float", "volume": "bigint"},
    key=TICK_KEY,
    dated_by="ts",
)

TICK_ARCHIVE = Table("tick_archive", TICK_HISTORY.columns, key=TICK_KEY, dated_by="ts")

DAILY_HISTORY = Table(
    "daily_history",
    {"ticker": "string", "date": "date"}
    | BAR_VALUE_COLUMNS
    | {"average_volume": "bigint"},
    key=BAR_KEY,
    dated_by="date",
)

# Each corrected bar as it was before its first correction. ``existed`` is false for inserted bars.
ORIGINAL_BARS = Table(
    "original_bars",
    {"ticker": "string", "date": "date", "existed": "boolean"} | BAR_VALUE_COLUMNS,
    key=BAR_KEY,
)

BAR_SUMMARY = Table(
    "bar_summary",
    {
        "ticker": "string",
        "date": "date",
        "average_volume": "bigint",
        "screens": "string",
    },
    key=BAR_KEY,
    dated_by="date",
)

BAR_EXPORTS = Table(
    "bar_exports",
    {"ticker": "string", "jalali_date": "string", "exported_at": "timestamp_ntz"}
    | BAR_VALUE_COLUMNS,
)

BASKET_HISTORY = Table(
    "basket_history",
    {"basket": "string", "ts": "timestamp_ntz"} | FLOW_VALUE_COLUMNS,
    key=("basket", "ts"),
)

TICKER_LISTS = Table("ticker_lists", {"list_name": "string", "ticker": "string"})

CURRENT_MARKET = Table("current_market", TYPED_FEED_COLUMNS)

REJECTED_SNAPSHOTS = Table(
    "rejected_snapshots", {**MARKET_SNAPSHOTS.columns, "reason": "string"}
)

REJECTED_EXPORTS = Table(
    "rejected_exports", {**BAR_EXPORTS.columns, "reason": "string"}
)

REJECTED_LINES = Table(
    "rejected_lines",
    {"file_id": "bigint", "line_no": "int"}
    | FEED_COLUMNS
    | {"unparsed": "string", "reason": "string"},
)
