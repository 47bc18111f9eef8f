"""Synthetic market data with frequent nulls, zeros, negatives, ties, duplicates and extremes."""

import csv
import datetime
import io
import json
import math
import random
from pathlib import Path

from retailtide import schemas
from tests.building import BLOCK_TRADE, FUND, quote, write_table

TABLES = (
    schemas.MARKET_SNAPSHOTS,
    schemas.FEED_FILES,
    schemas.TICK_HISTORY,
    schemas.LEGACY_TICKS,
    schemas.DAILY_HISTORY,
    schemas.BAR_EXPORTS,
    schemas.BASKET_HISTORY,
    schemas.TICKER_LISTS,
)

# The fullwidth and mathematical characters sort differently by code point and by UTF-16 code unit.
_TICKERS = (
    *("A", "a", "A B", "AB", "A\N{ZWNJ}B", "\N{ARABIC LETTER PEH}"),
    *("\N{FULLWIDTH DIGIT ONE}", "\N{MATHEMATICAL BOLD CAPITAL A}"),
    *"BCDEFGHIJKLMNOPQRSTUVW",
)
_PADDING = ("", "", "", " ", "\t", "\N{NO-BREAK SPACE}", "\N{EM SPACE}")
_DOWNLOAD_TIMESTAMPS = [
    f"{date} {time}"
    for date in ("1402-12-20", "1402-12-29", "1403-01-01", "1403-01-25")
    for time in ("00:00:00", "02:30:00", "09:15:00", "09:15:01", "12:00:00", "23:59:59")
]
_INVALID_DOWNLOAD_TIMESTAMPS = (
    None,
    "",
    "1402-12-30 10:00:00",
    "2024-03-20 10:00:00",
    "1403-01-25 12:00:00\n",
)
_DATES = [
    datetime.date(2024, 2, 1) + datetime.timedelta(days)
    for days in range(80)
    if days % 9
]
_TIMES = (
    "00:00:00",
    "02:30:00",
    "09:15:00",
    "09:29:59.999999",
    "09:30:00",
    "12:00:00",
    "23:59:59.5",
)
_FIELD_NAMES = {
    "trade_type": "Trade Type",
    "close_percent": "Close(%)",
    "final_percent": "FINAL(%)",
}


def write_edge_case_market(data_dir: Path, seed: int = 1) -> str:
    generator = _MarketDataGenerator(seed)
    table_rows = (
        generator.snapshots(),
        generator.files(),
        generator.ticks(_DATES[3:]),
        generator.ticks(_DATES[:5]),
        generator.bars(),
        generator.exports(),
        generator.group_rows(),
        generator.lists(),
    )
    for table, rows in zip(TABLES, table_rows):
        generator.shuffle(rows)
        write_table(data_dir, table, rows)
    return str(data_dir)


def write_empty_market(data_dir: Path) -> str:
    for table in TABLES:
        write_table(data_dir, table, [])
    return str(data_dir)


class _MarketDataGenerator(random.Random):
    def mostly(self, typical_value, *edge_cases):
        return (
            self.choice((None, *edge_cases)) if self.random() < 0.06 else typical_value
        )

    def padded(self, ticker):
        return self.choice(_PADDING) + ticker + self.choice(_PADDING)

    def snapshots(self):
        rows = []
        for download_ts in _DOWNLOAD_TIMESTAMPS:
            for ticker in _TICKERS:
                row = quote(
                    self.mostly(self.padded(ticker), " "),
                    download=self.mostly(download_ts, *_INVALID_DOWNLOAD_TIMESTAMPS),
                    time=self.choice(
                        ["9:00:00", "14:00:00", "11:00:00"] * 4
                        + ["8:59:59", "24:00:00", None]
                    ),
                    trade_type=self.mostly("عادی", BLOCK_TRADE),
                    market=self.mostly("بورس", FUND),
                    close=self.choice([10_500.0, 10_000.5, 10_001.5]),
                    vol_buy_r=self.choice([675_000.0, 900_000.0, 9_000_000.0]),
                    no_buy_r=self.choice([29.0, 30.0, 41.0]),
                    final=10_000.0 + self.choice([0, 7, 113]),
                    eps=self.mostly(100.0, 2.0**31, 2.0**31 - 1, -(2.0**31)),
                )
                if self.random() < 0.3:
                    row[self.choice(schemas.MEASURE_COLUMNS)] = self.choice(
                        [None, 0.0, -3.0, math.nan, math.inf, -math.inf]
                    )
                rows += [row] * self.choice([1, 1, 1, 1, 1, 1, 0, 3])
                if self.random() < 0.08:
                    rows.append(row | {self.choice(["eps", "market", "name"]): None})
        return rows

    def files(self):
        rows, files = self.snapshots(), []
        for start in range(0, len(rows), 9):
            columns = self.sample(
                [*schemas.FEED_COLUMNS, "name"], self.choice([22, 23, 23])
            )
            records = [
                {
                    _FIELD_NAMES.get(name, name.title()): row.get(name, 'x, "y"')
                    for name in columns
                }
                for row in rows[start : start + 9]
                if "\n" not in (row["download"] or "")
            ]
            file_format, line_ending = self.choice(["csv", "json"]), self.choice(
                ["\n", "\r\n", "\n \n"]
            )
            buffer = io.StringIO()
            if file_format == "csv":
                buffer.write(self.choice(["", "\N{BYTE ORDER MARK}"]))
                quoting = self.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
                writer = csv.DictWriter(
                    buffer, records[0], lineterminator=line_ending, quoting=quoting
                )
                writer.writeheader()
                writer.writerows(records)
            else:
                buffer.writelines(
                    json.dumps(record) + line_ending for record in records
                )
            body = buffer.getvalue()[: self.choice([None, None, -1, -9, -60])]
            files.append(
                {
                    "format": self.mostly(file_format, "xml"),
                    "body": self.mostly(body, "", "busy"),
                }
            )
        return [
            file | {"file_id": file_id}
            for file_id, file in enumerate(files + files[:2])
        ]

    def flow(self):
        return {
            "i_buy_pow": self.mostly(
                self.choice([1.0, 1.5, 1.5, 2.0, self.lognormvariate(0.3, 1)]),
                0.0,
                -1.0,
            ),
            "i_buy_per_capita": self.mostly(
                self.randint(15, 34), 0, -5, 900, 2**31 - 1
            ),
            "i_sell_per_capita": self.mostly(self.randint(9, 15), 0, 400, -(2**31)),
            "i_entered_money": self.mostly(self.randint(-3, 3), 2**31 - 1, -(2**31)),
            "i_buy_ratio": self.mostly(self.random()),
            "i_sell_ratio": self.mostly(self.random()),
            "volume": self.mostly(self.randint(1, 9), 0, -7, 10**12),
        }

    def ticks(self, dates):
        burst_times = [
            f"10:00:0{second}.0{fraction}"
            for second in (0, 1, 2, 7)
            for fraction in range(4)
        ]
        return [
            self.flow()
            | {
                "ticker": ticker,
                "ts": datetime.datetime.fromisoformat(f"{date} {time}"),
                "last_price": self.mostly(self.choice([105, 105, 105, 95, 100])),
            }
            for ticker in (*_TICKERS[:7], "", " A")
            for date in dates[: self.choice([None, None, -2])]
            for time in self.sample(_TIMES, self.randint(0, 4))
            + burst_times * (ticker == "A")
        ]

    def bar_values(self):
        return self.flow() | {
            "open": self.mostly(100, -(2**31)),
            "high": self.mostly(self.choice([104, 105]), 2**31 - 1),
            "low": self.mostly(95, 105),
            "last": self.mostly(self.choice([105, 100, 95])),
            "close": self.mostly(self.randint(98, 102), 0, -1),
            "close_percent": self.mostly(self.choice([-1.0, 0.0, 1.0])),
            "up_level": self.mostly(105, 95),
            "down_level": self.mostly(95),
        }

    def bars(self):
        rows = [
            self.bar_values() | {"ticker": ticker, "date": date}
            for ticker in (*_TICKERS, "")
            for date in _DATES[: self.choice([None] * 12 + [1, 4, 12])]
            if self.random() < 0.92
        ]
        shared_power_by_date = {date: self.lognormvariate(0.8, 0.7) for date in _DATES}
        for row in rows:
            if row["ticker"] in _TICKERS[::2] and self.random() < 0.8:
                row["i_buy_pow"] = shared_power_by_date[row["date"]]
        return rows

    def exports(self):
        rows = [
            self.bar_values()
            | {
                "ticker": self.mostly(self.padded(self.choice(_TICKERS)), ""),
                "jalali_date": self.mostly(
                    f"1402-12-{self.choice([9, 10, 18, 30]):02d}", "2024-03-01"
                ),
                "exported_at": datetime.datetime(2024, 6, self.randint(1, 3)),
            }
            for _ in range(200)
        ]
        return rows + rows[:20]

    def group_rows(self):
        return [
            self.flow()
            | {
                "basket": basket,
                "ts": datetime.datetime.fromisoformat(f"{date} {time}"),
            }
            for basket in ("market", "large")
            for date in _DATES
            for time in self.sample(
                [*_TIMES, "10:00:01.15", "10:00:01.2"], self.randint(0, 4)
            )
        ]

    def lists(self):
        list_sizes = {
            "excluded": 2,
            "large": 6,
            "selected": 20,
            "watch_1": 9,
            "watch_2": 9,
        }
        entries = [
            {
                "list_name": name,
                "ticker": self.padded(self.choice([*_TICKERS, "unknown", ""])),
            }
            for name, size in list_sizes.items()
            for _ in range(size)
        ]
        hot_ticker_entries = [
            {"list_name": f"watch_{i}", "ticker": "A"} for i in range(1, 12)
        ]
        return [*entries, *hot_ticker_entries, {"list_name": "watch_99", "ticker": " "}]
