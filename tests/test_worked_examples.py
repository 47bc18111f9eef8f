"""Test jobs on small synthetic inputs against hand-computed results: thresholds, ties and nulls."""

import datetime
import math

import pytest

from retailtide import schemas
from retailtide.cli import get_jobs
from tests.building import (
    BLOCK_TRADE,
    make_timestamp,
    bar,
    day,
    quote,
    tick,
    values,
    write_table,
)

_TABLES = {
    "quotes": schemas.MARKET_SNAPSHOTS,
    "ticks": schemas.TICK_HISTORY,
    "bars": schemas.DAILY_HISTORY,
    "groups": schemas.BASKET_HISTORY,
    "lists": schemas.TICKER_LISTS,
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a job and returns its sorted rows. Omitted tables are empty."""

    def run_job(job_name, **kwargs):
        for name, table in _TABLES.items():
            write_table(tmp_path, table, kwargs.pop(name, []))
        result_df = get_jobs()[job_name](spark, str(tmp_path), **kwargs)
        return [
            tuple(
                pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
                for value in row
            )
            for row in values(result_df, *result_df.columns)
        ]

    return run_job


def make_ticker_list_rows(**tickers_by_list):
    return [
        {"list_name": name, "ticker": ticker}
        for name in tickers_by_list
        for ticker in tickers_by_list[name]
    ]


def make_daily_bars(ticker, **columns):
    """Build one bar per day, starting at day 0, from each column's sequence of values."""
    rows = zip(*columns.values())
    return [
        bar(ticker, day_number, **dict(zip(columns, row)))
        for day_number, row in enumerate(rows)
    ]


def test_feed_quality_audit(run):
    quotes = [
        quote(),
        quote(" A"),
        quote(None, no_buy_r=math.nan),
        quote("B", volume=1.0),
    ]
    quotes += [
        quote("A", "10:01:30", close=10_501.0, volume=None),
        quote("A", day_number=1),
    ]
    assert run("feed_quality_audit", quotes=[*quotes, quote(download="soon")]) == [
        (make_timestamp("10:00"), 4, 2, 1, 1, 1, 0, None),
        (make_timestamp("10:01:30"), 1, 1, 0, 0, 0, 1, 90),
        (make_timestamp("10:00", 1), 1, 1, 0, 0, 0, 0, None),
    ]


def test_ticker_universe(run):
    quotes = [
        quote("A"),
        quote("B"),
        quote("B", "11:00:00"),
        quote("A", "11:00:00", time="14:00:01"),
    ]
    quotes += [quote("B", "12:00:00", trade_type=BLOCK_TRADE)]
    quotes += [quote("A", day_number=1), quote("B ", day_number=1)]
    assert run("ticker_universe", quotes=quotes) == [
        (make_timestamp("10:00"), "A", True, make_timestamp("10:00")),
        (make_timestamp("10:00"), "B", True, make_timestamp("10:00")),
        (make_timestamp("11:00"), "B", False, make_timestamp("10:00")),
        (make_timestamp("10:00", 1), "A", True, make_timestamp("10:00")),
        (make_timestamp("10:00", 1), "B", False, make_timestamp("10:00")),
    ]


def test_tick_daily_reconciliation(run):
    ticks = [
        tick("A", volume=5),
        tick("C", volume=1001, last_price=1),
        tick("D", last_price=105),
    ]
    ticks += [tick("E", volume=1000, last_price=104)]
    assert run(
        "tick_daily_reconciliation", ticks=ticks, bars=[*map(bar, "BCDE"), bar("F", 1)]
    ) == [
        ("A", day(0), "no_bar", 1, 5, None),
        ("B", day(0), "no_ticks", 0, None, 1000),
        ("C", day(0), "bar_behind", 1, 1001, 1000),
        ("D", day(0), "price_outside", 1, None, 1000),
    ]


def test_provisional_bars(run):
    prices = {"09:00": None, "10:00": 5, "11:00": 9, "12:00": 4, "12:30": 6}
    ticks = [
        tick("A", time, last_price=price, volume=price)
        for time, price in prices.items()
    ]
    (row,) = run(
        "provisional_bars",
        ticks=[*ticks, tick("A", "13:00"), tick("B")],
        bars=[bar("B")],
    )
    assert row[:9] == ("A", day(0), make_timestamp("13:00"), 5, 9, 4, 6, None, 6)


def test_basket_flow(run):
    quotes = [quote("A"), quote("B", no_buy_r=90.0, no_sell_r=0.0), quote("C")]
    lists = make_ticker_list_rows(
        excluded="C", large=["A", " A", "B", "C"], watch_1="B", watch_2="CZ"
    )
    assert run("basket_flow", quotes=quotes, lists=lists) == [
        ("large", make_timestamp("10:00"), 2, 20 / 15, 20, 15, 600),
        ("watch_1", make_timestamp("10:00"), 1, None, 10, None, 300),
    ]


def test_large_retail_orders(run):
    second_quote = quote(
        "A",
        "11:00:00",
        vol_buy_r=1.1e6,
        no_buy_r=32.0,
        vol_sell_r=699_999.0,
        no_sell_r=41.0,
    )
    large_buy_fields = {"vol_buy_r": 9e9, "no_buy_r": 33.0}
    later_quotes = [
        quote("A", "12:00:00", no_buy_r=None),
        quote("A", "13:00:00", **large_buy_fields),
    ]
    assert run(
        "large_retail_orders", quotes=[quote(), second_quote, *later_quotes]
    ) == [
        ("A", make_timestamp("11:00"), "buy", make_timestamp("10:00"), 200_000, 2, 100)
    ]


def test_market_breadth(run):
    bars = make_daily_bars(
        "A",
        close_percent=[1, -1],
        last=[105, 95],
        i_buy_pow=[1.5, 1.25],
        i_entered_money=[7, None],
    )
    bars += make_daily_bars(
        "B", close_percent=[2, 0], last=[None, 100], i_buy_pow=[None, 2]
    )
    assert run(
        "market_breadth",
        bars=[*bars, bar("X")],
        lists=make_ticker_list_rows(excluded="X"),
    ) == [
        (day(0), 2, 2, 0, 1, 0, 1, 7, 2),
        (day(1), 2, 0, 1, 0, 1, 1, None, 1),
    ]


def test_top_money_flow(run):
    flow_by_ticker = {f"T{i:02d}": 4 for i in range(25)} | {
        "A": -1,
        "B": -3,
        "C": 0,
        "D": None,
    }
    bars = [
        bar(ticker, i_entered_money=flow) for ticker, flow in flow_by_ticker.items()
    ]
    assert run("top_money_flow", bars=bars) == [
        *((day(0), "in", i + 1, f"T{i:02d}", 4, 0.04) for i in range(20)),
        (day(0), "out", 1, "B", -3, 0.75),
        (day(0), "out", 2, "A", -1, 0.25),
    ]


def test_persistence_count(run):
    failing_overrides = [
        {"i_buy_per_capita": 15},
        {"i_sell_per_capita": 5},
        {"low": 105},
        {"i_buy_pow": None},
    ]
    bars = [
        bar("A", 0),
        bar("A", 9, i_buy_pow=1.0),
        *(bar("A", n, **overrides) for n, overrides in enumerate(failing_overrides, 1)),
    ]
    assert run(
        "persistence_count", bars=bars + make_daily_bars("B", low=[104] * 4)
    ) == [
        ("A", day(9), 5, 1, False),
        ("B", day(3), 4, 4, True),
    ]


def test_daily_signals(run):
    bars = make_daily_bars(
        "A",
        i_buy_pow=[2, 2, 2, 1, 1.5, 1.5, 2],
        last=[103, 103, 103, 103, 103, 105, 103],
        i_sell_per_capita=[6, 6, 6, 11, 11, 11, 10],
    )
    assert run("daily_signals", bars=bars) == [
        (day(3), "non_queue", "A", 1, 4, True),
        (day(4), "non_queue", "A", 1.5, 5, False),
        (day(4), "strong_non_queue", "A", 1.5, 5, True),
        (day(5), "queue", "A", 1.5, 5, True),
    ]


def test_watchlist_summary(run):
    bars = make_daily_bars("B", i_entered_money=[9, 9, 9, 5]) + make_daily_bars(
        "A", i_entered_money=[7, None]
    )
    assert run(
        "watchlist_summary",
        bars=bars,
        lists=make_ticker_list_rows(one=["A", "B", "B ", "Z"], two="Z", none=" "),
    ) == [
        ("one", 3, 2, 1, 5, "A", 2),
        ("two", 1, 0, 0, None, None, None),
    ]


def test_watchlist_gaps(run):
    bars = [bar(ticker, n) for ticker in "AB" for n in (0, 1, 3)]
    ticks = [tick("A", day_number=n, i_buy_pow=1.0) for n in (0, 2, 3)]
    ticks += [tick("A", day_number=1, i_buy_per_capita=5)]
    assert run(
        "watchlist_gaps",
        bars=bars,
        ticks=ticks,
        lists=make_ticker_list_rows(selected="A"),
    ) == [
        ("A", "power", day(1), "1403-02-13"),
        ("A", "power", day(2), "1403-02-14"),
        ("A", "price", day(2), "1403-02-14"),
    ]


def test_buy_sell_panel(run):
    ticks = [tick("A", day_number=n) for n in range(3, 61)]
    ticks += [tick("A", day_number=n, i_sell_per_capita=7) for n in (0, 2)]
    ticks += [
        tick("A", f"1{n}:00", 1, i_buy_per_capita=value)
        for n, value in enumerate([2, 5, 1, 3])
    ]
    assert run(
        "buy_sell_panel", ticks=ticks, bars=[bar("A", n) for n in (0, 1, 3)]
    ) == [("A", day(1), 2, 5, 1, 3, None, None, None, None, 1000)]


def test_session_candles(run):
    ticks = [
        tick("A", f"10:0{n}", last_price=price)
        for n, price in enumerate([None, 2, 5, 1, 3, None])
    ]
    null_metrics = (
        "i_buy_per_capita",
        "i_buy_pow",
        "i_entered_money",
        "i_sell_per_capita",
    )
    assert run("session_candles", ticks=ticks[::-1]) == [
        *(("A", day(0), metric, None, None, None, None, 0) for metric in null_metrics),
        ("A", day(0), "last_price", 2, 5, 1, 3, 4),
    ]


def test_period_candles(run):
    wednesday = bar("A", 0, open=None, high=120, i_buy_pow=1.0)
    saturday = bar("A", 3, last=101, i_entered_money=5)
    sunday = bar("A", 4, last=None, low=90)
    assert run("period_candles", bars=[wednesday, saturday, sunday]) == [
        (
            "A",
            "month",
            datetime.date(2024, 4, 20),
            "1403-02-01",
            3,
            100,
            120,
            90,
            101,
            3000,
            5,
            5 / 3,
        ),
        ("A", "week", day(-4), "1403-02-08", 1, None, 120, 99, 103, 1000, None, 1),
        ("A", "week", day(3), "1403-02-15", 2, 100, 104, 90, 101, 2000, 5, 2),
    ]


def test_group_flow_candles(run):
    rows = [
        ("market", make_timestamp("09:00"), 1.0, 8),
        ("market", make_timestamp("10:00"), 2.0, None),
        ("large", make_timestamp("09:00"), 3.0, 1),
        ("large", make_timestamp("10:00"), None, 2),
        ("large", make_timestamp("09:00", 1), 4.0, None),
    ]
    groups = [
        dict(zip(("basket", "ts", "i_buy_pow", "i_entered_money"), row)) for row in rows
    ]
    assert run("group_flow_candles", groups=groups) == [
        ("large", day(0), 3, 3, 3, 3, 2, 1.5),
        ("large", day(1), 4, 4, 4, 4, None, None),
        ("market", day(0), 1, 2, 1, 2, 8, 1),
    ]


def test_intraday_bars(run):
    ticks = [
        tick("A", "09:00:00", last_price=7, volume=10, i_buy_pow=2.0),
        tick("A", "09:29:59", last_price=5),
        tick("A", "09:30:00"),
        tick("A", "11:10:00", volume=8),
    ]
    assert run("intraday_bars", ticks=ticks) == [
        ("A", make_timestamp("09:00"), 2, 7, 7, 5, 5, 2, 10, 10),
        ("A", make_timestamp("09:30"), 1, *[None] * 7),
        ("A", make_timestamp("11:00"), 1, *[None] * 5, 8, -2),
    ]


def test_time_of_day_profile(run):
    power_volume_pairs = [(1.0, 200), (4.0, 1200), (None, 9)]
    ticks = [
        tick("A", "09:29", n, i_buy_pow=pair[0], volume=pair[1])
        for n, pair in enumerate(power_volume_pairs)
    ]
    ticks += [tick("A", "09:00", 2, i_buy_pow=99.0), tick("A", "09:30")]
    assert run(
        "time_of_day_profile",
        ticks=ticks,
        bars=make_daily_bars("A", volume=[1000, 1000, 0]),
    ) == [
        ("A", "09:00", 3, 2.5, 0.7),
        ("A", "09:30", 1, None, None),
    ]


@pytest.mark.parametrize("minute", [5, 29])
def test_volume_pace_is_one_when_volume_matches_historical_profile(run, minute):
    ticks = [
        tick(ticker, f"09:{n:02d}", day_number, volume=10 * n)
        for ticker in "AB"
        for day_number in (0, 1)
        for n in range(30)
    ]
    snapshot_time = f"09:{minute:02d}:00"
    quotes = [
        quote(ticker, snapshot_time, 2, volume=pace * 10.0 * minute)
        for ticker, pace in zip("ABC", (1, 3, 1))
    ]
    bars = [bar(ticker, day_number) for ticker in "AB" for day_number in (0, 1)] + [
        bar("A", 2, volume=9)
    ]
    assert run("volume_pace", quotes=quotes, ticks=ticks, bars=bars) == [
        ("A", make_timestamp(snapshot_time, 2), 10 * minute, 1000, minute / 100, 1),
        ("B", make_timestamp(snapshot_time, 2), 30 * minute, 1000, minute / 100, 3),
        ("C", make_timestamp(snapshot_time, 2), 10 * minute, None, None, None),
    ]


def test_flow_anomalies(run):
    per_capita_values = [9] * 9 + [11] * 8 + [-50, 19, 20]
    ticks = [
        tick(
            "A",
            f"10:{n:02d}",
            i_buy_per_capita=value,
            i_sell_per_capita=value if n else None,
        )
        for n, value in enumerate(per_capita_values)
    ]
    assert run("flow_anomalies", ticks=ticks) == [
        ("A", make_timestamp("10:19"), "buy", 20, 10, 1, 10)
    ]


def test_volume_spikes(run):
    bars = make_daily_bars(
        "A", volume=[2, 3, None, 9], i_buy_pow=[1] * 4
    ) + make_daily_bars("B", volume=[2, 3, 8])
    bars += make_daily_bars("C", volume=[0, 2, 4, 60], i_buy_pow=[2, 2, 0.5, None])
    assert run("volume_spikes", bars=bars) == [
        ("A", day(3), 9, 3, 3, "buyers"),
        ("C", day(2), 4, 1, 4, "sellers"),
        ("C", day(3), 60, 2, 30, None),
    ]


def test_cumulative_money_flow(run):
    rows = run(
        "cumulative_money_flow",
        bars=make_daily_bars("A", i_entered_money=[10, None, -4] + [1] * 40),
    )
    assert [rows[i][2:] for i in (1, 2, 5, 42)] == [
        (10, 10, 10, 0),
        (6, 6, 6, 4),
        (-1, 9, 9, 1),
        (5, 36, 46, 0),
    ]


def test_buying_streaks(run):
    bars = make_daily_bars(
        "A", i_buy_pow=[2, 2, 2, None, 1, 1, 1], close=[0] * 4 + [100] * 3
    )
    bars += [bar("A", 20, close=150, i_entered_money=3)]
    bars += make_daily_bars("B", low=[99] * 4 + [105], close=[0] * 5)
    assert run("buying_streaks", bars=bars) == [
        ("A", day(4), day(20), 4, 3, 1.5, True),
        ("B", day(0), day(3), 4, None, None, False),
    ]


def test_date_spine(run):
    bars = [bar("A", 18, close=None), bar("A", 19, close=7), bar("A", 21, close=None)]
    assert run("date_spine", bars=bars) == [
        ("A", day(18), 1403, 2, 30, True, None, None),
        ("A", day(19), 1403, 2, 31, True, 7, day(19)),
        ("A", day(20), 1403, 3, 1, False, 7, day(19)),
        ("A", day(21), 1403, 3, 2, True, 7, day(19)),
    ]


def test_screen_backtest(run):
    signal_bars = make_daily_bars(
        "A", close=[100, 100, 100, 100, 120, 108], last=[105] * 6
    )
    flat_bars = make_daily_bars("B", i_buy_pow=[0.5] * 6)
    assert run("screen_backtest", bars=signal_bars + flat_bars) == [
        ("queue", 1, 2, 1, 0.05, 0.05, 0.025)
    ]


def test_threshold_sweep(run):
    rows = run("threshold_sweep", bars=make_daily_bars("A", close=[100] * 7 + [110]))
    assert len(rows) == 120
    assert (2, 20, 3, False, 6, 1, 0.1) in rows
    assert (1, 10, 5, False, 4, 0, None) in rows
    assert all(
        (*params, 0, 0, None) in rows
        for params in [(3, 10, 3, False), (1, 30, 3, False), (1, 10, 3, True)]
    )


def test_queue_follow_through(run):
    bars = make_daily_bars(
        "A", last=[105, 105, 100], open=[100, 104, 110], close=[100, 110, 99]
    )
    bars += make_daily_bars(
        "B",
        last=[95, 95],
        low=[95, 90],
        high=[95, 95],
        i_buy_pow=[1, 1],
        close=[125, 100],
    )
    assert run("queue_follow_through", bars=bars) == [
        ("buy", False, True, 2, 1, 0.02, 0),
        ("sell", True, False, 1, 1, -0.2, -0.2),
    ]


def test_power_decile_returns(run):
    bars = [
        bar("A", close=100),
        bar("B", close=0),
        bar("C", i_buy_pow=1.0),
        bar("D", i_buy_pow=None),
    ]
    bars += [bar(ticker, 9, close=125, i_buy_pow=None) for ticker in "AB"]
    assert run("power_decile_returns", bars=bars) == [
        (day(0), 1, 1, 1, 1, 0, None),
        (day(0), 4, 1, 2, 2, 1, 0.25),
        (day(0), 7, 1, 2, 2, 0, None),
    ]


def test_flow_return_regression(run):
    alternating_values = {
        "i_buy_pow": [4, 1] * 10 + [4],
        "close": [100, 200] * 10 + [100],
    }
    bars = (
        make_daily_bars("A", **alternating_values)
        + make_daily_bars("few", **alternating_values)[1:]
        + make_daily_bars("flat", i_buy_pow=[4, 1] * 11)
    )
    assert run(
        "flow_return_regression",
        bars=bars + make_daily_bars("same", close=alternating_values["close"]),
    ) == [
        ("A", 20, 1.5 / math.log(4), -0.5, 1),
        ("flat", 21, 0, 0, None),
    ]


def test_explain_screen(run):
    below_price_limit = {"close": 10_400.0}
    quotes = [
        quote("A", **below_price_limit),
        quote("B", no_buy_r=45.0),
        quote("C", low=None, no_sell_r=0.0, **below_price_limit),
    ]
    bars = [
        bar(ticker, -age, i_buy_per_capita=13) for ticker in "AB" for age in range(5)
    ]
    bars += [bar("A", -30), bar("B", 1)]
    assert run("explain_screen", quotes=quotes, bars=bars) == [
        ("A", 2, 30, 15, 6, None, True),
        ("B", 4 / 3, 20, 15, 5, "buy,limit,history", False),
        ("C", None, 30, None, 0, "power,sell,locked,history", False),
    ]


def test_watchlist_performance(run):
    bars = make_daily_bars("A", close_percent=[10, None, -10]) + make_daily_bars(
        "B", close_percent=[-30, 50, -100]
    )
    lists = make_ticker_list_rows(mine=["A", "A ", "X"], sunk="B", excluded="X")
    assert run(
        "watchlist_performance",
        bars=bars + make_daily_bars("X", close_percent=[9]),
        lists=lists,
    ) == [
        ("mine", day(0), 1, 110, 110, 90),
        ("mine", day(2), 1, 99, 110, 81),
        ("sunk", day(0), 1, 70, 100, 90),
        ("sunk", day(1), 1, 105, 105, 135),
    ]


def test_read_daily_bars(run):
    input_tables = {
        "bars": [bar(ticker, day_number) for ticker in "AaBC" for day_number in (0, 1)],
        "lists": make_ticker_list_rows(mine="AB"),
    }
    filtered_rows = run(
        "read_daily_bars",
        tickers=[" A", "", "Z"],
        list_name="mine",
        start=day(1),
        **input_tables,
    )
    assert [row[:2] for row in filtered_rows] == [("A", day(1)), ("B", day(1))]
    assert len(run("read_daily_bars", **input_tables)) == 8
