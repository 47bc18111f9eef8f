from retailtide.functions.aggregates import OHLC
from retailtide.operators import calendars, candles
from retailtide.schemas import DAILY_HISTORY, TICK_HISTORY
from tests.building import bar, day, make_df, tick, values


def test_open_and_close_are_first_and_last_non_null_values_by_time(spark):
    power_by_time = {
        "12:00": 3.0,
        "10:00": 5.0,
        "12:30": None,
        "09:00": None,
        "11:00": 1.0,
        "09:30": 2.0,
    }
    ticks_df = make_df(
        spark,
        TICK_HISTORY,
        [tick("A", time, i_buy_pow=power) for time, power in power_by_time.items()],
    )
    candles_df = candles.build_indicator_candles(
        ticks_df, make_df(spark, DAILY_HISTORY, [bar()]), "i_buy_pow"
    )
    assert values(candles_df, *OHLC, "volume") == [(2, 5, 1, 3, 1000)]


def test_older_sessions_do_not_replace_dropped_sessions(spark):
    ticks = [tick(day_number=n, i_buy_pow=None if n == 30 else 1.0) for n in range(61)]
    bars = [bar("A", n) for n in range(61) if n != 40]
    candles_df = candles.build_indicator_candles(
        make_df(spark, TICK_HISTORY, ticks),
        make_df(spark, DAILY_HISTORY, bars),
        "i_buy_pow",
    )
    assert values(candles_df, "date") == [
        day(n) for n in range(1, 61) if n not in (30, 40)
    ]


def test_panels_align_by_date(spark):
    ticks_df = make_df(
        spark, TICK_HISTORY, [tick(day_number=n, i_buy_pow=float(n)) for n in (1, 3, 4)]
    )
    daily_df = make_df(spark, DAILY_HISTORY, [bar("A", n) for n in (1, 2, 3)])
    assert values(
        candles.price_power_panel(ticks_df, daily_df), "date", "close", "power_close"
    ) == [
        (day(1), 103, 1),
        (day(2), 103, None),
        (day(3), 103, 3),
    ]


def test_candle_geometry(spark):
    ohlc_values = [
        (10, 15, 8, 12),
        (12, 15, 8, 10),
        (10, 10, 10, 10),
        (None, 15, 8, 12),
    ]
    bars = [
        bar("A", n, **dict(zip(("open", "high", "low", "last"), ohlc)))
        for n, ohlc in enumerate(ohlc_values)
    ]
    geometry_df = candles.with_candle_geometry(
        candles.price_candles(make_df(spark, DAILY_HISTORY, bars))
    )
    assert values(
        geometry_df, "date", "direction", "body", "upper_wick", "lower_wick"
    ) == [
        (day(0), "up", 2, 3, -2),
        (day(1), "down", -2, 3, -2),
        (day(2), "up", 0, 0, 0),
        (day(3), None, None, None, None),
    ]


def test_calendar_gaps_are_within_ticker_date_range_and_have_jalali_dates(spark):
    daily_df = make_df(spark, DAILY_HISTORY, [bar("A", 52), bar("A", 49), bar("B", 0)])
    assert values(calendars.calendar_gaps(daily_df), "ticker", "jalali_date") == [
        ("A", "1403-03-31"),
        ("A", "1403-04-01"),
    ]


def test_non_trading_days_are_not_counted_as_halts(spark):
    bars = [bar("A", 0, close=100), bar("A", 3, close=110), bar("A", 5), bar("B", 1)]
    halts_df = calendars.find_trading_halts(make_df(spark, DAILY_HISTORY, bars))
    assert values(halts_df, *halts_df.columns) == [("A", day(0), day(3), 1, 1.1)]
