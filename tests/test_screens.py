import math

from retailtide.operators import screens
from retailtide.operators.cleaning import clean_snapshots
from retailtide.plans.screens.queries import end_of_day_run, queue_screen
from retailtide.schemas import CURRENT_MARKET, DAILY_HISTORY, MARKET_SNAPSHOTS
from tests.building import make_timestamp, bar, day, make_df, quote, values, write_table


def make_candidates_df(spark, *quotes):
    return screens.get_screen_candidates(
        clean_snapshots(make_df(spark, MARKET_SNAPSHOTS, quotes))
    )


def make_history_bars(ticker, hit_pattern, latest_day=0):
    """Build daily bars backwards from `latest_day`, with a hit for each 1 and a miss for each 0."""
    return [
        bar(ticker, latest_day - offset, i_buy_pow=float(hit))
        for offset, hit in enumerate(hit_pattern)
    ]


def test_candidates_are_filtered_by_live_screen_criteria(spark):
    candidates_df = make_candidates_df(
        spark,
        quote("at limit"),
        quote("exactly 1.5", no_buy_r=40.0),
        quote("locked all day", low=10_500.0),
        quote("off limit", close=10_400.0),
        quote("weak off limit", close=10_400.0, no_buy_r=50.0),
        quote("exactly 15", close=10_400.0, no_buy_r=60.0),
        quote("no last price", close=None),
        quote("not a number", no_sell_r=math.nan),
    )
    assert values(candidates_df, "screen", "ticker") == [
        ("non_queue", "off limit"),
        ("non_queue", "weak off limit"),
        ("queue", "at limit"),
        ("queue", "exactly 1.5"),
        ("strong_non_queue", "off limit"),
    ]


def test_confirmation_requires_four_hits_in_latest_five_bars(either_session):
    bars = [
        *make_history_bars("four of five", "11110"),
        *make_history_bars("old fourth hit", "111001"),
        *make_history_bars("only four bars", "1111"),
        *make_history_bars("long halted", "1", -1),
        *make_history_bars("long halted", "1111", -400),
        *make_history_bars("later bars", "11111", 2),
    ]
    tickers = {row["ticker"] for row in bars} | {"no history"}
    confirmed_df = screens.confirm_candidates(
        make_candidates_df(either_session, *map(quote, tickers)),
        make_df(either_session, DAILY_HISTORY, bars),
    )
    assert values(confirmed_df, "ticker", "hits") == [
        ("four of five", 4),
        ("long halted", 5),
        ("only four bars", 4),
    ]


def test_ranks_by_ascending_power_and_breaks_ties_by_ticker(spark):
    ranked_df = screens.rank_by_power(
        make_candidates_df(spark, quote("A", no_buy_r=20.0), quote("C"), quote("B"))
    )
    assert values(ranked_df, "position", "ticker") == [(1, "B"), (2, "C"), (3, "A")]


def test_replay_excludes_same_day_bar(spark):
    quotes_df = clean_snapshots(
        make_df(spark, MARKET_SNAPSHOTS, [quote(day_number=n) for n in (0, 1, 9)])
    )
    replayed_df = screens.replay_screens(
        quotes_df, make_df(spark, DAILY_HISTORY, make_history_bars("A", "1111"))
    )
    assert values(replayed_df, "ts", "hits") == [
        (make_timestamp("10:00", 1), 4),
        (make_timestamp("10:00", 9), 4),
    ]


def test_screen_also_writes_current_market_and_candidates(spark, store, tmp_path):
    write_table(
        tmp_path, MARKET_SNAPSHOTS, [quote("A"), quote("B"), quote("C", "11:00:00")]
    )
    data_dir = write_table(tmp_path, DAILY_HISTORY, make_history_bars("B", "1111"))
    assert queue_screen(spark, data_dir, store=store.root).isEmpty()
    as_of_df = queue_screen(
        spark, data_dir, store=store.root, as_of=make_timestamp("10:30")
    )
    assert values(as_of_df, "ticker", "position") == [("B", 1)]
    assert values(store.read("queue_candidates"), "ticker", "position") == [
        ("A", 1),
        ("B", 2),
    ]
    assert values(store.read(CURRENT_MARKET), "ticker") == ["C"]


def test_end_of_day_run_evaluates_new_bar_using_stored_values(spark, store, tmp_path):
    just_above_15 = {"no_buy_r": 900 / 15.4, "close": 10_400.0}
    write_table(tmp_path, MARKET_SNAPSHOTS, [quote("A"), quote("B", **just_above_15)])
    data_dir = write_table(
        tmp_path,
        DAILY_HISTORY,
        make_history_bars("A", "111", -1) + make_history_bars("B", "111", -1),
    )
    for _ in range(2):
        confirmed_df = end_of_day_run(spark, data_dir, store=store.root)
        assert values(confirmed_df, "screen", "ticker", "hits") == [("queue", "A", 4)]
    assert values(store.read("end_of_day_candidates"), "ticker") == ["A", "B"]
    assert values(store.read(DAILY_HISTORY), "date").count(day(0)) == 2
