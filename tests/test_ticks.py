import random

import numpy as np
import pytest

from retailtide.operators import distributions, sequences, sessions, skew
from retailtide.schemas import BASKET_HISTORY, DAILY_HISTORY, TICK_HISTORY
from tests.building import make_timestamp, bar, day, make_df, tick, values

# Four bursts of three ticks. The `strained` Spark session splits time slices between bursts.
BUSY_TIMES = [
    f"10:00:0{second}.0{fraction}" for second in (0, 1, 2, 5) for fraction in (1, 2, 3)
]

# Sparse input: one tick per ticker in a half hour, so aggregation cannot reduce the row count.
QUIET_TICKS = [tick(f"quiet {i}", "08:00") for i in range(100)]


def count_shuffles(df, capsys):
    df.explain()
    return capsys.readouterr().out.count("- Exchange ")


def make_busy_session_df(spark, column, column_values):
    return make_df(
        spark,
        TICK_HISTORY,
        [tick("A", t, **{column: v}) for t, v in zip(BUSY_TIMES, column_values)],
    )


def test_intraday_series_uses_latest_session_per_ticker(spark):
    ticks = [tick("A"), tick("B"), tick("B", "09:00:01", 1), tick("B", "09:00:59", 1)]
    series_df = sessions.intraday_series(make_df(spark, TICK_HISTORY, ticks))
    assert values(series_df, "ticker", "minute") == [
        ("A", make_timestamp("10:00")),
        ("B", make_timestamp("09:00", 1)),
        ("B", make_timestamp("09:00", 1)),
    ]


def test_intraday_bars_shuffle_sparse_ticks_once(spark, capsys):
    assert (
        count_shuffles(
            sessions.intraday_bars(make_df(spark, TICK_HISTORY, QUIET_TICKS)), capsys
        )
        == 1
    )


def test_intraday_bars_preaggregate_dense_ticks_before_shuffle(spark, capsys):
    sessions.intraday_bars(make_busy_session_df(spark, "volume", range(12))).explain()
    assert "partial_count" in capsys.readouterr().out.rpartition("- Exchange ")[2]


@pytest.mark.parametrize(
    ("quiet", "copies"), [(QUIET_TICKS, 1), (QUIET_TICKS, 50), ([], 50)]
)
def test_intraday_bars_handle_nulls_and_duplicates_at_any_density(
    either_session, quiet, copies
):
    edge_case_ticks = [
        tick("A", "09:29:59", last_price=5),
        tick("A", "09:00"),
        tick("A", "09:10", last_price=7, volume=10, i_buy_pow=2.0),
        tick("A", "09:30"),
        tick("A", "11:10", volume=8),
        tick("A", "09:00", 1, volume=3),
        tick(None, "09:00", volume=1),
        tick(None, "09:30", volume=-(2**63)),
        {"ticker": "A", "volume": 99},
    ]
    bars_df = sessions.intraday_bars(
        make_df(either_session, TICK_HISTORY, quiet + edge_case_ticks * copies)
    )
    assert values(bars_df, *bars_df.columns) == [
        (None, make_timestamp("09:00"), copies, *[None] * 5, 1, 1),
        (None, make_timestamp("09:30"), copies, *[None] * 5, -(2**63), None),
        ("A", make_timestamp("09:00"), 3 * copies, 7, 7, 5, 5, 2, 10, 10),
        ("A", make_timestamp("09:30"), copies, *[None] * 7),
        ("A", make_timestamp("11:00"), copies, *[None] * 5, 8, -2),
        ("A", make_timestamp("09:00", 1), copies, *[None] * 5, 3, 3),
        *sorted((row["ticker"], row["ts"], 1, *[None] * 7) for row in quiet),
    ]


def test_bar_spanning_midnight_is_assigned_to_its_start_date(spark):
    ticks = [
        tick("A", "12:00", 1, volume=1),
        tick("A", "23:59", 1),
        tick("A", "00:01", 2, volume=3),
    ]
    bars_df = sessions.intraday_bars(
        make_df(spark, TICK_HISTORY, ticks), seconds=7 * 3600
    )
    assert values(bars_df, "ticks", "traded") == [(1, 1), (2, 2)]


def test_intraday_bars_are_empty_without_ticks(spark):
    assert sessions.intraday_bars(make_df(spark, TICK_HISTORY, [])).collect() == []


def test_profile_shuffles_sparse_ticks_once(strained, capsys):
    ticks_df = make_df(strained, TICK_HISTORY, QUIET_TICKS)
    daily_df = make_df(strained, DAILY_HISTORY, [bar()])
    assert count_shuffles(sessions.time_of_day_profile(ticks_df, daily_df), capsys) == 1


def test_profile_preaggregates_skewed_ticker_to_latest_ticks_before_shuffle(
    spark, capsys
):
    ticks_df = make_df(
        spark,
        TICK_HISTORY,
        QUIET_TICKS + [tick("A", f"10:00:{n:02d}") for n in range(60)],
    )
    sessions.time_of_day_profile(
        ticks_df, make_df(spark, DAILY_HISTORY, [bar()])
    ).explain()
    assert "partial_max_by" in capsys.readouterr().out.rpartition("- Exchange ")[2]


def test_profile_partition_count_scales_with_daily_history(spark):
    session = spark.newSession()
    num_bars = 4 * spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.shuffle.partitions", num_bars)
    session.conf.set(skew.ROWS_PER_TASK_SETTING, 1)
    daily_df = make_df(
        session, DAILY_HISTORY, [bar("A", day_number) for day_number in range(num_bars)]
    )
    profile_df = sessions.time_of_day_profile(
        make_df(session, TICK_HISTORY, [tick()]), daily_df
    )
    assert profile_df.rdd.getNumPartitions() >= num_bars


@pytest.mark.parametrize(
    ("quiet", "copies"), [(QUIET_TICKS, 1), (QUIET_TICKS, 50), ([], 50)]
)
def test_profile_handles_nulls_and_duplicates_at_any_density(
    either_session, quiet, copies
):
    edge_case_ticks = [
        tick("A", "09:29", i_buy_pow=1.0, volume=250),
        tick("A", "09:00", i_buy_pow=99.0, volume=99),
        tick("A", "09:10", 1, i_buy_pow=4.0, volume=9),
        tick("A", "09:30", i_buy_pow=99.0, volume=99),
        tick("A", "09:31"),
        tick("B", i_buy_pow=2.0, volume=500),
        tick(None, i_buy_pow=3.0, volume=5),
        {"ticker": "A", "volume": 99},
    ]
    bars = [
        bar("A"),
        bar("A", 1, volume=0),
        bar("A", date=None),
        bar(None),
        bar("no ticks"),
    ]
    bars += [bar("B"), bar("B", volume=2000), bar("B", volume=None)]
    profile_df = sessions.time_of_day_profile(
        make_df(either_session, TICK_HISTORY, quiet + edge_case_ticks * copies),
        make_df(either_session, DAILY_HISTORY, bars),
    )
    assert values(profile_df, *profile_df.columns) == [
        (None, "10:00", 1, 3, None),
        ("A", "09:00", 2, 2.5, 0.25),
        ("A", "09:30", 1, None, None),
        ("B", "10:00", 2, 2, 0.375),
        *sorted((row["ticker"], "08:00", 1, None, None) for row in quiet),
    ]


def test_profile_is_empty_without_ticks(spark):
    ticks_df = make_df(spark, TICK_HISTORY, [])
    daily_df = make_df(spark, DAILY_HISTORY, [bar()])
    assert sessions.time_of_day_profile(ticks_df, daily_df).collect() == []


def test_increments_use_last_non_null_total_across_all_null_slices(either_session):
    cumulative_volumes = [None, 5, 7, None, None, None, None, 6, None, 10, 10, None]
    increments_df = sequences.tick_increments(
        make_busy_session_df(either_session, "volume", cumulative_volumes)
    )
    expected_increments = [None, 5, 2, None, None, None, None, -1, None, 4, 0, None]
    timestamps = [make_timestamp(time) for time in BUSY_TIMES]
    expected_rows = list(zip(timestamps, [None, *timestamps], expected_increments))
    assert values(increments_df, "ts", "previous_ts", "volume_added") == expected_rows


def test_queue_episodes_continue_and_end_across_slice_boundaries(either_session):
    prices = [105, 95, 105, 105, 105, 105, 105, 100, 95, 100, None, 95]
    episodes_df = sequences.find_queue_episodes(
        make_busy_session_df(either_session, "last_price", prices),
        make_df(either_session, DAILY_HISTORY, [bar()]),
    )
    timestamps = [make_timestamp(time) for time in BUSY_TIMES]
    assert values(episodes_df, "start_ts", "end_ts", "side", "ticks", "broken_ts") == [
        (timestamps[0], timestamps[0], "buy", 1, timestamps[1]),
        (timestamps[1], timestamps[1], "sell", 1, timestamps[2]),
        (timestamps[2], timestamps[6], "buy", 5, timestamps[7]),
        (timestamps[8], timestamps[8], "sell", 1, timestamps[9]),
        (timestamps[11], timestamps[11], "sell", 1, None),
    ]


def test_relative_power_forward_fills_market_power_within_same_day(spark):
    market_rows = [
        {"basket": "market", "ts": make_timestamp(time), "i_buy_pow": power}
        for time, power in [("10:00", 2.0), ("10:01", None), ("10:02", 4.0)]
    ]
    ticks = [
        tick("A", time, i_buy_pow=1.0)
        for time in ("09:59", "10:01:59", "10:02", "23:59:59.9")
    ]
    relative_power_df = sequences.relative_power(
        make_df(spark, TICK_HISTORY, [*ticks, tick("A", "00:00", 1)]),
        make_df(spark, BASKET_HISTORY, market_rows),
    )
    ratios = [ratio for _, ratio in values(relative_power_df, "ts", "relative_power")]
    assert ratios == [None, 0.5, 0.25, 0.25, None]


def test_approx_quantiles_are_within_rank_error_tolerance(spark):
    rng = random.Random(0)
    ticks = [
        tick(
            str(n),
            day_number=n % 7 // 5,
            i_buy_pow=rng.lognormvariate(0, 2),
            i_buy_per_capita=n % 4 or None,
        )
        for n in range(30_000)
    ]
    ticks += [
        tick("lonely", day_number=2, i_buy_pow=-1.0),
        tick("silent", day_number=3),
    ]
    estimates = distributions.approx_flow_quantiles(
        make_df(spark, TICK_HISTORY, ticks)
    ).collect()

    assert len(estimates) == 7
    for row in estimates:
        period_ticks = (t for t in ticks if row.period in ("all", str(t["ts"].date())))
        observed = np.float32(
            [t[row.metric] for t in period_ticks if t.get(row.metric) is not None]
        )
        assert row.observations == len(observed)
        for quantile, estimate in {
            0.1: row.p10,
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            assert (observed < estimate).sum() <= (quantile + 0.002) * len(observed) + 1
            assert (observed <= estimate).sum() >= (quantile - 0.002) * len(
                observed
            ) - 1


def test_approx_distinct_ticker_counts_are_within_tolerance(spark):
    strong_metrics = {"i_buy_pow": 1.5, "i_buy_per_capita": 16, "i_sell_per_capita": 11}
    tickers_by_day = {
        0: {""},
        6: set(map(str, range(9000))),
        7: set(map(str, range(6000, 20_000))),
        36: set(),
        70: set(),
    }
    ticks = [
        tick(ticker, day_number=n, **strong_metrics)
        for n, tickers in tickers_by_day.items()
        for ticker in tickers
    ]
    ticks += [
        tick("weak", day_number=n, **strong_metrics | {"i_buy_pow": None})
        for n in tickers_by_day
    ]
    estimates_df = distributions.approx_strong_tickers(
        make_df(spark, TICK_HISTORY, ticks)
    )
    estimates_by_date = {row.date: row for row in estimates_df.collect()}

    assert set(estimates_by_date) == set(map(day, tickers_by_day))
    for day_number in tickers_by_day:
        assert estimates_by_date[day(day_number)].strong_ticks == len(
            tickers_by_day[day_number]
        )
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        tickers
                        for n, tickers in tickers_by_day.items()
                        if 0 <= day_number - n < window_days
                    )
                )
            )
            assert (
                abs(
                    estimates_by_date[day(day_number)][f"tickers_{window_days}d"]
                    - exact_count
                )
                <= 0.03 * exact_count
            )
