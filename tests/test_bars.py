import pandas as pd
import pytest

from retailtide.operators import bars
from retailtide.schemas import DAILY_HISTORY
from tests.building import bar, day, make_df, values


def make_daily_history_df(spark, column, column_values):
    return make_df(
        spark,
        DAILY_HISTORY,
        [bar("A", n, **{column: value}) for n, value in enumerate(column_values)],
    )


@pytest.mark.parametrize(
    ("volumes", "last_averages"),
    [
        ([10, 11, 30], [None, 10, 11]),
        ([-10, -11, 30], [None, -10, -11]),
        (range(10, 441, 10), [215, 225]),
        ([7, *[None] * 43], [7, None]),
        ([2**63 - 1, 2**63 - 2, 0], [2**63 - 1, 2**63 - 1]),
    ],
)
def test_trailing_average_volume_is_exact_and_excludes_current_bar(
    spark, volumes, last_averages
):
    rows = values(
        bars.average_volume(make_daily_history_df(spark, "volume", volumes)),
        "date",
        "average_volume",
    )
    assert [average for _, average in rows[-len(last_averages) :]] == last_averages


def test_lookback_is_extended_only_for_tickers_with_sparse_history(strained):
    history = [bar("busy", n) for n in range(-300, 5)] + [
        bar("halted", n) for n in (-300, -299, -1)
    ]
    targets_df = make_df(strained, DAILY_HISTORY, [bar("busy"), bar("halted")])
    lookback_rows = values(
        bars.filter_to_lookback(
            make_df(strained, DAILY_HISTORY, history), targets_df, 2
        ),
        "ticker",
        "date",
    )
    assert [date for ticker, date in lookback_rows if ticker == "halted"] == [
        day(-300),
        day(-299),
        day(-1),
    ]
    assert [date for ticker, date in lookback_rows if ticker == "busy"] == [
        day(n) for n in range(-11, 1)
    ]


def test_power_ema_matches_pandas_over_long_history(spark):
    powers = [float(i * 7 % 11) for i in range(1500)]
    ema_rows = values(
        bars.smoothed_power(make_daily_history_df(spark, "i_buy_pow", powers)),
        "date",
        "slow",
    )
    expected = pd.Series(powers).ewm(span=42, adjust=False).mean()
    assert [slow_ema for _, slow_ema in ema_rows] == pytest.approx(
        list(expected), rel=1e-12
    )
