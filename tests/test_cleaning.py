import math

import pytest

from retailtide.functions.indicators import build_indicator_columns
from retailtide.operators import cleaning
from retailtide.operators.group_flow import compute_market_flow
from retailtide.operators.rows import with_indicators
from retailtide.schemas import MARKET_SNAPSHOTS, TICKER_LISTS
from tests.building import BLOCK_TRADE, FUND, make_timestamp, make_df, quote, values


def make_snapshots_df(spark, *rows):
    return make_df(spark, MARKET_SNAPSHOTS, rows)


def make_cleaned_snapshots_df(spark, *rows):
    return cleaning.clean_snapshots(make_snapshots_df(spark, *rows))


def test_normalizes_feed_column_names(spark):
    raw_df = spark.range(1).selectExpr(
        "id AS `Trade Type`", "id AS `Close(%)`", "id AS Vol_Buy_R"
    )
    assert cleaning.normalize_columns(raw_df).columns == [
        "trade_type",
        "close_percent",
        "vol_buy_r",
    ]


def test_indicators_are_null_on_zero_divisor_or_missing_input(spark):
    quotes_df = make_cleaned_snapshots_df(
        spark, quote("A"), quote("B", no_sell_r=0.0), quote("C", final=math.nan)
    )
    assert values(with_indicators(quotes_df), "ticker", *build_indicator_columns()) == [
        ("A", 2, 30, 15, 300, 0.9, 0.6),
        ("B", None, 30, None, 300, 0.9, 0.6),
        ("C", 2, None, None, None, 0.9, 0.6),
    ]


def test_null_category_does_not_affect_exclusion_filters(spark):
    quotes_df = make_cleaned_snapshots_df(
        spark,
        quote("kept", trade_type=None),
        quote("fund", trade_type=None, market=FUND),
        quote("block", trade_type=BLOCK_TRADE, market=None),
    )
    assert values(quotes_df, "ticker") == ["kept"]


def test_session_hours_include_both_bounds_and_unknown_times(spark):
    times = ["08:59:59", "09:00:00", "9:05:00", "14:00:00", "14:00:01", "--"]
    quotes_df = make_cleaned_snapshots_df(
        spark, *(quote(time, time=time) for time in times)
    )
    assert values(quotes_df.filter("NOT in_session"), "ticker") == [
        "08:59:59",
        "14:00:01",
    ]


def test_applies_custom_market_rules(spark):
    rules = cleaning.MarketRules(excluded_trade_types=(), session_end=9 * 3600)
    quotes_df = cleaning.clean_snapshots(
        make_snapshots_df(spark, quote(trade_type=BLOCK_TRADE)), rules
    )
    assert values(quotes_df, "in_session") == [False]


def test_deduplicates_quotes_and_rejects_all_conflicting_rows(either_session):
    raw_df = make_snapshots_df(
        either_session,
        quote("same", eps=None, name="one"),
        quote(" same\t", eps=math.inf, name="other", final_percent=-0.0),
        quote("same", trade_type=BLOCK_TRADE),
        *[quote("differs")] * 30,
        quote("differs ", eps=None),
        quote("differs", market=FUND),
        *[quote(" ", download=None)] * 20,
        quote("late", download="1403-02-32 10:00:00"),
    )
    reconciled_df = cleaning.reconcile_quotes(cleaning.type_snapshots(raw_df))
    assert values(cleaning.drop_conflicting_quotes(reconciled_df), "ticker") == ["same"]
    rejected_df = cleaning.get_rejected_snapshots(
        raw_df, cleaning.get_conflicting_keys(reconciled_df)
    )
    assert values(rejected_df, "ticker", "reason") == [
        *[(" ", "bad_ticker")] * 20,
        *[("differs", "conflict")] * 30,
        ("differs ", "conflict"),
        ("late", "bad_download"),
    ]


@pytest.mark.parametrize(
    ("as_of", "expected"),
    [
        (None, [None]),
        (make_timestamp("10:00"), ["early"]),
        (make_timestamp("09:59"), []),
    ],
)
def test_latest_snapshot_uses_latest_valid_download_before_filtering(
    spark, as_of, expected
):
    raw_df = make_snapshots_df(
        spark,
        quote("early"),
        quote(None, "11:00:00"),
        quote("invalid", download="2024-05-20 10:00:00"),
    )
    assert values(cleaning.get_latest_snapshot(raw_df, as_of), "ticker") == expected


def test_group_power_is_ratio_of_means_and_exclusions_ignore_whitespace(spark):
    quotes_df = make_cleaned_snapshots_df(
        spark,
        quote("A", no_buy_r=30.0, no_sell_r=60.0),
        quote("B", no_buy_r=90.0, no_sell_r=30.0),
        quote("C", no_buy_r=45.0, no_sell_r=0.0),
        quote(" X"),
    )
    ticker_lists_df = make_df(
        spark, TICKER_LISTS, [{"list_name": "excluded", "ticker": "X\t"}]
    )
    flow_df = compute_market_flow(quotes_df, ticker_lists_df)
    assert values(flow_df, *flow_df.columns) == [
        (make_timestamp("10:00"), 3, pytest.approx(4 / 3), 20, 15, 900)
    ]
