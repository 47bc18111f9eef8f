import datetime

import pytest

from retailtide.operators import loads
from retailtide.operators.histories import describe_snapshots
from retailtide.operators.keys import DuplicateKeyError
from retailtide.plans.ingest import queries as ingest
from retailtide.schemas import (
    BAR_EXPORTS,
    BASKET_HISTORY,
    CURRENT_MARKET,
    DAILY_HISTORY,
    FEED_FILES,
    LEGACY_TICKS,
    MARKET_SNAPSHOTS,
    REJECTED_EXPORTS,
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    TICK_HISTORY,
    TICKER_LISTS,
)
from retailtide.sources.store import Store
from tests.building import (
    BLOCK_TRADE,
    make_timestamp,
    bar,
    day,
    make_download_time,
    make_df,
    quote,
    tick,
    values,
    write_table,
)

LISTS = [
    {"list_name": "large", "ticker": "A"},
    {"list_name": "excluded", "ticker": "B"},
]
FEED_ROWS = [quote("A"), quote("B"), quote("B", "11:00:00"), quote(None), quote(None)]


def run_intraday_load(store, rows, **options):
    raw_df = make_df(store.spark, MARKET_SNAPSHOTS, rows)
    lists_df = make_df(store.spark, TICKER_LISTS, LISTS)
    with store.load() as load:
        return loads.load_intraday(load, raw_df, lists_df, **options)


def run_daily_load(store, rows):
    with store.load() as load:
        return loads.load_daily(load, make_df(store.spark, MARKET_SNAPSHOTS, rows))


def make_exported_bar(ticker, day_number, export_day, **overrides):
    defaults = {
        "jalali_date": make_download_time("", day_number).strip(),
        "exported_at": datetime.datetime(2024, 6, export_day),
    }
    return bar(ticker, **defaults | overrides)


def test_intraday_load_populates_all_tables_and_is_idempotent(store):
    assert run_intraday_load(store, FEED_ROWS).count() == 3
    assert run_intraday_load(store, FEED_ROWS).count() == 0
    assert store.read(TICK_HISTORY).count() == 3
    assert values(store.read(BASKET_HISTORY), "basket", "ts") == [
        ("large", make_timestamp("10:00")),
        ("market", make_timestamp("10:00")),
    ]
    assert values(store.read(CURRENT_MARKET), "ticker", "ts") == [
        ("B", make_timestamp("11:00"))
    ]
    assert (
        values(store.read(REJECTED_SNAPSHOTS), "reason", "eps")
        == [("bad_ticker", 100)] * 2
    )
    with pytest.raises(DuplicateKeyError):
        run_intraday_load(store, FEED_ROWS, on_duplicate="error")


def test_failed_basket_write_commits_no_ticks_and_can_be_retried(store, monkeypatch):
    def raise_os_error(*_):
        raise OSError

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loads, "append_basket_flow", raise_os_error)
        run_intraday_load(store, FEED_ROWS)
    assert describe_snapshots(store.version()).isEmpty()
    run_intraday_load(store, FEED_ROWS)
    summary_df = describe_snapshots(store.version())
    assert values(summary_df, "ts", "ticks", "group_rows", "large_power") == [
        (make_timestamp("10:00"), 2, 2, 2.0),
        (make_timestamp("11:00"), 1, 0, None),
    ]


def test_daily_load_skips_tickers_missing_from_last_snapshot(store):
    feed_rows = [
        quote("A"),
        quote("B"),
        quote("A", "12:30:00", trade_type=BLOCK_TRADE),
        quote("B", "12:30:00", close=10_100.5, final=10_050.0),
    ]
    assert values(run_daily_load(store, feed_rows), "ticker", "last", "close") == [
        ("B", 10_100, 10_050)
    ]
    assert run_daily_load(store, feed_rows).isEmpty()


def test_incremental_daily_load_matches_batch_load(spark, store, tmp_path):
    feed_rows = [
        quote(day_number=day_number, volume=volume)
        for day_number, volume in enumerate([10.0, 11.0, 30.0])
    ]
    for row in feed_rows:
        run_daily_load(store, [row])
    batch_df = run_daily_load(Store(spark, str(tmp_path / "at_once")), feed_rows)
    assert values(store.read(DAILY_HISTORY), *batch_df.columns) == values(
        batch_df, *batch_df.columns
    )
    assert values(batch_df, "average_volume") == [None, 10, 11]


def test_conflicting_snapshot_is_rejected_atomically_without_blocking_others(
    spark, store
):
    with store.load() as load:
        load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick("A")]))
        incoming_df = make_df(
            spark, TICK_HISTORY, [tick("A"), tick("B"), tick("B", "11:00")]
        )
        status_df = loads.load_snapshots_atomically(load, incoming_df)
    assert values(status_df, "incoming", "clashes", "status") == [
        (1, 0, "appended"),
        (2, 1, "refused"),
    ]
    assert values(store.read(TICK_HISTORY), "ticker", "ts") == [
        ("A", make_timestamp("10:00")),
        ("B", make_timestamp("11:00")),
    ]
    assert values(store.read("tick_clashes"), "ticker", "ts") == [
        ("A", make_timestamp("10:00"))
    ]


def test_malformed_and_invalid_lines_are_quarantined_once_with_file_id(
    spark, store, tmp_path
):
    # Synthetic CSV file with a blank ticker and a truncated line.
    body = f"Ticker,Download\nA,{make_download_time('10:00:00')}\n ,{make_download_time('10:00:00')}\nB"
    data_dir = write_table(
        tmp_path, FEED_FILES, [{"file_id": 7, "format": "csv", "body": body}]
    )
    inserted_counts = [
        ingest.ingest_feed_files(spark, data_dir, store=store.root).count()
        for _ in range(2)
    ]
    assert inserted_counts == [1, 0]
    assert values(
        store.read(REJECTED_LINES), "file_id", "line_no", "reason", "unparsed"
    ) == [
        (7, 3, "bad_ticker", None),
        (7, 4, "malformed", "B"),
    ]


@pytest.fixture
def exported(tmp_path):
    exports = [
        make_exported_bar("A", 0, 1, volume=1),
        make_exported_bar(" A", 1, 1, volume=20),
        make_exported_bar("A", 1, 2, volume=None),
        make_exported_bar("A", 3, 1, volume=40),
        make_exported_bar("A", 3, 2, volume=41),
        make_exported_bar("A", 3, 2, volume=42),
        make_exported_bar("A", 4, 1, jalali_date="1402-12-30"),
    ]
    write_table(tmp_path, BAR_EXPORTS, exports)
    return write_table(
        tmp_path, DAILY_HISTORY, [bar("A", 0, volume=10), bar("A", 2, volume=30)]
    )


def test_backfill_uses_earliest_exports_and_preserves_existing_bars(
    spark, store, exported
):
    inserted_counts = [
        ingest.backfill_daily_bars(spark, exported, store=store.root).count()
        for _ in range(2)
    ]
    assert inserted_counts == [2, 0]
    assert values(store.read(DAILY_HISTORY), "volume", "average_volume") == [
        (10, None),
        (20, 10),
        (30, None),
        (40, 20),
    ]
    assert values(store.read(REJECTED_EXPORTS), "reason") == ["bad_date"]


def test_upsert_uses_latest_exports_without_falling_back_to_older_ones(
    spark, store, exported
):
    first_run_df = ingest.upsert_daily_bars(spark, exported, store=store.root)
    assert values(first_run_df, "date", "volume", "action") == [
        (day(0), 1, "updated"),
        (day(1), None, "inserted"),
        (day(2), 30, "unchanged"),
    ]
    rerun_df = ingest.upsert_daily_bars(spark, exported, store=store.root)
    assert values(rerun_df, *rerun_df.columns) == values(
        first_run_df, *first_run_df.columns
    )
    assert (
        values(store.read(REJECTED_EXPORTS), "reason")
        == ["bad_date"] + ["conflict"] * 3
    )


def test_schema_evolution_is_idempotent_and_keeps_first_stored_row(
    spark, store, tmp_path
):
    write_table(tmp_path, LEGACY_TICKS, [tick("A", last_price=1)])
    ticks = [tick("A", last_price=2, volume=5), tick("B", last_price=3, volume=6)]
    data_dir = write_table(tmp_path, TICK_HISTORY, ticks)
    for _ in range(2):
        history_df = ingest.evolve_tick_schema(spark, data_dir, store=store.root)
        assert values(history_df, "ticker", "last_price", "volume") == [
            ("A", 1, None),
            ("B", 3, 6),
        ]
