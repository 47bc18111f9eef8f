"""Test consecutive jobs that share a persistent store separate from the data directory."""

import json

import pytest

from retailtide.cli import get_jobs
from retailtide.operators.restatements import summarize_bars
from retailtide.schemas import (
    BAR_EXPORTS,
    BAR_SUMMARY,
    CURRENT_MARKET,
    DAILY_HISTORY,
    MARKET_SNAPSHOTS,
    REJECTED_LINES,
    TICK_ARCHIVE,
    TICK_HISTORY,
    TICKER_LISTS,
)
from retailtide.sources.store import Load
from tests.building import (
    make_timestamp,
    bar,
    day,
    make_df,
    quote,
    tick,
    values,
    write_table,
)


@pytest.fixture
def run(spark, store, tmp_path):
    for table in (TICKER_LISTS, TICK_HISTORY, DAILY_HISTORY):
        write_table(tmp_path, table, [])
    return lambda job, **options: get_jobs()[job](
        spark, str(tmp_path), store=store.root, **options
    )


def get_scanned_partition_dates(df):
    return {
        file.split("day=")[1][:10]
        for file in df.inputFiles()
        if "/tick_history/" in file
    }


def test_screens_and_charts_read_ingested_history(run, tmp_path):
    quotes = [quote(day_number=n, close=10_400.0) for n in range(4)]
    write_table(tmp_path, MARKET_SNAPSHOTS, quotes)
    assert run("non_queue_screen").isEmpty()
    run("ingest_intraday")
    run("ingest_daily")
    assert values(run("non_queue_screen"), "ticker", "hits") == [("A", 4)]
    assert values(run("screened_power_panel"), "power_close") == [2] * 4
    assert run("watchlist_report", tickers=["A"]).count() == 16


def test_older_snapshot_overwrites_current_market_only_on_explicit_replace(
    run, store, tmp_path
):
    write_table(tmp_path, MARKET_SNAPSHOTS, [quote("early"), quote("late", "12:00:00")])
    run("ingest_intraday")
    run("queue_screen", as_of=make_timestamp("11:00"))
    assert values(store.read("queue_candidates"), "ticker") == ["early"]
    write_table(tmp_path, MARKET_SNAPSHOTS, [quote("delayed", "09:30:00")])
    run("ingest_intraday")
    run("queue_screen")
    assert values(store.read(CURRENT_MARKET), "ticker") == ["late"]
    assert values(run("replace_current_snapshot"), "ticker") == ["delayed"]


@pytest.mark.parametrize(
    "job",
    [
        "ingest_intraday",
        "ingest_daily",
        "end_of_day_run",
        "strict_tick_append",
        "stream_ticks",
    ],
)
def test_malformed_landing_input_is_quarantined_once(run, store, tmp_path, job):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Simulate corruption with a truncated JSON line and an invalid Parquet file.
    (landing_dir / "a.json").write_text(json.dumps(quote()) + '\n{"ticker": "B", "dow')
    (landing_dir / "b.parquet").write_text("PAR1")
    for _ in range(2):
        run(job, landing=str(landing_dir))
    assert values(store.read(REJECTED_LINES), "line_no", "reason") == [
        (1, "malformed"),
        (2, "malformed"),
    ]


def test_persistent_store_partitions_existing_ticks_by_date(run, store, tmp_path):
    write_table(tmp_path, TICK_HISTORY, [tick(day_number=n) for n in range(3)])
    write_table(
        tmp_path, MARKET_SNAPSHOTS, [quote("A", day_number=2), quote("B", day_number=2)]
    )
    assert values(run("ingest_intraday"), "ticker") == ["B"]
    today_df = store.version().read(TICK_HISTORY, [day(2)])
    assert all(f"day={day(2)}" in file for file in today_df.inputFiles())


def test_prunes_date_partitions_without_dropping_halted_tickers(spark, store, tmp_path):
    ticks = [tick("A", day_number=-days_ago, volume=500) for days_ago in range(1, 46)]
    ticks.append(tick("halted", day_number=-900, volume=250))
    bars = [bar(row["ticker"], date=row["ts"].date()) for row in ticks]
    with store.load() as load:
        load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, ticks))
    write_table(tmp_path / "store", DAILY_HISTORY, bars)
    write_table(
        tmp_path / "store",
        MARKET_SNAPSHOTS,
        [quote(ticker, volume=500.0) for ticker in ("A", "halted")],
    )

    series_df, pace_df = (
        get_jobs()[job](spark, store.root) for job in ("intraday_series", "volume_pace")
    )
    assert values(series_df, "ticker", "ts") == [
        ("A", make_timestamp("10:00", -1)),
        ("halted", make_timestamp("10:00", -900)),
    ]
    assert get_scanned_partition_dates(series_df) == {str(day(-1)), str(day(-900))}
    assert values(pace_df, "ticker", "pace") == [("A", 1), ("halted", 2)]
    assert get_scanned_partition_dates(pace_df) == {
        str(day(-days_ago)) for days_ago in (*range(1, 43), 900)
    }
    assert get_scanned_partition_dates(
        get_jobs()["read_history"](spark, store.root, start=day(-1))
    ) == {str(day(-1))}
    assert get_jobs()["read_history"](spark, store.root).count() == len(ticks)


def test_archiving_recovers_from_interruption_and_is_idempotent(
    run, store, tmp_path, monkeypatch
):
    ticks = [tick("A", day_number=n) for n in range(4)] + [tick("halted")]
    write_table(tmp_path, TICK_HISTORY, ticks)
    assert values(run("archive_old_ticks"), "store") == ["live"] * 5
    with monkeypatch.context() as patch:
        patch.setattr(Load, "publish", lambda load: None)
        assert (
            values(run("archive_old_ticks", keep_sessions=2), "store") == ["live"] * 5
        )
    input_files_per_run = []
    for _ in range(2):
        summary_df = run("archive_old_ticks", keep_sessions=2)
        assert values(summary_df.filter("store = 'live'"), "ticker", "date") == [
            ("A", day(2)),
            ("A", day(3)),
            ("halted", day(0)),
        ]
        assert values(store.read(TICK_ARCHIVE), "ts") == [
            make_timestamp("10:00"),
            make_timestamp("10:00", 1),
        ]
        input_files_per_run.append(set(summary_df.inputFiles()))
    assert input_files_per_run[0] == input_files_per_run[1]


def test_correction_restates_later_bars_and_rerun_returns_same_log(
    run, store, tmp_path
):
    write_table(
        tmp_path, DAILY_HISTORY, [bar(ticker, n) for ticker in "AB" for n in range(4)]
    )
    corrected_bar = bar("A", i_buy_pow=0.5, volume=4000) | {"jalali_date": "1403-02-14"}
    inserted_bar = bar("C") | {"jalali_date": "1403-02-12"}
    write_table(
        tmp_path,
        BAR_EXPORTS,
        [
            row | {"exported_at": make_timestamp("20:00")}
            for row in (corrected_bar, inserted_bar)
        ],
    )
    write_table(tmp_path, MARKET_SNAPSHOTS, [quote("B", day_number=9)])
    for _ in range(2):
        log_df = run("restate_signals")
        assert values(log_df, *log_df.columns) == [
            ("A", day(3), "unchanged", 1000, 2000, "non_queue,strong_non_queue", None),
            ("C", day(0), "inserted", None, None, None, None),
        ]
        recomputed_df = summarize_bars(store.read(DAILY_HISTORY))
        assert values(store.read(BAR_SUMMARY), *recomputed_df.columns) == values(
            recomputed_df, *recomputed_df.columns
        )
        run("ingest_daily")
