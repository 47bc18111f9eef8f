"""Streaming job tests. Each input file is processed by a new run, so every step is a restart."""

import json
import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from retailtide.cli import get_public_functions
from retailtide.operators.skew import ROWS_PER_TASK_SETTING
from retailtide.plans.feed.queries import quarantine_snapshots
from retailtide.schemas import (
    BASKET_HISTORY,
    DAILY_HISTORY,
    FEED_FILES,
    MARKET_SNAPSHOTS,
    REJECTED_LINES,
    REJECTED_SNAPSHOTS,
    TICK_HISTORY,
    TICKER_LISTS,
)
from retailtide.sources.store import Load, Store, Version
from retailtide.statements import StatementRegistry
from retailtide.streaming import feed_jobs, queries, replay, runner, tick_jobs
from tests.building import (
    make_arrow_table,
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
from tests.comparing import assert_same_rows, run_sql
from tests.odd_market import write_empty_market


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a function that lands rows as a file, runs a job on them and returns its table."""
    write_table(tmp_path, TICKER_LISTS, [{"list_name": "large", "ticker": "A"}])
    data_dir = write_table(
        tmp_path, DAILY_HISTORY, [bar("A", -age) for age in range(1, 5)]
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job, *rows):
        file_name = str(len(list(landing_dir.iterdir())))
        if "ts" in rows[0]:
            write_table(landing_dir, TICK_HISTORY, rows, file_name)
        else:
            (landing_dir / f"{file_name}.json").write_text(
                "\n".join(map(json.dumps, rows))
            )
        return job(spark, data_dir, store=store.root, landing=str(landing_dir))

    return write_and_run


def test_conflicting_quote_permanently_deletes_tick(deliver, store):
    job = queries.stream_ticks
    assert values(deliver(job, quote("A"), quote("B")), "ticker") == ["A", "B"]
    after_conflict_df = deliver(
        job, quote("A", time="08:00:00"), quote(" B"), quote("")
    )
    assert values(after_conflict_df, "ticker") == ["B"]
    assert values(deliver(job, quote("A"), quote("A", "09:30:00")), "ticker", "ts") == [
        ("A", make_timestamp("09:30")),
        ("B", make_timestamp("10:00")),
    ]
    assert (
        values(store.read(REJECTED_SNAPSHOTS), "reason")
        == ["bad_ticker"] + ["conflict"] * 3
    )


def test_group_flow_updates_and_deletes_rows_as_partial_snapshots_arrive(deliver):
    job = queries.stream_group_flow
    columns = ("basket", "i_buy_per_capita", "i_entered_money")
    deliver(job, quote("A"))
    assert values(deliver(job, quote("B", no_buy_r=90.0)), *columns) == [
        ("large", 30, 300),
        ("market", 20, 600),
    ]
    assert values(deliver(job, quote("A", eps=1.0)), *columns) == [("market", 10, 300)]


def test_daily_bars_use_latest_snapshot_and_ignore_late_older_snapshot(deliver):
    job = queries.stream_daily_bars
    deliver(job, quote("A"), quote("B"), quote("A", day_number=1))
    deliver(job, quote("B", "12:00:00", eps=7.0), quote(None, "12:00:00", 1))
    bars_df = deliver(job, quote("A", "11:00:00"), quote("C", "12:00:00"))
    assert values(bars_df, "date", "ticker", "eps") == [
        (day(0), "B", 7),
        (day(0), "C", 100),
    ]


def test_alert_extends_its_time_range_and_is_never_retracted(deliver):
    job = queries.stream_screen_alerts
    deliver(job, quote("A", "11:00:00"), quote("no history"))
    alerts_df = deliver(
        job, quote("A", no_buy_r=20.0), quote("A", "11:00:00", no_buy_r=0.0)
    )
    assert values(alerts_df, *alerts_df.columns) == [
        (day(0), "queue", "A", make_timestamp("10:00"), make_timestamp("11:00"), 3.0)
    ]


def test_late_tick_is_counted_but_does_not_overwrite_latest_tick(deliver):
    deliver(queries.stream_latest_ticks, tick("A", "11:00"), tick("B", volume=1))
    latest_df = deliver(queries.stream_latest_ticks, tick("A", "10:00", volume=5))
    assert values(latest_df, "ticker", "ts", "volume", "ticks_seen") == [
        ("A", make_timestamp("11:00"), None, 2),
        ("B", make_timestamp("10:00"), 1, 1),
    ]


def test_flow_windows_deduplicate_to_latest_tick_per_ticker(deliver):
    job = queries.stream_flow_windows
    deliver(
        job,
        tick("A", "10:10", i_entered_money=1),
        tick("B", "10:20", i_entered_money=2),
        tick("A", "10:30"),
    )
    windows_df = deliver(
        job,
        tick("A", "10:29", i_entered_money=10),
        tick("B", "10:00", i_entered_money=99),
    )
    assert values(windows_df, "window_start", "tickers", "i_entered_money") == [
        (make_timestamp("10:00"), 2, 12),
        (make_timestamp("10:30"), 1, None),
    ]


def apply_tick_batches(store, *batches):
    """Run the flow window job on each batch of ticks, excluding ticker X, and return its table."""
    lists_df = make_df(
        store.spark, TICKER_LISTS, [{"list_name": "excluded", "ticker": "X"}]
    )
    job = tick_jobs.flow_window_job(lists_df)
    for batch_id, ticks in enumerate(batches):
        runner.apply_once(
            store, job, job.prepare(make_df(store.spark, TICK_HISTORY, ticks)), batch_id
        )
    return store.read(tick_jobs.FLOW_WINDOWS)


def test_ticks_in_new_windows_are_shuffled_once_into_few_files(
    spark, tmp_path, monkeypatch, capsys
):
    session = spark.newSession()
    original_append = Load.append
    session.conf.set(ROWS_PER_TASK_SETTING, 120)
    store = Store(session, str(tmp_path))

    def explain_and_append(load, table, df, rebalance=True):
        assert not (rebalance and "ticker" in table.columns)
        df.explain()
        return original_append(load, table, df, rebalance)

    monkeypatch.setattr(Load, "append", explain_and_append)
    num_dates, num_tasks = 6, 4
    ticks = [
        tick(f"T{i}", "10:10", day_number)
        for i in range(40)
        for day_number in range(num_dates)
    ]
    assert values(apply_tick_batches(store, ticks), "tickers") == [40] * num_dates
    assert (
        len(re.findall(r"- Exchange .*window_start.*ticker", capsys.readouterr().out))
        == 1
    )
    assert (
        num_dates
        < len(store.read("ticks_seen_for_windows").inputFiles())
        < num_dates + num_tasks
    )


@pytest.mark.parametrize("copies", [2, 200])
def test_flow_windows_handle_null_duplicate_and_late_ticks(
    either_session, tmp_path, copies
):
    sparse_ticks = [tick(f"T{i}", "09:00", i_entered_money=1) for i in range(60)]
    initial_ticks = [
        tick(None, "10:05", i_entered_money=1),
        tick("B", "10:05", i_entered_money=99, i_buy_pow=2.0),
        tick("B", "10:06"),
        tick("X", "12:00", i_entered_money=99),
        {"ticker": "A", "i_entered_money": 99},
        *[tick("A", "10:10", i_entered_money=10, i_buy_pow=1.5)] * copies,
    ]
    late_ticks = [
        initial_ticks[-1],
        tick(None, "10:20", i_entered_money=2),
        tick("A", "09:10"),
        tick("A", "11:00"),
    ]
    windows_df = apply_tick_batches(
        Store(either_session, str(tmp_path)),
        sparse_ticks + initial_ticks,
        [],
        late_ticks,
    )
    assert values(
        windows_df, "window_start", "tickers", "strong_tickers", "i_entered_money"
    ) == [
        (make_timestamp("09:00"), 61, 0, 60),
        (make_timestamp("10:00"), 3, 1, 12),
        (make_timestamp("11:00"), 1, 0, None),
    ]


@pytest.mark.parametrize(
    ("job", "count"),
    [
        (queries.stream_power_candles, "observations"),
        (queries.stream_latest_ticks, "ticks_seen"),
    ],
)
@pytest.mark.parametrize("published", [False, True])
def test_ticks_are_counted_exactly_once_after_crash_before_or_after_publish(
    deliver, monkeypatch, job, count, published
):
    original_publish = Load.publish

    def failing_publish(load):
        if published:
            original_publish(load)
        raise OSError("lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost"):
        patch.setattr(Load, "publish", failing_publish)
        deliver(job, tick("A", "11:00", i_buy_pow=1.0))
    assert values(deliver(job, tick("A", "10:00", i_buy_pow=2.0)), count) == [2]


def test_raises_when_checkpoint_is_behind_store(spark, store):
    with store.load() as load:
        load.record_batch("power_candles", 5)
    with pytest.raises(RuntimeError, match="behind"):
        runner.apply_once(
            store, tick_jobs.power_candle_job(), make_df(spark, TICK_HISTORY, []), 0
        )


def test_missing_checkpoint_raises_instead_of_reprocessing(deliver, store):
    with store.load() as load:
        load.record_batch("power_candles", 0)
    with pytest.raises(RuntimeError, match="gone"):
        deliver(queries.stream_power_candles, tick())


def test_ledger_records_each_file_once_regardless_of_age(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # Synthetic files: one has an invalid key and a truncated line, the other is an error message.
    (landing_dir / "a.csv").write_text(
        f"ticker,download\nA,{make_download_time('10:00:00')}\nB,soon\nC"
    )
    queries.stream_feed_files(
        spark, str(tmp_path), store=store.root, landing=str(landing_dir)
    )
    (landing_dir / "b.csv").write_text("busy")
    os.utime(landing_dir / "b.csv", (1e9, 1e9))
    ledger_df = queries.stream_feed_files(
        spark, str(tmp_path), store=store.root, landing=str(landing_dir)
    )

    assert values(ledger_df, *ledger_df.columns[1:]) == [
        (0, 0, 0, 0, None),
        (3, 1, 1, 1, make_timestamp("10:00")),
    ]
    assert values(store.read(feed_jobs.LANDED_FEED), "ticker") == ["A"]
    assert values(store.read(REJECTED_LINES), "reason") == ["bad_download", "malformed"]


@pytest.mark.parametrize("files", [1, 4])
def test_replay_runs_in_multiple_batches_and_is_idempotent(
    spark, store, tmp_path, files
):
    ticks = [
        tick("A", f"10:{minute:02d}", i_buy_pow=float(minute))
        for minute in reversed(range(12))
    ]
    for file_index in range(files):
        write_table(
            tmp_path / "my data" / "tick_history.parquet",
            TICK_HISTORY,
            ticks[file_index::files],
            f"{file_index}",
        )
    for _ in range(2):
        candles_df = queries.stream_power_candles(
            spark, str(tmp_path / "my data"), store=store.root
        )
        assert values(candles_df, "open", "close", "observations") == [(0, 11, 12)]
    assert (
        sum(last_batch_id + 1 for last_batch_id in store.version().batches.values())
        == replay.INITIAL_BATCHES + 1
    )


def test_polling_stream_ingests_files_added_while_running(spark, store, tmp_path):
    landing_dir = write_table(
        tmp_path / "landing", MARKET_SNAPSHOTS, [quote("A")], "first"
    )
    stream = runner.read_table_stream(spark, landing_dir, MARKET_SNAPSHOTS)
    query = runner.start_stream(store, feed_jobs.tick_job(), stream, every_seconds=1)
    try:
        query.processAllAvailable()
        write_table(tmp_path, MARKET_SNAPSHOTS, [quote("B")], "second")
        os.link(tmp_path / "second.parquet", tmp_path / "landing" / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.read(TICK_HISTORY), "ticker") == ["A", "B"]


@pytest.mark.parametrize("folder", ["", "landed={number}"])
def test_incremental_replay_matches_batch_result(spark, store, tmp_path, folder):
    def append_source_files(*file_ids):
        for file_id in file_ids:
            time = f"10:0{file_id}:00"
            new_rows_by_table = {
                MARKET_SNAPSHOTS: [
                    quote("A", time),
                    quote("B", eps=float(file_id)),
                    quote("C", time),
                ],
                TICK_HISTORY: [
                    tick(ticker, time, i_buy_pow=float(file_id)) for ticker in "ABC"
                ],
                FEED_FILES: [
                    {"file_id": file_id, "format": "json", "body": json.dumps(quote())}
                ],
            }
            for table, new_rows in new_rows_by_table.items():
                output_dir = (
                    data_dir / f"{table.name}.parquet" / folder.format(number=file_id)
                )
                write_table(output_dir, table, new_rows, str(9 - file_id))
                rows_by_table.setdefault(table, []).extend(new_rows)

    def run_replay(name):
        return streams[name](
            spark, str(data_dir), store=f"{store.root}/{name}"
        ).toArrow()

    data_dir = tmp_path / "market"
    rows_by_table = {}
    streams = get_public_functions(queries)
    rows_by_table[DAILY_HISTORY], rows_by_table[TICKER_LISTS] = [
        bar("A", -age) for age in range(1, 5)
    ], []
    for table, rows in rows_by_table.items():
        write_table(data_dir, table, rows)
    with ThreadPoolExecutor(4) as pool:
        for file_ids in ([0], [1, 2, 3]):
            append_source_files(*file_ids)
            results = list(pool.map(run_replay, streams))
    tables = {
        table.name: make_arrow_table(table, rows)
        for table, rows in rows_by_table.items()
    }
    for name, result in zip(streams, results):
        assert result.num_rows
        assert_same_rows(
            result,
            run_sql(
                StatementRegistry().sql(name), write_empty_market(tmp_path), **tables
            ),
        )


def test_replay_reads_published_appends_and_rejects_modified_files(
    spark, store, tmp_path
):
    source = Store(
        spark, write_table(tmp_path / "source", TICK_HISTORY, [tick("A", "09:00")])
    )

    def replay_and_count_ticks():
        return values(
            queries.stream_latest_ticks(spark, source.root, store=store.root),
            "ticks_seen",
        )

    assert replay_and_count_ticks() == [1]
    with source.load() as load:
        load.adopt(TICK_HISTORY, f"{source.root}/tick_history.parquet")
        load.append(
            TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick(), tick(day_number=1)])
        )
    Load(source).append(
        TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick("never published")])
    )
    assert replay_and_count_ticks() == [3]
    write_table(
        tmp_path / "source", TICK_HISTORY, [tick("A", "09:00"), tick("A", "09:01")]
    )
    with pytest.raises(replay.SourceTableChangedError, match="tick_history.parquet"):
        replay_and_count_ticks()


def test_stream_preserves_preexisting_rows_on_conflicts_and_partial_snapshots(
    spark, deliver, store
):
    basket_rows = [
        {"basket": basket, "ts": make_timestamp("10:00"), "i_entered_money": 7}
        for basket in ("large", "market")
    ]
    with store.load() as load:
        load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick("A", volume=7)]))
        load.append(BASKET_HISTORY, make_df(spark, BASKET_HISTORY, basket_rows))
    for eps in (1.0, 2.0):
        ticks_df = deliver(
            queries.stream_ticks, quote("A", eps=eps), quote("B", eps=eps)
        )
    assert values(ticks_df, "ticker", "volume") == [("A", 7)]
    flow_df = deliver(queries.stream_group_flow, quote("C"), quote("C", "11:00:00"))
    assert values(flow_df, "basket", "i_entered_money") == [
        ("large", 7),
        ("market", 7),
        ("market", 300),
    ]


def test_streaming_quarantine_matches_batch_quarantine(spark, store, tmp_path):
    batches = [
        [quote(" A", name="first"), quote(" A", name="first"), quote("B"), quote(None)],
        [quote("A"), quote(None)],
        [quote("A", eps=1.0), quote("B")],
        [quote("A"), quote("A", eps=1.0)],
    ]
    for batch_id, rows in enumerate(batches):
        runner.apply_once(
            store,
            feed_jobs.tick_job(),
            make_df(spark, MARKET_SNAPSHOTS, rows),
            batch_id,
        )
    batch_dir = write_table(tmp_path / "whole", MARKET_SNAPSHOTS, sum(batches, []))
    assert quarantine_snapshots(spark, batch_dir, store=batch_dir).count() == 8
    assert_same_rows(
        *(
            output_store.read(REJECTED_SNAPSHOTS).toArrow()
            for output_store in (store, Store(spark, batch_dir))
        )
    )


def test_files_read_per_batch_stay_constant_while_draining_backlog(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set(runner.BYTES_PER_BATCH_SETTING, 1)
    for minute in range(6):
        landing_dir = write_table(
            tmp_path / "in",
            MARKET_SNAPSHOTS,
            [quote("A", f"10:0{minute}:00")],
            str(minute),
        )
    files_by_batch, original_read = {}, Version.read

    def read_and_track_files(version, *args):
        df = original_read(version, *args)
        files_by_batch.setdefault(version.batches.get("ticks"), set()).update(
            df.inputFiles()
        )
        return df

    monkeypatch.setattr(Version, "read", read_and_track_files)
    ticks_df = queries.stream_ticks(
        session, landing_dir, store=str(tmp_path / "store"), landing=landing_dir
    )
    assert ticks_df.count() == 6
    assert len(files_by_batch[4]) == len(files_by_batch[1])


def test_landed_parquet_is_loaded_and_counted_in_ledger(spark, store, tmp_path):
    landing_dir = write_table(
        tmp_path / "landing", MARKET_SNAPSHOTS, [quote("A"), quote(None)]
    )
    ledger_df = queries.stream_feed_files(
        spark, landing_dir, store=store.root, landing=landing_dir
    )
    assert values(ledger_df, *ledger_df.columns[1:]) == [
        (2, 0, 1, 1, make_timestamp("10:00"))
    ]
    assert values(store.read(feed_jobs.LANDED_FEED), "ticker") == ["A"]
