import json
import re

import pandas as pd
import pytest

from retailtide.cli import get_jobs, main
from retailtide.schemas import (
    DAILY_HISTORY,
    MARKET_SNAPSHOTS,
    TICK_HISTORY,
    TICKER_LISTS,
)
from tests.building import bar, make_df, quote, tick, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(get_jobs()) <= set(capsys.readouterr().out.split())


def test_end_to_end_from_landing_files_to_screens_and_reports(tmp_path, capsys):
    data_dir = write_table(
        tmp_path / "market", TICKER_LISTS, [{"list_name": "selected", "ticker": "A"}]
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for n in range(4):
        (landing_dir / f"{n}.json").write_text(json.dumps(quote("A", day_number=n)))
    in_place_args = ["--data", data_dir, "--store", data_dir]

    for job in ("ingest_intraday", "ingest_daily", "queue_screen"):
        capsys.readouterr()
        main([job, *in_place_args, "--landing", str(landing_dir)])
    assert "|A " in capsys.readouterr().out

    main(["watchlist_report", *in_place_args, "--output", str(tmp_path / "report")])
    series = pd.read_parquet(tmp_path / "report")["series"]
    assert series.value_counts().to_dict() == dict.fromkeys(
        ("price", "power", "buy", "sell"), 4
    )


def test_maintenance_commands(spark, store, tmp_path, capsys):
    for ticker in "AB":
        with store.load() as load:
            load.append(TICK_HISTORY, make_df(spark, TICK_HISTORY, [tick(ticker)]))
            load.append(
                TICKER_LISTS, make_df(spark, TICKER_LISTS, [{"ticker": ticker}])
            )
    main(["compact_store", "--data", store.root])
    main(["unused_folders", "--data", store.root])
    assert capsys.readouterr().out.count(store.root) == 4

    output_dir = str(tmp_path / "out")
    main(
        [
            "stored_table",
            "--data",
            store.root,
            "--table",
            "ticker_lists",
            "--output",
            output_dir,
        ]
    )
    assert sorted(pd.read_parquet(output_dir)["ticker"]) == ["A", "B"]


def test_parses_typed_options_and_none_disables_filter(tmp_path):
    data_dir = write_table(
        tmp_path, TICK_HISTORY, [tick("A", day_number=n) for n in range(3)]
    )
    filter_args = ["--list-name", "none", "--start", "2024-05-02", "--end", "none"]
    output_args = ["--output", str(tmp_path / "out"), "--format", "csv"]
    main(["read_history", "--data", data_dir, *filter_args, *output_args])
    assert sum(len(pd.read_csv(file)) for file in (tmp_path / "out").glob("*.csv")) == 2


def test_does_not_overwrite_existing_output_directory(tmp_path):
    data_dir = write_table(tmp_path, TICK_HISTORY, [tick()])
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["ticker_sessions", "--data", data_dir, "--output", data_dir])
    assert (tmp_path / "tick_history.parquet").exists()


def test_applies_ticker_and_threshold_options(tmp_path, capsys):
    write_table(tmp_path, MARKET_SNAPSHOTS, [quote("A"), quote("B", no_buy_r=20.0)])
    write_table(tmp_path, TICK_HISTORY, map(tick, "ABC"))
    data_dir = write_table(tmp_path, DAILY_HISTORY, map(bar, "ABC"))

    def run_and_capture_rows(job, options):
        main([job, "--data", data_dir, *options.split()])
        return [
            line
            for line in capsys.readouterr().out.splitlines()
            if re.match(r"\|[ABC] ", line)
        ]

    for job in ("read_history", "read_daily_bars", "watchlist_report"):
        assert sorted(
            line[1] for line in run_and_capture_rows(job, "--tickers A,C")
        ) == ["A", "C"]
    assert [
        line[1]
        for line in run_and_capture_rows("queue_screen", "--min-power 3 --min-hits 1")
    ] == ["B"]
    explain_lines = run_and_capture_rows(
        "explain_screen", "--at-limit true --min-buy 40 --min-hits 1"
    )
    assert sorted((line[1], "true" in line) for line in explain_lines) == [
        ("A", False),
        ("B", True),
    ]
