"""Check physical plans for the properties that affect performance on large tables."""

import re

import pytest

from retailtide.cli import get_jobs

# Maximum number of shuffles allowed per job when no table is small enough to broadcast.
EXPECTED_SHUFFLE_COUNTS = {
    "type_snapshots": 0,
    "clean_snapshots": 1,
    "flow_indicators": 1,
    "persistence_count": 1,
    "average_volume": 1,
    "price_candles": 1,
    "session_candles": 1,
    "period_candles": 1,
    "calendar_gaps": 1,
    "date_spine": 1,
    "daily_signals": 1,
    "buying_streaks": 1,
    "cumulative_money_flow": 1,
    "smoothed_power": 1,
    "flow_return_regression": 1,
    "tick_increments": 1,
    "intraday_bars": 1,
    "large_retail_orders": 2,
    "time_of_day_profile": 2,
    "power_candles": 3,
    "price_power_panel": 3,
    "buy_sell_panel": 3,
    "relative_power": 3,
}


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)

    def explain(job_name):
        get_jobs()[job_name](session, data_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(("name", "most"), EXPECTED_SHUFFLE_COUNTS.items())
def test_job_stays_within_shuffle_limit_and_avoids_expensive_operators(
    plan_of, name, most
):
    plan = plan_of(name)
    assert len(re.findall(r"- Exchange ", plan)) <= most
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_power_candles_prunes_unused_columns(plan_of):
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan_of("power_candles"))) == {
        "ticker:string,ts:timestamp_ntz,i_buy_pow:float",
        "ticker:string,date:date,volume:bigint",
    }


def test_clean_snapshots_parses_download_time_once_and_prunes_company_name(plan_of):
    plan = plan_of("clean_snapshots")
    assert plan.count("RLIKE(download") == 1
    assert "name:string" not in plan


@pytest.mark.parametrize(
    "name", ["persistence_count", "price_candles", "top_money_flow"]
)
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))
