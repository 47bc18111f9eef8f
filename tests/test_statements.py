"""Test setup for comparing job output with each job's reference SQL statement.

The datasets are the sample tables, empty tables, and a synthetic edge-case market. The last uses
a session that forces the code paths for large and skewed data.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from retailtide.cli import get_jobs
from retailtide.statements import StatementRegistry
from tests.odd_market import write_empty_market, write_edge_case_market

STATEMENTS = StatementRegistry()
JOBS_WITH_SQL = [name for name in get_jobs() if name in STATEMENTS]
JOBS_WITHOUT_SQL = [name for name in get_jobs() if name not in STATEMENTS]

# Job options assumed by the reference SQL, where they differ from the job's defaults.
JOB_OPTIONS = {
    "read_history": {
        "list_name": "selected",
        "start": date(2024, 2, 20),
        "end": date(2024, 4, 19),
    },
    "read_daily_bars": {
        "tickers": ["QXHYNTV", "NOSUCH"],
        "list_name": "selected",
        "start": date(2024, 2, 20),
    },
}


@pytest.fixture(scope="module")
def markets(data_dir, tmp_path_factory):
    return {
        "sample": data_dir,
        "odd": write_edge_case_market(tmp_path_factory.mktemp("odd")),
        "empty": write_empty_market(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(request, spark, strained, markets):
    """Start the selected tests' jobs concurrently, as each uses only one core on tiny tables."""

    def run_job(name, market):
        session = strained if market == "odd" else spark
        return get_jobs()[name](
            session, markets[market], **JOB_OPTIONS.get(name, {})
        ).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    )
    cases = dict.fromkeys(
        (params["name"], params["market"]) for params in selected_params
    )
    pool = ThreadPoolExecutor(5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("market", ["empty"])
@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_returns_no_rows_for_empty_tables(name, market, results):
    assert results[name, market].result().num_rows == 0
