"""Tests that each job with a reference SQL statement returns exactly the same result as the SQL."""

import inspect
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest

from pubsync.cli import find_jobs
from pubsync.statements import load_statement, find_statement_files
from tests.compare import assert_same_table, open_database, query

JOBS = find_jobs()
JOBS_WITH_STATEMENTS = sorted(JOBS.keys() & find_statement_files().keys())
SINGLE_RUN_VIEWS = {
    "reporting_run",
    "run_outcome_log",
    "run_summary",
    "ledger_change_log",
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir, tmp_path_factory):
    """Yield a future per selected job. Small jobs are latency-bound, so they run concurrently."""
    run_dir = tmp_path_factory.mktemp("run")
    run_lock = threading.Lock()

    def run_job(name):
        if name not in SINGLE_RUN_VIEWS:
            return JOBS[name](spark, data_dir).toArrow()
        with run_lock:
            return JOBS[name](spark, data_dir, output=run_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    job_names = sorted({item.callspec.params["name"] for item in selected_tests})
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_STATEMENTS)
def test_job_matches_reference_sql(data_dir, results, name):
    expected = query(open_database(data_dir), load_statement(name))
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)


def test_every_job_has_docstring():
    assert [name for name, job in JOBS.items() if not inspect.getdoc(job)] == []
