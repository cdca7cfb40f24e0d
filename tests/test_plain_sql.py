"""Tests that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rimeway.cli import discover_entry_points
from rimeway.operators.lookup import BROADCAST_BYTES_CONFIG_KEY
from rimeway.operators.skew import ROWS_PER_TASK_SETTING
from rimeway.plain_sql import has_plain_sql, plain_sql
from tests.awkward import generate_edge_case_tables
from tests.builders import write_data_folder
from tests.comparison import assert_matches_sql

JOBS = discover_entry_points()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_plain_sql(job)]

# Low thresholds let small inputs exercise the code paths for hot keys and large lookup tables.
LARGE_DATA_CONF = {ROWS_PER_TASK_SETTING: "3", BROADCAST_BYTES_CONFIG_KEY: "0"}


@pytest.fixture(scope="module")
def data_dirs(tiny_dir, tmp_path_factory):
    return {
        "realistic": tiny_dir,
        "awkward": write_data_folder(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_data_folder(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dirs):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def run_comparison(job_name, dataset):
        session = spark.newSession()
        for key, value in (LARGE_DATA_CONF if dataset == "awkward" else {}).items():
            session.conf.set(key, value)
        job, data_dir = JOBS[job_name], data_dirs[dataset]
        assert_matches_sql(job(session, data_dir), plain_sql(job), data_dir)

    selected = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"])
        for test in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_job_without_reference_sql_handles_empty_tables(spark, data_dirs, name):
    grand_total_rows = 1 if name == "approx_distinct_accidents" else 0
    assert len(JOBS[name](spark, data_dirs["empty"]).collect()) == grand_total_rows
