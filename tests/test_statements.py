"""Run every job on sample and fuzzed tables, and compare it with its SQL statement in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from houselights.__main__ import jobs
from houselights.statements import render_statement, list_statement_names
from tests.mangling import fuzz_tables
from tests.support import normalize_arrow_rows, run_duckdb_query

JOBS = jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
JOBS_WITHOUT_SQL = [name for name in JOBS if name not in JOBS_WITH_SQL]


@pytest.fixture(scope="module", params=["sample", "mangled"])
def data_dir(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    fuzzed_dir = tmp_path_factory.mktemp("mangled")
    fuzz_tables(sample_dir, fuzzed_dir, seed=1)
    return str(fuzzed_dir)


@pytest.fixture(scope="module")
def results(spark, data_dir):
    """Yield a future per job. Jobs run concurrently, as one small job leaves most cores idle."""

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_job, name) for name in JOBS_WITH_SQL + JOBS_WITHOUT_SQL
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(data_dir, results, name):
    result = results[name].result()
    expected = run_duckdb_query(render_statement(name), data_dir)

    assert result.column_names == expected.column_names
    assert result.num_rows > 0
    assert normalize_arrow_rows(result) == normalize_arrow_rows(expected)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_job_without_reference_sql_returns_rows(results, name):
    assert results[name].result().num_rows > 0
