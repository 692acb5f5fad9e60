"""Check that each job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import sql
from tallyhouse.plans.catalog import JOBS
from tests.comparing import assert_rows_equal, run_sql

SQL_JOBS = sql.list_sql_jobs()


@pytest.fixture(scope="module")
def inputs(spark, spread_out, data_dir, awkward_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        pq.write_table(
            table if path.stem == "cleaning_specs" else table.slice(0, 0),
            empty_dir / path.name,
        )
    return {
        "sample": (spark, data_dir),
        "awkward": (spread_out, awkward_dir),
        "empty": (spark, str(empty_dir)),
    }


@pytest.fixture(scope="module")
def results(request, inputs):
    """Yield a future for each selected test case. These small jobs mostly wait, so they run concurrently."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job: str, tables: str):
        return JOBS[job](*inputs[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["job"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", SQL_JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(results, inputs, job, tables):
    result = results[job, tables].result()
    expected = run_sql(sql.statement(job), inputs[tables][1])
    assert result.column_names == expected.column_names
    assert_rows_equal(result, expected)
    assert result.num_rows > 0 or tables == "empty"
