"""Tests that every query with a SQL equivalent returns the same columns, types and rows as DuckDB."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cartlake.queries import catalogue, expected
from tests.support import assert_same_rows, connect

SQL_STATEMENTS = expected.load_statements()
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = catalogue()[name](spark, data_dir)
        return result_df, result_df.collect()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["name"], request.getfixturevalue(params["any_dir"]))
        for params in selected_params
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(results, any_dir, name, capsys):
    result_df, rows = results[name, any_dir].result()
    duckdb_result = connect(any_dir).sql(SQL_STATEMENTS[name])

    expected_types = [
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in duckdb_result.types
    ]
    assert result_df.dtypes == list(zip(duckdb_result.columns, expected_types))
    assert_same_rows(rows, duckdb_result.fetchall(), ordered=name.startswith("report_"))

    result_df.explain()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", capsys.readouterr().out
    )
