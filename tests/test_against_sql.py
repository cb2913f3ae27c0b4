"""Check that every job matches its reference SQL, where available, and handles empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from roadpulse.catalog import discover_queries
from tests.support import assert_same_rows, collect_rows, run_sql

QUERIES = discover_queries()

# Names of the Spark session and data directory fixtures for each setting.
SETTINGS = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("spark", "awkward_dir"),
    "split": ("cramped", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


def _get_reference_sql(name: str) -> str | None:
    module_name = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


SQL_STATEMENTS = {
    name: statement for name in QUERIES if (statement := _get_reference_sql(name))
}


@pytest.fixture(scope="module")
def results(request):
    """Run the selected jobs concurrently and yield their futures, since one job leaves most cores idle on small data."""

    def run_job(name, session, data_dir):
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["setting"]): pool.submit(
            run_job,
            case["name"],
            *map(request.getfixturevalue, SETTINGS[case["setting"]]),
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("setting", SETTINGS)
def test_job_matches_reference_sql(request, results, name, setting):
    expected = run_sql(
        request.getfixturevalue(SETTINGS[setting][1]), SQL_STATEMENTS[name]
    )
    columns, rows = results[name, setting].result()
    assert columns == expected.column_names
    assert_same_rows(rows, expected)
    assert rows or setting == "empty"


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in SQL_STATEMENTS]
)
@pytest.mark.parametrize("setting", ["empty"])
def test_job_without_sql_returns_no_rows_for_empty_tables(results, name, setting):
    assert results[name, setting].result()[1] == []
