"""Tests that each query with a reference SQL definition returns the same result as that SQL."""

from functools import partial

import pytest

from playmart.definitions import get_definition, has_definition
from playmart.registry import QUERIES
from tests.support import assert_same_rows, collect_sorted, running_ahead, run_sql

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_definition(name)]


@pytest.fixture(scope="module")
def folders(data_root, awkward_dir, empty_dir):
    return {
        "sample": str(data_root / "sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    def run_query(name: str, dataset: str):
        result_df = QUERIES[name](spark, folders[dataset])
        return result_df.columns, collect_sorted(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    jobs = {
        (case["name"], case["dataset"]): partial(run_query, **case)
        for case in selected_cases
    }
    with running_ahead(jobs) as futures:
        yield futures


@pytest.mark.parametrize("name", QUERIES_WITH_DEFINITIONS)
@pytest.mark.parametrize("dataset", ["awkward", "empty", "sample"])
def test_query_matches_sql_definition(results, folders, dataset, name):
    expected_columns, expected_rows = run_sql(folders[dataset], get_definition(name))
    columns, rows = results[name, dataset].result()
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
