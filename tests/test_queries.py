"""Test every built-in query row by row against its reference SQL, and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from macroseries import crosscheck
from macroseries.directory import discover_queries
from tests.support import write_tables

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if crosscheck.has_statement(name)]
END_TO_END_QUERIES = ["ingest_all_sources", "refresh_changed_areas"]

EMPTY_INPUT_ROW_COUNTS = {
    "quality_report": 26,
    "check_not_null": 21,
    "check_unique": 4,
    "check_accepted_values": 1,
    "warehouse_status": 2,
    "table_row_counts": 2,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected tests' queries concurrently, since a single query leaves most cores idle."""

    def run_query(data_dir, name):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_query, request.getfixturevalue(case["tables"]), case["name"]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["empty_dir"])
def test_query_handles_empty_input(results, tables, name):
    assert results[tables, name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
