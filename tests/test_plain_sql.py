"""Every query that SQL can state must equal its plain SQL: on real tables, on edge cases and on no rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adlog.catalog import all_queries, get_reference_sql
from tests.compare import assert_same_rows, connect_duckdb

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def snapshot(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def database(request, snapshot):
    return connect_duckdb(request.getfixturevalue(snapshot))


@pytest.fixture(scope="module")
def results(spark, request, snapshot):
    """The columns and rows of the selected queries. Tiny jobs leave most cores idle, so several run at once."""
    folder = request.getfixturevalue(snapshot)
    tests = [
        item
        for item in request.session.items
        if item.originalname == test_query_equals_plain_sql.__name__
    ]
    names = [
        item.callspec.params["name"]
        for item in tests
        if item.callspec.params["snapshot"] == snapshot
    ]

    def run(name: str) -> tuple[list[str], list]:
        result = QUERIES[name](spark, folder)
        return result.columns, result.collect()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run, name) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_equals_plain_sql(snapshot, database, results, name):
    columns, rows = results[name].result()
    statement = database.execute(get_reference_sql(name))
    assert columns == [column[0] for column in statement.description]
    expected = statement.fetchall()
    assert (
        expected or snapshot != "awkward"
    ), "the edge cases must give every query something to return"
    assert_same_rows(rows, expected)


@pytest.mark.parametrize(
    "name", sorted(set(QUERIES) - {*QUERIES_WITH_REFERENCE_SQL, "warehouse_publish"})
)
def test_other_queries_give_no_rows_for_no_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


def test_an_empty_warehouse_publishes_its_fixed_tables(spark, empty):
    sizes = dict(
        QUERIES["warehouse_publish"](spark, empty)
        .select("table_name", "row_count")
        .collect()
    )
    assert sizes == dict.fromkeys(
        ["MM_Standard", "MM_Conversion", "MM_Rich", "Advertisers", "exclude_list"], 0
    )
