"""Compare each query's columns and rows with its reference SQL on typical, edge-case, all-null and empty tables."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from payrisk import plans
from tests.compare import assert_matches_sql


def find_queries_with_sql() -> dict:
    """Return (query, SQL) pairs by name for queries with a matching constant in their sibling `_sql` module."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module.name.endswith("_sql"):
            sql_module = importlib.import_module(module.name)
            query_module = importlib.import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if query.__module__ == query_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    queries[name] = query, getattr(sql_module, name.upper())
    return queries


QUERIES_WITH_SQL = find_queries_with_sql()


@pytest.fixture(
    scope="module", params=["awkward_dir", "small_dir", "blank_dir", "empty_dir"]
)
def comparisons(request, spark):
    """Yield futures for the selected comparisons on one dataset, run concurrently as each leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def compare(name: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dir), sql, data_dir)

    with ThreadPoolExecutor(4) as pool:
        names = [
            case["name"]
            for case in selected_cases
            if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()
