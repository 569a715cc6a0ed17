"""Compare SQL-expressible queries against DuckDB on sample, edge-case and degenerate tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.event_log import recorded
from tests.support import assert_matches_sql

MODULES = (
    "retail",
    "market",
    "shops",
    "cleaning",
    "dates",
    "sales",
    "customers",
    "products",
)


def discover_sql_queries():
    for module_name in MODULES:
        module = import_module(f"txnlens.queries.{module_name}")
        for attr_name, sql in vars(
            import_module(f"txnlens.queries.{module_name}_sql")
        ).items():
            query = getattr(module, attr_name.lower(), None)
            if (
                attr_name[0].isupper()
                and getattr(query, "__module__", None) == module.__name__
            ):
                yield pytest.param(query, sql, id=query.__name__)


def compare(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.fixture(scope="module")
def comparisons(spark, request, tmp_path_factory):
    """Run the selected comparisons concurrently, since small queries leave most cores idle.

    On teardown, check all executed plans, including intermediate ones, for expensive operators.
    """
    with recorded(
        spark, tmp_path_factory.mktemp("log")
    ) as event_log, ThreadPoolExecutor(4) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                params = item.callspec.params
                data_dir = request.getfixturevalue(params["tables"])
                futures[item.name] = pool.submit(
                    compare, spark, data_dir, params["query"], params["sql"]
                )
        yield futures
        pool.shutdown(cancel_futures=True)
    assert not event_log.nodes("CartesianProduct|BroadcastNestedLoopJoin|EvalPython")


@pytest.mark.parametrize(("query", "sql"), list(discover_sql_queries()))
@pytest.mark.parametrize("tables", ["sample", "odd", "barren"])
def test_query_matches_reference_sql(comparisons, request, tables, query, sql):
    comparisons[request.node.name].result()
