"""Compare every query that has an exact result with its independent DuckDB reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from saldo.cli import available_queries
from tests.support import assert_results_equal, run_sql

QUERIES = available_queries()


def _get_reference_sql(query_name: str) -> str | None:
    module_name = f"{QUERIES[query_name].__module__}_sql"
    return (
        getattr(import_module(module_name), query_name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark, datasets):
    """Yield futures for the selected cases, run concurrently since each leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in request.session.items
        if item.originalname == "test_query_equals_its_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if _get_reference_sql(name)])
@pytest.mark.parametrize("dataset", ["small", "awkward", "empty"])
def test_query_equals_its_sql(results, datasets, name, dataset):
    assert_results_equal(
        results[name, dataset].result(),
        run_sql(datasets[dataset], _get_reference_sql(name)),
    )


def test_only_estimates_models_and_audit_trail_lack_reference_sql():
    queries_without_sql = {
        name: query.__module__
        for name, query in QUERIES.items()
        if not _get_reference_sql(name)
    }
    assert queries_without_sql.pop("load_audit_trail")
    assert set(queries_without_sql.values()) == {
        "saldo.queries.estimates",
        "saldo.queries.models",
    }
