"""Check that each query with reference SQL returns the same rows and column types as that SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from inspect import signature

import pytest

from muletrace.queries.catalogue import all_queries
from tests.support import assert_same_rows, run_sql

_PAGERANK_QUERIES = {
    "account_pagerank",
    "top_central_accounts",
    "laundering_exposure_rank",
    "signal_lift",
}

# Replay queries must return the same rows with two batches, a single batch, or one batch per load.
_REPLAY_CASES = [("sample_dir", (2,)), ("awkward_dir", (1,)), ("awkward_dir", (None,))]


def _queries_with_reference_sql():
    for name, query in all_queries().items():
        sql_module_name = f"{query.__module__}_sql"
        if find_spec(sql_module_name) and hasattr(
            import_module(sql_module_name), name.upper()
        ):
            statement = getattr(import_module(sql_module_name), name.upper())
            cases = (
                _REPLAY_CASES
                if "batches" in signature(query).parameters
                else [("sample_dir", ()), ("awkward_dir", ())]
            )
            for input_fixture, args in cases:
                case_id = "-".join(map(str, (name, input_fixture, *args)))
                yield pytest.param(query, statement, input_fixture, args, id=case_id)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected queries, run concurrently because planning dominates at this data size."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(query, input_dir, args):
        return query(spark, input_dir, *args).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["query"], case["inputs"], case["arguments"]): pool.submit(
                run_query,
                case["query"],
                request.getfixturevalue(case["inputs"]),
                case["arguments"],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "statement", "inputs", "arguments"), list(_queries_with_reference_sql())
)
def test_query_matches_reference_sql(
    request, results, query, statement, inputs, arguments
):
    expected = run_sql(request.getfixturevalue(inputs), statement)
    actual = results.pop((query, inputs, arguments)).result()

    assert expected.num_rows > 0
    assert list(zip(actual.schema.names, actual.schema.types)) == list(
        zip(expected.schema.names, expected.schema.types)
    )
    assert_same_rows(
        actual,
        expected,
        tolerance=1e-6 if query.__name__ in _PAGERANK_QUERIES else 1e-9,
    )
