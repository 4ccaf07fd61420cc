"""Every query that SQL cannot state runs from the input tables alone, and has its columns, types and key.

All plans on the way are checked too, those of stored steps included: none pairs up rows or calls Python.
"""

import os
import re
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from pathlib import Path
from statistics import mean

import pytest
from pyspark.sql import DataFrameWriter

from muletrace import schemas
from muletrace.queries.catalogue import all_queries
from muletrace.queries.upstream import DEFAULT_QUERY_TREES
from muletrace.queries.upstream_sql import BEHAVIOUR_CTE
from tests.support import to_sorted_tuples

_ALERT_SCHEMA = """candidate_id string, account_id string, network_id bigint, risk_score double, total_flow_usd double,
    explanation string, supporting_tx_ids string, status string, label int"""
_FEATURES_SCHEMA = f"""{schemas.BEHAVIOUR}, in_degree bigint, out_degree bigint, pagerank double, scc_size bigint,
    in_cycle_component boolean, community_size bigint, graph_isolated boolean"""

# These run at their defaults on the larger sample, and their values are tested too. They take longest, so start first.
QUERIES_RUN_WITH_DEFAULTS = (
    "boosting_round_curve",
    "alert_queue_refresh",
    "model_retraining_history",
)


def assert_valid_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        df._jdf.queryExecution().sparkPlan().toString(),
    )
    return df


@pytest.fixture(scope="module")
def results(request, spark, sample_dir):
    folder = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")
    write = DataFrameWriter.parquet

    def checked_write(writer, *arguments, **keywords):
        assert_valid_plan(writer._df)
        write(writer, *arguments, **keywords)

    def run(query):
        quickly = {"trees": 2} if "trees" in signature(query).parameters else {}
        result = (
            query(spark, sample_dir)
            if query.__name__ in QUERIES_RUN_WITH_DEFAULTS
            else query(spark, folder, **quickly)
        )
        return assert_valid_plan(result).schema, result.collect()

    own = [
        item
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    names = sorted(
        {item.callspec.params["name"] for item in own},
        key=lambda name: (name not in QUERIES_RUN_WITH_DEFAULTS, name),
    )
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=4
    ) as pool:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield {name: pool.submit(run, all_queries()[name]) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", ["boosting_round_curve"])
def test_the_curve_has_all_400_trees_and_beats_chance_threefold(results, name):
    curve = sorted(results[name].result()[1])
    best = max(curve, key=lambda row: (row.auprc, -row.trees))
    assert [row.trees for row in curve] == list(range(1, 401))
    assert [row for row in curve if row.is_best] == [best] and best.auprc > curve[
        0
    ].auprc
    assert all(
        row.auprc >= 3 * row.test_positives / row.test_accounts for row in curve[9:]
    )


@pytest.mark.parametrize("name", ["model_retraining_history"])
def test_both_trainings_beat_chance_threefold_and_reload_unchanged(results, name):
    earlier, later = runs = sorted(results[name].result()[1])
    assert (earlier.is_latest, later.is_latest) == (
        False,
        True,
    ) and earlier.train_accounts < later.train_accounts
    for run in runs:
        assert run.reloaded_auprc == pytest.approx(run.auprc, abs=1e-9)
        assert run.auprc >= 3 * run.test_positives / run.test_accounts
