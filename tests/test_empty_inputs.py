"""On empty inputs, detail queries return no rows and summary reports still return their fixed rows."""

import pytest

from muletrace.queries import estimates, evaluation, intake, network, silver, streams
from tests.support import to_sorted_tuples, write_inputs


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (intake.feed_profile, [("rows", "all", 0, None, None, None)]),
        (intake.feed_csv_read, []),
        (intake.feed_to_silver_run, []),
        (intake.feed_correction_merge, []),
        (intake.feed_schema_inference, []),
        (
            silver.account_prevalence,
            [("model", 0, 0, None, 0), ("silver", 0, 0, None, None)],
        ),
        (silver.silver_daily_merge, []),
        (network.graph_summary, [(0,) * 9]),
        (network.account_pagerank, []),
        (evaluation.pattern_block_audit, []),
        (streams.stream_feed_ingest, []),
        (streams.stream_round_trips, []),
        (estimates.approx_feed_cardinality, [("all", 0, 0, 0, 0)]),
        (estimates.approx_heavy_accounts, []),
    ],
)
def test_query_handles_empty_inputs(spark, empty_dir, query, expected):
    assert to_sorted_tuples(query(spark, empty_dir)) == expected
