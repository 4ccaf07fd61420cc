"""Compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from muletrace.operators import sketches
from muletrace.queries import estimates
from muletrace.queries.network_sql import ACCOUNT_DEGREES
from muletrace.queries.upstream_sql import CLEAN_CTE, FEED_COLUMNS, ACCOUNT_SIDES_CTE
from tests.support import feed, make_transfer, run_sql, to_sorted_tuples

_TRANSFERS_WITH_KEYS_SQL = "SELECT *, from_bank || '_' || from_acct AS sender, to_bank || '_' || to_acct AS receiver FROM transfers"


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact, keys, slack=1):
    estimated, exact = (
        {row[:keys]: row[keys:] for row in to_sorted_tuples(rows)}
        for rows in (estimated, exact)
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.05, abs=slack)
        assert [count == 0 for count in estimated[key]] == [
            count == 0 for count in counts
        ]


def test_account_degrees(spark, data_dir):
    estimated = estimates.approx_account_degrees(spark, data_dir).collect()
    assert_close_counts(
        [row[:3] for row in estimated],
        run_sql(data_dir, ACCOUNT_DEGREES).select(range(3)),
        keys=1,
    )
    assert all(
        row[3:] == (row.est_in_degree >= 10, row.est_out_degree >= 10)
        for row in estimated
    )


def test_large_degree_estimate_is_invariant_to_duplicates_and_row_order(spark):
    transfers = spark.sql("SELECT '1', 'hub', '1', 'r' || id, false FROM range(100000)")
    transfers = transfers.toDF(
        "from_bank", "from_account", "to_bank", "to_account", "is_self_loop"
    )
    estimated = [
        sketches.estimate_degrees(df).where("account_id = 'hub'").first().est_out_degree
        for df in (transfers.coalesce(1), transfers.union(transfers).repartition(5))
    ]
    assert estimated[0] == estimated[1] == pytest.approx(100_000, rel=0.05)


def test_feed_cardinality(spark, data_dir):
    exact_sql = f"""
        SELECT coalesce(ingest_date::VARCHAR, 'all'), count(*) // 2, count(DISTINCT ({FEED_COLUMNS})), count(DISTINCT account),
            count(DISTINCT (sender, receiver)) FILTER (sender <> receiver)
        FROM (SELECT *, unnest([sender, receiver]) AS account FROM ({_TRANSFERS_WITH_KEYS_SQL})) GROUP BY ROLLUP (ingest_date)"""
    assert_close_counts(
        estimates.approx_feed_cardinality(spark, data_dir),
        run_sql(data_dir, exact_sql),
        keys=2,
        slack=2,
    )


def test_active_accounts(spark, data_dir):
    exact_sql = f"""
        WITH {CLEAN_CTE}, {ACCOUNT_SIDES_CTE}
        SELECT DISTINCT bank, ts::DATE AS day, count(DISTINCT account_id) OVER (PARTITION BY bank, day),
            count(DISTINCT account_id) OVER (PARTITION BY bank ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
        FROM sides WHERE ts IS NOT NULL"""
    assert_close_counts(
        estimates.approx_bank_active_accounts(spark, data_dir),
        run_sql(data_dir, exact_sql),
        keys=2,
    )


def test_amount_quantiles(spark, data_dir):
    exact_sql = f"""
        WITH {CLEAN_CTE}
        SELECT payment_currency, list(amount_usd ORDER BY amount_usd) FROM clean
        WHERE amount_usd IS NOT NULL GROUP BY ALL"""
    amounts_by_currency = dict(to_sorted_tuples(run_sql(data_dir, exact_sql)))
    for row in estimates.approx_amount_quantiles(spark, data_dir).collect():
        sorted_amounts = amounts_by_currency.pop(row.payment_currency)
        assert (row.n, row.min_usd, row.max_usd) == (
            len(sorted_amounts),
            sorted_amounts[0],
            sorted_amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect_left(sorted_amounts, row[name]) + 1,
                bisect_right(sorted_amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * row.n) for rank in ranks) <= 0.001 * row.n + 1
            )
    assert not amounts_by_currency


def test_heavy_hitter_accounts(spark, data_dir):
    exact_sql = f"""
        SELECT side, account, count(*)
        FROM (UNPIVOT ({_TRANSFERS_WITH_KEYS_SQL}) ON sender, receiver INTO NAME side VALUE account) GROUP BY ALL"""
    counts = {
        (side, account): n
        for side, account, n in to_sorted_tuples(run_sql(data_dir, exact_sql))
    }
    [(row_count,)] = to_sorted_tuples(
        run_sql(data_dir, "SELECT count(*) FROM transfers")
    )
    estimated = {
        (side, account): n
        for side, account, n in estimates.approx_heavy_accounts(
            spark, data_dir
        ).collect()
    }

    assert {
        key for key, n in counts.items() if n >= 0.001 * row_count
    } <= estimated.keys()
    assert all(
        counts[key] >= 0.0005 * row_count >= abs(counts[key] - n)
        for key, n in estimated.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    sender = "CASE WHEN id % 1000 = 0 THEN 'heavy' WHEN id % 2500 = 1 THEN 'light' WHEN id % 3 > 0 THEN string(id) END"
    transfers = spark.range(400_000).selectExpr(
        "'1' AS from_bank",
        f"{sender} AS from_acct",
        "'1' AS to_bank",
        "string(id) AS to_acct",
    )
    assert to_sorted_tuples(sketches.find_heavy_hitter_accounts(transfers)) == [
        ("sender", "1_heavy", pytest.approx(400, abs=100))
    ]


def test_side_with_only_null_accounts_has_no_heavy_hitters(spark):
    assert to_sorted_tuples(
        sketches.find_heavy_hitter_accounts(feed(spark, make_transfer("A", None)))
    ) == [("sender", "1_A", 1)]
