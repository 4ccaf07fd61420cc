from datetime import datetime, timedelta

from muletrace.graph.edges import account_edges
from muletrace.operators.accounts import account_totals
from muletrace.operators.behaviour import behaviour_features, with_graph_features
from muletrace.operators.cleaning import clean, clean_and_number
from muletrace.plans.silver import build_accounts, build_transactions
from muletrace.sources.inputs import default_fx_rates
from muletrace.sources.lake import TRANSACTIONS
from tests.support import (
    NOON,
    Transfer,
    feed,
    get_executed_plan,
    keyed,
    make_transfer,
    table,
    to_sorted_tuples,
)


def test_amount_flags_at_boundary_values(spark, fx_rates):
    amounts = [
        0.0,
        -100.0,
        100.0,
        150.0,
        100.01,
        7999.99,
        8000.0,
        9999.99,
        10000.0,
        None,
    ]
    rows = keyed(
        clean(
            feed(spark, *(make_transfer("A", "B", amount) for amount in amounts)),
            fx_rates,
        ),
        "amount_paid",
    )

    assert {amount for amount, row in rows.items() if row.is_round_amount} == {
        100,
        8000,
        10000,
    }
    assert {amount for amount, row in rows.items() if row.is_sub_threshold} == {
        8000,
        9999.99,
    }
    assert (rows[None].is_round_amount, rows[None].is_sub_threshold) == (None, None)


def test_only_payment_currency_requires_fx_rate(spark):
    transfers = feed(
        spark,
        make_transfer(
            "A", "B", 2.0, payment_currency="Bitcoin", receiving_currency="Doubloon"
        ),
        make_transfer("A", "B", payment_currency="Doubloon"),
        make_transfer("A", "B", payment_currency=None),
    )
    converted_df = clean(transfers, default_fx_rates(spark))
    assert to_sorted_tuples(converted_df.select("amount_usd", "is_cross_currency")) == [
        (40000, True)
    ]


def test_account_ids_are_scoped_by_bank(spark, fx_rates):
    transfer = Transfer(
        from_bank="010", from_acct="80001E100", to_bank="10", to_acct="80001E100"
    )
    row = clean(feed(spark, transfer), fx_rates).first()
    assert (row.from_account, row.is_self_loop, row.is_cross_bank) == (
        "010_80001E100",
        False,
        True,
    )


def test_tx_ids_are_ordered_by_timestamp_then_other_columns_nulls_last(spark, fx_rates):
    sorted_transfers = [
        make_transfer("Z", "A", ts=NOON - timedelta(minutes=1)),
        make_transfer("A", "B"),
        make_transfer("A", "B", is_laundering=1),
        make_transfer(None, "B"),
        make_transfer("A", "B", ts=None),
    ]
    silver = clean_and_number(
        feed(spark, *reversed(sorted_transfers), *sorted_transfers),
        fx_rates,
        ["ts", "from_acct", "is_laundering"],
    )
    assert to_sorted_tuples(silver) == [
        (tx_id, row.ts, row.from_acct, row.is_laundering)
        for tx_id, row in enumerate(sorted_transfers, 1)
    ]


def test_silver_build_overwrites_table_and_writes_reports(spark, lake, fx_rates):
    build_transactions(lake, feed(spark, make_transfer("OLD", "B")), fx_rates)
    no_fx_rate = make_transfer("A", "C", payment_currency="Doubloon")
    silver = build_transactions(
        lake,
        feed(
            spark,
            make_transfer("A", "B"),
            make_transfer("A", "B"),
            make_transfer("C", "C", is_laundering=1),
            no_fx_rate,
            no_fx_rate,
        ),
        fx_rates,
    )
    build_accounts(lake, silver)

    assert to_sorted_tuples(lake.read(TRANSACTIONS).select("from_account")) == [
        ("1_A",),
        ("1_C",),
    ]
    assert lake.read_report("silver_rows") == [
        dict(raw_rows=5, kept_rows=2, removed_rows=3, repeated_rows=2, no_rate_rows=1)
    ]
    assert lake.read_report("silver_flags")[0] == dict(
        flag="is_self_loop", n_true=1, n_false=1, n_null=0, n_true_laundering=1
    )
    assert lake.read_report("silver_accounts") == [
        dict(accounts=3, positives=1, positive_pct=33.3333)
    ]


def test_account_edges_pushes_down_filters_and_prunes_columns(spark, lake, fx_rates):
    plan = get_executed_plan(
        account_edges(
            lake.write(
                TRANSACTIONS, clean(feed(spark, make_transfer("A", "B")), fx_rates)
            )
        )
    )
    assert (
        "PushedFilters: [IsNotNull(is_self_loop), Not(EqualTo(is_self_loop,true))]"
        in plan
    )
    assert "payment_format" not in plan


def test_velocity_counts_hour_boundaries(spark, fx_rates):
    times = [
        datetime(2022, 9, 1, *time)
        for time in ((10, 59), (11, 0), (11, 1), (12, 0), (13, 0), (13, 1))
    ]
    features = keyed(
        behaviour_features(
            clean(
                feed(spark, *(make_transfer("A", "B", ts=ts) for ts in times)), fx_rates
            )
        )
    )
    assert (
        features["1_A"].out_per_hr,
        features["1_B"].in_per_hr,
        features["1_B"].out_per_hr,
    ) == (2, 2, 0)


def test_account_with_only_self_loops_is_isolated(spark, fx_rates):
    transfers = clean(
        feed(spark, make_transfer("A", "A"), make_transfer("B", None)), fx_rates
    )
    empty_graph = table(
        spark,
        "account_id string, pagerank double, scc_size bigint, community_size bigint",
    )
    [row] = with_graph_features(behaviour_features(transfers), empty_graph).collect()

    assert to_sorted_tuples(account_totals(transfers)) == [
        ("1_A", "1", 1, 1, 10, 10, 0),
        ("1_B", "1", 1, 0, 10, 0, 0),
    ]
    assert (row.n_self, row.n_out, row.flow_imbalance) == (1, 0, 0)
    assert (row.pagerank, row.scc_size, row.community_size, row.graph_isolated) == (
        0,
        1,
        1,
        True,
    )
