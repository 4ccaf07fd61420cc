import pytest

from muletrace.graph.communities import communities
from muletrace.graph.edges import account_edges
from muletrace.graph.groups import group_alerts_into_cases, profile_communities
from muletrace.graph.layout import build_account_graph
from muletrace.operators.cleaning import clean
from tests import brute_force
from tests.support import assert_same_rows, feed, make_transfer, table, to_sorted_tuples


def test_profiles_two_communities_joined_by_a_weak_link(spark, fx_rates):
    weights = {("A", "B"): 3, ("B", "A"): 1, ("B", "C"): 1, ("C", "D"): 2}
    transfers = [
        make_transfer(*pair, float(usd))
        for pair, count in weights.items()
        for usd in range(1, count + 1)
    ]
    edge_cases = [
        make_transfer("A", "A"),
        make_transfer("A", None),
        make_transfer("D", "C", None, is_laundering=1),
    ]
    graph = build_account_graph(
        account_edges(clean(feed(spark, *transfers, *transfers, *edge_cases), fx_rates))
    )

    profiles = profile_communities(graph, communities(graph))

    expected = [("1_A", 2, 0, 4, 7.0, 8 / 9), ("1_C", 2, 2, 3, 3.0, 6 / 7)]
    assert_same_rows(profiles.drop("community_id", "modularity"), expected)
    modularity = brute_force.modularity(
        weights | {("D", "C"): 1}, {"A": 1, "B": 1, "C": 2, "D": 2}
    )
    assert sum(row.modularity for row in profiles.collect()) == pytest.approx(
        modularity
    )


def test_alerts_are_grouped_into_cases_only_through_alerted_accounts(spark, fx_rates):
    alerts = [
        (f"SAR-{rank}", f"1_{account}", 0.5) for rank, account in enumerate("CABDE", 1)
    ]
    queue = table(
        spark, "candidate_id string, account_id string, risk_score double", *alerts
    )
    transfers = feed(
        spark,
        make_transfer("A", "B"),
        make_transfer("C", "B", None),
        make_transfer("C", "X"),
        make_transfer("X", "D"),
        make_transfer("E", "E"),
    )

    assert to_sorted_tuples(
        group_alerts_into_cases(queue, clean(transfers, fx_rates)).drop(
            "candidate_id", "risk_score"
        )
    ) == [
        *((f"1_{account}", "SAR-1", 3, 10) for account in "ABC"),
        ("1_D", "SAR-4", 1, 0),
        ("1_E", "SAR-5", 1, 0),
    ]
