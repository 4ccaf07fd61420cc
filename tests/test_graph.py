import random
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from muletrace.errors import NotConvergedError
from muletrace.graph.communities import communities
from muletrace.graph.components import strong_components, weak_components
from muletrace.graph.edges import account_edges, compute_degrees
from muletrace.graph.features import graph_features, summarize
from muletrace.graph.layout import build_account_graph
from muletrace.graph.motifs import find_scatter_gather_pairs, find_three_account_cycles
from muletrace.graph.pagerank import compute_laundering_exposure, pagerank
from muletrace.graph.relay import (
    PARTITIONS_SETTING,
    MIN_HUB_DEGREE_SETTING,
    MessageRouter,
)
from muletrace.graph.tracing import compute_laundering_distance, trace_funds
from muletrace.operators.cleaning import clean
from muletrace.session import clone_session
from muletrace.sources.scratch import checkpoint
from tests import brute_force
from tests.support import (
    NOON,
    assert_same_rows,
    feed,
    get_executed_plan,
    keyed,
    make_transfer,
    table,
    to_sorted_tuples,
)

EDGE_SCHEMA = (
    "src string, dst string, tx_count bigint, total_usd double, any_laundering int"
)


def make_edges_df(spark, weights):
    return table(
        spark,
        EDGE_SCHEMA,
        *((*edge, weight, float(weight), 0) for edge, weight in weights.items()),
    )


def random_edges(seed, num_accounts, num_edges):
    rng = random.Random(seed)
    return {
        tuple(f"a{n}" for n in rng.sample(range(num_accounts), 2)): rng.randint(1, 4)
        for _ in range(num_edges)
    }


def path(prefix, length, closed=False):
    return {
        (f"{prefix}{n}", f"{prefix}{(n + 1) % length}"): 1
        for n in range(length - (not closed))
    }


def column(features, name):
    return {account: row[name] for account, row in features.items()}


def assert_graph_features_correct(features, edges):
    assert brute_force.group_by_label(
        column(features, "wcc_id")
    ) == brute_force.weak_groups(edges)
    assert brute_force.group_by_label(
        column(features, "scc_id")
    ) == brute_force.strong_groups(edges)
    assert column(features, "pagerank") == pytest.approx(
        brute_force.pagerank(edges), rel=1e-6
    )
    assert (
        brute_force.find_unconverged_accounts(edges, column(features, "community_id"))
        == []
    )
    for kind in ("scc", "community"):
        for group in brute_force.group_by_label(column(features, f"{kind}_id")):
            assert {features[account][f"{kind}_size"] for account in group} == {
                len(group)
            }
            assert len({features[account].wcc_id for account in group}) == 1


@pytest.fixture(scope="module")
def tangle():
    """A sparse random graph, a chain of small cycles, and a complete bipartite subgraph prone to label oscillation."""
    cycles = {
        edge: 1 for cycle in range(6) for edge in path(f"r{cycle}.", 3, closed=True)
    }
    links = {(f"r{cycle}.0", f"r{cycle + 1}.1"): 1 for cycle in range(5)}
    bipartite = {
        (f"left{left}", f"right{right}"): 1 for left in range(4) for right in range(4)
    }
    return random_edges(1, 120, 170) | cycles | links | bipartite | {("x", "y"): 1}


@pytest.fixture(scope="module")
def tangle_features(spark, tangle):
    return graph_features(build_account_graph(make_edges_df(spark, tangle)))


def test_graph_features_match_brute_force(tangle_features, tangle):
    assert_graph_features_correct(keyed(tangle_features), tangle)


def test_summary_counts_components_and_communities(tangle_features, tangle):
    wcc_sizes, scc_sizes = (
        [len(group) for group in find(tangle)]
        for find in (brute_force.weak_groups, brute_force.strong_groups)
    )
    community_sizes = [
        len(group)
        for group in brute_force.group_by_label(
            column(keyed(tangle_features), "community_id")
        )
    ]
    cyclic_scc_sizes = [size for size in scc_sizes if size > 1]
    expected = (
        sum(wcc_sizes),
        len(tangle),
        len(wcc_sizes),
        max(wcc_sizes),
        len(cyclic_scc_sizes),
        sum(cyclic_scc_sizes),
        max(scc_sizes),
        len(community_sizes),
        max(community_sizes),
    )
    assert to_sorted_tuples(summarize(tangle_features)) == [expected]


def test_communities_do_not_depend_on_row_order(spark, tangle_features, tangle):
    graph = build_account_graph(
        make_edges_df(spark, dict(reversed(tangle.items()))).repartition(3)
    )
    assert_same_rows(
        graph.named(communities(graph)),
        tangle_features.select("account_id", "community_id"),
    )


def test_hub_sharding_does_not_change_results(spark):
    spokes = {
        edge: 1
        for n in range(150)
        for edge in (("hub", f"a{n}"), (f"a{n + 100}", "hub"))
    }
    edges = random_edges(2, 250, 60) | spokes
    session = clone_session(spark, {MIN_HUB_DEGREE_SETTING: 10, PARTITIONS_SETTING: 8})
    graph = build_account_graph(make_edges_df(session, edges))
    with MessageRouter(graph, both_ways=True) as router:
        shard_counts = (
            router.send(graph.vertices.select("id")).groupBy("id", "shard").count()
        )
        assert shard_counts.agg(F.max("count")).first()[0] < len(spokes) / 2
    assert_graph_features_correct(keyed(graph_features(graph)), edges)


def test_each_superstep_uses_one_shuffle(spark, tangle):
    graph = build_account_graph(make_edges_df(spark, tangle))
    with MessageRouter(graph) as router:
        state = checkpoint(
            router.send(graph.vertices.select("id"))
            .groupBy(col("to").alias("id"))
            .count()
        )
        for _ in range(3):
            state = (
                router.send(state)
                .groupBy(col("to").alias("id"))
                .agg(F.sum("count").alias("count"))
            )
        assert get_executed_plan(state).count("ENSURE_REQUIREMENTS") == 3


def test_iteration_recovers_from_shuffle_and_cache_loss_after_each_checkpoint(
    spark, tangle, monkeypatch
):
    def checkpoint_and_simulate_executor_loss(state):
        checkpointed = checkpoint(state)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        return checkpointed

    monkeypatch.setattr(
        "muletrace.graph.relay.checkpoint", checkpoint_and_simulate_executor_loss
    )
    graph = build_account_graph(make_edges_df(spark, tangle))
    assert brute_force.group_by_label(
        dict(graph.named(weak_components(graph)).collect())
    ) == brute_force.weak_groups(tangle)


def test_vertex_id_collisions_are_resolved(spark):
    edges = random_edges(3, 40, 50)
    graph = build_account_graph(make_edges_df(spark, edges), id_bits=8)
    accounts = {
        vertex_id: row.account_id
        for vertex_id, row in keyed(graph.vertices, "id").items()
    }
    assert {
        (accounts[row.src_id], accounts[row.dst_id]) for row in graph.edges.collect()
    } == set(edges)


@pytest.mark.parametrize("find", [weak_components, strong_components])
def test_long_cycle_converges_in_few_sweeps(spark, find):
    labels = find(
        build_account_graph(make_edges_df(spark, path("a", 1500, closed=True))),
        max_sweeps=16,
    )
    assert labels.drop("id").distinct().count() == 1


def test_shortcutting_does_not_merge_long_cycles_linked_in_one_direction(spark):
    bidirectional = path("t", 90) | {(dst, src): 1 for src, dst in path("t", 90)}
    links = {("a5", "p0"): 1, ("p5", "b9"): 1, ("b40", "t0"): 1}
    edges = (
        path("a", 70, closed=True)
        | path("p", 6)
        | path("b", 80, closed=True)
        | bidirectional
        | links
    )
    graph = build_account_graph(make_edges_df(spark, edges))
    labels = dict(graph.named(strong_components(graph)).collect())
    assert brute_force.group_by_label(labels) == brute_force.strong_groups(edges)


@pytest.mark.parametrize(
    "algorithm", [weak_components, strong_components, pagerank, communities]
)
def test_raises_when_not_converged(spark, algorithm):
    graph = build_account_graph(
        make_edges_df(spark, path("r", 200, closed=True) | random_edges(4, 300, 450))
    )
    with pytest.raises(NotConvergedError):
        algorithm(graph, max_sweeps=1)


@pytest.fixture
def relayed_edges(monkeypatch):
    """Record the edge count of each graph passed to a new MessageRouter."""
    edge_counts = []
    original_init = MessageRouter.__init__

    def recording_init(router, graph, *args, **kwargs):
        edge_counts.append(graph.edge_count)
        original_init(router, graph, *args, **kwargs)

    monkeypatch.setattr(MessageRouter, "__init__", recording_init)
    return edge_counts


def test_later_label_propagation_sweeps_process_only_the_frontier(spark, relayed_edges):
    slow_chain = {(f"s{n}", f"s{n + 1}"): 20 - n for n in range(7)}
    edges = slow_chain | {
        (f"hub{n // 20}", f"leaf{n}"): 1 + 100 * (n % 20 == 0) for n in range(400)
    }
    graph = build_account_graph(make_edges_df(spark, edges))
    labels = dict(graph.named(communities(graph, whole_sweeps=1)).collect())

    assert (
        labels.keys() == set(brute_force.get_accounts(edges))
        and brute_force.find_unconverged_accounts(edges, labels) == []
    )
    assert relayed_edges[0] == len(edges) > 4 * max(relayed_edges[1:])


def test_long_chain_traversal_prunes_visited_accounts(spark, fx_rates, relayed_edges):
    minute = timedelta(minutes=1)
    chain = [
        make_transfer(
            f"c{n}", f"c{n + 1}", ts=NOON + n * minute, is_laundering=int(n == 0)
        )
        for n in range(24)
    ]
    fan_out = [
        make_transfer("c1", f"near{n}", ts=NOON + 99 * minute) for n in range(200)
    ]
    transfers = clean(
        feed(
            spark,
            *chain,
            *fan_out,
            make_transfer("c24", "near0", ts=NOON + 30 * minute),
        ),
        fx_rates,
    )

    arrival_times = {f"1_{hop.to_acct}": hop.ts for hop in chain + fan_out} | {
        "1_near0": NOON + 30 * minute
    }
    assert_same_rows(
        trace_funds(transfers),
        [(account, ts, account == "1_c1") for account, ts in arrival_times.items()],
    )
    distances = keyed(
        compute_laundering_distance(build_account_graph(account_edges(transfers)))
    )
    assert [distances[f"1_c{n}"].hops for n in range(1, 25)] == list(
        range(24)
    ) and distances["1_near0"].hops == 1
    assert relayed_edges == [225, 6, 225, 5]


def test_single_unlabelled_edge(spark):
    edges = make_edges_df(spark, {("A", "B"): 500})
    graph = build_account_graph(edges)

    assert_same_rows(graph.named(pagerank(graph)), [("A", 20 / 57), ("B", 37 / 57)])
    assert to_sorted_tuples(
        compute_degrees(edges).select("account_id", "passthrough_ratio")
    ) == [("A", 100), ("B", 0)]
    assert to_sorted_tuples(compute_laundering_exposure(graph)) == [
        ("A", False, 0),
        ("B", False, 0),
    ]
    assert to_sorted_tuples(compute_laundering_distance(graph)) == [
        ("A", None, None),
        ("B", None, None),
    ]


def test_three_account_cycles_match_brute_force(spark):
    edges = random_edges(5, 14, 110)
    candidates = [
        (a, b, c)
        for a, b, c in permutations(brute_force.get_accounts(edges), 3)
        if a < min(b, c)
    ]
    weights_by_cycle = {
        cycle: [edges.get(edge) for edge in zip(cycle, (*cycle[1:], cycle[0]))]
        for cycle in candidates
    }
    expected = [
        (*cycle, sum(weights), float(min(weights)), 0)
        for cycle, weights in weights_by_cycle.items()
        if all(weights)
    ]
    assert_same_rows(find_three_account_cycles(make_edges_df(spark, edges)), expected)


def make_pass_through_features(edges):
    balanced_flow_cols = {
        "flow_imbalance": lit(0.0),
        "usd_in": lit(1.0),
        "usd_out": lit(1.0),
    }
    return (
        compute_degrees(edges)
        .withColumnsRenamed({"in_degree": "n_in", "out_degree": "n_out"})
        .withColumns(balanced_flow_cols)
    )


@pytest.mark.parametrize("hub_size", [100, 5])
def test_scatter_gather_pairs_match_brute_force(spark, hub_size):
    edges = random_edges(6, 25, 220)
    accounts = brute_force.get_accounts(edges)
    expected = []
    for src, dst in permutations(accounts, 2):
        paths = [
            (edges[src, via], edges[via, dst])
            for via in accounts
            if {(src, via), (via, dst)} <= edges.keys()
        ]
        if len(paths) >= 3:
            expected.append(
                (
                    src,
                    dst,
                    len(paths),
                    *(float(sum(leg_weights)) for leg_weights in zip(*paths)),
                )
            )
    edges_df = make_edges_df(spark, edges)
    assert_same_rows(
        find_scatter_gather_pairs(
            edges_df, make_pass_through_features(edges_df), hub_size=hub_size
        ),
        expected,
    )


def test_motif_search_avoids_path_explosion_through_two_hubs(spark):
    spokes = spark.range(60_000).selectExpr(
        "stack(4, 's' || id, 'h1', 's' || id, 'h2', 'h1', 'r' || id, 'h2', 'r' || id)",
        "1L",
        "1d",
        "0",
    )
    edges = make_edges_df(
        spark, {("s7", "third"): 1, ("third", "r9"): 1, ("r1", "s2"): 1}
    ).union(spokes)

    assert to_sorted_tuples(
        find_scatter_gather_pairs(edges, make_pass_through_features(edges))
    ) == [("s7", "r9", 3, 3, 3)]
    assert [row[:3] for row in to_sorted_tuples(find_three_account_cycles(edges))] == [
        ("h1", "r1", "s2"),
        ("h2", "r1", "s2"),
    ]


def test_scatter_gather_handles_account_connected_to_many_hubs(spark):
    legs = "'clearing', 'h' || id, 's' || id, 'h' || id, 'h' || id, 'collector', 'h' || id, 'r' || id"
    spokes = spark.range(20_000).selectExpr(f"stack(4, {legs})", "1L", "1d", "0")
    edges = make_edges_df(spark, {("s0", "h1"): 1, ("s0", "h2"): 1}).union(spokes)
    pairs = find_scatter_gather_pairs(
        edges, make_pass_through_features(edges), hub_size=1
    )
    assert to_sorted_tuples(pairs) == [
        ("clearing", "collector", 20_000, 20_000, 20_000),
        ("s0", "collector", 3, 3, 3),
    ]


def test_scatter_gather_skips_endpoints_sharing_only_their_third_hub(spark):
    endpoint_legs = [f"'s' || id, 'h{hub}'" for hub in (1, 2, 3)] + [
        f"'h{hub}', 'r' || id" for hub in (3, 4, 5)
    ]
    degree_padding_legs = [f"'h{hub}', 'x' || id" for hub in (1, 2)] + [
        f"'y' || id, 'h{hub}'" for hub in (4, 5)
    ]
    spokes = spark.range(60_000).selectExpr(
        f"stack(10, {', '.join(endpoint_legs + degree_padding_legs)})", "1L", "1d", "0"
    )
    extra_hub_edges = {
        edge: 1
        for hub in (1, 2, 4, 5)
        for edge in ((f"a{hub}", f"h{hub}"), (f"h{hub}", f"b{hub}"))
    }
    non_hub_edges = {
        edge: 1 for via in ("q1", "q2") for edge in (("s7", via), (via, "r9"))
    }
    edges = make_edges_df(spark, extra_hub_edges | non_hub_edges).union(spokes)
    assert to_sorted_tuples(
        find_scatter_gather_pairs(edges, make_pass_through_features(edges))
    ) == [("s7", "r9", 3, 3, 3)]
