"""Queries for the account graph."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.graph import (
    communities,
    components,
    edges,
    features,
    groups,
    layout,
    motifs,
    pagerank,
    tracing,
)
from muletrace.operators import alerts
from muletrace.operators.behaviour import behaviour_features
from muletrace.plans.features import build_graph_features
from muletrace.plans.incremental import merge_components
from muletrace.queries import upstream
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import Lake


def account_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directed, weighted account graph with one edge per ordered account pair."""
    return edges.account_edges(upstream.load_clean_transfers(spark, data_dir))


def undirected_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one undirected edge per account pair, flagging reciprocal pairs."""
    return edges.to_undirected_edges(account_edges(spark, data_dir))


def account_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees, USD inflow and outflow, and pass-through ratio for each account in the graph."""
    return edges.compute_degrees(account_edges(spark, data_dir)).select(
        *edges.DEGREE_COLUMNS
    )


def weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weakly connected components, each identified by its minimum account ID."""
    graph = upstream.build_unweighted_graph(spark, data_dir)
    return components.add_group_summary(
        graph.named(components.weak_components(graph)), "wcc_id", "wcc_size"
    )


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find strongly connected components, each identified by its minimum account ID."""
    graph = upstream.build_unweighted_graph(spark, data_dir)
    members = components.add_group_summary(
        graph.named(components.strong_components(graph)), "scc_id", "scc_size"
    )
    return members.select("*", features.in_cycle_component())


def weak_components_merge(
    spark: SparkSession, data_dir: str, last_old_load: date = date(2022, 9, 7)
) -> DataFrame:
    """Store the components as of ``last_old_load``, apply later loads and report which components merged."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    in_initial_batch = col("ingest_date") <= last_old_load
    merge_components(
        lake,
        inputs.transfers.where(in_initial_batch),
        inputs.fx_rates,
        f"up to {last_old_load}",
    )
    return merge_components(
        lake,
        inputs.transfers.where(~in_initial_batch),
        inputs.fx_rates,
        f"after {last_old_load}",
    )


def account_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's PageRank, weighted by transfer count."""
    graph = upstream.graph(spark, data_dir)
    return graph.named(pagerank.pagerank(graph))


def account_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's community ID and size, using weighted label propagation."""
    community_features = features.graph_features(
        upstream.graph(spark, data_dir), ["community"]
    )
    return community_features.select("account_id", "community_id", "community_size")


def community_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile community size, internal volume, cohesion and labelled accounts to find clusters in the graph's core."""
    graph = upstream.graph(spark, data_dir)
    return groups.profile_communities(graph, communities.communities(graph))


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the published graph features: degrees, flows, PageRank, components, cycle membership and communities."""
    return build_graph_features(upstream.build_lake_with_silver(spark, data_dir))


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of graph size, connected components, cyclic components and communities."""
    return features.summarize(
        features.graph_features(
            upstream.graph(spark, data_dir), ["wcc", "scc", "community"]
        )
    )


def top_central_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by PageRank, with their degrees and strongly connected component size."""
    return features.get_top_by_pagerank(
        features.graph_features(upstream.graph(spark, data_dir), ["pagerank", "scc"])
    )


def laundering_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest known laundering account upstream of each account and the distance in hops."""
    return tracing.compute_laundering_distance(
        upstream.build_unweighted_graph(spark, data_dir)
    )


def laundering_exposure_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each account's exposure using personalized PageRank seeded with known laundering accounts."""
    return pagerank.compute_laundering_exposure(upstream.graph(spark, data_dir))


def funds_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the accounts laundered funds could reach via time-ordered transfers, with the earliest arrival time."""
    return tracing.trace_funds(upstream.load_transfers_with_duplicates(spark, data_dir))


def network_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate internal, inbound and outbound flows for each small cyclic network."""
    transfers = upstream.materialize_clean_transfers(spark, data_dir)
    scc_features = features.graph_features(
        layout.build_account_graph(edges.account_edges(transfers)), ["scc"]
    )
    return alerts.aggregate_network_flows(transfers, scc_features)


def three_account_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all three-account payment cycles, including those inside the giant component."""
    return motifs.find_three_account_cycles(account_edges(spark, data_dir))


def scatter_gather_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sender-receiver pairs linked by three or more pass-through accounts."""
    # Self-loops do not affect the result, and sharing the filter across both branches lets Spark deduplicate once.
    transfers = upstream.load_clean_transfers(spark, data_dir).where(
        is_between_distinct_accounts()
    )
    return motifs.find_scatter_gather_pairs(
        edges.account_edges(transfers), behaviour_features(transfers)
    )
