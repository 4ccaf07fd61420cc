"""Build the graph and model feature tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from muletrace.graph.edges import account_edges
from muletrace.graph.features import graph_features, get_top_by_pagerank, summarize
from muletrace.graph.layout import build_account_graph
from muletrace.operators.behaviour import (
    behaviour_features,
    population_summary,
    with_graph_features,
)
from muletrace.session import run_concurrently
from muletrace.sources.lake import GRAPH_FEATURES, MODEL_FEATURES, TRANSACTIONS, Lake
from muletrace.sources.scratch import materialize


def build_graph_features(lake: Lake, silver: DataFrame | None = None) -> DataFrame:
    """Publish the graph features of ``silver`` (default: the rebuilt table) and report graph statistics."""
    edges = account_edges(
        lake.read(TRANSACTIONS) if silver is None else silver, packed=silver is None
    )
    features = lake.write(GRAPH_FEATURES, graph_features(build_account_graph(edges)))
    lake.report("graph_summary", summarize(features))
    lake.report("most_central_accounts", get_top_by_pagerank(features))
    return features


def build_model_features(lake: Lake, silver: DataFrame | None = None) -> DataFrame:
    """Publish per-account model features from ``silver`` and the stored graph features; report a population summary."""
    packed = silver is None
    transfers = lake.read(TRANSACTIONS) if packed else silver
    graph_df = lake.read(GRAPH_FEATURES)
    # Upper bound on the account count: every account outside the graph has at least one self-transfer.
    max_accounts = (
        graph_df.count() + transfers.where("is_self_loop").count() if packed else None
    )
    features = lake.write(
        MODEL_FEATURES,
        with_graph_features(
            behaviour_features(transfers, packed), graph_df, max_accounts
        ),
    )
    lake.report("model_population", population_summary(features))
    return features


def derive_features(
    clean_transfers: DataFrame,
    measures: Sequence[str] = ("pagerank", "scc", "community"),
) -> tuple[DataFrame, DataFrame]:
    """Return the model features and graph features of any materialized transfers, without publishing either.

    Only the requested graph ``measures`` are computed, by default those used by the model.
    """
    behaviour_df, graph_df = run_concurrently(
        clean_transfers.sparkSession,
        lambda: materialize(
            behaviour_features(clean_transfers, packed=True), "behaviour"
        ),
        lambda: graph_features(
            build_account_graph(account_edges(clean_transfers, packed=True)), measures
        ),
    )
    return with_graph_features(behaviour_df, graph_df, behaviour_df.count()), graph_df
