"""The per-account graph feature table and its summary statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    when,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.graph.communities import communities
from muletrace.graph.components import strong_components, weak_components
from muletrace.graph.layout import Graph
from muletrace.graph.pagerank import pagerank
from muletrace.operators.folding import full_join_by_key
from muletrace.operators.joins import with_group_totals
from muletrace.session import run_concurrently

COLUMNS = (
    "account_id",
    "in_degree",
    "out_degree",
    "in_usd",
    "out_usd",
    "pagerank",
    "wcc_id",
    "scc_id",
    "scc_size",
    "in_cycle_component",
    "community_id",
    "community_size",
    "passthrough_ratio",
)


def in_cycle_component() -> Column:
    """Flag accounts on a directed cycle, where outgoing funds can return to the account."""
    return (col("scc_size") > 1).alias("in_cycle_component")


def _compute_scc_membership(graph: Graph) -> DataFrame:
    return with_group_totals(
        strong_components(graph, sparse=True), "scc_id", scc_size=count("*")
    )


def _fill_singleton_components(features: DataFrame) -> DataFrame:
    """Default missing SCCs to singletons. Most accounts are on no cycle, so this avoids aggregating them."""
    filled = features.withColumns(
        {"scc_id": coalesce("scc_id", "id"), "scc_size": coalesce("scc_size", lit(1))}
    )
    return filled.select("*", in_cycle_component())


def _compute_community_membership(graph: Graph) -> DataFrame:
    return with_group_totals(
        communities(graph), "community_id", community_size=count("*")
    )


MEASURES = {
    "pagerank": pagerank,
    "wcc": weak_components,
    "scc": _compute_scc_membership,
    "community": _compute_community_membership,
}


def graph_features(
    graph: Graph, measures: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Return degree and flow features per account, plus the columns of the selected ``measures``.

    The algorithms run concurrently so that the small final iterations of one do not leave the cluster idle.
    """
    measure_dfs = run_concurrently(
        graph.spark, *(partial(MEASURES[name], graph) for name in measures)
    )
    vertices = graph.vertices.select(
        "id", *(column for column in COLUMNS if column in graph.vertices.columns)
    )
    features = full_join_by_key([vertices, *measure_dfs], "id", graph.vertex_count)
    if "scc" in measures:
        features = _fill_singleton_components(features)
    return features.select([column for column in COLUMNS if column in features.columns])


def summarize(features: DataFrame) -> DataFrame:
    """Return one row with the graph's size and the count and maximum size of its components and communities."""
    group_columns = ("wcc_id", "scc_id", "community_id")
    groups = (
        features.select(
            "out_degree", posexplode(array(*group_columns)).alias("kind", "group")
        )
        .groupBy("kind", "group")
        .agg(count("*").alias("size"), F.sum("out_degree").alias("edges"))
    )
    is_wcc, is_scc, is_community = (
        col("kind") == index for index in range(len(group_columns))
    )
    is_cyclic = is_scc & (col("size") > 1)

    def max_group_size(condition: Column) -> Column:
        return zero_if_null(F.max(when(condition, col("size"))))

    return groups.agg(
        total("size", is_wcc).alias("vertices"),
        total("edges", is_wcc).alias("edges"),
        count_if(is_wcc).alias("weak_components"),
        max_group_size(is_wcc).alias("largest_wcc"),
        count_if(is_cyclic).alias("cyclic_components"),
        total("size", is_cyclic).alias("cyclic_accounts"),
        max_group_size(is_scc).alias("largest_scc"),
        count_if(is_community).alias("communities"),
        max_group_size(is_community).alias("largest_community"),
    )


def get_top_by_pagerank(features: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` accounts with the highest PageRank."""
    columns = ("account_id", "in_degree", "out_degree", "pagerank", "scc_size")
    return features.select(*columns).orderBy(desc("pagerank"), "account_id").limit(k)
