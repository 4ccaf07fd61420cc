"""Account groupings for investigation: community profiles and cases of linked alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit, posexplode

from muletrace.functions.arithmetic import total
from muletrace.graph.components import weak_components
from muletrace.graph.edges import account_edges
from muletrace.graph.layout import Graph, build_account_graph
from muletrace.operators.joins import lookup


def profile_communities(graph: Graph, communities: DataFrame) -> DataFrame:
    """Compute each community's size, internal transfer volume and number of accounts linked to known laundering.

    ``cohesion`` is the fraction of its members' transfer endpoints whose counterparty is also a member.
    ``modularity`` is the community's contribution to weighted modularity, so the column sums to the overall score.
    """
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            communities.select("id", "community_id").toDF(
                f"{endpoint}_id", f"{endpoint}_group"
            ),
            f"{endpoint}_id",
        )
    is_internal = col("src_group") == col("dst_group")
    is_internal_src = is_internal & (col("end") == 0)
    transfer_stats = (
        edges.select(
            "*",
            posexplode(array("src_group", "dst_group")).alias("end", "community_id"),
        )
        .groupBy("community_id")
        .agg(
            total("tx_count").alias("ends"),
            total("tx_count", is_internal_src).alias("internal_tx"),
            total("total_usd", is_internal_src).alias("internal_usd"),
        )
    )
    member_stats = (
        graph.vertices.join(communities, "id")
        .groupBy("community_id")
        .agg(
            F.min("account_id").alias("first_account"),
            count("*").alias("accounts"),
            count_if("on_labelled_edge").alias("labeled_accounts"),
        )
    )
    internal_endpoints = col("internal_tx") * 2
    total_endpoints = graph.edges.agg(total("tx_count") * 2).scalar()
    return member_stats.join(transfer_stats, "community_id").select(
        *member_stats.columns,
        "internal_tx",
        "internal_usd",
        (internal_endpoints / col("ends")).alias("cohesion"),
        (
            internal_endpoints / total_endpoints - (col("ends") / total_endpoints) ** 2
        ).alias("modularity"),
    )


def group_alerts_into_cases(
    alert_queue: DataFrame, clean_transfers: DataFrame
) -> DataFrame:
    """Group alerts into cases when their accounts transact directly or through other alerted accounts.

    A single scheme raises an alert for each of its accounts but should go to one investigator. Each alert gets a
    ``case_id`` (the smallest ``candidate_id`` in the case), ``case_alerts`` (the number of alerts in the case) and
    ``case_usd`` (the amount transferred between the case's accounts).
    """
    for endpoint in ("from_account", "to_account"):
        clean_transfers = lookup(
            clean_transfers,
            alert_queue.select(col("account_id").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    graph = build_account_graph(account_edges(clean_transfers))
    linked_accounts = graph.vertices.join(weak_components(graph), "id").select(
        "account_id", "wcc_id", "out_usd"
    )
    alerts = alert_queue.select("candidate_id", "account_id", "risk_score").join(
        linked_accounts, "account_id", "left"
    )
    cases = alerts.groupBy("wcc_id").agg(
        F.min("candidate_id").alias("case_id"),
        count("*").alias("case_alerts"),
        total("out_usd").alias("case_usd"),
    )
    singleton_defaults = {
        "case_id": col("candidate_id"),
        "case_alerts": lit(1),
        "case_usd": lit(0.0),
    }
    return lookup(alerts, cases, "wcc_id", "left").select(
        "candidate_id",
        "account_id",
        "risk_score",
        *(
            coalesce(name, default).alias(name)
            for name, default in singleton_defaults.items()
        ),
    )
