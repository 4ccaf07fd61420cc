"""Exact motif finding in the account graph, without cross joining a high-degree account's senders and receivers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    size,
    stack,
    struct,
    when,
    xxhash64,
)

from muletrace.functions.arithmetic import total
from muletrace.functions.reasons import is_pass_through
from muletrace.graph.edges import compute_degrees
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import top_n_per_group
from muletrace.sources.scratch import materialize

_ENDPOINT_KEY = ["inbound", "account"]


def find_three_account_cycles(edges: DataFrame) -> DataFrame:
    """Return each directed three-account cycle once, starting at its smallest account id.

    Each cycle is enumerated only from its lowest-degree vertex (Suri and Vassilvitskii, 2011). With m edges, no
    account has more than sqrt(2m) higher-degree neighbours, and the highest-degree account has none.
    """
    edges = materialize(edges, "edges")
    candidate_accounts = compute_degrees(edges).where(
        (col("in_degree") > 0) & (col("out_degree") > 0)
    )
    degrees = candidate_accounts.select(
        "account_id", col("in_degree") + col("out_degree")
    )
    for endpoint in ("src", "dst"):
        edges = lookup(edges, degrees.toDF(endpoint, f"{endpoint}_degree"), endpoint)
    is_ascending = struct("src_degree", "src") < struct("dst_degree", "dst")
    edge_attrs = struct(
        "tx_count",
        "total_usd",
        col("any_laundering").eqNullSafe(1).cast("int").alias("labelled"),
    )
    edges = materialize(
        edges.select(
            "src", "dst", edge_attrs.alias("facts"), is_ascending.alias("rises")
        ),
        "edges",
    )

    outgoing_edges = edges.where("rises").drop("rises").toDF("quiet", "next", "first")
    incoming_edges = (
        edges.where(~col("rises")).drop("rises").toDF("last", "quiet", "third")
    )
    closing_edges = edges.drop("rises").toDF("next", "last", "second")
    cycles = lookup(
        outgoing_edges.join(incoming_edges, "quiet"), closing_edges, ["next", "last"]
    )

    members = least(
        array("quiet", "next", "last"),
        array("next", "last", "quiet"),
        array("last", "quiet", "next"),
    )
    hops = [col(hop) for hop in ("first", "second", "third")]
    return cycles.select(
        *(
            members[index].alias(f"account_{letter}")
            for index, letter in enumerate("abc")
        ),
        sum(hop["tx_count"] for hop in hops).alias("tx_count"),
        least(*(hop["total_usd"] for hop in hops)).alias("min_edge_usd"),
        sum(hop["labelled"] for hop in hops).alias("labeled_edges"),
    )


def _select_legs_by_direction(
    legs: DataFrame, inbound: bool, **columns: str
) -> DataFrame:
    """Select the legs into or out of intermediaries, aliasing ``columns`` given as ``new_name="old_name"``."""
    return legs.where(col("inbound") == inbound).select(
        *(col(old).alias(new) for new, old in columns.items())
    )


def _generate_candidate_paths(
    legs: DataFrame, min_paths: int, is_joinable: Column
) -> DataFrame:
    """Generate candidate paths (``src``, ``dst``, ``via``) for endpoints connected by ``is_joinable`` legs.

    Each endpoint's ``min_paths - 1`` busiest intermediaries are excluded from the join. Two endpoints with enough
    paths must still share one of the others (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
    """
    busiest = top_n_per_group(
        legs, _ENDPOINT_KEY, [desc("busyness"), "via"], min_paths - 1
    )
    legs = lookup(
        legs.where(is_joinable),
        busiest.groupBy(_ENDPOINT_KEY).agg(collect_list("via").alias("aside")),
        _ENDPOINT_KEY,
    )
    legs = materialize(
        legs.where(
            (size("aside") == min_paths - 1) & ~array_contains("aside", col("via"))
        ),
        "legs",
    )
    inbound_legs = _select_legs_by_direction(
        legs, True, src="account", via="via", aside_in="aside"
    )
    joined_legs = lookup(
        inbound_legs,
        _select_legs_by_direction(
            legs, False, dst="account", via="via", aside_out="aside"
        ),
        "via",
    )
    return joined_legs.select(
        "src",
        "dst",
        explode(concat(array("via"), "aside_in", "aside_out")).alias("via"),
    )


def _verify_paths(candidates: DataFrame, legs: DataFrame) -> DataFrame:
    inbound_legs = _select_legs_by_direction(
        legs, True, src="account", via="via", payload_in="payload"
    )
    outbound_legs = _select_legs_by_direction(
        legs, False, dst="account", via="via", payload_out="payload"
    )
    return lookup(
        lookup(candidates.distinct(), inbound_legs, ["src", "via"]),
        outbound_legs,
        ["dst", "via"],
    )


def _kinds(hub_legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each endpoint's hub-set signature (``kind``) and hub count (``hubs``), and the legs of each signature.

    Endpoints with the same hubs share a signature, which replaces ``account`` in the returned legs. It is built from
    two hash sums, so the hubs never have to be collected into one row.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "via").cast("decimal(20,0)")) for seed in (0, 1)
    ]
    endpoints = hub_legs.groupBy(_ENDPOINT_KEY).agg(
        concat_ws(" ", *hash_sums).alias("kind"), count("*").alias("hubs")
    )
    endpoints = materialize(endpoints, "ends")
    representatives = endpoints.groupBy("inbound", "kind").agg(
        F.min("account").alias("account")
    )
    legs = lookup(hub_legs, representatives, _ENDPOINT_KEY).withColumns(
        {"account": col("kind"), "payload": lit(0)}
    )
    return endpoints, materialize(legs.drop("kind"), "kinds")


def _find_shared_hubs(pairs: DataFrame, signature_legs: DataFrame) -> DataFrame:
    """Find the hubs shared by each signature pair in ``pairs``, taking candidates from the side with fewer hubs."""
    signature_pairs = pairs.select(
        "src_kind", "dst_kind", col("src_hubs") <= col("dst_hubs")
    ).toDF("src", "dst", "inbound")
    probe_keys = signature_pairs.distinct().withColumn(
        "account", when(col("inbound"), col("src")).otherwise(col("dst"))
    )
    candidates = lookup(signature_legs, probe_keys, _ENDPOINT_KEY).select(
        "src", "dst", "via"
    )
    return (
        _verify_paths(candidates, signature_legs)
        .select("src", "dst", "via")
        .toDF("src_kind", "dst_kind", "via")
    )


def _generate_hub_candidates(
    hub_legs: DataFrame, candidates: DataFrame, min_paths: int
) -> DataFrame:
    """Generate paths through hubs for pairs already in ``candidates`` and pairs sharing at least ``min_paths`` hubs.

    Matching runs on hub-set signatures rather than individual endpoints. Only signatures that share enough hubs are
    expanded, so every pair added here qualifies for the result.
    """
    endpoints, signature_legs = _kinds(hub_legs)
    signature_paths = _verify_paths(
        _generate_candidate_paths(signature_legs, min_paths, lit(True)), signature_legs
    )
    matched = signature_paths.groupBy(
        col("src").alias("src_kind"), col("dst").alias("dst_kind")
    ).count()
    matched = matched.where(col("count") >= min_paths).drop("count")
    candidates = candidates.select("src", "dst").distinct()
    for inbound, endpoint in ((True, "src"), (False, "dst")):
        members = _select_legs_by_direction(
            endpoints,
            inbound,
            **{
                endpoint: "account",
                f"{endpoint}_kind": "kind",
                f"{endpoint}_hubs": "hubs",
            },
        )
        matched = lookup(members, matched, f"{endpoint}_kind")
        candidates = lookup(candidates, members, endpoint)
    pairs = materialize(matched.unionByName(candidates), "pairs")
    return lookup(
        pairs, _find_shared_hubs(pairs, signature_legs), ["src_kind", "dst_kind"]
    ).select("src", "dst", "via")


def find_parallel_paths(legs: DataFrame, min_paths: int, hub_size: int) -> DataFrame:
    """Find two-hop paths (``src``, ``via``, ``dst``) between distinct endpoints.

    The result is complete for every pair with at least ``min_paths`` paths.

    ``legs`` has one row, with a ``payload``, for each ``account`` that is ``inbound`` to or outbound from an
    intermediary ``via``. Paths include ``payload_in`` and ``payload_out``. An intermediary's ``busyness`` is an upper
    bound on the leg count of its smaller side, and it is a hub if that exceeds ``hub_size``. Inbound and outbound
    legs are joined directly only for non-hubs, which produces at most ``hub_size`` rows per leg.
    """
    is_hub = col("busyness") > hub_size
    candidates = _generate_candidate_paths(legs, min_paths, ~is_hub)
    if not legs.where(is_hub).isEmpty():
        candidates = materialize(candidates, "candidates")
        candidates = candidates.union(
            _generate_hub_candidates(legs.where(is_hub), candidates, min_paths)
        )
    return _verify_paths(candidates.where(col("src") != col("dst")), legs)


def find_scatter_gather_pairs(
    edges: DataFrame,
    behaviour: DataFrame,
    min_intermediaries: int = 3,
    hub_size: int = 100,
) -> DataFrame:
    """Find sender-receiver pairs linked by at least ``min_intermediaries`` (2 or more) pass-through accounts."""
    intermediaries = behaviour.where(is_pass_through()).select(
        col("account_id").alias("via"), least("n_in", "n_out").alias("busyness")
    )
    both_directions = stack(lit(2), lit(True), "src", "dst", lit(False), "dst", "src")
    legs = edges.select(
        both_directions.alias("inbound", "account", "via"),
        col("total_usd").alias("payload"),
    )
    return (
        find_parallel_paths(
            materialize(lookup(legs, intermediaries, "via"), "legs"),
            min_intermediaries,
            hub_size,
        )
        .groupBy("src", "dst")
        .agg(
            count("*").alias("intermediaries"),
            total("payload_in").alias("scattered_usd"),
            total("payload_out").alias("gathered_usd"),
        )
        .where(col("intermediaries") >= min_intermediaries)
    )
