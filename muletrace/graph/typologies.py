"""Detect groups of transfers that match known laundering typologies. Detection does not use labels.

1. If a payment forwards a recent receipt minus a small fee, both are marked *relayed*. Cycles, stacks, walks and
   scatter/gather patterns consist of relayed transfers; fan-in, fan-out and bipartite patterns of non-relayed ones.
2. Time is bucketed into slots. An account's transfers of one kind in consecutive slots form an *episode*.
3. Short episodes connected by transfers form a *scheme*. A long episode would merge all of a busy account's
   counterparties into one scheme, so it is split into overlapping windows, each treated as a separate scheme.
4. Each scheme is classified by the in- and out-degrees of its accounts.

All payments with a timestamp and two accounts are considered. Size, amounts and duration are used only for ranking.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    stack,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.functions.clock import DAY, HOUR, to_epoch_micros, to_whole_minutes
from muletrace.graph.components import weak_components
from muletrace.graph.layout import build_account_graph
from muletrace.operators.folding import aggregate_by_key
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import top_n_per_group, with_running_aggregates
from muletrace.operators.patterns import select_timed_payments
from muletrace.sources.scratch import materialize

_RELAY_JOIN_KEYS = ["account_id", "band", "slot", "bands_up", "slots_back"]


@dataclass(frozen=True)
class SchemeRules:
    """Thresholds for scheme detection. Durations are in microseconds.

    A slot lasts ``max_hold`` for relayed transfers and ``burst_slot`` otherwise. Episodes longer than ``short_slots``
    are split into overlapping windows, so that any span of up to ``window_slots`` fits entirely within one window.
    """

    max_fee: float = 0.05
    max_hold: int = 2 * DAY
    burst_slot: int = 8 * HOUR
    short_slots: int = 5
    window_slots: int = 9
    min_counterparties: int = 3
    # Fan, bipartite and single-relay patterns are common in legitimate traffic and stand out only by payment size.
    notable_usd: float = 5_000


def _find_relay_candidates(transfers: DataFrame, rules: SchemeRules) -> DataFrame:
    """Return payments and receipts with a potential match nearby in amount (``band``) and time (``slot``).

    This prefilter is highly selective and needs only the bucket keys. Account hash collisions only add false positives.
    """
    usd = col("amount_usd")
    is_payment = col("pays")
    cell_keys = ["holder", "band", "slot"]
    sides = stack(lit(2), "from_account", lit(1), "to_account", lit(0)).alias(
        "account_id", "pays"
    )
    band = floor(log(usd) / -math.log(1 - rules.max_fee))
    slot = floor(col("at") / rules.max_hold)
    endpoints = transfers.where(usd > 0).select(
        "tx_id", "at", usd, sides, band.alias("band"), slot.alias("slot")
    )
    endpoints = endpoints.withColumn("holder", F.hash("account_id"))

    def shift_cell(sign: int) -> list[Column]:
        return [
            col("holder"),
            col("band") + sign * col("up"),
            col("slot") - sign * col("back"),
        ]

    # A receipt flags its own cell; a payment flags the four cells that may hold its receipt. Each case has its own bit.
    flag_specs = list(enumerate([(0, 0, 0), *product([1], [0, 1], [0, 1])]))
    flags = array(*(struct(*map(lit, (1 << bit, *spec))) for bit, spec in flag_specs))
    flag_cols = inline(flags).alias("mark", "side", "up", "back")
    bitmask = col("found")
    flagged = (
        endpoints.select(*cell_keys, is_payment, flag_cols)
        .where(col("side") == is_payment)
        .select(*shift_cell(1), "mark")
    )
    bit_cols = {f"bit_{bit}": col("mark").bitwiseAND(1 << bit) for bit, _ in flag_specs}
    flagged = flagged.toDF(*cell_keys, "mark").withColumns(bit_cols).drop("mark")
    cells = aggregate_by_key(
        flagged, dict.fromkeys(bit_cols, "max"), ["holder"]
    ).withColumn("found", sum(map(col, bit_cols)))
    matched_cells = (
        cells.where((bitmask % 2 == 1) & (bitmask > 1))
        .select("*", flag_cols)
        .where(bitmask.bitwiseAND(col("mark")) > 0)
    )
    candidate_keys = materialize(
        matched_cells.select(xxhash64(*shift_cell(-1), "side").alias("home")), "cells"
    )
    endpoints = endpoints.withColumn("home", xxhash64(*cell_keys, is_payment)).drop(
        *cell_keys
    )
    candidates = materialize(
        lookup(endpoints, candidate_keys, "home", "left_semi").drop("home"), "ends"
    )
    return candidates.withColumns({"band": band, "slot": slot})


def find_relayed_transfers(transfers: DataFrame, rules: SchemeRules) -> DataFrame:
    """Return the ``tx_id`` of payments that forward a receipt within the fee and hold limits, and of those receipts.

    Amounts are bucketed into log-scale bands one fee wide, so a payment's receipts fall in two bands and two slots.
    Each of those four cells leaves one time bound and one amount bound to check. After adjusting signs, a match exists
    if and only if the running maximum of the other side's ``level`` reaches the row's own. Pairs are never enumerated.
    """
    min_forward_ratio = 1 - rules.max_fee
    max_hold = rules.max_hold
    event_time = col("at")
    usd = col("amount_usd")
    is_payment = col("pays")
    band_offset = col("bands_up")
    slot_offset = col("slots_back")
    candidates = (
        _find_relay_candidates(transfers, rules)
        .withColumn("bands_up", explode(lit([0, 1])))
        .withColumn("slots_back", explode(lit([0, 1])))
        .withColumns(
            {
                "band": col("band") + is_payment * band_offset,
                "slot": col("slot") - is_payment * slot_offset,
                "moment": (1 - 2 * slot_offset)
                * (
                    2 * (event_time - is_payment * slot_offset * max_hold)
                    + 1
                    - is_payment
                ),
                "level": when(band_offset == 0, usd)
                .when(is_payment == 1, -usd)
                .otherwise(-usd * min_forward_ratio),
            }
        )
    )
    # Most cells contain only payments or only receipts, and it is cheaper to prune those with a semi join first.
    candidates = candidates.withColumn("cell", xxhash64(*_RELAY_JOIN_KEYS))
    mixed_cells = (
        candidates.groupBy("cell")
        .agg((F.min(is_payment) < F.max(is_payment)).alias("is_mixed"))
        .where("is_mixed")
    )
    candidates = materialize(
        lookup(candidates, materialize(mixed_cells, "cells"), "cell", "left_semi"),
        "entries",
    )

    # Payments search backward for a receipt. With the signs flipped, receipts search forward for a payment.
    sign = col("sign")
    is_probe = (is_payment == 1) == (sign == 1)
    sort_key = sign * col("moment")
    level = sign * col("level")
    bidirectional = candidates.withColumn("sign", explode(lit([1, -1])))
    max_exprs = {"best_offer": when(~is_probe, level)}
    with_running_max = with_running_aggregates(
        bidirectional,
        [*_RELAY_JOIN_KEYS, "sign"],
        floor(sort_key / HOUR),
        [sort_key],
        maxima=max_exprs,
    )
    return (
        with_running_max.where(is_probe & (col("best_offer") >= level))
        .select("tx_id")
        .distinct()
    )


def _assign_episodes(transfers: DataFrame, rules: SchemeRules) -> DataFrame:
    """Add the source and destination episodes to each transfer.

    Accounts are sessionized separately for each role: relaying, sending non-relayed funds, and receiving them.
    For short episodes with more than one transfer, ``src`` and ``dst`` hold the episode id. For long episodes,
    ``src_windows`` and ``dst_windows`` hold the ids of the one or two windows containing the transfer.
    """
    account_cols = {"src": "from_account", "dst": "to_account"}
    non_relay_roles = {"src": "sends", "dst": "gets"}
    roles = {
        side: when(col("relayed"), "relays").otherwise(role)
        for side, role in non_relay_roles.items()
    }
    slot_length = when(col("relayed"), rules.max_hold).otherwise(rules.burst_slot)
    bucketed = materialize(
        transfers.withColumn("slot", floor(col("at") / slot_length)).drop("at"),
        "transfers",
    )
    # Each window partition holds at most a few rows per calendar day.
    partition_keys = ["account_id", "role"]
    slot_window = Window.partitionBy(partition_keys).orderBy("slot")
    episode_window = Window.partitionBy(*partition_keys, "episode")
    length = count("*").over(episode_window)
    slot_offset = col("slot") - F.min("slot").over(episode_window)
    is_long = col("length") > rules.short_slots
    stride = rules.window_slots
    stride_index = floor(col("place") / stride)
    last_window = greatest(ceil(col("length") / stride) - 2, lit(0))
    windows = sequence(
        greatest(stride_index - 1, lit(0)), least(stride_index, last_window)
    )
    sides = stack(
        lit(2),
        *(column for side in roles for column in (account_cols[side], roles[side])),
    ).alias(*partition_keys)
    # Sort by account so that the counts compress well in the shuffle for the window functions.
    episodes = (
        aggregate_by_key(
            bucketed.select(sides, "slot", lit(1).alias("count")),
            {"count": "sum"},
            partition_keys,
        )
        .sortWithinPartitions(*partition_keys, "slot")
        .withColumn("episode", col("slot") - row_number().over(slot_window))
        .withColumns(
            {
                "length": length,
                "place": slot_offset,
                "transfers": F.sum("count").over(episode_window),
            }
        )
        .where(col("transfers") > 1)
        .select(
            *partition_keys, "slot", "episode", when(is_long, windows).alias("windows")
        )
    )
    episodes = materialize(episodes, "episodes")

    # Only the episode and window numbers are materialized. The string ids are derived on read.
    def build_id_columns(side: str) -> dict[str, Column]:
        episode = col(f"{side}_episode")
        window_numbers = col(f"{side}_numbers")
        episode_id = concat_ws(" ", episode, roles[side], account_cols[side])
        return {
            side: when(isnotnull(episode) & isnull(window_numbers), episode_id),
            f"{side}_windows": transform(
                window_numbers,
                lambda window: concat_ws(" ", lit("window"), window, episode_id),
            ),
        }

    enriched = bucketed
    for side, account_col in account_cols.items():
        join_keys = [account_col, "role", "slot"]
        side_episodes = episodes.toDF(*join_keys, f"{side}_episode", f"{side}_numbers")
        enriched = lookup(
            enriched.withColumn("role", roles[side]), side_episodes, join_keys, "left"
        )
    return materialize(enriched.drop("role", "slot"), "ends").withColumns(
        build_id_columns("src") | build_id_columns("dst")
    )


def _group_connected_transfers(transfers: DataFrame) -> DataFrame:
    """Return the transfers that share a short episode with others, with their connected component as ``group``."""
    episode = coalesce("src", "dst")
    linked_transfers = transfers.where(episode.isNotNull())
    edge_defaults = {
        "tx_count": lit(1),
        "total_usd": lit(0.0),
        "any_laundering": lit(0),
    }
    graph = build_account_graph(
        linked_transfers.select("src", "dst")
        .dropna()
        .distinct()
        .withColumns(edge_defaults)
    )
    components = graph.named(weak_components(graph)).withColumnRenamed(
        "account_id", "episode"
    )
    with_components = lookup(
        linked_transfers.withColumn("episode", episode), components, "episode", "left"
    )
    return with_components.withColumn(
        "group", coalesce(col("wcc_id").cast("string"), "episode")
    )


def _classify_typology(rules: SchemeRules) -> Column:
    """Return an aggregate expression over a scheme's accounts that gives its typology, or null if none matches."""
    has_outgoing = col("out_degree") > 0
    has_incoming = col("in_degree") > 0
    sources = count_if(~has_incoming)
    sinks = count_if(~has_outgoing)
    intermediaries = count_if(has_outgoing & has_incoming)
    max_out_degree = F.max("out_degree")
    max_in_degree = F.max("in_degree")
    fan_threshold = rules.min_counterparties
    # The number of edges beyond a spanning tree. Each one closes an undirected cycle.
    cycle_count = F.sum("out_degree") - count("*") + 1
    relay_typology = (
        when((sources + sinks == 0) & (cycle_count > 1), "DOUBLE CYCLE")
        .when((sources == 0) | (sinks == 0), "CYCLE")
        .when(
            (cycle_count > 0) & (max_out_degree > 1) & (max_in_degree > 1),
            "SCATTER-GATHER",
        )
        .when(
            F.max(least("in_degree", "out_degree")) >= fan_threshold, "GATHER-SCATTER"
        )
        .when(intermediaries > 1, "RANDOM")
        .when(intermediaries == 1, "STACK")
    )
    burst_typology = (
        when(cycle_count > 1, "BIPARTITE")
        .when(
            (max_out_degree >= fan_threshold) & (max_out_degree >= max_in_degree),
            "FAN-OUT",
        )
        .when(max_in_degree >= fan_threshold, "FAN-IN")
    )
    return when(bool_or("relayed"), relay_typology).otherwise(burst_typology)


def find_schemes(silver: DataFrame, rules: SchemeRules = SchemeRules()) -> DataFrame:
    """Detect schemes and return one row per (scheme, transfer) pair, with ``scheme_id`` and ``typology``.

    The parallel chains of a stack share no accounts, so each is reported as a separate scheme.
    """
    columns = ("tx_id", "ts", "from_account", "to_account", "amount_usd")
    transfers = select_timed_payments(silver).select(*columns, "at")
    relayed = find_relayed_transfers(transfers, rules).withColumn("relayed", lit(True))
    with_episodes = _assign_episodes(
        transfers.join(relayed, "tx_id", "left").fillna({"relayed": False}), rules
    )
    windowed = with_episodes.withColumn(
        "group", explode(flatten(array_compact(array("src_windows", "dst_windows"))))
    )
    grouped = (
        _group_connected_transfers(with_episodes)
        .select("group", "relayed", *columns)
        .union(windowed.select("group", "relayed", *columns))
    )
    grouped = materialize(grouped, "groups")

    is_outgoing = col("end") == 0
    typologies = (
        grouped.select("group", "relayed", "from_account", "to_account")
        .distinct()
        .select(
            "*",
            posexplode(array("from_account", "to_account")).alias("end", "account_id"),
        )
        .groupBy("group", "relayed", "account_id")
        .agg(
            count_if(is_outgoing).alias("out_degree"),
            count_if(~is_outgoing).alias("in_degree"),
        )
        .groupBy("group")
        .agg(_classify_typology(rules).alias("typology"))
    )
    scheme_id = shiftrightunsigned(xxhash64("group"), 1).alias("scheme_id")
    return lookup(grouped, typologies.where(isnotnull("typology")), "group").select(
        scheme_id, "typology", *columns
    )


def _compute_overlaps(schemes: DataFrame, ground_truth: DataFrame) -> DataFrame:
    """Count the transfers in each scheme that match each confirmed attempt's deduplicated transfers."""
    join_keys = ["ts", "src", "dst"]
    detected = schemes.withColumnsRenamed({"from_account": "src", "to_account": "dst"})
    detected = detected.groupBy(*join_keys, "scheme_id", "typology").count()
    confirmed = ground_truth.select(
        *join_keys, "attempt_id", col("typology").alias("confirmed_typology")
    ).distinct()
    return (
        lookup(confirmed, detected, join_keys)
        .groupBy("scheme_id", "typology", "attempt_id", "confirmed_typology")
        .agg(F.sum("count").alias("confirmed_transfers"))
    )


def _is_mostly_large_transfers(rules: SchemeRules) -> Column:
    """Return an aggregate expression that is true if over half of a scheme's transfers are at least ``notable_usd``."""
    return count_if(col("amount_usd") >= rules.notable_usd) * 2 > count("*")


def describe_schemes(
    schemes: DataFrame, ground_truth: DataFrame, rules: SchemeRules = SchemeRules()
) -> DataFrame:
    """Return one row per scheme, with ranking metrics and the confirmed attempt that overlaps it most."""
    is_outgoing = col("end") == 0
    scheme_stats = (
        schemes.select(
            "*",
            posexplode(array("from_account", "to_account")).alias("end", "account_id"),
        )
        .groupBy("scheme_id", "typology")
        .agg(
            F.min("account_id").alias("first_account"),
            count_distinct("account_id").alias("accounts"),
            count_if(is_outgoing).alias("n_transfers"),
            total("amount_usd", is_outgoing).alias("total_usd"),
            F.min("amount_usd").alias("min_usd"),
            _is_mostly_large_transfers(rules).alias("notable"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            to_whole_minutes(
                to_epoch_micros(F.max("ts")) - to_epoch_micros(F.min("ts"))
            ).alias("duration_minutes"),
        )
    )
    best_matches = top_n_per_group(
        _compute_overlaps(schemes, ground_truth),
        ["scheme_id"],
        [desc("confirmed_transfers"), "attempt_id"],
        1,
    )
    summary = scheme_stats.join(
        best_matches.drop("place", "typology"), "scheme_id", "left"
    )
    return summary.withColumn(
        "confirmed_transfers", zero_if_null("confirmed_transfers")
    )


def score_schemes(
    schemes: DataFrame, ground_truth: DataFrame, rules: SchemeRules = SchemeRules()
) -> DataFrame:
    """Compute precision and recall per typology. A scheme matches a confirmed attempt if they share any transfer.

    ``attempts_named`` counts the attempts matched by a scheme of the same typology.
    """
    overlaps = materialize(_compute_overlaps(schemes, ground_truth), "overlaps")
    typology_matches = bool_or(col("typology") == col("confirmed_typology")).alias(
        "named"
    )
    precision = (
        schemes.groupBy("scheme_id", "typology")
        .agg(_is_mostly_large_transfers(rules).alias("notable"))
        .join(overlaps.groupBy("scheme_id").agg(typology_matches), "scheme_id", "left")
        .groupBy("typology")
        .agg(
            count("*").alias("schemes"),
            count("named").alias("schemes_confirmed"),
            count_if("notable").alias("notable_schemes"),
            count_if(col("notable") & isnotnull("named")).alias("notable_confirmed"),
        )
    )
    recall = (
        ground_truth.select("attempt_id", "typology")
        .distinct()
        .join(
            overlaps.groupBy("attempt_id").agg(typology_matches), "attempt_id", "left"
        )
        .groupBy("typology")
        .agg(
            count("*").alias("attempts"),
            count("named").alias("attempts_found"),
            count_if("named").alias("attempts_named"),
        )
    )
    metrics = {
        "scheme_precision": try_divide("schemes_confirmed", "schemes"),
        "notable_precision": try_divide("notable_confirmed", "notable_schemes"),
        "attempt_recall": try_divide("attempts_found", "attempts"),
    }
    return precision.join(recall, "typology", "full").fillna(0).withColumns(metrics)
