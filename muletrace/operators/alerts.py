"""Build the alert queue and suspicious network tables from a model-based or rule-based ``risk_score``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    format_string,
    least,
    lit,
    posexplode,
    sort_array,
    when,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.functions.reasons import (
    MAX_REASONS,
    explanation,
    in_small_network,
    count_reasons,
)
from muletrace.functions.transfers import is_between_distinct_accounts
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import top_n_per_group, top_k_rows
from muletrace.sources.scratch import materialize

QUEUE_SIZE = 1000
EVIDENCE_PER_ALERT = 5

# Constants used in the published tables.
CANDIDATE_ID_FORMAT = "SAR-%05d"
NEW_STATUS = "new"
NO_NETWORK = -1
NETWORK_TYPOLOGY = "CYCLE-BEARING"


def rule_score() -> Column:
    """Return the fraction of alert reasons that apply, as a risk score from 0 to 1. Requires no labels."""
    return count_reasons() / MAX_REASONS


def attribute_evidence(silver: DataFrame, alerted_accounts: DataFrame) -> DataFrame:
    """Attribute each transfer to its sender if alerted, otherwise to its receiver if alerted.

    Returns ``account_id`` and ``tx_id``. Uses two equi-joins because a single join on "sender or receiver" would be
    planned as a nested loop join.
    """
    transfers = silver.select("tx_id", "from_account", "to_account")
    for key in ("from_account", "to_account"):
        alerts = alerted_accounts.select(
            col("account_id").alias(key), col("account_id").alias(f"alerted_{key}")
        )
        transfers = lookup(transfers, alerts, key, "left")
    attributed_account = coalesce("alerted_from_account", "alerted_to_account")
    return transfers.where(attributed_account.isNotNull()).select(
        attributed_account.alias("account_id"), "tx_id"
    )


def with_supporting_ids(
    alerted_accounts: DataFrame, evidence: DataFrame, n: int = EVIDENCE_PER_ALERT
) -> DataFrame:
    """Add ``supporting_tx_ids``: the ``n`` smallest transfer IDs in each account's ``evidence``, comma-separated."""
    tx_ids = (
        top_n_per_group(evidence, ["account_id"], ["tx_id"], n)
        .groupBy("account_id")
        .agg(
            sort_array(collect_list("tx_id"))
            .cast("array<string>")
            .alias("supporting_tx_ids")
        )
    )
    tx_ids_csv = concat_ws(",", "supporting_tx_ids")
    return alerted_accounts.join(tx_ids, "account_id", "left").withColumn(
        "supporting_tx_ids", tx_ids_csv
    )


def evidence_summary(silver: DataFrame, alerted_accounts: DataFrame) -> DataFrame:
    """Return ``n_evidence`` and ``supporting_tx_ids`` per alerted account. Scales to any number of accounts."""
    alerted_accounts = materialize(alerted_accounts.select("account_id"), "alerted")
    evidence = materialize(attribute_evidence(silver, alerted_accounts), "evidence")
    counts = alerted_accounts.join(
        evidence.groupBy("account_id").count(), "account_id", "left"
    )
    return with_supporting_ids(
        counts.select("account_id", zero_if_null("count").alias("n_evidence")), evidence
    )


def top_risk_accounts(scores: DataFrame, k: int = QUEUE_SIZE) -> DataFrame:
    """Return the top ``k`` accounts by ``risk_score``, ranked in ``place``. Break ties by ascending ``account_id``."""
    return top_k_rows(scores, [desc("risk_score"), "account_id"], k)


def sar_candidates(
    scores: DataFrame, graph_features: DataFrame, silver: DataFrame, k: int = QUEUE_SIZE
) -> DataFrame:
    """Build the queue of suspicious activity report (SAR) candidates, with reasons, evidence and network ID.

    The top ``k`` accounts are materialized first so that Spark knows the queue's size and broadcasts it. The large
    tables are then scanned once and not shuffled.
    """
    queue = materialize(top_risk_accounts(scores, k), "queue")
    networks = graph_features.where(in_small_network()).join(
        queue, "account_id", "left_semi"
    )
    return (
        with_supporting_ids(queue, attribute_evidence(silver, queue))
        .join(
            networks.select("account_id", col("scc_id").alias("network_id")),
            "account_id",
            "left",
        )
        .orderBy("place")
        .limit(k)
        .select(
            format_string(CANDIDATE_ID_FORMAT, "place").alias("candidate_id"),
            "account_id",
            coalesce("network_id", lit(NO_NETWORK)).alias("network_id"),
            "risk_score",
            (col("usd_in") + col("usd_out")).alias("total_flow_usd"),
            explanation().alias("explanation"),
            "supporting_tx_ids",
            lit(NEW_STATUS).alias("status"),
            "label",
        )
    )


def suspicious_networks(graph_features: DataFrame, scores: DataFrame) -> DataFrame:
    """Return one row per small strongly connected component, ordered by descending risk.

    ``total_flow_usd`` sums all outgoing payments of the members, including those to accounts outside the component.
    """
    return (
        graph_features.where(in_small_network())
        .select("account_id", "scc_id", "out_usd")
        .join(scores.select("account_id", "risk_score", "label"), "account_id", "left")
        .groupBy(col("scc_id").alias("network_id"))
        .agg(
            F.min("account_id").alias("first_account"),
            count("*").alias("account_count"),
            F.sum("out_usd").alias("total_flow_usd"),
            # Cap at the max: floating-point rounding can push the mean of equal doubles just above it.
            least(avg("risk_score"), F.max("risk_score")).alias("mean_risk"),
            F.max("risk_score").alias("max_risk"),
            count_if(col("label") == 1).alias("labeled_accounts"),
            lit(NETWORK_TYPOLOGY).alias("typology"),
        )
        .orderBy(desc("max_risk"), "first_account")
    )


def aggregate_network_flows(
    clean_transfers: DataFrame, graph_features: DataFrame
) -> DataFrame:
    """Aggregate internal, inbound and outbound flows for each small strongly connected component."""
    members = materialize(
        graph_features.where(in_small_network()).select("account_id", "scc_id"),
        "members",
    )
    transfers = clean_transfers.where(is_between_distinct_accounts())
    for side in ("from", "to"):
        transfers = lookup(
            transfers,
            members.toDF(f"{side}_account", f"{side}_network"),
            f"{side}_account",
            "left",
        )
    internal = col("from_network").eqNullSafe(col("to_network"))
    is_sender = col("end") == 0
    flows = {
        "internal": internal & is_sender,
        "inbound": ~internal & ~is_sender,
        "outbound": ~internal & is_sender,
    }
    agg_exprs = []
    for name, condition in flows.items():
        agg_exprs += [
            count_if(condition).alias(f"{name}_tx"),
            total("amount_usd", condition).alias(f"{name}_usd"),
        ]
    internal_ts = when(internal, col("ts"))
    flow_totals = (
        transfers.select(
            "*", posexplode(array("from_network", "to_network")).alias("end", "scc_id")
        )
        .where(col("scc_id").isNotNull())
        .groupBy("scc_id")
        .agg(
            *agg_exprs,
            F.min(internal_ts).alias("first_ts"),
            F.max(internal_ts).alias("last_ts"),
        )
    )
    networks = members.groupBy("scc_id").agg(
        F.min("account_id").alias("first_account"), count("*").alias("account_count")
    )
    return networks.join(flow_totals, "scc_id").drop("scc_id")
