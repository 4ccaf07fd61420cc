"""Upstream datasets shared by the queries, rebuilt from the input tables on each call."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from muletrace.graph.edges import account_edges
from muletrace.graph.layout import Graph, build_account_graph
from muletrace.model.risk_model import BoostingParams
from muletrace.operators.cleaning import (
    clean,
    clean_and_number,
    clean_and_store,
    enrich,
)
from muletrace.operators.truth import (
    assign_blocks,
    get_attempt_accounts,
    truth_transfers,
)
from muletrace.plans.features import (
    build_graph_features,
    build_model_features,
    derive_features,
)
from muletrace.plans.gold import publish_risk_features
from muletrace.plans.silver import build_transactions
from muletrace.plans.training import train
from muletrace.schemas import CLEAN_COLUMNS, FEATURE_INPUTS
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import MODEL_FEATURES, Lake

# Queries train their model on demand, so they default to fewer trees than the 400 used by a scheduled run.
DEFAULT_QUERY_TREES = 10

# Also for speed, a replay restarts its job once by default rather than after every load. The output is the same.
DEFAULT_QUERY_BATCHES = 2


def load_clean_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean transfers without IDs, evaluated lazily."""
    inputs = InputTables(spark, data_dir)
    return clean(inputs.transfers, inputs.fx_rates)


def materialize_clean_transfers(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Materialize the given ``columns`` of the clean transfers for reuse across Spark jobs."""
    inputs = InputTables(spark, data_dir)
    return clean_and_store(inputs.transfers, inputs.fx_rates, columns)


def load_transfers_with_ids(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return ``tx_id`` and the given ``columns`` of the clean transfers."""
    inputs = InputTables(spark, data_dir)
    return clean_and_number(inputs.transfers, inputs.fx_rates, columns)


def graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the account graph from the clean transfers."""
    return build_account_graph(account_edges(load_clean_transfers(spark, data_dir)))


def load_transfers_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched transfers without the deduplication shuffle, for results that duplicates cannot affect."""
    inputs = InputTables(spark, data_dir)
    return enrich(inputs.transfers, inputs.fx_rates)


def build_unweighted_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Build the account graph for topology-only queries. Its counts and amounts include duplicates."""
    return build_account_graph(
        account_edges(load_transfers_with_duplicates(spark, data_dir))
    )


def truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ground-truth transfers from the pattern file."""
    return truth_transfers(assign_blocks(InputTables(spark, data_dir).pattern_lines))


def load_attempt_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts involved in each laundering attempt in the pattern file."""
    return get_attempt_accounts(truth(spark, data_dir))


def build_rule_features(transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the model features and graph features used by the alert rules."""
    return derive_features(transfers, ["scc"])


def build_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with the Silver transfers."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    build_transactions(lake, inputs.transfers, inputs.fx_rates)
    return lake


def build_lake_with_graph(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with the Silver transfers and the graph features."""
    lake = build_lake_with_silver(spark, data_dir)
    build_graph_features(lake)
    return lake


def build_lake_with_graph_and_model(
    spark: SparkSession, data_dir: str, trees: int
) -> Lake:
    """Build a scratch lake with the Silver transfers, both feature tables and a trained model."""
    lake = build_lake_with_graph(spark, data_dir)
    build_model_features(lake)
    train(lake, BoostingParams(trees))
    return lake


def build_lake_with_scores(spark: SparkSession, data_dir: str, trees: int) -> Lake:
    """Build a scratch lake with the Silver transfers, both feature tables, a model and every account's score."""
    lake = build_lake_with_graph_and_model(spark, data_dir, trees)
    publish_risk_features(lake)
    return lake


def build_lake_with_features(spark: SparkSession, data_dir: str) -> Lake:
    """Build a scratch lake with only the model features, which need no transfer IDs or weakly connected components."""
    features, _ = derive_features(
        materialize_clean_transfers(spark, data_dir, FEATURE_INPUTS)
    )
    lake = Lake.scratch(spark)
    lake.write(MODEL_FEATURES, features)
    return lake


def build_lake_with_model(spark: SparkSession, data_dir: str, trees: int) -> Lake:
    """Build a scratch lake with the model features, a trained model and its run record."""
    lake = build_lake_with_features(spark, data_dir)
    train(lake, BoostingParams(trees))
    return lake
