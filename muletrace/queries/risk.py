"""Queries for the risk model and the Gold tables derived from its scores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from muletrace.graph import groups
from muletrace.model import experiments, metrics, split
from muletrace.model.risk_model import BoostingParams
from muletrace.operators.alerts import top_risk_accounts
from muletrace.operators.behaviour import behaviour_features
from muletrace.operators.cleaning import clean_and_store
from muletrace.operators.evaluation import alert_recall_by_typology
from muletrace.plans import daily, gold, training
from muletrace.plans.features import build_model_features, derive_features
from muletrace.queries import upstream
from muletrace.queries.upstream import DEFAULT_QUERY_TREES
from muletrace.schemas import FEATURE_INPUTS
from muletrace.sources.inputs import InputTables
from muletrace.sources.lake import MODEL_FEATURES, TRANSACTIONS, Lake
from muletrace.sources.scratch import materialize


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account-level feature table: 14 behaviour features, seven graph features and the label."""
    return build_model_features(upstream.build_lake_with_graph(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, stratified 80/20 train/test split of the accounts with class weights."""
    accounts = behaviour_features(upstream.load_clean_transfers(spark, data_dir))
    return split.stratified_split(
        materialize(accounts.select("account_id", "label"), "accounts")
    )


def risk_model_training(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Train and save the model, then return each account's split, with scores for held-out accounts."""
    run = training.train(
        upstream.build_lake_with_features(spark, data_dir), BoostingParams(trees)
    )
    train_accounts = run.split.where(~split.is_held_out()).select(
        "account_id", "label", "split"
    )
    accounts = train_accounts.unionByName(
        run.held_out.withColumn("split", lit("test")), allowMissingColumns=True
    )
    return accounts.withColumn("trees", lit(trees))


def feature_importance(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Rank the 21 features by their share of the model's total gain."""
    lake = upstream.build_lake_with_features(spark, data_dir)
    return training.rank_features(
        lake, training.train(lake, BoostingParams(trees)).model
    )


def training_run_log(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Return the parameters, metrics and feature importances logged to the run table during training."""
    return training.get_run_record(
        upstream.build_lake_with_model(spark, data_dir, trees)
    )


def queue_size_curve(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Compute held-out precision and recall by queue size, to match the queue to investigator capacity."""
    run = training.train(
        upstream.build_lake_with_features(spark, data_dir), BoostingParams(trees)
    )
    return metrics.queue_size_curve(run.held_out)


def graph_feature_ablation(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Compare models using all, non-graph and graph-only features to check if graph features justify their cost."""
    accounts = upstream.build_lake_with_features(spark, data_dir).read(MODEL_FEATURES)
    return experiments.ablate(split.stratified_split(accounts), BoostingParams(trees))


def risk_model_tuning(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Return cross-validated average precision per tree depth, plus the held-out score for the best depth."""
    return training.tune_tree_depth(
        upstream.build_lake_with_features(spark, data_dir), BoostingParams(trees)
    )


def out_of_time_backtest(
    spark: SparkSession,
    data_dir: str,
    cut: datetime = datetime(2022, 9, 6),
    trees: int = DEFAULT_QUERY_TREES,
) -> DataFrame:
    """Score accounts in the period after ``cut`` with a model trained only on earlier data."""
    transfers = upstream.materialize_clean_transfers(spark, data_dir, FEATURE_INPUTS)
    return training.backtest_out_of_time(
        Lake.scratch(spark), transfers, cut, BoostingParams(trees)
    )


def account_risk_features(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Publish the Gold table of features and risk scores for all accounts."""
    return gold.publish_risk_features(
        upstream.build_lake_with_model(spark, data_dir, trees)
    )


def suspicious_networks(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Publish the Gold table of small cyclic networks with their flow and risk metrics."""
    return gold.publish_networks(
        upstream.build_lake_with_scores(spark, data_dir, trees)
    )


def sar_candidates(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Publish the Gold alert queue: the 1,000 highest-risk accounts with reasons, supporting transfers and network."""
    return gold.publish_sar_candidates(
        upstream.build_lake_with_scores(spark, data_dir, trees)
    )


def model_performance(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2022, 9, 15),
    trees: int = DEFAULT_QUERY_TREES,
) -> DataFrame:
    """Publish the Gold row of summary metrics, evaluated on the held-out accounts."""
    return gold.publish_performance(
        upstream.build_lake_with_model(spark, data_dir, trees), run_date
    )


def queue_precision(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Compute alert queue precision separately for training and held-out accounts."""
    run = training.train(
        upstream.build_lake_with_features(spark, data_dir), BoostingParams(trees)
    )
    return metrics.queue_precision(
        run.split, top_risk_accounts(run.model.score(run.split))
    )


def typology_alert_recall(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Compute the alert queue's recall of confirmed laundering attempts by typology."""
    scored_accounts = gold.publish_risk_features(
        upstream.build_lake_with_model(spark, data_dir, trees)
    )
    return alert_recall_by_typology(
        upstream.load_attempt_members(spark, data_dir),
        scored_accounts,
        top_risk_accounts(scored_accounts),
    )


def alert_score_attribution(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Return each feature's log-odds contribution per alert, alongside the rule-based explanation."""
    lake = upstream.build_lake_with_scores(spark, data_dir, trees)
    gold.publish_sar_candidates(lake)
    return gold.explain_alert_scores(lake)


def alert_cases(
    spark: SparkSession, data_dir: str, trees: int = DEFAULT_QUERY_TREES
) -> DataFrame:
    """Group alerted accounts linked by payments into cases so each scheme is investigated once."""
    lake = upstream.build_lake_with_scores(spark, data_dir, trees)
    return groups.group_alerts_into_cases(
        gold.publish_sar_candidates(lake), lake.read(TRANSACTIONS)
    )


def boosting_round_curve(
    spark: SparkSession, data_dir: str, trees: int = BoostingParams.trees
) -> DataFrame:
    """Compute a full-size model's held-out average precision after each boosting round, to tune the tree count."""
    return training.evaluate_by_tree_count(
        upstream.build_lake_with_model(spark, data_dir, trees)
    )


def model_retraining_history(
    spark: SparkSession,
    data_dir: str,
    cut: date = date(2022, 9, 7),
    trees: int = DEFAULT_QUERY_TREES,
) -> DataFrame:
    """Train on loads up to ``cut``, retrain on all loads under the same name, and audit both runs' stored artifacts."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    for raw_transfers in (
        inputs.transfers.where(col("ingest_date") <= cut),
        inputs.transfers,
    ):
        features, _ = derive_features(
            clean_and_store(raw_transfers, inputs.fx_rates, FEATURE_INPUTS)
        )
        lake.write(MODEL_FEATURES, features)
        training.train(lake, BoostingParams(trees))
    return training.audit_runs(lake)


def alert_queue_refresh(
    spark: SparkSession,
    data_dir: str,
    cut: date = date(2022, 9, 7),
    trees: int = DEFAULT_QUERY_TREES,
) -> DataFrame:
    """Return the alert queues issued by the same model after the loads up to ``cut`` and after all loads."""
    inputs = InputTables(spark, data_dir)
    lake = Lake.scratch(spark)
    for run_no, raw_transfers in enumerate(
        (inputs.transfers.where(col("ingest_date") <= cut), inputs.transfers), start=1
    ):
        daily.refresh_alerts(
            lake, raw_transfers, inputs.fx_rates, BoostingParams(trees), run_no=run_no
        )
    return daily.issued_alerts(lake).read()
