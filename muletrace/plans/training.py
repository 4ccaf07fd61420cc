"""Model training and run tracking. Each training job creates a named, numbered run and preserves earlier runs.

A run consists of rows in the run table and a folder containing its model and held-out accounts.
"""

from __future__ import annotations

import re
from dataclasses import asdict
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from muletrace.functions.clock import timestamp_ntz_literal
from muletrace.model.experiments import backtest, tune_depth
from muletrace.model.metrics import average_precision, precision_at_k
from muletrace.model.risk_model import BoostingParams, RiskModel
from muletrace.model.split import class_sizes, is_held_out, stratified_split
from muletrace.model.staging import precision_by_tree_count
from muletrace.plans.features import derive_features
from muletrace.session import run_concurrently
from muletrace.sources import files
from muletrace.sources.lake import MODEL_FEATURES, Lake
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import materialize
from muletrace.sources.versioned import VersionedTable

DEFAULT_RUN_NAME = "risk_v1"

_HELD_OUT = "held_out"
_LOGGED_PARAMS = (
    "trees",
    "depth",
    "learning_rate",
    "row_sample",
    "feature_sample",
    "seed",
)


class TrainingRun(NamedTuple):
    """The fitted model, all accounts with their ``split``, and the held-out accounts with their ``risk_score``.

    ``split`` reads lazily from the stored model features, so it is only valid until they are overwritten.
    """

    model: RiskModel
    split: DataFrame
    held_out: DataFrame


def _get_runs_path(lake: Lake, run_name: str) -> str:
    if not re.fullmatch(r"\w[\w.-]*", run_name):
        raise ValueError(
            f"A run name may only have letters, digits, '_', '.' and '-': {run_name!r}"
        )
    return lake.path(f"models/{run_name}")


def get_latest_run_number(lake: Lake, run_name: str = DEFAULT_RUN_NAME) -> int:
    """Return the 1-based number of the latest completed run of ``run_name``, or 0 if there is none."""
    pointer = files.read_json(
        lake.spark, f"{_get_runs_path(lake, run_name)}/latest.json"
    )
    if pointer or not lake.has(f"models/{run_name}"):
        return pointer["run_no"] if pointer else 0
    return (
        get_run_table(lake)
        .read(where=col("run_name") == run_name)
        .agg(F.max("run_no"))
        .first()[0]
        or 0
    )


def get_model_path(
    lake: Lake, run_name: str = DEFAULT_RUN_NAME, run_no: int | None = None
) -> str:
    """Return the model path for a run (default: the latest run of ``run_name``)."""
    return f"{_get_runs_path(lake, run_name)}/run-{run_no or get_latest_run_number(lake, run_name)}"


def load_model(
    lake: Lake, run_name: str = DEFAULT_RUN_NAME, run_no: int | None = None
) -> RiskModel:
    """Load the saved model for a run (default: the latest run of ``run_name``)."""
    return RiskModel.load(lake.spark, get_model_path(lake, run_name, run_no))


def get_run_table(lake: Lake) -> VersionedTable:
    """Return the table of parameters, metrics and feature importances for all runs."""
    schema = "run_name string, run_no int, kind string, name string, value double"
    return VersionedTable(lake, "training/runs", schema, key=("run_name", "run_no"))


def get_run_record(
    lake: Lake, run_name: str = DEFAULT_RUN_NAME, run_no: int | None = None
) -> DataFrame:
    """Return the run table rows for a run (default: the latest run of ``run_name``)."""
    run_filter = (col("run_name") == run_name) & (
        col("run_no") == (run_no or get_latest_run_number(lake, run_name))
    )
    return get_run_table(lake).read(where=run_filter).drop("run_no")


def log_run(
    lake: Lake, run_name: str, run_no: int, **values_by_kind: dict[str, float | None]
) -> None:
    """Append a run to the run table and mark it as the latest of ``run_name``. Each keyword name becomes a ``kind``."""
    rows = [
        (run_name, run_no, kind, name, None if value is None else float(value))
        for kind, values in values_by_kind.items()
        for name, value in values.items()
    ]
    table = get_run_table(lake)
    table.append(create_literal_df(lake.spark, rows, table.schema))
    files.write_json(
        lake.spark, f"{_get_runs_path(lake, run_name)}/latest.json", {"run_no": run_no}
    )


def list_runs(lake: Lake, run_name: str = DEFAULT_RUN_NAME) -> DataFrame:
    """Return one row per run of ``run_name``, with its main logged parameters and metrics."""

    def get_logged_value(name: str) -> Column:
        return F.max(
            when((col("kind") != "importance") & (col("name") == name), col("value"))
        )

    is_latest = (col("run_no") == get_latest_run_number(lake, run_name)).alias(
        "is_latest"
    )
    runs = (
        get_run_table(lake)
        .read(where=col("run_name") == run_name)
        .groupBy("run_name", "run_no", is_latest)
    )
    return runs.agg(
        get_logged_value("trees").cast("int").alias("trees"),
        get_logged_value("train_rows").cast("long").alias("train_accounts"),
        get_logged_value("positive_weight").alias("positive_weight"),
        get_logged_value("auprc").alias("auprc"),
    )


def audit_runs(lake: Lake, run_name: str = DEFAULT_RUN_NAME) -> DataFrame:
    """Extend :func:`list_runs` with ``reloaded_auprc``, recomputed from each run's saved model and test accounts."""

    def evaluate_run(run_no: int) -> DataFrame:
        held_out = Lake(lake.spark, get_model_path(lake, run_name, run_no)).read(
            _HELD_OUT
        )
        metrics = average_precision(load_model(lake, run_name, run_no).score(held_out))
        return metrics.select(lit(run_no), "accounts", "positives", "auprc")

    empty_df = create_literal_df(
        lake.spark,
        [],
        "run_no int, test_accounts long, test_positives long, reloaded_auprc double",
    )
    reloaded_metrics = reduce(
        DataFrame.union,
        map(evaluate_run, range(1, get_latest_run_number(lake, run_name) + 1)),
        empty_df,
    )
    size_columns = (
        "train_accounts",
        "test_accounts",
        "test_positives",
        "positive_weight",
    )
    runs = list_runs(lake, run_name).join(reloaded_metrics, "run_no")
    return runs.select(
        "run_name",
        "run_no",
        "is_latest",
        "trees",
        *size_columns,
        "auprc",
        "reloaded_auprc",
    )


def evaluate_by_tree_count(
    lake: Lake, run_name: str = DEFAULT_RUN_NAME, run_no: int | None = None
) -> DataFrame:
    """Compute a run's held-out average precision at each tree count, write it to the run's folder and return it."""
    run_lake = Lake(lake.spark, get_model_path(lake, run_name, run_no))
    return run_lake.write(
        "tree_curve",
        precision_by_tree_count(
            RiskModel.load(lake.spark, run_lake.root), run_lake.read(_HELD_OUT)
        ),
    )


def train(
    lake: Lake,
    params: BoostingParams = BoostingParams(),
    run_name: str = DEFAULT_RUN_NAME,
) -> TrainingRun:
    """Fit the model on 80% of the stored accounts, evaluate it on the rest, save it and log the run."""
    run_no = get_latest_run_number(lake, run_name) + 1
    model_path = get_model_path(lake, run_name, run_no)
    split_df = stratified_split(lake.read(MODEL_FEATURES), seed=params.seed)
    train_df = split_df.where(~is_held_out())
    model = RiskModel.fit(train_df, params)
    held_out = Lake(lake.spark, model_path).write(
        _HELD_OUT, model.score(split_df.where(is_held_out()), "recorded_score")
    )
    held_out = held_out.select(
        "account_id", "label", col("recorded_score").alias("risk_score")
    )

    _, (negatives, positives), overall_metrics, top_k_metrics = run_concurrently(
        lake.spark,
        partial(model.save, lake.spark, model_path),
        partial(class_sizes, train_df),
        lambda: average_precision(held_out).first(),
        precision_at_k(held_out).collect,
    )
    train_stats = {
        "positive_weight": negatives / positives,
        "train_rows": negatives + positives,
    }
    metrics = {
        "auprc": overall_metrics.auprc,
        "auprc_baseline": overall_metrics.baseline,
    }
    for row in sorted(top_k_metrics):
        metrics |= {
            f"precision_at_{row.k}": row.precision_at_k,
            f"recall_at_{row.k}": row.recall_at_k,
        }
    hyperparams = {name: asdict(params)[name] for name in _LOGGED_PARAMS}
    log_run(
        lake,
        run_name,
        run_no,
        param=hyperparams | train_stats,
        metric=metrics,
        importance=model.importances(),
    )
    held_out_stats = {
        "test_rows": overall_metrics.accounts,
        "test_positives": overall_metrics.positives,
    }
    lake.report(
        f"training_{run_name}",
        {**train_stats, "train_positives": positives, **held_out_stats, **metrics},
    )
    return TrainingRun(model, split_df, held_out)


def rank_features(lake: Lake, model: RiskModel, top_n: int = 10) -> DataFrame:
    """Return the model's features ranked by importance, with the rank in ``place``, and report the first ``top_n``."""
    ranking = list(model.importances().items())
    lake.report("leading_features", dict(ranking[:top_n]))
    rows = [
        (feature, importance, rank, rank <= top_n)
        for rank, (feature, importance) in enumerate(ranking, start=1)
    ]
    return create_literal_df(
        lake.spark,
        rows,
        "feature string, importance double, place int, in_top_ten boolean",
    )


def tune_tree_depth(
    lake: Lake, params: BoostingParams = BoostingParams(), run_name: str = "risk_tuned"
) -> DataFrame:
    """Cross-validate the tree depth on the stored accounts, and save the refitted best model under ``run_name``."""
    run_no = get_latest_run_number(lake, run_name) + 1
    cv_results, best_model = tune_depth(
        stratified_split(lake.read(MODEL_FEATURES), seed=params.seed), params
    )
    best_model.save(lake.spark, get_model_path(lake, run_name, run_no))
    log_run(lake, run_name, run_no, importance=best_model.importances())
    lake.report(f"tuning_{run_name}", cv_results)
    return cv_results


def backtest_out_of_time(
    lake: Lake,
    clean_transfers: DataFrame,
    cutoff: datetime,
    params: BoostingParams = BoostingParams(),
) -> DataFrame:
    """Train on transfers before ``cutoff``, score the accounts active from then on, and report the average precision.

    The graph, features and labels are built separately for each period to prevent data leakage into training.
    """

    def build_period_features(period_filter: Column) -> DataFrame:
        features, _ = derive_features(clean_transfers.where(period_filter))
        return materialize(features, "features")

    is_before_cutoff = col("ts") < timestamp_ntz_literal(cutoff)
    train_df, test_df = run_concurrently(
        lake.spark,
        partial(build_period_features, is_before_cutoff),
        partial(build_period_features, ~is_before_cutoff),
    )
    scores = lake.write("evaluation/backtest", backtest(train_df, test_df, params))
    lake.report("backtest", average_precision(scores))
    return scores
