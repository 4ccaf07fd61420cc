"""Tests for the risk model and its downstream outputs, using a shared lake built from the sample data."""

import json
import math
import statistics
from collections import defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from muletrace.errors import SingleClassError
from muletrace.model.risk_model import BoostingParams, RiskModel
from muletrace.plans import training
from muletrace.plans.features import build_model_features
from muletrace.queries import evaluation_sql, network_sql, silver_sql, upstream
from muletrace.schemas import MODEL_FEATURES
from muletrace.sources import lake as tables
from tests import brute_force
from tests.support import assert_same_rows, keyed, run_sql, to_sorted_tuples


@pytest.fixture(scope="module")
def sample_lake(spark, sample_dir):
    lake = upstream.build_lake_with_graph(spark, sample_dir)
    build_model_features(lake)
    return lake


@pytest.fixture(scope="module")
def run(sample_lake):
    return training.train(sample_lake, BoostingParams(upstream.DEFAULT_QUERY_TREES))


@pytest.fixture(scope="module")
def attempts(sample_dir):
    accounts_by_attempt = defaultdict(set)
    for _, attempt_id, typology, *account_ids in to_sorted_tuples(
        run_sql(sample_dir, evaluation_sql.TRUTH_TRANSFERS)
    ):
        accounts_by_attempt[attempt_id, typology].update(account_ids)
    return accounts_by_attempt


def test_model_features_include_behaviour_features_and_have_no_nulls(
    sample_lake, sample_dir
):
    features = sample_lake.read(tables.MODEL_FEATURES)
    expected = run_sql(sample_dir, silver_sql.BEHAVIOUR_FEATURES)
    assert_same_rows(features.select(expected.column_names), expected)
    assert [
        name for name in features.columns if name not in ("account_id", "label")
    ] == list(MODEL_FEATURES)
    assert all(
        None not in row and row.graph_isolated == (row.n_in + row.n_out == 0)
        for row in features.collect()
    )


def test_directly_built_model_features_match_published_features(
    spark, sample_lake, sample_dir
):
    direct_lake = upstream.build_lake_with_features(spark, sample_dir)
    assert_same_rows(
        direct_lake.read(tables.MODEL_FEATURES), sample_lake.read(tables.MODEL_FEATURES)
    )


def test_communities_converge_with_high_modularity(sample_lake, sample_dir):
    edges = {
        (src, dst): weight
        for src, dst, weight, *_ in to_sorted_tuples(
            run_sql(sample_dir, network_sql.ACCOUNT_EDGES)
        )
    }
    community_by_account = dict(
        sample_lake.read(tables.GRAPH_FEATURES)
        .select("account_id", "community_id")
        .collect()
    )
    assert brute_force.find_unconverged_accounts(edges, community_by_account) == []
    assert brute_force.modularity(edges, community_by_account) > 0.5


def test_training_is_deterministic_regardless_of_row_order(run):
    retrained_model = RiskModel.fit(
        run.split.where("split = 'train'").repartition(7),
        BoostingParams(upstream.DEFAULT_QUERY_TREES),
    )
    assert retrained_model.importances() == pytest.approx(run.model.importances())


def test_scores_are_independent_of_core_count(spark, monkeypatch):
    random_columns = {
        name: pmod(xxhash64("id", lit(name)), lit(1000)) for name in ("x", "y", "noise")
    }
    label = (col("x") + col("y") + col("noise") > 2200).cast("int")
    accounts = (
        spark.range(45_000)
        .withColumns(random_columns)
        .withColumns({"account_id": F.hex("id"), "label": label})
    )

    def fit_and_score(num_cores):
        monkeypatch.setattr(SparkContext, "defaultParallelism", num_cores)
        model = RiskModel.fit(
            accounts.repartition(num_cores), BoostingParams(trees=2), ["x", "y"]
        )
        return model.score(accounts.where("id < 500")).select("id", "risk_score")

    assert_same_rows(fit_and_score(2), fit_and_score(8))


def test_tree_count_curve_matches_auprc_of_smaller_models(sample_lake, run):
    curve = keyed(training.evaluate_by_tree_count(sample_lake), "trees")
    test_df = run.split.where("split = 'test'")
    two_tree_model = RiskModel.fit(
        run.split.where("split = 'train'"), BoostingParams(trees=2)
    )

    assert sorted(curve) == list(range(1, 11))
    for num_trees, model in ((2, two_tree_model), (10, run.model)):
        scores = model.score(test_df).select("risk_score", "label").collect()
        assert curve[num_trees].auprc == pytest.approx(
            brute_force.average_precision(scores), abs=1e-9
        )
    assert [row for row in curve.values() if row.is_best] == [
        max(curve.values(), key=lambda row: row.auprc)
    ]


def test_training_requires_both_classes(run):
    with pytest.raises(SingleClassError, match="0 with label 1"):
        RiskModel.fit(run.split.where("label = 0"))


def test_model_ignores_constant_feature_and_scores_extreme_values(spark):
    accounts = spark.range(40).select(
        col("id").cast("string").alias("account_id"),
        (col("id") % 2).cast("int").alias("label"),
        (col("id") % 2 * 1e300).alias("huge"),
        lit(True).alias("constant"),
    )
    model = RiskModel.fit(accounts, BoostingParams(trees=2), ["constant", "huge"])
    assert model.importances() == {"huge": 1, "constant": 0}
    assert all(
        (row.risk_score > 0.5) == row.label for row in model.score(accounts).collect()
    )
