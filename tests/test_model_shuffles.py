"""Tests that training minimizes shuffles of the account data without changing the fitted models."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, md5, nullif, pmod, sqrt, xxhash64
from muletrace.model.risk_model import (
    BoostingParams,
    RiskModel,
    num_fit_partitions,
    laid_out,
)
from muletrace.model.split import is_held_out, stratified_split
from muletrace.schemas import MODEL_FEATURES
from muletrace.sources.scratch import materialize
from tests.shuffles import measure_shuffle_bytes
from tests.support import assert_same_rows

STUMP_PARAMS = BoostingParams(trees=1, depth=1, bins=4)


@pytest.fixture(scope="module")
def accounts(spark):
    """Synthetic accounts whose label is derived from two of their features."""
    feature_cols = {
        name: sqrt(pmod(xxhash64("id", lit(name)), lit(50))) for name in MODEL_FEATURES
    }
    id_and_label_cols = {
        "account_id": md5(F.hex("id")),
        "label": (col("n_out") + col("pagerank") > 12).cast("int"),
    }
    return materialize(
        spark.range(20_000, numPartitions=2)
        .withColumns(feature_cols)
        .withColumns(id_and_label_cols),
        "accounts",
    )


@pytest.fixture(scope="module")
def split(accounts):
    return stratified_split(accounts)


@pytest.fixture(scope="module")
def one_shuffle(spark, split):
    return measure_shuffle_bytes(
        spark, split.where(~is_held_out()).repartition(2, "account_id").toArrow
    )[1]


def test_fit_on_subset_of_prepartitioned_data_matches_standalone_fit(accounts):
    in_subset = col("id") % 3 != 0
    params = BoostingParams(trees=2, depth=3)
    features = ["n_out", "n_in"]
    standalone_model = RiskModel.fit(accounts.where(in_subset), params, features)
    with laid_out(
        accounts,
        num_fit_partitions(accounts.where(in_subset).count()),
        MODEL_FEATURES,
        "id",
    ) as partitioned_df:
        in_place_model = RiskModel.fit(
            partitioned_df.where(in_subset), params, features, in_place=True
        )
    assert not partitioned_df.is_cached
    assert (
        standalone_model.score(in_place_model.score(accounts, "other"))
        .where("other != risk_score")
        .isEmpty()
    )


def test_stratified_split_shuffles_minimal_data(spark, accounts, one_shuffle):
    _, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: stratified_split(accounts).toArrow()
    )
    assert shuffle_bytes < 0.1 * one_shuffle


@pytest.mark.parametrize(("size", "names"), [(0, 1), (3, 3), (41, 2), (5_003, 5_003)])
def test_split_holds_out_lowest_hashes_per_class_with_duplicate_and_null_account_ids(
    spark, size, names
):
    account_id = F.hex(nullif(col("id") % names, lit(0)))
    label = (col("id") % 3 == 0).cast("int")
    accounts = spark.range(size).select(
        account_id.alias("account_id"), label.alias("label")
    )
    expected = []
    for label in (0, 1):
        sorted_rows = (
            accounts.where(col("label") == label)
            .orderBy(xxhash64(lit(42), "account_id"))
            .collect()
        )
        expected += [
            (*row, "test" if rank < round(len(sorted_rows) / 5) else "train")
            for rank, row in enumerate(sorted_rows)
        ]
    assert_same_rows(stratified_split(accounts).drop("weight"), expected)
