import math
from collections import Counter

import pytest

from muletrace.model import metrics
from muletrace.model.drift import compute_feature_drift
from muletrace.model.split import stratified_folds, stratified_split
from tests.support import assert_same_rows, table, to_sorted_tuples


def make_scores_df(spark, *rows):
    return table(
        spark,
        "account_id string, risk_score double, label int",
        *((f"a{n:03}", *row) for n, row in enumerate(rows)),
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0)], (5 / 6, 0.5, 5 / 3)),
        ([(0.5, 1), (0.5, 0), (0.5, 0), (0.5, 0)], (0.25, 0.25, 1.0)),
        ([(0.5, 0)], (None, 0.0, None)),
        ([], (None, None, None)),
    ],
)
def test_average_precision(spark, rows, expected):
    assert_same_rows(
        metrics.average_precision(make_scores_df(spark, *rows)).select(
            "auprc", "baseline", "lift"
        ),
        [expected],
    )


def test_precision_at_k_breaks_ties_by_account_and_caps_k_at_row_count(spark):
    accounts = make_scores_df(spark, (0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0))
    assert_same_rows(
        metrics.precision_at_k(accounts, budgets=(2, 100)).drop("signal"),
        [(2, 2, 1, 0.5, 0.5), (100, 4, 2, 0.5, 1.0)],
    )


def test_queue_size_curve_ends_with_all_accounts(spark):
    curve = metrics.queue_size_curve(
        make_scores_df(spark, (0.9, 1), (0.8, 0), (0.8, 1), (0.6, 0), (0.1, 1)), step=2
    )
    assert_same_rows(
        curve,
        [
            (2, 0.8, 1, 3, 0.5, 1 / 3),
            (4, 0.6, 2, 3, 0.5, 2 / 3),
            (5, 0.1, 3, 3, 0.6, 1.0),
        ],
    )


def test_stratified_split_is_exact_and_deterministic(spark):
    accounts = make_scores_df(spark, *[(0.0, 0)] * 88, *[(0.0, 1)] * 12)
    split = stratified_split(accounts)

    assert Counter(to_sorted_tuples(split.select("label", "split", "weight"))) == {
        (0, "train", 1): 70,
        (0, "test", 1): 18,
        (1, "train", 7): 10,
        (1, "test", 7): 2,
    }
    assert to_sorted_tuples(
        stratified_split(accounts.repartition(5))
    ) == to_sorted_tuples(split)
    assert to_sorted_tuples(stratified_split(accounts, seed=1)) != to_sorted_tuples(
        split
    )


def test_folds_are_balanced_within_each_class(spark):
    fold_sizes = Counter(
        to_sorted_tuples(
            stratified_folds(
                make_scores_df(spark, *[(0.0, 0)] * 20, *[(0.0, 1)] * 7), 3
            ).select("label", "fold")
        )
    )
    assert sorted(fold_sizes.values()) == [2, 2, 3, 6, 7, 7]


def test_drift_is_zero_within_a_bin_and_finite_for_empty_bins(spark):
    schema = "steady double, moved bigint"
    baseline_df = table(spark, schema, (0.0, 1), (-4.0, 1), (4.0, 1))
    current_df = table(spark, schema, (-0.0, 8), (-4.5, 8), (4.5, 8))
    expected = [
        ("steady", 0.0, 0.0, 0.0),
        ("moved", 1.0, 8.0, 2 * (3.5 - 0.5) / 4 * math.log(3.5 / 0.5)),
    ]
    assert_same_rows(
        compute_feature_drift(baseline_df, current_df, ["steady", "moved"]), expected
    )
