"""A class-weighted gradient-boosted tree classifier for detecting laundering accounts."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit, posexplode

from muletrace.errors import SingleClassError
from muletrace.model.split import SEED, class_sizes, class_weight
from muletrace.schemas import MODEL_FEATURES
from muletrace.sources import files
from muletrace.sources.scratch import enable_checkpoints

_MIN_ACCOUNTS_PER_TASK = 5_000
_MAX_ACCOUNTS_PER_TASK = 4_000_000

# MLlib's GBT margin (the weighted sum of tree predictions) is half the log-odds.
_LOG_ODDS_PER_MARGIN = 2


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters. ``bins`` is the number of histogram bins per feature."""

    trees: int = 400
    depth: int = 6
    learning_rate: float = 0.1
    row_sample: float = 0.8
    feature_sample: float = 0.8
    seed: int = SEED
    bins: int = 256


def _cast_to_float32(name: str) -> Column:
    limit = float(np.finfo(np.float32).max)
    return greatest(least(col(name).cast("double"), lit(limit)), lit(-limit)).cast(
        "float"
    )


def feature_vector(features: Sequence[str]) -> Column:
    """Assemble ``features`` into a vector column, encoding booleans as 0 or 1.

    Values are rounded to float32. The last digits of a distributed sum depend on summation order, and that noise
    should not decide which side of a tree split an account falls on.
    """
    return array_to_vector(
        array(*(_cast_to_float32(name).cast("double") for name in features))
    )


def num_fit_partitions(num_rows: int) -> int:
    """Return the number of partitions to use when training on ``num_rows`` accounts."""
    return math.ceil(
        max(
            1,
            math.sqrt(num_rows / _MIN_ACCOUNTS_PER_TASK),
            num_rows / _MAX_ACCOUNTS_PER_TASK,
        )
    )


@contextmanager
def laid_out(
    accounts: DataFrame, tasks: int, features: Sequence[str], *keep: str
) -> Iterator[DataFrame]:
    """Yield ``label``, ``features`` and the ``keep`` columns, repartitioned, sorted and cached for reuse across fits.

    Row subsampling depends on each row's partition and position. Both are determined by the accounts alone, so the
    same accounts produce the same trees on any cluster. Filtering the result gives the same layout as filtering first.
    """
    projected = accounts.select(
        "account_id",
        "label",
        *keep,
        *(_cast_to_float32(name).alias(name) for name in features),
    )
    sorted_df = (
        projected.repartition(tasks, "account_id")
        .sortWithinPartitions("account_id")
        .drop("account_id")
    )
    try:
        yield sorted_df.persist()
    finally:
        sorted_df.unpersist()


@dataclass(frozen=True)
class RiskModel:
    """A fitted GBT model, its input feature names and, if it was loaded from storage, its path."""

    trees: GBTClassificationModel
    features: tuple[str, ...]
    trees_path: str | None = None

    @classmethod
    def fit(
        cls,
        accounts: DataFrame,
        params: BoostingParams = BoostingParams(),
        features: Sequence[str] = MODEL_FEATURES,
        in_place: bool = False,
    ) -> RiskModel:
        """Train on all ``accounts`` to predict ``label``, weighting positives by negatives / positives.

        Set ``in_place`` to skip repartitioning when ``accounts`` was already prepared by :func:`laid_out`.
        """
        negatives, positives = class_sizes(accounts)
        if not (negatives and positives):
            raise SingleClassError(
                f"Training needs both classes, but there are {negatives} accounts with label 0 "
                f"and {positives} with label 1."
            )
        classifier = GBTClassifier(
            weightCol="weight",
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.learning_rate,
            subsamplingRate=params.row_sample,
            featureSubsetStrategy=str(float(params.feature_sample)),
            maxBins=params.bins,
            seed=params.seed,
        )
        enable_checkpoints(accounts.sparkSession)
        weight = class_weight(negatives, positives)
        num_partitions = num_fit_partitions(negatives + positives)
        with (
            nullcontext(accounts)
            if in_place
            else laid_out(accounts, num_partitions, features)
        ) as sorted_df:
            train_df = sorted_df.select(
                "label",
                weight.alias("weight"),
                feature_vector(features).alias("features"),
            )
            return cls(classifier.fit(train_df), tuple(features))

    def score(self, accounts: DataFrame, output_col: str = "risk_score") -> DataFrame:
        """Add the probability of label 1. Class weighting leaves it suitable for ranking, but uncalibrated."""
        scored = self.trees.transform(
            accounts.withColumn("features", feature_vector(self.features))
        )
        return scored.select(
            *accounts.columns, vector_to_array(col("probability"))[1].alias(output_col)
        )

    def with_all_leaves(self, accounts: DataFrame) -> DataFrame:
        """Add a ``leaves`` array with the account's leaf index in each tree. Leaves are numbered left to right."""
        assembled = accounts.withColumn("features", feature_vector(self.features))
        predictions = self.trees.transform(assembled, {self.trees.leafCol: "leaves"})
        return predictions.select(
            *accounts.columns, vector_to_array(col("leaves")).alias("leaves")
        )

    def with_leaves(self, accounts: DataFrame) -> DataFrame:
        """Return one row per account and ``tree`` with its ``leaf`` index. Leaves are numbered left to right."""
        return self.with_all_leaves(accounts).select(
            *accounts.columns, posexplode("leaves").alias("tree", "leaf")
        )

    def nodes(self, spark: SparkSession) -> list[tuple[float, dict[int, Row]]]:
        """Return each tree's prediction-to-log-odds scale factor and its nodes by id. Requires a loaded model."""
        trees = [
            (_LOG_ODDS_PER_MARGIN * weight, {}) for weight in self.trees.treeWeights
        ]
        for tree_id, node in spark.read.parquet(f"{self.trees_path}/data").collect():
            trees[tree_id][1][node.id] = node
        return trees

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total split gain in descending order, breaking ties by name."""
        importances = zip(
            self.features, self.trees.featureImportances.toArray().tolist(), strict=True
        )
        return dict(sorted(importances, key=lambda entry: (-entry[1], entry[0])))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the trees, along with JSON files for the feature names and importances.

        The trees go to a new subfolder and ``model.json`` is written last, so any previous model stays usable until
        the save completes.
        """
        subfolder = f"trees-{uuid.uuid4().hex}"
        self.trees.write().session(spark).save(f"{folder}/{subfolder}")
        files.write_json(spark, f"{folder}/feature_importance.json", self.importances())
        files.write_json(
            spark,
            f"{folder}/model.json",
            {"trees": subfolder, "features": self.features},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> RiskModel:
        """Load the model most recently written to ``folder`` by :meth:`save`."""
        metadata = files.read_json(spark, f"{folder}/model.json")
        if metadata is None:
            raise FileNotFoundError(f"No risk model is stored in {folder}.")
        trees_path = f"{folder}/{metadata['trees']}"
        return cls(
            GBTClassificationModel.read().session(spark).load(trees_path),
            tuple(metadata["features"]),
            trees_path,
        )
