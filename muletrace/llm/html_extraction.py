"""Extract the main text of web pages using a decision tree over shallow text block features.

The features follow Kohlschütter, Fankhauser and Nejdl (2010): the word count and link density of a block and
its neighbours. Region hints from the markup are additional features that the tree can use but does not require.
The tree is trained with MLlib. Extraction is a single map over the pages: a block's neighbours are in the same row,
so no shuffle is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from muletrace.llm.html_blocks import FEATURES, compute_block_features, parse_blocks
from muletrace.llm.html_examples import generate_labelled_blocks
from muletrace.sources.literal import create_literal_df

_FEATURE_SCHEMA = ", ".join(f"{name} double" for name in FEATURES)


class SplitNode(NamedTuple):
    """An internal decision tree node. Leaves are plain booleans, with ``True`` meaning content."""

    feature: int
    threshold: float
    at_most: SplitNode | bool
    above: SplitNode | bool


def _parse_tree(lines: Iterator[str], features: Sequence[str]) -> SplitNode | bool:
    """Parse the next subtree from MLlib's ``toDebugString``, the only public view of the tree structure in Python."""
    line = next(lines)
    if not (match := re.search(r"feature (\d+) <= (\S+)\)", line)):
        return line.endswith("1.0")
    left_child = _parse_tree(lines, features)
    next(lines)
    return SplitNode(
        FEATURES.index(features[int(match[1])]),
        float(match[2]),
        left_child,
        _parse_tree(lines, features),
    )


def _is_content(node: SplitNode | bool, features: tuple) -> bool:
    while not isinstance(node, bool):
        node = node.at_most if features[node.feature] <= node.threshold else node.above
    return node


def extract_content(tree: SplitNode | bool, html: str) -> str:
    """Return the text of the blocks that ``tree`` classifies as content, one per line in document order."""
    blocks = parse_blocks(html)
    return "\n".join(
        block.text
        for block, row in zip(blocks, compute_block_features(blocks))
        if _is_content(tree, row)
    )


def extract_block_features(pages_df: DataFrame) -> DataFrame:
    """Return one row per block with ``page_id``, ``block_no``, ``text`` and the features, to label for training."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page_id, html in zip(batch["page_id"], batch["html"]):
                if blocks := parse_blocks(html.as_py() or ""):
                    block_columns = [
                        pa.repeat(page_id, len(blocks)),
                        list(range(len(blocks))),
                        [b.text for b in blocks],
                    ]
                    feature_columns = [
                        list(map(float, column))
                        for column in zip(*compute_block_features(blocks))
                    ]
                    yield pa.record_batch(
                        block_columns + feature_columns,
                        names=["page_id", "block_no", "text", *FEATURES],
                    )

    html_df = pages_df.select(col("page_id").cast("long"), col("html").cast("string"))
    return html_df.mapInArrow(
        featurize_batches,
        f"page_id long, block_no long, text string, {_FEATURE_SCHEMA}",
    )


@dataclass(frozen=True)
class BlockClassifier:
    """A fitted decision tree that classifies text blocks as content or boilerplate."""

    tree: SplitNode | bool

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        features: Sequence[str] = FEATURES,
        max_depth: int = 12,
    ) -> BlockClassifier:
        """Train on blocks with the given ``features`` (all by default) and a ``label`` column (1 for content).

        Rows with nulls are dropped. If no rows remain, the classifier treats every block as content.
        """
        training_df = labelled_df.select(
            *features, col("label").cast("double")
        ).dropna()
        if training_df.isEmpty():
            return cls(True)
        assembled_df = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(training_df)
        estimator = DecisionTreeClassifier(
            maxDepth=max_depth,
            minInstancesPerNode=2,
            maxBins=128,
            impurity="entropy",
            seed=0,
        )
        return cls(
            _parse_tree(
                iter(estimator.fit(assembled_df).toDebugString.splitlines()[1:]),
                features,
            )
        )

    @classmethod
    def built_in(
        cls, spark: SparkSession, features: Sequence[str] = FEATURES
    ) -> BlockClassifier:
        """Train a classifier on the built-in synthetic training set."""
        labelled_df = create_literal_df(
            spark, generate_labelled_blocks(), f"{_FEATURE_SCHEMA}, label double"
        )
        return cls.fit(labelled_df.coalesce(1), features)

    def main_text(self, html: Column | str) -> Column:
        """Apply :func:`extract_content` to a column. Null or content-free pages yield an empty string, never null."""
        tree = self.tree

        @arrow_udf("string")
        def main_text(pages: pa.Array) -> pa.Array:
            return pa.array(
                (extract_content(tree, page.as_py()) for page in pages),
                pa.string(),
                size=len(pages),
            )

        return main_text(coalesce(html, lit("")))
