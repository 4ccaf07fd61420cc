"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes a session, the previous stage's output and the corpus directory. The two filters are trained on that
corpus and its labels. Every stage except the last preserves its input columns, regardless of their names. Texts of
any length are read in full, and empty input produces empty output.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from muletrace.llm import mixing, packing
from muletrace.llm.corpus import Corpus, join_by_id
from muletrace.llm.near_duplicates import drop_near_duplicates
from muletrace.llm.quality import QualityClassifier
from muletrace.llm.toxicity import ToxicityTagger
from muletrace.session import build_session
from muletrace.sources.scratch import materialize, temporary_scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the corpus's quality labels.

    Null and blank texts are dropped, and scores equal to the threshold are kept. Rows are scored on text alone, so
    duplicates get the same result. If no document is labelled good, every text containing words is kept.
    """
    corpus = Corpus(spark, sf_dir)
    positive_docs = join_by_id(
        corpus.documents,
        corpus.labels.where(col("quality") == 1).select("doc_id"),
        "left_semi",
    )
    return QualityClassifier.fit(positive_docs, corpus.documents).keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic span.

    Null and blank texts are kept, and scores equal to the threshold are dropped. Duplicate rows get the same result.
    If no document is labelled toxic, all rows are kept.
    """
    corpus = Corpus(spark, sf_dir)
    return ToxicityTagger.from_labels(corpus.documents, corpus.labels).drop_toxic(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles).

    Null and blank texts never match and are kept. Rows with a null id are dropped. If rows share an id, the one with
    the most shingles is used.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources with weights 1, 2, 3, 1, ..., preserving total size. A document appears at most three times.

    Each source meets its target word count exactly, so its last row may be truncated. Null is treated as its own
    source. Texts without words and rows with a null id are dropped, and rows are deduplicated by id.
    """
    sizes = mixing.compute_document_sizes(docs)
    mixture = mixing.build_mixture(
        sizes, mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    )
    return mixing.select_mixture_documents(docs, mixture)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into training sequences, interleaving the sources evenly across ``sequence_id``.

    Duplicate rows and rows with a null id are included. Texts without words use no sequence capacity.
    """
    return packing.build_packed_sequences(docs, packing.pack_interleaved(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to scratch storage."""
    docs = Corpus(spark, sf_dir).documents
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline and write the sequences as Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        run(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
