"""Predefined corpus queries. Each takes a Spark session and a data directory, and processes every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

from muletrace.functions.arithmetic import zero_if_null
from muletrace.llm import mixing, packing
from muletrace.llm.context_tree import ContextTree
from muletrace.llm.corpus import Corpus, in_fold, join_by_id, repartition_small_input
from muletrace.llm.html_extraction import BlockClassifier
from muletrace.llm.minhash import minhash_components
from muletrace.llm.near_duplicates import jaccard_components
from muletrace.llm.odd_sketches import Sketcher
from muletrace.llm.quality import QualityClassifier
from muletrace.llm.search import SearchIndex
from muletrace.llm.toxicity import ToxicityTagger
from muletrace.llm.unigrams import unigram_scores


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mixture with source weights 1, 2, 3, 1, ..."""
    sizes = mixing.compute_document_sizes(Corpus(spark, data_dir).documents)
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    doc_usage = mixing.build_mixture(sizes, targets).groupBy("doc_id")
    doc_usage = doc_usage.agg(
        F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
    )
    return mixing.join_on_source(
        sizes.join(doc_usage, "doc_id", "left"), targets
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        zero_if_null("taken").alias("taken"),
        "source",
        "first_slot",
    )


def similar_documents(
    spark: SparkSession, data_dir: str, query_interval: int = 20, k: int = 10
) -> DataFrame:
    """Return the top ``k`` BM25 matches in the corpus for each document whose id is divisible by ``query_interval``."""
    docs = Corpus(spark, data_dir).documents
    return SearchIndex.build(docs).search(
        docs.where(col("doc_id") % query_interval == 0), k
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out the labels of a quarter of the documents."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(2, 4)
    tagger = ToxicityTagger.from_labels(
        corpus.documents, corpus.labels.where(~held_out)
    )
    tagged = repartition_small_input(corpus.documents).select(
        "doc_id", tagger.verdict("text", threshold).alias("verdict")
    )
    predicted = (col("verdict.score") >= threshold).cast("int").alias("predicted")
    return tagged.select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        predicted,
        "verdict.spans",
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Return each document's near-duplicate group and its degree in the similarity graph."""
    return jaccard_components(Corpus(spark, data_dir).documents, width, threshold)


def minhash_groups(
    spark: SparkSession, data_dir: str, width: int = 4, threshold: float = 0.8
) -> DataFrame:
    """Return each document's MinHash near-duplicate group and whether it is kept as the group's representative."""
    return minhash_components(
        Corpus(spark, data_dir).documents, width, Sketcher(threshold)
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout that packs the documents into training sequences of 512 to 8,192 words."""
    return packing.pack(Corpus(spark, data_dir).documents)


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing markup and boilerplate."""
    text = BlockClassifier.built_in(spark).main_text("html").alias("text")
    extracted = repartition_small_input(Corpus(spark, data_dir).pages).select(
        "page_id", "url", text
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score document quality using those labelled good as positives. Labels of a fifth of the corpus are held out."""
    corpus = Corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    positive_ids = corpus.labels.where((col("quality") == 1) & ~held_out).select(
        "doc_id"
    )
    classifier = QualityClassifier.fit(
        join_by_id(corpus.documents, positive_ids, "left_semi"), corpus.documents
    )
    score = classifier.score("text").alias("score")
    scored = repartition_small_input(corpus.documents).select(
        "doc_id", held_out.alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree and unigram models. Both hold out the same fifth."""
    docs = Corpus(spark, data_dir).documents
    held_out = in_fold(1, 5)
    training = docs.where(~held_out)
    baseline = unigram_scores(docs, training).withColumnRenamed(
        "log10_probability", "base_score"
    )
    tree_scores = ContextTree.fit(training).score(
        docs, beyond_training=docs.where(held_out)
    )
    tree_scores = tree_scores.withColumnRenamed("log10_probability", "score")
    return baseline.join(tree_scores, "doc_id").select(
        "doc_id",
        held_out.alias("held_out"),
        *baseline.columns[1:],
        "score",
        "n_bytes",
        "bits_per_byte",
    )
