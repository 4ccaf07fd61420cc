"""A word-level unigram model, used as a baseline for stronger language models."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10

from muletrace.llm.corpus import materialize_with_metrics, repartition_small_input
from muletrace.llm.counts import count_keys, sum_per_document
from muletrace.llm.text import Texts, select_id_and_text

_END_TOKEN = 0


def _tokenize(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    words = texts.words
    return np.insert(
        words.hashes.view(np.int64), words.offsets[1:], _END_TOKEN
    ), words.offsets + np.arange(len(texts) + 1)


def unigram_scores(
    docs: DataFrame, train_docs: DataFrame, head_rows: int = 1_000_000
) -> DataFrame:
    """Score every row of ``docs`` using the token counts of ``train_docs`` with additive smoothing of 0.5.

    Tokens are the lowercased words followed by an end token, so a null or blank text has one token. The result has
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens`` (total training tokens) and
    ``log10_probability``. Out-of-vocabulary tokens share one extra vocabulary entry.
    """
    counts, metrics = materialize_with_metrics(
        count_keys(repartition_small_input(train_docs), _tokenize),
        "unigrams",
        tokens=F.sum("count"),
        distinct=count("*"),
    )
    num_train_tokens = metrics["tokens"] or 0
    oov_log_prob = math.log10(
        0.5 / (num_train_tokens + 0.5 * (metrics["distinct"] + 1))
    )
    token_scores = counts.withColumns(
        {"gain": log10(2 * col("count") + 1), "known": lit(1.0)}
    )
    return sum_per_document(
        select_id_and_text(repartition_small_input(docs)),
        _tokenize,
        token_scores,
        ["gain", "known"],
        head_rows,
    ).select(
        "doc_id",
        col("keys").alias("n_tokens"),
        col("known").cast("long").alias("n_known"),
        lit(num_train_tokens).cast("long").alias("train_tokens"),
        (col("gain") + col("keys") * oov_log_prob).alias("log10_probability"),
    )
