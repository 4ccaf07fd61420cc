"""Text quality classifier trained without negative labels, using non-negative positive-unlabelled (nnPU) learning.

Web text is a mixture of good text, in proportion ``prior``, and bad text. The risk of classifying bad text as good is
therefore the loss on web text minus ``prior`` times the loss on trusted text. This estimate is unbiased but can go
negative when the model overfits, in which case it is corrected by gradient ascent (Kiryo et al., 2017). The class
prior is estimated from the score range with the highest purity (Garg et al., 2021), alternating with model fitting.

The features are surface statistics and hashed character and word n-grams. If a crawl contains no gibberish, the n-gram
features would get no weight, so corrupted trusted texts are added to the unlabelled data as synthetic negatives.

All unlabelled rows are used. They are hash-partitioned into shards of bounded size, each shard is fitted against the
trusted sample in its own task, and the resulting linear models are averaged. Only a few numbers per row are shuffled.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from muletrace.llm.arrays import (
    flatten_list_array,
    to_list_array,
    sigmoid,
    segment_sums,
    count_unique_per_segment,
)
from muletrace.llm.corpus import (
    materialize_with_count,
    sample_by_hash,
    materialize_id_table,
    repartition_small_input,
    materialize_table,
)
from muletrace.llm.descent import minimise
from muletrace.llm.familiarity import NGRAM_SIGNALS, count_ngrams, compute_ngram_signals
from muletrace.llm.text import (
    WORD_PATTERN,
    Texts,
    iter_text_chunks,
    pieces,
    shingle_sets,
)

# Input features, all ratios or means. Only the n-gram signals depend on the languages of the trusted texts.
SIGNALS = (
    "capitals",
    "digits",
    "symbols",
    "punctuation",
    "line_breaks",
    "word_length",
    "short_words",
    "words_without_letters",
    "words_ending_in_symbols",
    "words_repeated_at_once",
    "word_concentration",
    "repeated_triples",
    *NGRAM_SIGNALS,
)

# Knots, in standard deviations of the trusted text. The model is linear in how far a signal exceeds each knot.
_KNOTS = np.array([2.0, 4.0, 8.0, 16.0])
_MIN_STD_DEV = 0.02
# One L2 penalty per knot, since good text often exceeds the first. They are divided by the square root of the trusted
# row count: the smaller the sample, the more good text looks like an outlier by chance.
_PENALTIES = np.array([0.05, 0.015, 0.015, 0.015])
_PRIOR_TURNS, _STEPS = 2, 160
# Add at most one synthetic negative per this many unlabelled rows.
_ROWS_PER_SYNTHETIC_NEGATIVE = 4
_LOWER_CASE_WORD = re.compile(r"\b[^\W\dA-Z]\w*")


def _compute_signals(texts: Texts, ngrams: np.ndarray) -> np.ndarray:
    """Compute the feature matrix, with one row of ``SIGNALS`` per text."""
    words, lowered = texts.words, texts.lowered[:-8]
    word_counts = np.diff(words.offsets)
    word_bytes = np.maximum(segment_sums(words.lengths, words.offsets), 1)
    is_letter = (lowered - np.uint8(ord("a")) < 26) | (lowered >= 0x80)
    is_digit = lowered - np.uint8(ord("0")) < 10
    is_punctuation = (lowered == ord(".")) | (lowered == ord(","))
    is_symbol = texts.in_word & ~(is_letter | is_digit | is_punctuation)
    byte_masks = (
        lowered != texts.bytes,
        is_digit,
        is_symbol,
        is_punctuation,
        lowered == ord("\n"),
    )
    byte_ratios = [
        np.diff(np.searchsorted(np.flatnonzero(mask), texts.byte_offsets)) / word_bytes
        for mask in byte_masks
    ]

    last_byte_idx = words.starts + words.lengths - 1
    is_repeat = np.append(words.hashes == np.roll(words.hashes, 1), False)
    is_repeat[words.offsets] = False
    word_masks = (
        words.lengths <= 3,
        ~(is_letter[words.starts] | is_letter[last_byte_idx]),
        is_symbol[last_byte_idx],
        is_repeat[:-1],
    )
    word_ratios = [
        segment_sums(mask, words.offsets) / np.maximum(word_counts, 1)
        for mask in word_masks
    ]

    word_length = np.log(word_bytes / np.maximum(word_counts, 1))
    _, counts, offsets = count_unique_per_segment(words.hashes, words.offsets)
    concentration = (
        segment_sums(counts * (counts - 1), offsets) / np.maximum(word_counts, 20) ** 2
    )
    trigram_counts = np.maximum(word_counts - 2, 1)
    repeated_trigram_ratio = (
        1 - np.maximum(np.diff(shingle_sets(words, 3)[1]), 1) / trigram_counts
    )
    surface_signals = [
        *byte_ratios,
        word_length,
        *word_ratios,
        concentration,
        repeated_trigram_ratio,
    ]
    return np.column_stack([*surface_signals, compute_ngram_signals(texts, ngrams)])


def _with_sample_key(docs: DataFrame) -> DataFrame:
    """Select ``text`` and a sampling key, ``lot``, which also hashes the id so that duplicate texts are spread out."""
    return docs.select(
        xxhash64("doc_id", "text").alias("lot"), col("text").cast("string")
    )


def _sample_vocabulary(
    sample: DataFrame, max_texts: int = 500, max_words: int = 30_000
) -> list[str]:
    """Sample distinct lowercase words for synthetic negatives, regardless of word frequency."""
    word = explode(
        regexp_extract_all("text", lit(r"(?<!\p{L})[\p{Ll}\p{Lo}]{1,30}"), 0)
    )
    vocabulary = (
        sample.orderBy("lot").limit(max_texts).select(word.alias("word")).distinct()
    )
    return vocabulary.orderBy(xxhash64("word")).limit(max_words).toArrow()[
        "word"
    ].to_pylist() or [""]


def _corrupt_text(vocabulary: list[str], text: str, lot: int) -> str:
    """Turn ``text`` into similar-looking gibberish by substituting letters, shuffling words or replacing words."""
    rng = random.Random(lot)
    match rng.randrange(3):
        case 0:
            return text.translate(
                str.maketrans(ascii_lowercase, "".join(rng.sample(ascii_lowercase, 26)))
            )
        case 1:
            return " ".join(sorted(text.split(" "), key=lambda _: rng.random()))
        case _:
            return _LOWER_CASE_WORD.sub(lambda _: rng.choice(vocabulary), text)


def _build_signal_table(
    texts: DataFrame,
    ngrams: np.ndarray,
    transform: Callable[[str, int], str] | None = None,
) -> DataFrame:
    """Return ``lot`` and ``signals`` for each non-blank text, after applying the optional ``transform``."""

    def extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            if transform:
                chunk = Texts(
                    pa.array(
                        [transform(row["text"], row["lot"]) for row in rows.to_pylist()]
                    )
                )
            values = _compute_signals(chunk, ngrams).astype(np.float32).reshape(-1)
            signals = to_list_array(values, np.arange(len(chunk) + 1) * len(SIGNALS))
            yield pa.record_batch({"lot": rows["lot"], "signals": signals}).filter(
                np.diff(chunk.words.offsets) > 0
            )

    return texts.mapInArrow(extract_signals, "lot long, signals array<float>")


def _to_signal_matrix(table: pa.Table) -> np.ndarray:
    return flatten_list_array(table.sort_by("lot")["signals"])[0].reshape(
        -1, len(SIGNALS)
    )


def _expand_basis(
    signals: np.ndarray, mean: np.ndarray, std_dev: np.ndarray
) -> np.ndarray:
    """Return an intercept plus one ramp per signal, direction and knot, from 0 at the knot to 1 at twice the knot."""
    z_scores = (signals - mean) / std_dev
    ramps = np.clip(np.hstack([z_scores, -z_scores])[:, :, None] / _KNOTS - 1, 0, 1)
    return np.hstack(
        [
            np.ones((len(signals), 1)),
            ramps.reshape(len(signals), 2 * len(SIGNALS) * len(_KNOTS)),
        ]
    )


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled data from the scores of both sets.

    Above a threshold that only positives reach, the prior is the ratio of the two tail probabilities. The threshold
    is chosen to minimise an upper confidence bound on that ratio. Because the model was fitted on these same
    positives, one extra positive is assumed to fall below the threshold; overestimating favours keeping good text.
    """
    thresholds = np.unique(positive)
    tails = [
        1 - np.searchsorted(np.sort(scores), thresholds) / len(scores)
        for scores in (positive, unlabelled)
    ]
    margin = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * len(scores)))
        for scores in (positive, unlabelled)
    )
    best_idx = np.argmin((tails[1] + margin) / tails[0])
    return min(
        1.0, float(tails[1][best_idx] / tails[0][best_idx]) * (1 + 1 / len(positive))
    )


def risk_gradient(
    weights: np.ndarray, positive: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the nnPU logistic risk gradient, or the negated negative-class risk gradient if that risk is below 0."""
    positive_logits = positive @ weights
    unlabelled_logits = unlabelled @ weights
    negative_risk = (
        np.logaddexp(0, unlabelled_logits).mean()
        - prior * np.logaddexp(0, positive_logits).mean()
    )
    negative_risk_grad = sigmoid(unlabelled_logits) @ unlabelled / len(unlabelled)
    negative_risk_grad -= prior * sigmoid(positive_logits) @ positive / len(positive)
    if negative_risk < 0:
        return -negative_risk_grad
    return negative_risk_grad - prior * sigmoid(-positive_logits) @ positive / len(
        positive
    )


def fit_mixture(
    positive: np.ndarray,
    unlabelled: np.ndarray,
    decoys: np.ndarray,
    known_prior: float | None = None,
) -> tuple[np.ndarray, float]:
    """Fit the weights and class prior for one shard, using ``decoys`` as synthetic negatives.

    Prior estimation starts from 0.5, which is good enough to rank the texts.
    """
    positive = positive.astype(np.float32)
    augmented = np.vstack(
        [unlabelled, decoys[: len(unlabelled) // _ROWS_PER_SYNTHETIC_NEGATIVE]],
        dtype=np.float32,
    )
    initial_weights = np.zeros(positive.shape[1], np.float32)
    penalty = np.append(
        0, np.resize(_PENALTIES, len(initial_weights) - 1) / math.sqrt(len(positive))
    ).astype(np.float32)

    def fit_weights(prior: float, steps: int) -> np.ndarray:
        adjusted_prior = prior * len(unlabelled) / len(augmented)
        return minimise(
            lambda w: risk_gradient(w, positive, augmented, adjusted_prior)
            + penalty * w,
            initial_weights,
            steps,
            0.2,
        )

    prior = known_prior or 0.5
    for _ in range(0 if known_prior else _PRIOR_TURNS):
        ranking_weights = fit_weights(prior, _STEPS // 4)
        prior = estimate_prior(
            positive @ ranking_weights, augmented[: len(unlabelled)] @ ranking_weights
        )
    return fit_weights(prior, _STEPS), prior


def _scores(
    texts: Texts,
    ngrams: np.ndarray,
    mean: np.ndarray,
    std_dev: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    logits = (
        _expand_basis(_compute_signals(texts, ngrams), mean, std_dev) * weights
    ).sum(axis=1)
    return np.where(np.diff(texts.words.offsets) > 0, sigmoid(logits), 0.0)


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality classifier. ``prior`` is the estimated fraction of good text in the unlabelled rows."""

    ngrams: np.ndarray
    centre: np.ndarray
    deviation: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def fit(
        cls,
        trusted: DataFrame,
        unlabelled: DataFrame,
        prior: float | None = None,
        max_trusted: int = 10_000,
        shard_rows: int = 25_000,
    ) -> QualityClassifier:
        """Train on a sample of at most ``max_trusted`` rows of ``trusted`` and on all of ``unlabelled``.

        Both inputs need ``doc_id`` and ``text``. ``prior`` is estimated if not provided. Unlabelled rows are
        deduplicated and blank texts are ignored. If either input has no usable rows, the classifier scores every
        non-blank text 0.5. The trusted texts must cover every language that should be kept.
        """
        candidates = _with_sample_key(trusted).where(col("text").rlike(WORD_PATTERN))
        sample_keys = materialize_id_table(
            sample_by_hash(
                materialize_table(candidates.select("lot").distinct(), "lots"),
                max_trusted,
            )
        )
        sample = repartition_small_input(
            materialize_table(
                candidates.join(sample_keys, "lot", "left_semi").distinct(), "trusted"
            )
        )
        ngrams = count_ngrams(sample)
        positive, synthetic_negatives = (
            _to_signal_matrix(_build_signal_table(sample, ngrams, transform).toArrow())
            for transform in (None, partial(_corrupt_text, _sample_vocabulary(sample)))
        )
        unlabelled_signals, num_rows = materialize_with_count(
            _build_signal_table(
                _with_sample_key(repartition_small_input(unlabelled)), ngrams
            ).distinct(),
            "signals",
        )
        if not (len(positive) and num_rows):
            num_signals = len(SIGNALS)
            return cls(
                ngrams,
                np.zeros(num_signals),
                np.ones(num_signals),
                np.zeros(1 + 2 * num_signals * len(_KNOTS)),
                0.5,
            )
        scaling = positive.mean(axis=0), np.maximum(positive.std(axis=0), _MIN_STD_DEV)

        def fit_shard(shard: pa.Table) -> pa.Table:
            feature_matrices = (
                _expand_basis(signals, *scaling)
                for signals in (positive, _to_signal_matrix(shard), synthetic_negatives)
            )
            weights, shard_prior = fit_mixture(*feature_matrices, prior)
            weighted_params = np.append(weights, shard_prior) * len(shard) / num_rows
            return pa.table(
                {"place": np.arange(len(weighted_params)), "part": weighted_params}
            )

        shards = unlabelled_signals.withColumn(
            "shard", pmod("lot", lit(math.ceil(num_rows / shard_rows)))
        ).groupBy("shard")
        averaged_params = (
            shards.applyInArrow(fit_shard, "place long, part double")
            .groupBy("place")
            .sum("part")
        )
        *weights, mean_prior = (mean for _, mean in sorted(averaged_params.collect()))
        return cls(ngrams, *scaling, np.round(weights, 9), mean_prior)

    def score(self, text: Column | str) -> Column:
        """Return the probability that ``text`` as a whole is good. Null or blank text scores 0."""
        model = self.ngrams, self.centre, self.deviation, self.weights

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate([_scores(chunk, *model) for _, chunk in pieces(texts)])
            )

        return quality(coalesce(text, lit("")))

    def keep_good(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Filter ``docs`` to rows whose ``text`` scores at least ``threshold``, keeping all columns."""
        return docs.where(self.score("text") >= threshold)
