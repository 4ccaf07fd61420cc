"""Detect toxic spans and score documents with a linear-chain conditional random field (CRF) over tokens.

The CRF is trained on token labels. These come from annotated spans or, when only document labels are available, from
multiple-instance learning: word statistics provide initial tags, which are refined by combining the CRF's marginals
with the noisy document labels. A token is a case-insensitive run of letters and digits. Tagging is a map over whole
texts and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    lit,
    octet_length,
    xxhash64,
)

from muletrace.functions.arithmetic import total
from muletrace.llm.arrays import (
    GOLDEN_RATIO_64,
    find,
    to_list_array,
    offsets_to_segment_ids,
    find_run_offsets,
    count_unique_per_segment,
)
from muletrace.llm.corpus import (
    sample_by_hash,
    join_by_id,
    materialize_with_metrics,
    materialize_table,
)
from muletrace.llm.counts import KeyIndex
from muletrace.llm.crf import LinearChainCRF, all_zero_probability, forward_backward
from muletrace.llm.text import (
    Texts,
    Tokens,
    iter_text_chunks,
    select_id_and_text,
    pieces,
    shingle_sets,
)
from muletrace.operators.joins import lookup

PREDICTION_SCHEMA = (
    "score double, spans array<struct<start int, end int, score double>>"
)

# Regularization penalties for the word, its 4-byte and 6-byte prefixes, and the previous and next words. The word
# itself should get most of the weight when there is enough data; the other features help with rare or unseen words.
_PENALTIES = (0.005, 0.5, 0.1, 2.0, 2.0)
# A candidate word must reach this fraction of the most reliable word's precision above the base rate, and this log
# likelihood ratio. It is initially tagged if it has this share of the top candidate's evidence in some toxic document.
_LEAST_PRECISION = 0.6
_LEAST_EVIDENCE = 5.5
_LEAST_SHARE_OF_BEST = 0.2
_RELABEL_ROUNDS = 2
# Texts larger than this fraction of a sample's byte budget are included only if space remains after the other texts.
_FAIR_SHARE = 0.01


def _tokenize(texts: Texts) -> Tokens:
    """Extract runs of ASCII letters, digits and non-ASCII characters, except Latin-1 symbols and General Punctuation."""
    data = texts.lowered
    token_mask = (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data >= 0x80)
    )
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    token_mask[two_byte_starts[:, None] + np.arange(2)] = False
    token_mask[
        three_byte_starts[data[three_byte_starts + 1] <= 0x81, None] + np.arange(3)
    ] = False
    return Tokens(texts, token_mask[:-8])


def _extract_features(tokens: Tokens) -> list[np.ndarray]:
    prev_hashes = np.append(np.uint64(0), tokens.hashes)
    next_hashes = np.append(tokens.hashes, np.uint64(0))
    prev_hashes[tokens.offsets] = next_hashes[tokens.offsets] = 0
    prefixes = (
        tokens.packed(tokens.starts, np.minimum(tokens.lengths, size))
        for size in (4, 6)
    )
    feature_keys = (tokens.hashes, *prefixes, prev_hashes[:-1], next_hashes[1:])
    return [
        (keys * GOLDEN_RATIO_64 + np.uint64(feature_type)).view(np.int64)
        for feature_type, keys in enumerate(feature_keys)
    ]


def _to_code_point_offsets(texts: Texts, byte_offsets: np.ndarray) -> np.ndarray:
    return byte_offsets - np.searchsorted(
        np.flatnonzero(texts.bytes & 0xC0 == 0x80), byte_offsets
    )


def _max_by_group(
    values: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    maxima = np.zeros(num_groups)
    np.maximum.at(maxima, groups, values)
    return maxima


def _top_two_toxic_probabilities(
    marginals: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probabilities that exactly one, and that both, of each text's two top-scoring tokens are toxic."""
    non_empty = np.flatnonzero(np.diff(offsets))
    text_ids = offsets_to_segment_ids(offsets)
    first = np.zeros(len(offsets) - 1)
    second = np.zeros(len(offsets) - 1)
    remaining = marginals.copy()
    first[non_empty] = np.maximum.reduceat(marginals, offsets[non_empty])
    max_indices = np.flatnonzero(marginals == first[text_ids])
    remaining[max_indices[find_run_offsets(text_ids[max_indices])[:-1]]] = 0.0
    second[non_empty] = np.maximum.reduceat(remaining, offsets[non_empty])
    return first + second - 2 * first * second, first * second


def _sample_within_limits(
    df: DataFrame, sample_hash: Column, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample ``df`` by ``sample_hash`` within the row and byte limits. Long texts get only the leftover byte budget."""
    sampled = sample_by_hash(
        df.where(col("bytes") <= max_bytes).withColumn("lot", sample_hash), max_rows
    )
    long_texts_last = Window.orderBy(
        greatest("bytes", lit(int(_FAIR_SHARE * max_bytes))), "lot"
    )
    cumulative_window = long_texts_last.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sampled.withColumn("total", F.sum("bytes").over(cumulative_window)).where(
        col("total") <= max_bytes
    )


def _compute_doc_weights(labelled: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``bytes`` and ``weight`` for every labelled document.

    Duplicates add no evidence, so rows with the same label and the same two smallest shingle hashes form a cluster
    with a total weight of 1. ``leads`` marks the representative of each cluster.
    """

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            shingles, offsets = shingle_sets(texts.words, 5)
            min_hashes = (
                np.where(
                    np.diff(offsets) > n,
                    np.append(shingles, [0, 0])[offsets[:-1] + n],
                    0,
                )
                for n in (0, 1)
            )
            fingerprint_columns = {
                "bytes": np.diff(texts.byte_offsets),
                "family": sum(min_hashes),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "toxic": batch["toxic"]}
                | fingerprint_columns
            )

    fingerprints = materialize_table(
        labelled.mapInArrow(
            compute_fingerprints, "doc_id long, toxic boolean, bytes long, family long"
        ),
        "labelled",
    )
    clusters = fingerprints.groupBy("family", "toxic").agg(
        count("*").alias("size"), F.min("doc_id").alias("first")
    )
    return (
        lookup(fingerprints, clusters, ["family", "toxic"])
        .groupBy("doc_id", "toxic", "bytes")
        .agg(
            F.min(1 / col("size")).alias("weight"),
            bool_or(col("doc_id") == col("first")).alias("leads"),
        )
    )


def _count_words_by_label(
    weighted_docs: DataFrame, word_hashes: np.ndarray
) -> pa.Table:
    """Return the weighted ``toxic`` and ``clean`` document frequencies of ``word_hashes``, which must be ascending."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = KeyIndex(word_hashes, np.arange(len(word_hashes)))
        doc_frequencies = np.zeros((2, len(word_hashes) + 1))
        for batch, texts in iter_text_chunks(batches):
            tokens = _tokenize(texts)
            unique_hashes, _, offsets = count_unique_per_segment(
                tokens.hashes.view(np.int64), tokens.offsets
            )
            labels, weights = (
                batch[name].to_numpy(False)[offsets_to_segment_ids(offsets)]
                for name in ("toxic", "weight")
            )
            np.add.at(
                doc_frequencies,
                (labels.astype(np.int64), index.places(unique_hashes)),
                weights,
            )
        clean, toxic = doc_frequencies[:, :-1]
        yield pa.record_batch(
            {"word": word_hashes, "toxic": toxic, "clean": clean}
        ).filter(toxic + clean > 0)

    counts = weighted_docs.mapInArrow(
        count_partition, "word long, toxic double, clean double"
    ).groupBy("word")
    return (
        counts.agg(
            *(F.round(F.sum(name), 6).alias(name) for name in ("toxic", "clean"))
        )
        .toArrow()
        .sort_by("word")
    )


def _find_toxic_candidates(counts: pa.Table, toxic_prior: float) -> pa.Table:
    """Find words strongly overrepresented in toxic documents, with the log likelihood ratio as ``evidence``.

    Annotators miss some toxic documents, so the precision threshold is relative rather than absolute. Each word is
    compared with the word whose precision has the highest Wilson lower bound at three standard deviations.
    """
    toxic = counts["toxic"].to_numpy()
    clean = counts["clean"].to_numpy()
    # Avoid division by zero: a word found in just one of millions of near-duplicates has almost no weight.
    doc_frequency = np.maximum(toxic + clean, 1e-9)
    precision = toxic / doc_frequency
    lower_bound = (toxic + 4.5 - 3 * np.sqrt(toxic * (1 - precision) + 2.25)) / (
        doc_frequency + 9
    )
    reference_precision = precision[lower_bound.argmax()] if len(counts) else 1.0
    class_stats = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    evidence = sum(
        observed * np.log(np.maximum(observed, 1e-9) / (doc_frequency * prior))
        for observed, prior in class_stats
    )
    is_precise = precision - toxic_prior >= _LEAST_PRECISION * max(
        reference_precision - toxic_prior, 0
    )
    return pa.table({"word": counts["word"], "evidence": evidence}).filter(
        is_precise & (evidence >= _LEAST_EVIDENCE)
    )


def _assign_initial_tags(
    tokens: Tokens, is_toxic: np.ndarray, candidates: pa.Table
) -> np.ndarray:
    """Tag the words in toxic texts that rank among the strongest candidates in at least one toxic text.

    A word that always co-occurs with a much stronger candidate is explained away by it and stays untagged.
    """
    text_ids = offsets_to_segment_ids(tokens.offsets)
    positions, is_candidate = find(
        candidates["word"].to_numpy(), tokens.hashes.view(np.int64)
    )
    token_indices = np.flatnonzero(is_candidate & is_toxic[text_ids])
    candidate_indices = positions[token_indices]
    evidence = candidates["evidence"].to_numpy()[candidate_indices]
    is_strong = (
        evidence
        >= _LEAST_SHARE_OF_BEST
        * _max_by_group(evidence, text_ids[token_indices], len(is_toxic))[
            text_ids[token_indices]
        ]
    )
    tags = np.zeros(len(text_ids), bool)
    tags[token_indices[np.isin(candidate_indices, candidate_indices[is_strong])]] = True
    return tags


def _estimate_label_rate(
    probabilities: np.ndarray, is_toxic: np.ndarray, toxic_prior: float
) -> float:
    """Estimate the smoothed rate of toxic labels in a category, given the texts' membership ``probabilities``.

    Reweights the classes to correct for the different label distributions of the sample and the corpus.
    """
    toxic, clean = (
        prior
        * len(is_toxic)
        * probabilities[class_mask].sum()
        / max(class_mask.sum(), 1)
        for class_mask, prior in ((is_toxic, toxic_prior), (~is_toxic, 1 - toxic_prior))
    )
    return float((toxic + 1) / (toxic + clean + 2))


def _reestimate_tags(
    model: LinearChainCRF,
    features: list[np.ndarray],
    offsets: np.ndarray,
    is_toxic: np.ndarray,
    toxic_prior: float,
) -> np.ndarray:
    """Tag tokens whose posterior probability of being toxic exceeds 0.5, given the CRF and the document label.

    A label is a noisy observation of whether the text contains any toxic token. A toxic label therefore boosts a
    text's only candidate, while several high-confidence tokens override a false-negative label.
    """
    crf_args = model.emissions(features), model.coupling, offsets
    prob_clean = all_zero_probability(*crf_args)
    label_rates = (
        _estimate_label_rate(probabilities, is_toxic, toxic_prior)
        for probabilities in (1 - prob_clean, prob_clean)
    )
    likelihood_if_toxic, likelihood_if_clean = (
        np.where(is_toxic, rate, 1 - rate) for rate in label_rates
    )
    posterior_scale = likelihood_if_toxic / (
        likelihood_if_toxic * (1 - prob_clean) + likelihood_if_clean * prob_clean
    )
    return (
        forward_backward(*crf_args)[0]
        * posterior_scale[offsets_to_segment_ids(offsets)]
        > 0.5
    )


def _fit_from_doc_labels(
    tokens: Tokens,
    is_toxic: np.ndarray,
    counts: pa.Table,
    toxic_prior: float,
    steps: int,
) -> tuple[LinearChainCRF, float]:
    """Fit the CRF and return it with the weight of a single toxic token relative to multiple toxic tokens."""
    features = _extract_features(tokens)
    tags = _assign_initial_tags(
        tokens, is_toxic, _find_toxic_candidates(counts, toxic_prior)
    )
    model = LinearChainCRF.fit(features, tags, tokens.offsets, _PENALTIES, steps)
    for _ in range(_RELABEL_ROUNDS):
        previous_tags = tags
        tags = _reestimate_tags(model, features, tokens.offsets, is_toxic, toxic_prior)
        if np.array_equal(tags, previous_tags):
            break
        model = LinearChainCRF.fit(features, tags, tokens.offsets, _PENALTIES, steps)
    top_two_probabilities = _top_two_toxic_probabilities(
        model.marginals(features, tokens.offsets), tokens.offsets
    )
    single_rate, multiple_rate = (
        _estimate_label_rate(probabilities > 0.5, is_toxic, toxic_prior)
        for probabilities in top_two_probabilities
    )
    return model, min(1.0, single_rate / multiple_rate)


def _verdicts(
    model: LinearChainCRF,
    single_token_weight: float,
    texts: Texts,
    span_threshold: float,
) -> pa.StructArray:
    tokens = _tokenize(texts)
    marginals = model.marginals(_extract_features(tokens), tokens.offsets)
    text_ids = offsets_to_segment_ids(tokens.offsets)
    tagged = np.flatnonzero(marginals >= span_threshold)
    is_span_start = np.diff(tagged + text_ids[tagged], prepend=-2) > 1
    first_tokens = tagged[is_span_start]
    last_tokens = tagged[np.roll(is_span_start, -1)]
    byte_offsets = [
        texts.byte_offsets[text_ids[first_tokens]],
        tokens.starts[first_tokens],
        tokens.starts[last_tokens] + tokens.lengths[last_tokens],
    ]
    text_starts, span_starts, span_ends = _to_code_point_offsets(
        texts, np.stack(byte_offsets)
    ).astype(np.int32)
    span_scores = _max_by_group(
        marginals[tagged], np.cumsum(is_span_start) - 1, len(first_tokens)
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - text_starts, span_ends - text_starts, span_scores],
        ["start", "end", "score"],
    )
    spans_per_text = to_list_array(spans, np.searchsorted(first_tokens, tokens.offsets))
    prob_single, prob_multiple = _top_two_toxic_probabilities(marginals, tokens.offsets)
    return pa.StructArray.from_arrays(
        [
            np.clip(single_token_weight * prob_single + prob_multiple, 0, 1),
            spans_per_text,
        ],
        ["score", "spans"],
    )


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained toxicity tagger. If the training data had no toxic tokens, every text scores about 0.

    ``lone_weight`` is how likely a document is to be toxic if it has a single toxic token.
    """

    model: LinearChainCRF
    lone_weight: float = 1.0

    @classmethod
    def from_spans(
        cls,
        annotated: DataFrame,
        max_documents: int = 5000,
        max_bytes: int = 6_000_000,
        steps: int = 50,
    ) -> ToxicityTagger:
        """Train on ``text`` and its toxic ``spans``, whose ``start`` and ``end`` are zero-based code point offsets.

        Training uses a sample of at most ``max_documents`` rows and ``max_bytes`` of text. Null spans are treated as
        empty.
        """
        spans = coalesce(array_compact("spans"), array()).alias("spans")
        docs = annotated.select("text", spans, octet_length("text").alias("bytes"))
        sample = (
            _sample_within_limits(
                docs, xxhash64("text", "spans"), max_documents, max_bytes
            )
            .toArrow()
            .sort_by("lot")
        )
        texts, spans = (
            Texts(sample["text"].combine_chunks()),
            sample["spans"].combine_chunks(),
        )
        tokens = _tokenize(texts)
        text_ids = pc.list_parent_indices(spans).to_numpy()
        text_offsets, token_starts = (
            _to_code_point_offsets(texts, byte_offsets)
            for byte_offsets in (texts.byte_offsets, tokens.starts)
        )

        def count_preceding_boundaries(field_name: str) -> np.ndarray:
            boundaries = np.clip(
                spans.flatten().field(field_name).fill_null(0).to_numpy(),
                0,
                np.diff(text_offsets)[text_ids],
            )
            return np.searchsorted(
                np.sort(text_offsets[text_ids] + boundaries), token_starts, "right"
            )

        tags = count_preceding_boundaries("start") > count_preceding_boundaries("end")
        return cls(
            LinearChainCRF.fit(
                _extract_features(tokens), tags, tokens.offsets, _PENALTIES, steps
            )
        )

    @classmethod
    def from_labels(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 5000,
        max_bytes: int = 6_000_000,
        steps: int = 50,
    ) -> ToxicityTagger:
        """Train on ``docs`` with document-level ``labels`` (``doc_id``, ``toxic``). Null labels are ignored.

        Training uses a deduplicated sample of at most ``max_documents`` documents and ``max_bytes`` of text, with half
        of each limit per label. Every word in the sampled toxic texts is counted across all labelled documents,
        regardless of their length.
        """
        texts = select_id_and_text(docs)
        labels = (
            labels.select("doc_id", col("toxic").cast("boolean")).dropna().distinct()
        )
        metric_exprs = {"all": total("weight"), "toxic": total("weight", col("toxic"))}
        doc_weights, metrics = materialize_with_metrics(
            _compute_doc_weights(join_by_id(texts, labels)), "weights", **metric_exprs
        )
        toxic_prior = round((metrics["toxic"] + 0.5) / (metrics["all"] + 1), 9)

        def with_texts(df: DataFrame) -> DataFrame:
            return join_by_id(texts, df).where(octet_length("text") == col("bytes"))

        representatives = doc_weights.where("leads")
        sample_hash = xxhash64("doc_id")
        toxic_sample, clean_sample = (
            _sample_within_limits(
                representatives.where(col("toxic") == label),
                sample_hash,
                max_documents // 2,
                max_bytes // 2,
            )
            for label in (True, False)
        )
        sample = (
            with_texts(toxic_sample.union(clean_sample))
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
            .toArrow()
        )
        sample = sample.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        tokens = _tokenize(Texts(sample["text"].combine_chunks()))
        is_toxic = sample["toxic"].to_numpy()
        toxic_doc_vocabulary = np.unique(
            tokens.hashes.view(np.int64)[
                is_toxic[offsets_to_segment_ids(tokens.offsets)]
            ]
        )
        counts = _count_words_by_label(
            with_texts(doc_weights.drop("leads")), toxic_doc_vocabulary
        )
        return cls(*_fit_from_doc_labels(tokens, is_toxic, counts, toxic_prior, steps))

    def verdict(self, text: Column | str, span_threshold: float = 0.3) -> Column:
        """Return a struct with the overall ``score`` of ``text`` and its toxic ``spans`` in zero-based code points.

        The score is based on the two largest marginals, so it does not grow with the length of a clean text. A span is
        a run of tokens with marginals of at least ``span_threshold``. Null texts and texts without tokens score 0.
        """
        model_args = self.model, self.lone_weight

        @arrow_udf(PREDICTION_SCHEMA)
        def tag(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _verdicts(*model_args, chunk, span_threshold)
                    for _, chunk in pieces(texts)
                ]
            )

        return tag(coalesce(text, lit("")))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Return the rows of ``docs`` whose ``text`` scores below ``threshold``, keeping all columns."""
        return docs.where(self.verdict("text")["score"] < threshold)
