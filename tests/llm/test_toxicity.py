import math
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, when, xxhash64

from muletrace.llm import queries
from muletrace.llm.corpus import Corpus, in_fold
from muletrace.llm.crf import LinearChainCRF, all_zero_probability, forward_backward
from muletrace.llm.toxicity import ToxicityTagger
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import table

# Made-up insults.
INSULTS = ["grobnik", "snerd", "plönk", "dorfwit"]
LABELS_SCHEMA = "doc_id long, toxic int"


def generate_toxic_text(
    rng: random.Random, num_words: int, insults: list[str] = INSULTS
) -> str:
    words = generate_prose(rng, num_words).split()
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def verdicts(spark, tagger: ToxicityTagger, texts: list) -> list:
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(tagger.verdict("text"))
        .collect()
    ]


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force(coupling):
    offsets = np.array([0, 0, 1, 8, 10, 15, 15])
    emissions = np.random.default_rng(0).normal(0, 3, offsets[-1])
    marginals, pair_marginals = forward_backward(emissions, coupling, offsets)
    for start, end in zip(offsets[1:], offsets[2:-1]):
        taggings = np.array(list(product((0, 1), repeat=end - start)))
        tagged_pairs = taggings[:, 1:] * taggings[:, :-1]
        weights = np.exp(
            taggings @ emissions[start:end] + coupling * tagged_pairs.sum(axis=1)
        )
        assert marginals[start:end] == pytest.approx(weights @ taggings / weights.sum())
        assert pair_marginals[start:end] == pytest.approx(
            [0, *weights @ tagged_pairs / weights.sum()]
        )
        assert all_zero_probability(
            emissions[start:end], coupling, np.array([0, end - start])
        ) == pytest.approx([1 / weights.sum()])


def test_fit_maximises_brute_force_log_posterior():
    rng, penalty = np.random.default_rng(26), 0.5
    keys = rng.integers(0, 3, (30, 4))
    tags = rng.random(keys.shape) < 0.15 + 0.3 * keys
    taggings = np.array(list(product((0, 1), repeat=4)))

    def log_posterior(parameters):
        *weights, bias, coupling = parameters
        emissions = np.array(weights)[keys] + bias
        l2_term = penalty * np.square(weights).sum() + coupling**2
        observed_score = (emissions * tags).sum() + coupling * (
            tags[:, 1:] & tags[:, :-1]
        ).sum()
        all_scores = emissions @ taggings.T + coupling * (
            taggings[:, 1:] * taggings[:, :-1]
        ).sum(axis=1)
        return (
            observed_score - np.log(np.exp(all_scores).sum(axis=1)).sum() - l2_term / 2
        )

    model = LinearChainCRF.fit(
        [keys.reshape(-1)],
        tags.reshape(-1),
        np.arange(0, keys.size + 1, 4),
        [penalty],
        400,
    )
    best = np.array([*model.weights, model.bias, model.coupling])
    assert all(
        log_posterior(best + step) < log_posterior(best)
        for step in 0.02 * np.vstack([np.eye(5), -np.eye(5)])
    )


def test_long_sequence_does_not_overflow_or_underflow():
    marginals, _ = forward_backward(
        np.repeat([40.0, -40.0], 500_000), 5.0, np.array([0, 1_000_000])
    )
    assert math.isclose(marginals.sum(), 500_000, rel_tol=1e-9)


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(11)
    duplicate = generate_toxic_text(rng, 60) + " bystander"
    texts = [
        *(generate_toxic_text(rng, 60) for _ in range(40)),
        *[duplicate] * 100,
        *(generate_prose(rng, 80) for _ in range(300)),
    ]
    texts += EDGE_CASE_TEXTS
    labels = [
        *((doc_id, int(doc_id < 140)) for doc_id in range(len(texts))),
        (0, 1),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    docs = documents(spark, [*enumerate(texts), (0, texts[0]), (None, "no id")])
    return ToxicityTagger.from_labels(docs, table(spark, LABELS_SCHEMA, *labels))


def test_classifies_unseen_documents_regardless_of_length(spark, tagger):
    rng = random.Random(12)
    long_text = generate_prose(rng, 300_000)
    toxic = [
        *(generate_toxic_text(rng, 100) for _ in range(20)),
        f"{long_text} {generate_toxic_text(rng, 30)}",
    ]
    clean = [
        *(generate_prose(rng, 100) for _ in range(20)),
        long_text,
        "bystander ba bystander",
        *EDGE_CASE_TEXTS,
    ]
    actual = verdicts(spark, tagger, toxic + clean)
    assert [verdict.score >= 0.3 for verdict in actual] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert [
        (verdict.score, verdict.spans)
        for verdict in actual[-len(EDGE_CASE_TEXTS) :][:3]
    ] == [(0, [])] * 3
    docs = documents(spark, enumerate(toxic + clean))
    assert (
        tagger.drop_toxic(docs).collect()
        == docs.where(col("doc_id") >= len(toxic)).collect()
    )


def test_spans_use_code_point_offsets(spark, tagger):
    text = "😀 zé “GROBNIK!!” ba ce di, plönk."
    _, verdict = verdicts(spark, tagger, ["é", text])
    assert [text[span.start : span.end] for span in verdict.spans] == [
        "GROBNIK",
        "plönk",
    ]


def test_from_spans_learns_toxic_phrases_made_of_benign_words(spark):
    rng, phrase = random.Random(13), "wet sock"
    texts = [generate_toxic_text(rng, 30, [phrase, "wet", "sock"]) for _ in range(400)]
    rows = [
        (text, [dict(start=m.start(), end=m.end()) for m in re.finditer(phrase, text)])
        for text in texts
    ]
    null_rows = [
        (None, None),
        ("ba", None),
        ("ce", [None, {"start": None, "end": None}]),
    ]
    annotated_df = table(
        spark, "text string, spans array<struct<start int, end int>>", *rows, *null_rows
    )
    tagger = ToxicityTagger.from_spans(annotated_df)
    adjacent, separated = verdicts(
        spark, tagger, ["Zé ba wet sock ce", "ba wet ce di sock ba"]
    )
    assert adjacent.score > 0.9 and [span[:2] for span in adjacent.spans] == [(6, 14)]
    assert separated.score < 0.1


def test_long_texts_do_not_exhaust_training_byte_budget(spark):
    rng = random.Random(27)
    long_texts = [
        " ".join([generate_toxic_text(rng, 200, [insult])] * 3000)[:2_000_000]
        for insult in ["snerd"] * 3 + ["ba"] * 3
    ]
    texts = [
        *long_texts[:3],
        *(generate_toxic_text(rng, 60) for _ in range(40)),
        *long_texts[3:],
        *(generate_prose(rng, 80) for _ in range(200)),
    ]
    labels = table(
        spark,
        LABELS_SCHEMA,
        *((doc_id, int(doc_id < 43)) for doc_id in range(len(texts))),
    )
    max_bytes = 2 * max(len(text.encode()) for text in long_texts)
    tagger = ToxicityTagger.from_labels(
        documents(spark, enumerate(texts)), labels, max_bytes=max_bytes
    )
    assert all(
        verdict.score > 0.9
        for verdict in verdicts(
            spark, tagger, [generate_toxic_text(rng, 50, [w]) for w in INSULTS]
        )
    )


def test_training_tolerates_25_percent_false_negative_labels(spark, large_sample_dir):
    corpus = Corpus(spark, large_sample_dir)
    held_out = in_fold(2, 4)
    noisy_label = when(pmod(xxhash64("doc_id"), lit(4)) == 0, 0).otherwise(col("toxic"))
    tagger = ToxicityTagger.from_labels(
        corpus.documents,
        corpus.labels.where(~held_out).withColumn("toxic", noisy_label),
    )
    docs_by_label = corpus.documents.join(
        corpus.labels.where(held_out), "doc_id"
    ).groupBy("toxic")
    flag_rates = dict(
        docs_by_label.agg(
            avg((tagger.verdict("text")["score"] >= 0.3).cast("int"))
        ).collect()
    )
    assert flag_rates[1] >= 0.9 and flag_rates[0] < 0.01


def test_tagger_trained_without_labels_flags_nothing(spark):
    tagger = ToxicityTagger.from_labels(
        documents(spark, []), table(spark, LABELS_SCHEMA)
    )
    assert verdicts(spark, tagger, ["grobnik"])[0].score < 1e-9
    assert tagger.drop_toxic(documents(spark, [])).isEmpty()


def test_toxicity_scores_are_accurate_on_held_out_labels(spark, large_sample_dir):
    scored_df = queries.toxicity_scores(spark, large_sample_dir).join(
        Corpus(spark, large_sample_dir).labels, "doc_id"
    )
    flag_rates = dict(
        scored_df.where("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert flag_rates[1] > 0.9 and flag_rates[0] < 0.01
