import random
import re
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from muletrace.llm import queries
from muletrace.llm.corpus import Corpus
from muletrace.llm.quality import (
    QualityClassifier,
    estimate_prior,
    fit_mixture,
    risk_gradient,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose


def generate_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic text corrupted by uppercasing, repetition, random numbers or separator symbols."""
    words = generate_prose(rng, rng.randint(40, 200)).split()
    corrupted_texts = [
        " ".join(words).upper(),
        " ".join(words[:6] * 25),
        " ".join(f"{word} {rng.randrange(10**6)}" for word in words),
        " >> ".join(words),
    ]
    return rng.choice(corrupted_texts)


def generate_high_quality_text(rng: random.Random) -> str:
    return generate_prose(rng, rng.randint(20, 300))


def scores(spark, classifier: QualityClassifier, texts: list) -> np.ndarray:
    return np.array(
        [
            row[0]
            for row in documents(spark, enumerate(texts))
            .select(classifier.score("text"))
            .collect()
        ]
    )


@pytest.mark.parametrize("shift, is_negative", [(0.0, False), (3.0, True)])
def test_risk_gradient_matches_finite_differences_and_reverses_below_zero(
    shift, is_negative
):
    rng = np.random.default_rng(1)
    prior = 0.7
    weights = np.array([0.5, 0.3, 0.2])
    positive = rng.normal(shift, 1, (50, 3))
    unlabelled = rng.normal(0, 1, (80, 3))

    def negative_risk(w):
        return (
            np.logaddexp(0, unlabelled @ w).mean()
            - prior * np.logaddexp(0, positive @ w).mean()
        )

    def objective(w):
        return (
            -negative_risk(w)
            if is_negative
            else negative_risk(w) + prior * np.logaddexp(0, -positive @ w).mean()
        )

    numerical_gradient = [
        (objective(weights + step) - objective(weights - step)) / 2e-6
        for step in np.eye(3) * 1e-6
    ]
    assert (negative_risk(weights) < 0) == is_negative
    assert risk_gradient(weights, positive, unlabelled, prior) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


@pytest.mark.parametrize("prior", [0.1, 0.5, 1.0])
def test_estimates_prior_from_overlapping_score_distributions(prior):
    rng = np.random.default_rng(2)
    unlabelled_scores = rng.normal(3 * (rng.random(20_000) < prior), 1)
    assert estimate_prior(rng.normal(3, 1, 5000), unlabelled_scores) == pytest.approx(
        prior, abs=0.03
    )


@pytest.mark.parametrize("prior", [0.3, 0.85])
def test_detects_low_quality_text_without_negative_labels(spark, prior):
    rng = random.Random(14)
    trusted = documents(
        spark,
        enumerate(
            [
                *(generate_high_quality_text(rng) for _ in range(500)),
                *EDGE_CASE_TEXTS[:3],
            ]
        ),
    )
    unlabelled = [
        (
            None if n % 7 else n,
            (
                generate_high_quality_text(rng)
                if n < 1500 * prior
                else generate_low_quality_text(rng)
            ),
        )
        for n in range(1500)
    ]
    classifier = QualityClassifier.fit(
        trusted,
        documents(spark, [*unlabelled, *unlabelled[-2:]]),
        max_trusted=400,
        shard_rows=800,
    )
    assert classifier.prior == pytest.approx(prior, abs=0.04)
    assert (
        scores(spark, classifier, [generate_high_quality_text(rng) for _ in range(200)])
        >= 0.3
    ).mean() >= 0.99
    assert (
        scores(spark, classifier, [generate_low_quality_text(rng) for _ in range(200)])
        < 0.3
    ).mean() >= 0.99


def test_clean_corpus_is_retained_and_edge_case_texts_get_valid_scores(spark):
    rng = random.Random(15)
    docs = documents(
        spark, enumerate(generate_high_quality_text(rng) for _ in range(600))
    )
    classifier = QualityClassifier.fit(docs.where(col("doc_id") < 200), docs)
    assert classifier.keep_good(docs).collect() == docs.collect()
    edge_scores = scores(
        spark, classifier, [*EDGE_CASE_TEXTS, generate_prose(rng, 300_000)]
    )
    assert (
        edge_scores[:3].tolist() == [0, 0, 0]
        and ((edge_scores >= 0) & (edge_scores <= 1)).all()
        and edge_scores[-1] >= 0.3
    )


def test_rejects_gibberish_absent_from_training_corpus(spark, sample_dir):
    rng = random.Random(28)
    corpus = Corpus(spark, sample_dir)
    positive_docs = corpus.documents.join(corpus.labels.where("quality = 1"), "doc_id")
    classifier = QualityClassifier.fit(
        positive_docs.where("doc_id % 3 > 0"), corpus.documents
    )
    texts = [
        text
        for (text,) in positive_docs.where("doc_id % 3 = 0 AND n_chars > 500")
        .select("text")
        .collect()
    ]
    vocabulary = sorted(
        {word for text in texts for word in re.findall(r"[^\W\d]+", text.lower())}
    )

    # Both gibberish variants preserve the uppercase letters, digits and punctuation of the high-quality text.
    random_letters = [
        re.sub("[a-z]", lambda _: rng.choice(ascii_lowercase), text) for text in texts
    ]
    random_words = [
        re.sub(r"\b[a-z]\w*", lambda _: rng.choice(vocabulary), text) for text in texts
    ]
    pass_rates = [
        (scores(spark, classifier, variant) >= 0.3).mean()
        for variant in (texts, random_letters, random_words)
    ]
    assert pass_rates[0] > 0.98 and pass_rates[1] == 0 and pass_rates[2] < 0.05


def test_fit_mixture_approximates_fully_supervised_posterior():
    one_hot = np.eye(3)
    positive = np.repeat(one_hot, [600, 400, 0], axis=0)
    negative = np.repeat(one_hot, [0, 300, 700], axis=0)
    weights, prior = fit_mixture(
        positive, np.vstack([positive, negative]), decoys=one_hot[:0]
    )
    assert prior == pytest.approx(0.5, abs=0.01)
    assert 1 / (1 + np.exp(-weights)) == pytest.approx([1, 400 / 700, 0], abs=0.03)


def test_empty_training_data_yields_neutral_score(spark):
    docs = documents(spark, [(1, "word")])
    empty_docs = documents(spark, [])
    for classifier in (
        QualityClassifier.fit(empty_docs, docs),
        QualityClassifier.fit(docs, empty_docs),
    ):
        assert scores(spark, classifier, ["word", None]).tolist() == [0.5, 0]
        assert classifier.keep_good(empty_docs).isEmpty()


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).join(
        Corpus(spark, sample_dir).labels, "doc_id"
    )
    pass_rates = dict(
        scored.where("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
