import random
from collections import Counter

import pytest

import corpus_pipeline
from muletrace.llm.corpus import DOCUMENTS, Corpus
from muletrace.sources.scratch import materialize
from tests.llm.support import (
    apply_random_edits,
    generate_prose,
    with_clashing_columns,
    words_of,
)
from tests.llm.test_quality import generate_low_quality_text
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import table

CLEAN = range(400)
COPIES = range(400, 440)
TOXIC = range(440, 500)
JUNK = range(500, 600)


def write_corpus(spark, corpus_dir, docs: list[tuple], labels: list[tuple]) -> str:
    with_clashing_columns(table(spark, DOCUMENTS, *docs)).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(spark, "doc_id long, quality int, toxic int", *labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    rng = random.Random(22)
    texts = [
        generate_prose(rng, 12_000 if doc_id == 399 else rng.randint(150, 300))
        for doc_id in CLEAN
    ]
    texts += [
        apply_random_edits(rng, texts[doc_id % 10], doc_id % 2) for doc_id in COPIES
    ]
    texts += [
        *(generate_toxic_text(rng, 200) for _ in TOXIC),
        *(generate_low_quality_text(rng) for _ in JUNK),
        None,
        "",
    ]
    docs = [
        (n, text, None, ["a", "a", "a", "b", None][n % 5], text and len(text) or 0)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(0, 600, 2)]
    corpus_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*docs, docs[50]],
        [*labels, (1, None, None)],
    )

    docs = Corpus(spark, corpus_dir).documents
    stage_outputs = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus_dir), name)
        stage_outputs[name] = docs.collect()
    return stage_outputs


def test_each_filter_drops_expected_documents_and_leaves_others_unchanged(outputs):
    assert {row.doc_id for row in outputs["quality"]} == {*CLEAN, *COPIES, *TOXIC}
    assert {row.doc_id for row in outputs["toxicity"]} == {*CLEAN, *COPIES}
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == list(CLEAN)
    assert all(
        set(outputs[name]) <= set(outputs["input"])
        for name, _ in corpus_pipeline.STAGES[:3]
    )


def test_mixing_truncates_at_most_one_row_per_source(outputs):
    truncated_rows = set(outputs["mixing"]) - set(outputs["input"])
    texts = {row.doc_id: row.text for row in outputs["input"]}
    assert len(truncated_rows) == len({row.source for row in truncated_rows})
    assert all(
        texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        for row in truncated_rows
    )


def test_mixture_matches_source_weights_and_is_fully_packed(outputs):
    words_per_source = Counter(
        row.source for row in outputs["mixing"] for _ in words_of(row.text)
    )
    assert words_per_source["b"] / words_per_source["a"] == pytest.approx(2, abs=0.001)
    assert words_per_source[None] / words_per_source["a"] == pytest.approx(3, abs=0.001)
    pieces = [
        piece
        for sequence in outputs["packing"]
        for piece in zip(sequence.doc_ids, sequence.texts)
    ]
    packed = Counter(
        (doc_id, word) for doc_id, text in pieces for word in words_of(text)
    )
    assert packed == Counter(
        (row.doc_id, word) for row in outputs["mixing"] for word in words_of(row.text)
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
