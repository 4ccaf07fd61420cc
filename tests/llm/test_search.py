import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from muletrace.llm import queries
from muletrace.llm.arrays import find, count_unique_per_segment
from muletrace.llm.corpus import Corpus
from muletrace.llm.search import SearchIndex
from muletrace.llm.text import Texts
from muletrace.llm.wand import Bm25, QueryBatch, Shard
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VOCABULARY,
    documents,
    generate_prose,
    words_of,
)
from tests.support import assert_same_rows


def brute_force_search(
    docs: list[tuple], query_rows: list[tuple], k: int
) -> list[tuple]:
    """Return the top-k hits for each query using exhaustive BM25 scoring."""
    term_freqs = [
        (doc_id, Counter(words_of(text)))
        for doc_id, text in docs
        if doc_id is not None and words_of(text)
    ]
    mean_length = sum(counts.total() for _, counts in term_freqs) / len(term_freqs)
    postings = defaultdict(list)
    for row, (_, counts) in enumerate(term_freqs):
        norm = 1.2 * (0.25 + 0.75 * counts.total() / mean_length)
        for word, count in counts.items():
            postings[word].append((row, count * 2.2 / (count + norm)))
    hits = []
    for query_id, text in query_rows:
        scores = Counter()
        for word in set(words_of(text)):
            idf = math.log(
                1
                + (len(term_freqs) - len(postings[word]) + 0.5)
                / (len(postings[word]) + 0.5)
            )
            for row, impact in postings[word]:
                scores[row] += idf * impact
        top_k = sorted(
            scores, key=lambda row: (-round(scores[row], 9), term_freqs[row][0])
        )[:k]
        hits += [
            (query_id, rank, term_freqs[row][0], scores[row])
            for rank, row in enumerate(top_k, start=1)
        ]
    return hits


def build_shard(texts: list[str]) -> Shard:
    words = Texts(pa.array(texts)).words
    hashes, counts, offsets = count_unique_per_segment(
        words.hashes.view(np.int64), words.offsets
    )
    return Shard.from_bytes(
        Shard.of(np.arange(len(texts)), hashes, counts, np.diff(offsets)).to_bytes()
    )


def test_multi_shard_search_matches_brute_force(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_prose(rng, rng.randint(1, 60)) for _ in range(1200)),
        *["ba ce solo"] * 600,
        "lo " * 70_000,
    ]
    docs = [*enumerate(texts), (None, "solo"), (20, texts[20])]
    query_rows = [
        *docs[:40],
        docs[20],
        (-1, "SOLO ce"),
        (-2, "unheard of"),
        (-3, generate_prose(rng, 5000)),
    ]
    index = SearchIndex.build(documents(spark, docs))
    actual = index.search(
        documents(spark, [*query_rows, (None, "ba")]), 7, batch_postings=500
    )
    assert_same_rows(actual, brute_force_search(docs, query_rows, 7), tolerance=1e-6)


def test_pruning_skips_most_documents_without_losing_hits():
    rng = random.Random(8)
    texts = [generate_prose(rng, rng.randint(5, 80)) for _ in range(8000)]
    shard = build_shard(texts)
    bm25 = Bm25(len(texts), shard.text_lengths.mean(), 1.2, 0.75)
    for query in (
        " ".join(["ba", "ce", *rng.sample(VOCABULARY[200:], 2)]) for _ in range(3)
    ):
        query_shard = build_shard([query])
        batch = QueryBatch(
            query_shard,
            shard.frequencies()[find(shard.vocabulary, query_shard.vocabulary)[0]],
            bm25,
            5,
        )
        batch.search(shard)
        (hits,) = batch.tops
        assert hits.ids.tolist() == [
            doc_id
            for _, _, doc_id, _ in brute_force_search(
                list(enumerate(texts)), [(0, query)], 5
            )
        ]
        assert hits.pairs_scored < 0.3 * len(texts)


def test_short_query_batch_scores_under_ten_percent_of_pairs(spark, large_sample_dir):
    texts = [
        text
        for (text,) in Corpus(spark, large_sample_dir)
        .documents.select("text")
        .collect()
    ]
    short_queries = [" ".join(words_of(text)[-4:]) for text in texts[::20]]
    shard = build_shard(texts)
    query_shard = build_shard(short_queries)
    bm25 = Bm25(len(texts), shard.text_lengths.mean(), 1.2, 0.75)
    terms = find(shard.vocabulary, query_shard.vocabulary)[0]
    seeded, unseeded = (
        QueryBatch(query_shard, shard.frequencies()[terms], bm25, 10, lower_bounds)
        for lower_bounds in (shard.saturations(bm25, 10)[1][terms], 0.0)
    )
    for batch in (seeded, unseeded):
        batch.search(shard)
    assert all(
        np.array_equal(seeded.hits()[name], column)
        for name, column in unseeded.hits().items()
    )
    assert seeded.tops[0].pairs_scored < min(
        0.1 * len(short_queries) * len(texts), unseeded.tops[0].pairs_scored
    )


def test_full_document_queries_score_under_two_percent_of_pairs():
    rng = random.Random(9)
    texts = [generate_prose(rng, rng.randint(50, 400)) for _ in range(3000)]
    shard = build_shard(texts)
    query_shard = build_shard(texts[:60])
    bm25 = Bm25(len(texts), shard.text_lengths.mean(), 1.2, 0.75)
    terms = find(shard.vocabulary, query_shard.vocabulary)[0]
    batch = QueryBatch(query_shard, shard.frequencies()[terms], bm25, 10)
    batch.search(shard)
    actual = batch.hits()
    expected = brute_force_search(
        list(enumerate(texts)), list(enumerate(texts[:60])), 10
    )
    assert sorted(zip(actual["query_id"], actual["doc_id"])) == sorted(
        (hit[0], hit[2]) for hit in expected
    )
    assert sum(top_k.pairs_scored for top_k in batch.tops) < 60 * len(texts) / 50


def test_search_is_exact_across_shards_batches_languages_and_lengths(spark):
    rng = random.Random(10)
    # Synthetic data: a second language that shares a few short words, plus texts with thousands of rare words.
    texts = [generate_prose(rng, rng.choice([3, 30, 300])) for _ in range(900)]
    texts += [
        " ".join(word + "o" * (len(word) > 2) for word in words_of(text))
        for text in texts[:400]
    ]
    texts += [
        " ".join([text, *(f"w{rng.randrange(9000)}" for _ in range(3000))])
        for text in texts[:30]
    ]
    docs = list(enumerate([*texts, *texts[:1] * 40]))
    index = SearchIndex.build(documents(spark, docs[::2]))
    index = SearchIndex(
        index.shards.union(SearchIndex.build(documents(spark, docs[1::2])).shards)
    )
    actual = index.search(
        documents(spark, docs[::7]).repartition(8), 10, batch_postings=100
    )
    assert_same_rows(actual, brute_force_search(docs, docs[::7], 10), tolerance=1e-6)


def test_search_is_exact_with_multiple_blocks_and_query_groups():
    rng = random.Random(11)
    texts = [
        " ".join(rng.choices(VOCABULARY, k=rng.randint(1, 6))) for _ in range(20_000)
    ]
    shard = build_shard(texts)
    query_shard = build_shard(texts[:600])
    bm25 = Bm25(len(texts), shard.text_lengths.mean(), 1.2, 0.75)
    terms = find(shard.vocabulary, query_shard.vocabulary)[0]
    batch = QueryBatch(query_shard, shard.frequencies()[terms], bm25, 3)
    batch.search(shard)
    actual = batch.hits()
    expected = brute_force_search(
        list(enumerate(texts)), list(enumerate(texts[:600])), 3
    )
    assert len(list(shard.blocks())) > 1 and len(batch.tops) > 1
    assert sorted(zip(actual["query_id"], actual["doc_id"])) == sorted(
        (hit[0], hit[2]) for hit in expected
    )


def test_empty_index_or_query_set_returns_no_hits(spark):
    docs = documents(spark, [(1, "word")])
    empty_docs = documents(spark, [])
    assert SearchIndex.build(empty_docs).search(docs).isEmpty()
    assert SearchIndex.build(docs).search(empty_docs).isEmpty()


def test_similar_documents_query_matches_brute_force(spark, sample_dir):
    docs = [
        tuple(row)
        for row in Corpus(spark, sample_dir)
        .documents.select("doc_id", "text")
        .collect()
    ]
    expected = brute_force_search(docs, [doc for doc in docs if doc[0] % 20 == 0], 10)
    assert_same_rows(
        queries.similar_documents(spark, sample_dir), expected, tolerance=1e-6
    )
