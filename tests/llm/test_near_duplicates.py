import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from muletrace.llm import corpus, near_duplicates, queries, queries_sql
from muletrace.llm.arrays import lengths_to_offsets
from muletrace.llm.components import find_connected_components
from muletrace.llm.divide_skip import InvertedIndex, merge_skip
from muletrace.llm.near_duplicates import drop_near_duplicates, jaccard_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    run_sql,
    record_tile_row_counts,
    words_of,
)
from tests.support import assert_same_rows, table, to_sorted_tuples


def brute_force_pairs(
    texts: dict, shingle_size: int, threshold: Fraction
) -> list[tuple]:
    """Compare all pairs and return (doc_id, shingle count, component_id, link count) for each document."""
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    link_counts = Counter()
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            link_counts.update([left, right])
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), link_counts[doc_id])
        for doc_id in shingles
    ]


@given(st.lists(st.sets(st.integers(0, 30)).map(sorted), max_size=8), st.integers(1, 6))
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    assert dict(zip(*merge_skip(posting_lists, min_count))) == {
        value: count for value, count in counts.items() if count >= min_count
    }


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=40),
    st.integers(1, 8),
)
@settings(deadline=None)
def test_divide_skip_returns_exact_overlaps(sets, min_overlap):
    index = InvertedIndex(
        np.array([value for values in sets for value in values]),
        lengths_to_offsets(list(map(len, sets))),
    )
    eligible = np.arange(1, len(sets), 2)
    overlaps = {candidate: len(sets[0] & sets[candidate]) for candidate in eligible}
    assert dict(zip(*index.search(0, min_overlap, eligible))) == {
        candidate: n for candidate, n in overlaps.items() if n >= min_overlap
    }


@pytest.mark.parametrize(
    "width, threshold, tile_shingles, broadcast",
    [(4, "0.85", 10**6, 10**6), (2, "0.5", 60_000, -1)],
)
def test_components_and_link_counts_match_brute_force(
    spark, monkeypatch, width, threshold, tile_shingles, broadcast
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", broadcast)
    rng = random.Random(9)
    base = generate_prose(rng, 150)
    shared_prefix = generate_prose(rng, 60)
    long_text = generate_prose(rng, 30_000)
    chain = [generate_prose(rng, 120)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *[base] * 60,
        *(apply_random_edits(rng, base, rng.randint(1, 5)) for _ in range(120)),
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randint(1, 90))}"
            for _ in range(80)
        ),
        *(generate_prose(rng, rng.randint(1, 6)) for _ in range(60)),
        *chain,
        *(
            long_text,
            apply_random_edits(rng, long_text, 200),
            long_text[: len(long_text) // 3],
            base.replace(" ", "\n\t").replace("a", "A"),
        ),
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = jaccard_components(
        documents(spark, texts_by_id.items()), width, float(threshold), tile_shingles
    )
    assert_same_rows(actual, brute_force_pairs(texts_by_id, width, Fraction(threshold)))


def test_threshold_is_inclusive_and_duplicate_and_null_ids_are_dropped(spark):
    def make_text(num_words: int, prefix: str) -> str:
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    rows = [
        (1, make_text(20, "a")),
        (2, make_text(17, "a")),
        (3, make_text(20, "b")),
        (4, make_text(16, "b")),
    ]
    docs = documents(
        spark,
        [*rows, rows[0], rows[1], (3, make_text(3, "c")), (None, make_text(20, "a"))],
    )
    assert to_sorted_tuples(jaccard_components(docs, 1, 0.85)) == [
        (1, 20, 1, 1),
        (2, 17, 1, 1),
        (3, 20, 3, 0),
        (4, 16, 4, 0),
    ]
    deduplicated = drop_near_duplicates(docs, 1, 0.85)
    assert deduplicated.columns == docs.columns and to_sorted_tuples(
        deduplicated.select("doc_id", "text")
    ) == [rows[0], *rows[2:]]


def test_divide_skip_is_exact_for_dense_posting_lists():
    rng = random.Random(24)
    sets = [set(range(60)) ^ set(rng.sample(range(90), 6)) for _ in range(300)]
    index = InvertedIndex(
        np.array([value for values in sets for value in values]),
        lengths_to_offsets(list(map(len, sets))),
    )
    eligible = np.array(sorted(rng.sample(range(1, 300), 200)))
    expected = {
        candidate: overlap
        for candidate in eligible
        if (overlap := len(sets[0] & sets[candidate])) >= 52
    }
    assert (
        0 < len(expected) < 200
        and dict(zip(*index.search(0, 52, eligible))) == expected
    )


def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    rng = random.Random(25)
    tile_row_counts = record_tile_row_counts(monkeypatch, near_duplicates)
    words = [f"w{i}" for i in range(300)]
    below_threshold_text = " ".join(words[:250])
    for size in (4000, 16_000):
        texts = [
            *(apply_random_edits(rng, " ".join(words), 1) for _ in range(size)),
            below_threshold_text,
        ]
        grouped = jaccard_components(
            documents(spark, enumerate(texts)), 4, 0.85
        ).groupBy("component_id", "n_links")
        assert to_sorted_tuples(grouped.count()) == [(0, size - 1, size), (size, 0, 1)]
    assert 0 < tile_row_counts[1] <= 5 * tile_row_counts[0]


def test_empty_corpus_returns_no_components(spark):
    assert jaccard_components(documents(spark, [])).isEmpty()


def test_long_chain_forms_single_component(spark):
    ids = random.Random(10).sample(range(60), 60)
    edges = table(
        spark,
        "high long, low long",
        *((max(pair), min(pair)) for pair in zip(ids, ids[1:])),
        (71, 70),
    )
    assert dict(find_connected_components(edges).collect()) == dict.fromkeys(
        range(1, 60), 0
    ) | {71: 70}


def test_near_duplicate_groups_query_matches_sql(spark, sample_dir):
    expected = run_sql(sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
