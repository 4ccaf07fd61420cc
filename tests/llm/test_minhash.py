import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from muletrace.llm import minhash, queries, queries_sql
from muletrace.llm.minhash import deduplicate, minhash_components
from muletrace.llm.odd_sketches import Sketcher, hamming_distance
from tests.llm.brute_force import expected_component_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
    run_sql,
    record_tile_row_counts,
)
from tests.support import table, to_sorted_tuples


def sketch_random_pairs(
    sketcher: Sketcher, num_pairs: int, num_shared: int, num_unique: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Generate random pairs of sets and return the LSH bands and sketches for each side."""
    rng = np.random.default_rng(5)
    shared = rng.integers(-(2**63), 2**63, (num_pairs, num_shared))
    offsets = np.arange(num_pairs + 1) * (num_shared + num_unique)
    sides = (
        np.hstack([shared, rng.integers(-(2**63), 2**63, (num_pairs, num_unique))])
        for _ in range(2)
    )
    return [sketcher.sign(side.reshape(-1), offsets) for side in sides]


@pytest.mark.parametrize(
    "shared, own, error",
    [(8, 1, 0.025), (400, 50, 0.025), (380, 10, 0.012), (50, 0, 0)],
)
def test_sketches_estimate_high_similarity_within_tolerance(spark, shared, own, error):
    (_, left), (_, right) = sketch_random_pairs(Sketcher(), 500, shared, own)
    pairs = table(
        spark, "one array<long>, other array<long>", *zip(left.tolist(), right.tolist())
    )
    estimation_error = Sketcher().similarity(
        hamming_distance("one", "other")
    ) - shared / (shared + 2 * own)
    bias, stddev = pairs.agg(avg(estimation_error), F.stddev(estimation_error)).first()
    assert abs(bias) <= error / 5 and stddev <= error


def test_false_negative_rate_at_threshold_is_within_bound():
    for sketcher in (Sketcher(), Sketcher(miss=0.05)):
        (left_bands, left_sketches), (right_bands, right_sketches) = (
            sketch_random_pairs(sketcher, 4000, 80, 10)
        )
        distances = np.bitwise_count(
            (left_sketches ^ right_sketches).view(np.uint64)
        ).sum(axis=1)
        assert (left_bands != right_bands).all(axis=1).mean() <= 1.2 * sketcher.miss
        assert (distances > sketcher.most_differing_bits).mean() <= 1.2 * sketcher.miss
    with pytest.raises(ValueError, match="miss too many"):
        Sketcher(threshold=0.1)


@pytest.mark.parametrize("tile_shingles", [1_500_000, 6000])
def test_components_match_brute_force(spark, tile_shingles):
    rng = random.Random(6)
    base = generate_prose(rng, 200)
    shared_prefix = generate_prose(rng, 60)
    chain = [generate_prose(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [
        *(apply_random_edits(rng, base, rng.randrange(8)) for _ in range(90)),
        *(
            f"{shared_prefix} {generate_prose(rng, rng.randrange(30))}"
            for _ in range(60)
        ),
        *(generate_prose(rng, rng.randrange(8)) for _ in range(30)),
        *("a b c d e f g h", "A B C D E F G", "a b c d e f"),
        *chain,
        *EDGE_CASE_TEXTS * 2,
    ]
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = minhash_components(
        documents(spark, texts.items()), 4, tile_shingles=tile_shingles
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, row[0] == row[2]) for row in expected_component_rows(texts, 4, "0.8")
    )


def test_large_near_duplicate_cluster_is_resolved_without_tiling(spark, monkeypatch):
    rng = random.Random(7)
    tile_row_counts = record_tile_row_counts(monkeypatch, minhash)
    base = generate_prose(rng, 300)
    docs = documents(
        spark, ((doc_id, apply_random_edits(rng, base, 1)) for doc_id in range(8000))
    )
    assert to_sorted_tuples(
        minhash_components(docs).groupBy("component_id").count()
    ) == [(0, 8000)]
    assert tile_row_counts == [0, 0]


def test_deduplicate_keeps_compared_row_for_duplicate_id(spark):
    rng = random.Random(8)
    long_text = generate_prose(rng, 200_000)
    other_text = generate_prose(rng, 50)
    rows = [
        (1, "short"),
        (1, long_text),
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 9)),
        (3, "short"),
        (None, other_text),
        (4, None),
    ]
    docs = documents(spark, rows)
    deduplicated = deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == [
        (1, long_text),
        (3, "short"),
        (4, None),
    ]


def test_empty_corpus_returns_no_components(spark):
    assert minhash_components(documents(spark, [])).collect() == []


def test_minhash_groups_query_matches_sql(spark, sample_dir):
    assert to_sorted_tuples(
        queries.minhash_groups(spark, sample_dir)
    ) == to_sorted_tuples(run_sql(sample_dir, queries_sql.MINHASH_GROUPS))
