import random
import struct
from collections import Counter
from functools import reduce
from itertools import combinations

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from muletrace.llm.fingerprints import (
    fingerprint_to_hex,
    characters,
    compute_fingerprint,
    fingerprint_similarity,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_prose,
)
from tests.support import get_executed_plan, table


def compute_similarities(spark, pairs, **settings) -> list[float]:
    pairs_df = table(spark, "one string, other string", *pairs)
    fingerprints_df = pairs_df.select(
        *(
            compute_fingerprint(name, **settings).alias(name)
            for name in pairs_df.columns
        )
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("one", "other")
        ).collect()
    ]


def collision_probability(left_text: str, right_text: str) -> float:
    """Brute-force the probability that two random (word, occurrence) tokens appear in both texts in the same order."""

    def index_occurrences(text: str) -> dict:
        counts, positions = Counter(), {}
        for position, word in enumerate(text.split()):
            counts[word] += 1
            positions[word, counts[word]] = position
        return positions

    left = index_occurrences(left_text)
    right = index_occurrences(right_text)
    num_concordant = sum(
        (left[a] < left[b]) == (right[a] < right[b])
        for a, b in combinations(left.keys() & right, 2)
    )
    return num_concordant / len(list(combinations(left.keys() | right, 2)))


def get_selected_positions(text: str) -> list[list[int]]:
    """Return the hash ring positions of the two bigrams each entry selects at the default settings, in text order."""

    def hash_to_position(*parts: bytes) -> int:
        digest = reduce(lambda seed, part: xxh64_intdigest(part, seed), parts, 42)
        return (digest + 2**63) % 2**64 - 2**63 >> 31 << 31

    words = text.encode().split()
    bigram_hashes = [hash_to_position(*words[i : i + 2]) for i in range(len(words) - 1)]
    occurrence_keys = [
        value | bigram_hashes[: i + 1].count(value)
        for i, value in enumerate(bigram_hashes)
    ]
    selected = []
    for ring in range(2):
        positions = [
            hash_to_position(struct.pack("<i", ring), struct.pack("<q", key))
            for key in occurrence_keys
        ]
        for point in range(-(2**63), 2**63, 2**59):
            nearest = sorted(
                positions, key=lambda position: (position - point) % 2**64
            )[:2]
            selected.append([position for position in positions if position in nearest])
    return selected


def test_fingerprint_matches_brute_force(spark):
    text = generate_prose(random.Random(31), 300) + " ba ba ba ba"
    expected_df = table(
        spark, "every array<array<long>>", [get_selected_positions(text)]
    ).selectExpr("transform(every, t -> hash(t))")
    assert (
        documents(spark, [(1, text)]).select(compute_fingerprint("text")).first()[0]
        == expected_df.first()[0]
    )


def test_similarity_stays_high_after_single_character_edit_in_cjk_text(spark):
    text = "".join(map(chr, random.Random(32).choices(range(0x4E00, 0x5600), k=2000)))
    assert (
        compute_similarities(spark, [(text, f"{text[:1000]}字{text[1001:]}")])[0] > 0.9
    )


def test_similarity_approximates_exact_collision_probability(spark):
    rng = random.Random(3)
    text = generate_prose(rng, 400)
    words = text.split()
    others = [
        apply_random_edits(rng, text, 40),
        " ".join(words[200:] + words[:200]),
        " ".join(reversed(words)),
        generate_prose(rng, 300),
    ]
    pairs = [
        *((text, other) for other in others),
        ("a " * 300 + "b " * 100, "a " * 100 + "b " * 300),
    ]
    expected = [collision_probability(*pair) for pair in pairs]
    assert compute_similarities(
        spark, pairs, k=1, rings=8, entries_per_ring=100
    ) == pytest.approx(expected, abs=0.06)


def test_similarity_decreases_with_edit_count(spark):
    rng = random.Random(4)
    text = generate_prose(rng, 1000)
    similarities = compute_similarities(
        spark, [(text, apply_random_edits(rng, text, n)) for n in (0, 20, 120, 5000)]
    )
    assert (
        1 == similarities[0] > similarities[1] > similarities[2] > similarities[3] == 0
    )


def test_character_tokenizer_handles_text_without_spaces(spark):
    text = generate_prose(random.Random(5), 100).replace(" ", "")
    assert compute_similarities(spark, [(text, text[:-3])]) == [0]
    assert (
        compute_similarities(spark, [(text, text[:-3])], k=4, tokens=characters)[0]
        > 0.8
    )


def test_fingerprints_have_fixed_length(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Solo",
        "la " * 200_000,
        "la " * 100_000 + "lo " * 100_000,
    ]
    fingerprints_df = documents(spark, enumerate(texts)).select(
        fingerprint_to_hex(compute_fingerprint("text"))
    )
    fingerprints = [row[0] for row in fingerprints_df.collect()]
    assert {len(fingerprint) for fingerprint in fingerprints} == {512}
    assert (
        fingerprints[0] == fingerprints[1] == fingerprints[2]
        and fingerprints[3] == fingerprints[-3]
    )
    assert len(set(fingerprints)) == len(texts) - 3
    assert not any(
        name in get_executed_plan(fingerprints_df) for name in ("Python", "Exchange")
    )
    assert documents(spark, []).select(compute_fingerprint(col("text"))).isEmpty()
