import random
import re
from collections import Counter

import pytest

from muletrace.llm.spelling import group_variants, find_spelling_variants
from muletrace.llm.tries import ROOT, with_trie_paths
from tests.llm.brute_force import expected_variant_rows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import table, to_sorted_tuples


def vocabulary(spark, *rows):
    return with_clashing_columns(table(spark, "word string, n long", *rows))


def generate_similar_words(rng: random.Random, count: int) -> list[str]:
    """Generate words from a small alphabet so that most have close variants. About a third share a long prefix."""
    suffixes = (
        "".join(rng.choices("abé😀", k=rng.randint(1, 6))) for _ in range(count)
    )
    return sorted(
        {("interminabl" if rng.random() < 0.33 else "") + suffix for suffix in suffixes}
    )


def test_trie_node_ids_map_one_to_one_to_prefixes(spark):
    words = generate_similar_words(random.Random(1), 200)
    rows = [(rank, len(words) - 1 - rank, word) for rank, word in enumerate(words)]
    ranked_df = table(spark, "rank long, word_id long, word string", *rows)
    paths = with_trie_paths(
        ranked_df, len(words), max(map(len, words)), block_words=6, whole_paths=True
    ).collect()

    nodes = {
        (row.word[: depth + 1], node)
        for row in paths
        for depth, node in enumerate(row.path)
    }
    assert sorted(row.word for row in paths) == words
    assert len(nodes) == len(
        {word[:end] for word in words for end in range(1, len(word) + 1)}
    )
    assert len(nodes) == len({node for _, node in nodes} - {ROOT})


@pytest.mark.parametrize("block_words, ratio", [(50_000, 10), (40, 2)])
def test_variant_groups_match_brute_force(spark, block_words, ratio):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 1, 2, 10, 20, 100, 1000, 10**5])
        for word in generate_similar_words(rng, 900)
    }
    actual = group_variants(vocabulary(spark, *counts.items()), ratio, block_words)
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        expected_variant_rows(counts, ratio)
    )


def test_variant_chain_resolves_to_root_and_repeated_letter_counts_once(spark):
    counts = {"a" + "l" * length: 10**length for length in range(1, 12)}
    rows_by_word = {
        row.word: row
        for row in group_variants(vocabulary(spark, *counts.items())).collect()
    }
    assert rows_by_word["all"] == ("all", "alll", "a" + "l" * 11, 100, 2, 1000)
    assert {row.root for row in rows_by_word.values()} == {"a" + "l" * 11}


def test_group_variants_handles_invalid_and_duplicate_input(spark):
    rows = [
        (None, 5),
        ("", 5),
        ("cut", None),
        ("cot", 0),
        ("cat", 1),
        ("cap", 4),
        ("cap", 6),
        ("cab", 10),
    ]
    assert to_sorted_tuples(group_variants(vocabulary(spark, *rows))) == [
        ("cab", None, "cab", 10, 2, None),
        ("cap", None, "cap", 10, 2, None),
        ("cat", "cab", "cab", 1, 2, 10),
    ]
    with pytest.raises(ValueError, match="ratio"):
        group_variants(vocabulary(spark), ratio=1)


def test_extracts_words_from_full_texts_including_edge_cases(spark):
    long_word = "ab" * 100_000
    long_words = f"{long_word} " * 10 + long_word[:777] + long_word[778:]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(random.Random(3), 2000),
        "ÉCOLE×2 École écolE",
        long_words,
    ]
    rows = [*enumerate(texts), (None, "Solo solos"), (3, "Solo")]
    tokens = (
        token
        for _, text in rows
        for token in re.findall("[A-Za-z\xc0-\xff]{4,}", text or "")
    )
    expected = expected_variant_rows(
        Counter(token.encode().lower().decode() for token in tokens)
    )
    assert to_sorted_tuples(
        find_spelling_variants(documents(spark, rows), min_length=4, min_count=1)
    ) == to_sorted_tuples(expected)


def test_empty_corpus_has_no_variants(spark):
    assert find_spelling_variants(documents(spark, [])).collect() == []
