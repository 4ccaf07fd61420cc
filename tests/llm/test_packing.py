import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64
from tokenizers import Tokenizer, models

from muletrace.llm import queries
from muletrace.llm.packing import (
    pack_best_fit,
    pack,
    pack_interleaved,
    build_packed_sequences,
)
from muletrace.llm.tokens import token_count
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_prose, words_of
from tests.support import table, to_sorted_tuples

COSTS = {16: 20.0, 32: 35.0, 64: 80.0}


def test_best_fit_assigns_item_to_tightest_bin():
    assert pack_best_fit([6, 8, 2, 3], {10: 1}) == (
        [0, 1, 1, 0],
        [0, 0, 8, 6],
        [10, 10],
    )


def test_bins_open_at_lowest_cost_per_token_and_shrink_to_fit():
    assert pack_best_fit([40, 20, 20, 12, 12, 3], COSTS) == (
        [0, 0, 1, 1, 2, 0],
        [0, 40, 0, 20, 0, 60],
        [64, 32, 16],
    )
    assert pack_best_fit([15, 30, 30], COSTS)[2] == [16, 32, 32]


def naive_best_fit_cost(lengths: list[int], min_capacity: int) -> float:
    """Compute the best-fit packing cost with a linear scan of the open bins for each item."""
    bins = []
    for i, length in enumerate(lengths):
        if not (
            candidates := [
                bin_ for bin_ in bins if bin_["size"] - bin_["used"] >= length
            ]
        ):
            sizes = [size for size in COSTS if size >= max(length, min_capacity)]
            candidates = [
                {
                    "size": min(
                        sizes,
                        key=lambda size: COSTS[size] / min(size, sum(lengths[i:])),
                    ),
                    "used": 0,
                }
            ]
            bins += candidates
        min(candidates, key=lambda bin_: bin_["size"] - bin_["used"])["used"] += length
    return sum(
        min(cost for size, cost in COSTS.items() if size >= bin_["used"])
        for bin_ in bins
    )


@given(st.lists(st.integers(1, 64), max_size=40))
def test_best_fit_cost_matches_naive_implementation(lengths):
    min_cost = min(naive_best_fit_cost(lengths, min_capacity) for min_capacity in COSTS)
    assert (
        sum(COSTS[capacity] for capacity in pack_best_fit(lengths, COSTS)[2])
        == min_cost
    )


def test_interleaved_packing_preserves_source_proportions_in_every_window(spark):
    rng = random.Random(30)
    proportions = {"books": 1 / 2, None: 1 / 3, "chat": 1 / 6}
    rows = [(1, "books", generate_prose(rng, 9000))]
    rows += [(i % 150, None, "w " * 20) for i in range(300)] + [
        (None, "chat", "w " * 6)
    ] * 500
    docs = table(spark, "doc_id long, source string, text string", *rows)
    source_by_hash = dict(docs.select(xxhash64("text"), "source").collect())
    layout = sorted(
        pack_interleaved(docs, COSTS, block_size=32, window_slots=32).collect()
    )

    token_sources = [
        source_by_hash[piece.version] for piece in layout for _ in range(piece.length)
    ]
    distinct_positions = {
        (*piece[3:6], piece.start + n) for piece in layout for n in range(piece.length)
    }
    assert len(distinct_positions) == len(token_sources) == 18_000
    for window in (
        token_sources[start : start + 3000] for start in range(0, 15_001, 500)
    ):
        assert {
            source: window.count(source) / 3000 for source in proportions
        } == pytest.approx(proportions, abs=0.06)


def test_rows_with_duplicate_ids_keep_their_own_text(spark):
    docs = documents(spark, [(1, "a\nb "), (1, "c d"), (1, "c d"), (None, "e")])
    [sequence] = build_packed_sequences(docs, pack(docs, COSTS)).collect()
    assert to_sorted_tuples(zip(sequence.doc_ids, sequence.texts)) == to_sorted_tuples(
        docs.select("doc_id", "text")
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    return list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(rng, 5000),
                *(generate_prose(rng, rng.randint(1, 50)) for _ in range(400)),
            ]
        )
    )


def test_packs_every_word_once_without_exceeding_capacity(spark, rows):
    rows = [*rows, *[rows[20]] * 150, (None, "no id"), (None, "no id"), (21, "same id")]
    layout = pack(documents(spark, rows), COSTS, shard_pieces=200).collect()
    sequence_lengths = Counter()
    words_per_doc = defaultdict(int)
    for piece in sorted(layout, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id, piece.capacity]
        sequence_lengths[piece.sequence_id, piece.capacity] += piece.length
        words_per_doc[piece.doc_id] += piece.length
    assert words_per_doc == Counter(
        doc_id for doc_id, text in rows for _ in words_of(text)
    )
    assert len(sequence_lengths) == len(
        {sequence_id for sequence_id, _ in sequence_lengths}
    )
    assert all(
        capacity == min(size for size in COSTS if size >= used)
        for (_, capacity), used in sequence_lengths.items()
    )
    assert sequence_lengths.total() > 0.95 * sum(
        capacity for _, capacity in sequence_lengths
    )
    fixed_length_count = (
        pack(documents(spark, rows), {64: 1}, shard_pieces=200)
        .select("sequence_id")
        .distinct()
        .count()
    )
    assert (
        sum(COSTS[capacity] for _, capacity in sequence_lengths)
        < fixed_length_count * COSTS[64]
    )
    assert to_sorted_tuples(layout) == to_sorted_tuples(
        pack(documents(spark, reversed(rows)).repartition(7), COSTS, shard_pieces=200)
    )


def test_duplicates_exceeding_shard_size_are_numbered_consecutively(spark):
    layout = pack(documents(spark, [(None, "a b")] * 25), COSTS, shard_pieces=10)
    assert sorted(piece.copy for piece in layout.collect()) == list(range(25))


def test_texts_round_trip_through_packed_sequences(spark, rows):
    docs = documents(spark, rows)
    layout = pack(docs, COSTS)
    sequences = {
        row.sequence_id: zip(row.doc_ids, row.texts)
        for row in build_packed_sequences(docs, layout).collect()
    }
    parts = [
        (piece.start, *next(sequences[piece.sequence_id]))
        for piece in layout.orderBy("offset").collect()
    ]
    restored = defaultdict(list)
    for _, doc_id, text in sorted(parts):
        restored[doc_id] += words_of(text)
    assert restored == {
        doc_id: words_of(text) for doc_id, text in rows if words_of(text)
    }


def test_pack_accepts_custom_size_expression(spark):
    layout = pack(
        documents(spark, [(1, "x" * 100), (2, None)]), COSTS, size=F.length("text")
    )
    assert to_sorted_tuples(layout.select("doc_id", "start", "length")) == [
        (1, 0, 64),
        (1, 64, 36),
    ]


def test_token_count_ignores_tokenizer_truncation(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(8)
    tokenizer.save(str(tmp_path / "made-up.json"))
    sizes = documents(spark, enumerate(["aba" * 50, "", None])).select(
        token_count("text", f"{tmp_path}/made-up.json")
    )
    assert [row[0] for row in sizes.collect()] == [100, 0, 0]


def test_empty_corpus_returns_no_sequences_and_empty_costs_raise(spark):
    assert pack(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        pack(documents(spark, []), {})


def test_sequence_layout_query_has_under_one_percent_padding(spark, sample_dir):
    sequences = (
        queries.sequence_layout(spark, sample_dir)
        .groupBy("sequence_id", "capacity")
        .sum("length")
    )
    used, total_capacity = sequences.agg(
        F.sum("sum(length)"), F.sum("capacity")
    ).first()
    assert 0.99 * total_capacity < used <= total_capacity
