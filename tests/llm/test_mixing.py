import math
import random
from collections import Counter, defaultdict

import pytest

from muletrace.llm import mixing, queries, queries_sql
from tests.llm.support import run_sql, with_clashing_columns
from tests.support import assert_same_rows, get_executed_plan, table, to_sorted_tuples

SCHEMA = "doc_id long, source string, text string"
PIECES_SCHEMA = "slot long, offset long, source string, doc_id long, size long, epoch int, start long, length long"
BLOCK_SIZE = 16


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 150 + ["a"] * 40 + [None] * 40 + ["b"] * 40 + ["Tiny"]
    rows = [
        (doc_id, source, "w " * rng.randint(1, 40))
        for doc_id, source in enumerate(sources)
    ]
    edge_rows = [
        (300, "a", None),
        (301, "void", ""),
        (302, "hot", "w " * 1500),
        (None, "a", "w"),
        rows[0],
        (1, "hot", ""),
    ]
    return with_clashing_columns(table(spark, SCHEMA, *rows, *edge_rows))


@pytest.fixture(scope="module")
def mixed(docs):
    sizes = mixing.compute_document_sizes(docs)
    targets = mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    return sizes, targets, mixing.build_mixture(sizes, targets, BLOCK_SIZE).collect()


def test_redistributes_excess_budget_from_capped_sources(spark):
    rows = [(1, "a", 10), (2, "b", 100), (3, None, 890), (4, "z", 5)]
    sizes = table(spark, "doc_id long, source string, size long", *rows)
    weights = table(
        spark,
        "source string, weight double",
        ("a", 2.0),
        ("b", 0.5),
        ("b", 0.5),
        (None, 1.0),
        ("z", None),
    )

    def compute_targets(budget):
        return dict(
            mixing.compute_source_targets(sizes, weights, budget)
            .select("source", "target")
            .collect()
        )

    assert compute_targets(40) == {"a": 20, "b": 10, None: 10, "z": 0}
    assert compute_targets(1000) == {"a": 30, "b": 300, None: 670, "z": 0}
    assert compute_targets(10**6) == {"a": 30, "b": 300, None: 2670, "z": 0}


def test_weights_are_assigned_in_code_point_order_with_nulls_last(mixed):
    assert dict(mixing.assign_cyclic_weights(mixed[0]).collect()) == {
        "Tiny": 1,
        "a": 2,
        "b": 3,
        "hot": 1,
        "void": 2,
        None: 3,
    }


def test_each_source_meets_target_and_upsamples_documents_evenly(mixed):
    sizes, targets, pieces = mixed
    sampled_tokens, sizes = Counter(), sizes.collect()
    for piece in pieces:
        sampled_tokens[piece.doc_id] += piece.length
    assert len(sizes) == 274
    for source, _, source_size, target in targets.collect():
        source_rows = [row for row in sizes if row.source == source and row.size]
        assert sum(sampled_tokens[row.doc_id] for row in source_rows) == pytest.approx(
            target, abs=0.5
        )
        for row in source_rows:
            assert (
                target // source_size
                <= sampled_tokens[row.doc_id] / row.size
                <= min(3, target // source_size + 1)
            )


def test_slots_hold_full_blocks_and_every_prefix_preserves_source_proportions(mixed):
    slots = defaultdict(list)
    for piece in sorted(mixed[2], key=lambda piece: (piece.slot, piece.offset)):
        assert piece.offset == sum(previous.length for previous in slots[piece.slot])
        assert 0 <= piece.start < piece.start + piece.length <= piece.size
        slots[piece.slot].append(piece)
    slot_sources = [
        source
        for pieces in slots.values()
        for source in {piece.source for piece in pieces}
    ]
    slot_counts = Counter(slot_sources)
    assert len(slot_sources) == len(slots)
    assert sum(
        sum(piece.length for piece in pieces) != BLOCK_SIZE for pieces in slots.values()
    ) <= len(slot_counts)
    for end in range(len(slot_sources)):
        assert all(
            abs(slot_sources[:end].count(source) - n * end / len(slot_sources)) < 4
            for source, n in slot_counts.items()
        )


def test_slot_assignment_follows_van_der_corput_sequence(mixed):
    _, targets, pieces = mixed
    sorted_targets = sorted(
        targets.collect(), key=lambda row: (row.source is not None, row.source)
    )
    block_sources = [
        row.source
        for row in sorted_targets
        for _ in range(math.ceil(math.floor(row.target + 0.5) / BLOCK_SIZE))
    ]
    bits = (len(block_sources) - 1).bit_length()
    points = {slot: int(f"{slot:0{bits}b}"[::-1], 2) for slot in range(2**bits)}
    expected = {
        slot: block_sources[point]
        for slot, point in points.items()
        if point < len(block_sources)
    }
    assert {piece.slot: piece.source for piece in pieces} == expected


def test_selected_documents_match_mixture_word_counts_with_duplicate_ids(
    spark, docs, mixed
):
    selected_docs = mixing.select_mixture_documents(
        docs, table(spark, PIECES_SCHEMA, *mixed[2])
    )
    assert selected_docs.columns == docs.columns
    word_counts = Counter(
        (row.doc_id, row.source)
        for row in selected_docs.collect()
        for _ in row.text.split()
    )
    assert word_counts == Counter(
        (piece.doc_id, piece.source) for piece in mixed[2] for _ in range(piece.length)
    )


def test_mixture_depends_on_seed_but_not_partitioning(mixed):
    sizes, targets, pieces = mixed
    repartitioned_mix = mixing.build_mixture(sizes.repartition(5), targets, BLOCK_SIZE)
    assert (
        to_sorted_tuples(repartitioned_mix)
        == to_sorted_tuples(pieces)
        != to_sorted_tuples(mixing.build_mixture(sizes, targets, BLOCK_SIZE, seed=1))
    )
    assert not any(
        name in get_executed_plan(repartitioned_mix)
        for name in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_empty_corpus_returns_empty_mixture(spark):
    sizes = mixing.compute_document_sizes(table(spark, SCHEMA))
    assert mixing.build_mixture(
        sizes, mixing.compute_source_targets(sizes, mixing.assign_cyclic_weights(sizes))
    ).isEmpty()


def test_source_mix_query_matches_sql(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir).toArrow()
    assert_same_rows(
        result.select(range(4)), run_sql(sample_dir, queries_sql.SOURCE_TARGETS)
    )
    for source in (
        result.group_by(["source", "target"]).aggregate([("taken", "sum")]).to_pylist()
    ):
        assert source["taken_sum"] == pytest.approx(source["target"], abs=0.5)
