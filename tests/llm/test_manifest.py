import random

import pytest
from pyspark.sql.functions import col, when

from muletrace.llm.manifest import (
    verify_against_manifest,
    fold,
    build_merkle_manifest,
    proof_digest,
)
from muletrace.sources.scratch import materialize
from tests.llm.brute_force import digest, expected_manifest_rows
from tests.llm.support import EDGE_CASE_TEXTS, generate_prose, with_clashing_columns
from tests.support import table, to_sorted_tuples


def make_dataset(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    return with_clashing_columns(table(spark, schema, *rows))


def generate_rows(counts_by_lang: dict) -> list[tuple]:
    rng = random.Random(4)
    ids = iter(rng.sample(range(-1000, 1000), sum(counts_by_lang.values())))
    return [
        (next(ids), "web", lang, 7, generate_prose(rng, 5))
        for lang, count in counts_by_lang.items()
        for _ in range(count)
    ]


def listed(manifest) -> list[tuple]:
    return to_sorted_tuples(
        (*row[:5], [tuple(step) for step in row.proof]) for row in manifest.collect()
    )


@pytest.mark.parametrize("arity, task_levels", [(8, 4), (8, 1), (3, 2)])
def test_manifest_matches_reference_merkle_tree(spark, arity, task_levels):
    counts_by_lang = {
        None: 9,
        "": 1,
        "en": 513,
        "de": 64,
        "fr": 65,
        "z": 8,
        "é": 2,
        "\uffff": 7,
        "😀": 81,
        "Z": 1,
    }
    edge_rows = [
        (doc_id, None, "en", None, text)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "long " * 400_000])
    ]
    rows = [
        *generate_rows(counts_by_lang),
        *edge_rows,
        edge_rows[3],
        edge_rows[3],
        (None, None, None, None, None),
    ]
    manifest = build_merkle_manifest(
        make_dataset(spark, rows), arity=arity, task_levels=task_levels
    )
    assert listed(manifest) == to_sorted_tuples(expected_manifest_rows(rows, arity))


def test_single_leaf_is_root_and_empty_input_returns_empty_manifest(spark):
    manifest = build_merkle_manifest(
        make_dataset(spark, [(5, "é", None, 0, "")]), carry=["size"]
    )
    leaf = digest("1:5", "2:é", "-", "1:0", "0:")
    assert to_sorted_tuples(manifest.select("*", fold("leaf"), proof_digest())) == [
        (5, None, leaf, leaf, leaf, [], "clash", leaf, digest())
    ]
    assert build_merkle_manifest(make_dataset(spark, [])).collect() == []


def test_verification_reports_every_discrepancy(spark):
    rows = [
        (doc_id, "web", "en" if doc_id % 3 else "de", 4, f"text {doc_id}")
        for doc_id in range(30)
    ]
    manifest = materialize(build_merkle_manifest(make_dataset(spark, rows)), "manifest")
    # Simulate corruption: delete row 0, modify 1, duplicate 2, insert 99, and tamper with the manifest entry for 3.
    corrupted_rows = [
        (1, "web", "en", 4, "Text 1"),
        rows[2],
        *rows[2:],
        (99, "web", "en", 4, "new"),
    ]
    tampered_manifest = manifest.withColumn(
        "leaf", when(col("doc_id") == 3, digest("forged")).otherwise(col("leaf"))
    )

    states = dict(
        verify_against_manifest(
            make_dataset(spark, corrupted_rows),
            tampered_manifest,
            manifest.first().root,
        ).collect()
    )
    differences = {0: "missing", 1: "changed", 2: "changed", 3: "unproven", 99: "added"}
    assert states == dict.fromkeys(range(30), "intact") | differences
