"""Tests for looking up transfers by id. All rows are synthetic."""

from dataclasses import replace
from datetime import date

import pytest
from muletrace.sources.lake import Lake
from muletrace.sources.versioned import VersionedTable
from tests.support import NOON, feed, table, to_sorted_tuples


def numbers(spark, column_name: str, *values):
    return table(spark, f"{column_name} long", *zip(values))


@pytest.fixture
def notes(spark, tmp_path) -> VersionedTable:
    lake = Lake(spark, str(tmp_path / "a lake+50%"))
    return VersionedTable(
        lake,
        "notes",
        "id bigint, text string, day date",
        ("id",),
        ("day",),
        fold=4,
        serial="id",
    )


def test_lookup_returns_latest_row_after_upserts_deletes_and_compaction(spark, notes):
    def make_df(*rows):
        return table(spark, notes.schema, *rows)

    day = NOON.date()
    lookup_keys = numbers(spark, "id", 1, 9_000, 20_000)
    notes.append(
        make_df(
            (1, "old", day),
            (2, "other", day),
            (9_000, "undated", None),
            (20_000, "gone", day),
        )
    )
    notes.append(make_df())
    notes.commit(2, make_df((1, "new", day)), removed=make_df((20_000, "gone", day)))
    expected = [(1, "new", day), (9_000, "undated", None)]
    assert to_sorted_tuples(notes.read(keys=lookup_keys)) == expected
    assert to_sorted_tuples(notes.read(before=2, keys=lookup_keys).select("text")) == [
        ("gone",),
        ("old",),
        ("undated",),
    ]

    notes.append(make_df((30_000, "later", day)))
    assert notes.last_commit().live == [3]
    assert to_sorted_tuples(notes.read(keys=lookup_keys)) == expected
    assert (
        to_sorted_tuples(notes.read(keys=numbers(spark, "id", 9_000))) == expected[1:]
    )
    assert notes.read(keys=numbers(spark, "id")).isEmpty()


def test_unindexed_versions_fall_back_to_full_scan(spark, notes):
    lookup_keys = numbers(spark, "id", 1, 9_000)
    replace(notes, serial=None).append(
        table(spark, notes.schema, (1, "early", NOON.date()))
    )
    assert to_sorted_tuples(notes.read(keys=lookup_keys).select("text")) == [("early",)]
    notes.append(table(spark, notes.schema, (9_000, "late", NOON.date())))
    assert to_sorted_tuples(notes.read(keys=lookup_keys).select("text")) == [
        ("early",),
        ("late",),
    ]
