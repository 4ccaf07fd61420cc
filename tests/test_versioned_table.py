from pathlib import Path

import pyarrow.parquet as pq

from muletrace.session import clone_session
from muletrace.sources import files
from muletrace.sources.keyed import ROWS_PER_FILE_SETTING
from muletrace.sources.lake import Lake
from muletrace.sources.versioned import VersionedTable
from tests.support import table, to_sorted_tuples

SCHEMA = "name string, n int"


def test_upsert_replaces_all_rows_with_matching_keys(spark, lake):
    versioned_table = VersionedTable(lake, "t", SCHEMA, key=("name",))
    assert to_sorted_tuples(versioned_table.read()) == []

    versioned_table.append(table(spark, SCHEMA, ("a", 1), ("a", 2), ("b", 3)))
    versioned_table.append(table(spark, SCHEMA, ("a", 4)))

    assert to_sorted_tuples(versioned_table.read()) == [("a", 4), ("b", 3)]
    assert to_sorted_tuples(
        versioned_table.read(before=1, keys=table(spark, "name string", ["a"]))
    ) == [("a", 1), ("a", 2)]


def test_recommitting_version_overwrites_it(spark, lake):
    versioned_table = VersionedTable(lake, "t", SCHEMA, partition_by=("name",))
    versioned_table.commit(0, table(spark, SCHEMA, ("a", 1)))
    versioned_table.commit(1, table(spark, SCHEMA, ("b", 2)))
    versioned_table.commit(1, table(spark, SCHEMA, ("c", 2)))
    assert to_sorted_tuples(versioned_table.read()) == [("a", 1), ("c", 2)]


def test_version_with_incomplete_commit_marker_is_ignored(spark, lake):
    versioned_table = VersionedTable(lake, "t", SCHEMA)
    versioned_table.append(table(spark, SCHEMA, ("a", 1)))
    versioned_table.append(table(spark, SCHEMA, ("lost", 2)))
    # Simulate a crash after the commit marker is created but before its content is written.
    max(Path(lake.path("t/_commits")).glob("*.json")).write_text("")

    assert to_sorted_tuples(versioned_table.read()) == [("a", 1)]
    versioned_table.append(table(spark, SCHEMA, ("b", 2)))
    assert to_sorted_tuples(versioned_table.read()) == [("a", 1), ("b", 2)]


def test_compaction_limits_versions_merged_on_read(spark, lake):
    versioned_table = VersionedTable(lake, "t", SCHEMA, key=("name",), fold=2)
    live_versions = []
    for n, name in enumerate("abacbda"):
        assert to_sorted_tuples(
            versioned_table.append(table(spark, SCHEMA, (name, n)))
        ) == [(name, n)]
        live_versions.append(versioned_table.last_commit().live)
    assert live_versions == [[0], [1], [1, 2], [3], [3, 4], [3, 5], [3, 5, 6]]
    assert to_sorted_tuples(versioned_table.read()) == [
        ("a", 6),
        ("b", 4),
        ("c", 3),
        ("d", 5),
    ]


def test_deleted_key_is_absent_until_reinserted(spark, lake):
    versioned_table = VersionedTable(lake, "t", SCHEMA, key=("name",), fold=2)
    snapshots = []
    initial_rows = [("a", 0), ("b", 0)]
    changes = [
        (initial_rows, []),
        ([("c", 1)], []),
        ([("b", 2)], initial_rows),
        ([], []),
        ([("a", 4)], []),
    ]
    for version, (upserts, deletes) in enumerate(changes):
        versioned_table.commit(
            version,
            table(spark, SCHEMA, *upserts),
            removed=table(spark, SCHEMA, *deletes),
        )
        snapshots.append(
            "".join(
                f"{name}{n}" for name, n in to_sorted_tuples(versioned_table.read())
            )
        )
    assert snapshots == ["a0b0", "a0b0c1", "b2c1", "b2c1", "a4b2c1"]


def test_key_lookup_skips_unrelated_files_without_listing_history(
    spark, lake, monkeypatch
):
    session = clone_session(spark, {ROWS_PER_FILE_SETTING: 10})
    versioned_table = VersionedTable(
        Lake(session, lake.root), "t", SCHEMA, key=("name",), cluster_by="name", fold=2
    )
    versioned_table.append(table(session, SCHEMA, *((f"k{n}", n) for n in range(50))))
    for row in (("k8", -8), ("k7", -7)):
        versioned_table.append(table(session, SCHEMA, row))
    assert versioned_table.read().count() == 50

    # Corrupt the files that don't contain the key, so the read fails if it opens any of them.
    part_files = Path(lake.path("t/version=1")).glob("*.parquet")
    unrelated_files = [
        part_file
        for part_file in part_files
        if "k7" not in pq.ParquetFile(part_file).read()["name"].to_pylist()
    ]
    for part_file in unrelated_files:
        part_file.write_text("ruined")
    monkeypatch.delattr(files, "names_last_first")
    assert len(unrelated_files) == 4
    assert to_sorted_tuples(
        versioned_table.read(keys=table(session, "name string", ["k7"]))
    ) == [("k7", -7)]
