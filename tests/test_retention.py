"""Tests for data lake retention, using synthetic tables and simulated failures."""

import shutil
from pathlib import Path

import pytest

from muletrace import cli
from muletrace.plans.retention import expirable_folders
from muletrace.sources import files
from muletrace.sources.versioned import VersionedTable
from tests.support import fail_first_calls, table, to_sorted_tuples


def run_retention(lake, keep: int = 2) -> list[tuple]:
    expirable = sorted(expirable_folders(lake, keep).collect())
    for path, _ in expirable:
        shutil.rmtree(path)
    return [(Path(path).name.partition("-")[0], kind) for path, kind in expirable]


@pytest.mark.parametrize("name", ["features/totals", "streams/job/totals"])
def test_expiring_superseded_versions_preserves_table_data(
    spark, lake, monkeypatch, name
):
    totals = VersionedTable(lake, name, "key int, value int", ("key",), fold=2)
    for version in range(6):
        totals.append(table(spark, totals.schema, (version % 4, version)))
    fail_first_calls(
        monkeypatch,
        files,
        "write_json",
        when=lambda _, path, content: "_commits" in path,
    )
    with pytest.raises(OSError):
        totals.append(table(spark, totals.schema, (9, 9)))

    assert run_retention(lake) == [
        (f"version={version}", "version") for version in range(3)
    ]
    assert to_sorted_tuples(totals.read()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert to_sorted_tuples(totals.read(before=5)) == [(0, 4), (1, 1), (2, 2), (3, 3)]
    assert lake.has(f"{name}/version=6") and run_retention(lake) == []


def test_expirable_command_lists_folders_without_deleting(spark, lake):
    assert run_retention(lake) == []
    for num_rows in (1, 2):
        lake.write("silver/accounts", spark.range(num_rows))
    assert cli.main(["expirable", "--lake", lake.root], spark) == 0
    assert to_sorted_tuples(lake.read("queries/expirable_folders")) == [
        (lake.path("_replaced"), "set aside")
    ]
    assert lake.has("_replaced")
    with pytest.raises(ValueError, match="two commits"):
        expirable_folders(lake, keep=1)
