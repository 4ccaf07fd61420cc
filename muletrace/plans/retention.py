"""List the folders that a persistent lake no longer needs. The library leaves deleting them to the caller.

Retention cannot be age-based: a table's oldest version may still hold current rows, and an old release may have been
restored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from muletrace.plans.gold import releases
from muletrace.sources import files
from muletrace.sources.lake import BACKUP_SUFFIX, Lake
from muletrace.sources.literal import create_literal_df
from muletrace.sources.versioned import VersionedTable

RETAINED_VERSIONS = 3

_LAYERS = ("bronze", "silver", "features", "training", "gold")


def _list_tables(lake: Lake) -> list[str]:
    def list_children(folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in files.names_last_first(lake.spark, lake.path(folder))
        ]

    return [
        table
        for folder in (*_LAYERS, *list_children("streams"))
        for table in list_children(folder)
    ]


def expirable_folders(lake: Lake, keep: int = RETAINED_VERSIONS) -> DataFrame:
    """Return the ``path`` and ``kind`` of each folder that the last ``keep`` commits and releases do not depend on.

    These are superseded table versions, older or abandoned Gold releases, and backups left by rebuilds. Set ``keep``
    high enough to cover the longest-running reader, and do not restore a release between listing and deleting.
    """
    if keep < 2:
        raise ValueError(
            "Keep two commits at least: a job that resumes after a stop reads the one before the last."
        )
    paths_by_kind = {
        "version": [
            path
            for name in _list_tables(lake)
            for path in VersionedTable(lake, name, schema="").superseded(keep)
        ],
        "release": releases(lake).superseded(keep),
        "set aside": [lake.path(BACKUP_SUFFIX)] if lake.has(BACKUP_SUFFIX) else [],
    }
    rows = [(path, kind) for kind, paths in paths_by_kind.items() for path in paths]
    return create_literal_df(lake.spark, rows, "path string, kind string")
