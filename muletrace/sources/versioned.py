"""A Parquet table with exactly-once appends, upserts and deletes, for the incremental and streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from muletrace.sources import files
from muletrace.sources.keyed import KeyedScan, ReadCost, write_by_key
from muletrace.sources.lake import Lake
from muletrace.sources.literal import create_literal_df
from muletrace.sources.zones import write_zone_index, find_candidate_paths


class Commit(NamedTuple):
    """A completed write: its version, the live versions that form its snapshot, and writer-supplied metadata."""

    version: int
    live: list[int]
    note: Any


_EMPTY_COMMIT = Commit(-1, [], None)


@dataclass(frozen=True)
class VersionedTable:
    """A merge-on-read table. Each write adds a ``version=N`` folder of changed rows, then a commit marker.

    Partial writes are never visible, and committing a version twice stores it once. With a ``key``, a version's rows
    for a key replace all earlier rows for that key; without one, versions are simply appended.

    ``fold`` is the compaction factor: at 16, every 16th version compacts the last 16, every 256th the last 256, and so
    on. Reads therefore merge few folders, and write amplification stays low. Compacted versions are retained for active
    readers, and :meth:`superseded` lists those that can be deleted. Concurrent writers are not supported.

    If ``cluster_by`` names a key column, each version is clustered by :mod:`muletrace.sources.keyed` instead of
    partitioned, so lookup cost is roughly proportional to the matching rows. If ``serial`` names a key column of
    sequential IDs, the writer's layout is preserved and :mod:`muletrace.sources.zones` prunes files for lookups.
    """

    lake: Lake
    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    fold: int = 16
    cluster_by: str | None = None
    serial: str | None = None

    @property
    def columns(self) -> list[str]:
        """The table's column names."""
        return StructType.fromDDL(self.schema).names

    def last_commit(self, before: int | None = None) -> Commit:
        """Return the latest commit, or the latest one preceding version ``before``."""
        max_version = (
            self._last_started()
            if before is None
            else min(self._last_started(), before - 1)
        )
        for version in range(max_version, -1, -1):
            if content := files.read_json(self.lake.spark, self._marker(version)):
                return Commit(**content)
        return _EMPTY_COMMIT

    def read(
        self,
        before: int | None = None,
        keys: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``.

        ``keys`` (values for a subset of the key columns) and ``where`` filter the rows before versions are merged, so
        ``where`` must only reference columns that upserts never change.
        """
        live_versions = self.last_commit(before).live
        df = (
            self._scan_for(live_versions, keys)
            if live_versions and keys is not None
            else self._scan(live_versions)
        )
        return self._current(
            df if where is None else df.where(where), live_versions, keys
        )

    def fetch(self, keys: DataFrame) -> tuple[DataFrame, ReadCost]:
        """Return the current rows for the given ``cluster_by`` values, along with the read cost."""
        live_versions = self.last_commit().live
        scan = self._keyed_scan(live_versions, keys)
        return self._current(scan.rows(), live_versions, keys), scan.cost()

    def changes(self, after: int) -> DataFrame:
        """Return the current rows written in versions later than ``after``."""
        live_versions = [
            version for version in self.last_commit().live if version > after
        ]
        return self._current(
            self._scan(live_versions).where(col("_written_in") > after), live_versions
        )

    def unmerged(self) -> DataFrame:
        """Return the unmerged rows of all live versions, with their ``written_in`` version.

        This saves a shuffle for callers that group by key anyway. Use it only on tables that never have deletes.
        """
        return self._scan(self.last_commit().live).select(
            *self.columns, col("_written_in").alias("written_in")
        )

    def commit(
        self,
        version: int,
        df: DataFrame,
        metadata: Any = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        """Commit ``df`` as ``version``, replacing any earlier attempt, and return the written rows.

        ``removed`` holds existing rows whose keys are deleted, unless those keys also appear in ``df``.
        """
        return self._write(
            version, df, self.last_commit(before=version), metadata, removed
        )

    def append(self, df: DataFrame) -> DataFrame:
        """Commit ``df`` as the next version."""
        latest_commit = self.last_commit()
        return self._write(latest_commit.version + 1, df, latest_commit)

    def replace(self, df: DataFrame, metadata: Any = None) -> DataFrame:
        """Overwrite the table by committing ``df`` as the next version. ``df`` may be derived from the table."""
        return self._write(self.last_commit().version + 1, df, _EMPTY_COMMIT, metadata)

    def superseded(self, retain_last: int) -> list[str]:
        """List the folders not referenced by the last ``retain_last`` commits, excluding in-progress versions."""
        commit = latest_commit = self.last_commit()
        names = files.names_last_first(
            self.lake.spark, self.lake.path(self.name), "version=*"
        )
        unreferenced = {int(name.removeprefix("version=")) for name in names}
        for _ in range(retain_last):
            unreferenced -= set(commit.live)
            commit = self.last_commit(before=commit.version)
        return [
            self._folder(version)
            for version in sorted(unreferenced)
            if version < latest_commit.version
        ]

    def _write(
        self,
        version: int,
        df: DataFrame,
        base_commit: Commit,
        metadata: Any = None,
        removed: DataFrame | None = None,
    ) -> DataFrame:
        spark = self.lake.spark
        marker_path = self._marker(version)
        if files.exists(spark, marker_path):
            files.write_json(spark, marker_path, None)
        files.write_json(
            spark,
            self._path("_last_started.json"),
            {"version": max(version, self._last_started())},
        )
        compaction_span = 1
        while (version + 1) % (compaction_span * self.fold) == 0:
            compaction_span *= self.fold
        retained_versions = [
            v for v in base_commit.live if v <= version - compaction_span
        ]

        def tag_changes(changes_df: DataFrame, is_removed: bool) -> DataFrame:
            system_cols = {
                "_written_in": lit(version).cast("long"),
                "_is_removed": lit(is_removed),
            }
            return changes_df.select(self.columns).withColumns(system_cols)

        df = (
            tag_changes(df, False)
            if removed is None
            else tag_changes(df, False).union(tag_changes(removed, True))
        )
        if versions_to_compact := base_commit.live[len(retained_versions) :]:
            df = self._newest(self._scan(versions_to_compact).unionByName(df))
        if not retained_versions:
            df = df.where(~col("_is_removed"))
        self.lake.set_aside(f"{self.name}/version={version}")
        if self.cluster_by:
            write_by_key(df, self._folder(version), self.cluster_by, self.key)
        else:
            df.write.partitionBy(*self.partition_by).parquet(self._folder(version))
        if self.serial:
            written_df = spark.read.schema(self._stored_schema).parquet(
                self._folder(version)
            )
            write_zone_index(
                written_df, self._folder(version), self.serial, len(self.partition_by)
            )
        files.write_json(
            spark,
            marker_path,
            Commit(version, [*retained_versions, version], metadata)._asdict(),
        )
        return self._current(
            self._scan([version]).where(col("_written_in") == version), [version]
        )

    def _path(self, subpath: str) -> str:
        return self.lake.path(f"{self.name}/{subpath}")

    def _folder(self, version: int) -> str:
        return self._path(f"version={version}")

    def _marker(self, version: int) -> str:
        return self._path(f"_commits/{version:012}.json")

    def _last_started(self) -> int:
        """Return the highest version started. Commit markers are listed only if the pointer is missing or corrupt."""
        if pointer := files.read_json(
            self.lake.spark, self._path("_last_started.json")
        ):
            return pointer["version"]
        return int(
            next(
                files.names_last_first(self.lake.spark, self._path("_commits")), "-1"
            ).removesuffix(".json")
        )

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, _written_in bigint, _is_removed boolean"

    def _scan(self, versions: list[int]) -> DataFrame:
        return self._scan_paths(list(map(self._folder, versions)))

    def _scan_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_literal_df(self.lake.spark, [], self._stored_schema)
        reader = self.lake.spark.read.schema(self._stored_schema).option(
            "basePath", self.lake.path(self.name)
        )
        return reader.parquet(*paths).select(
            *self.columns, "_written_in", "_is_removed"
        )

    def _scan_for(self, versions: list[int], keys: DataFrame) -> DataFrame:
        """Scan ``versions`` for ``keys``, pruning as much as the layout allows. May also return non-matching rows."""
        if self.cluster_by in keys.columns:
            return self._keyed_scan(versions, keys).rows()
        if self.serial in keys.columns:
            return self._scan_paths(
                find_candidate_paths(
                    keys.select(self.serial), list(map(self._folder, versions))
                )
            )
        return self._scan(versions)

    def _keyed_scan(self, versions: list[int], keys: DataFrame) -> KeyedScan:
        values = keys.select(
            col(self.cluster_by).cast(
                StructType.fromDDL(self.schema)[self.cluster_by].dataType
            )
        )
        return KeyedScan(
            self.lake.spark,
            list(map(self._folder, versions)),
            self._stored_schema,
            values,
        )

    def _current(
        self, df: DataFrame, versions: list[int], keys: DataFrame | None = None
    ) -> DataFrame:
        """Drop superseded rows and tombstones from ``df``, a scan of ``versions``, optionally filtering to ``keys``."""
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        return (
            (self._newest(df) if len(versions) > 1 else df)
            .where(~col("_is_removed"))
            .select(self.columns)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        if not self.key:
            return df
        is_latest = col("_written_in") == F.max("_written_in").over(
            Window.partitionBy(*self.key)
        )
        return (
            df.withColumn("_is_newest", is_latest)
            .where("_is_newest")
            .drop("_is_newest")
        )
