"""The data lake: all tables, models and reports published by the jobs, under one root folder."""

from __future__ import annotations

import json
import logging
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from muletrace.sources import files
from muletrace.sources.scratch import new_scratch_path

TRANSACTIONS = "silver/transactions_clean"
ACCOUNTS = "silver/accounts"
GRAPH_FEATURES = "features/account_graph_features"
MODEL_FEATURES = "features/model_features"
ACCOUNT_RISK = "gold/account_risk_features"
NETWORKS = "gold/suspicious_networks"
SAR_CANDIDATES = "gold/sar_candidates"
PERFORMANCE = "gold/model_performance"
BRONZE_GATE = "quality/bronze_gate"
BRONZE_AUDIT = "quality/bronze_audit"
INFERRED_COLUMNS = "quality/inferred_columns"
SILVER_GATE = "quality/silver_gate"
REJECTED_LINES = "quarantine/feed_lines"
REJECTED_IMPORTS = "quarantine/imported_lines"
SHORT_PATTERN_LINES = "quarantine/pattern_lines"
BACKUP_SUFFIX = "_replaced"

_log = logging.getLogger("muletrace")


@dataclass(frozen=True)
class Lake:
    """A root folder on any file system that Spark can write to. Tables are identified by their relative path.

    ``mounts`` redirects top-level folders to other folders in the lake, such as that of a specific release.
    """

    spark: SparkSession
    root: str
    mounts: tuple[tuple[str, str], ...] = ()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake in scratch space for an ad hoc query."""
        return cls(spark, new_scratch_path(spark, "lake"))

    def path(self, name: str) -> str:
        """Resolve ``name`` to its full storage path, applying any mount."""
        top_level, separator, subpath = name.partition("/")
        return f"{self.root.rstrip('/')}/{dict(self.mounts).get(top_level, top_level)}{separator}{subpath}"

    def has(self, name: str) -> bool:
        """Return whether ``name`` exists in the lake."""
        return files.exists(self.spark, self.path(name))

    def read(self, table: str) -> DataFrame:
        """Read a Parquet table."""
        staged_table = (
            None
            if self.has(table)
            else files.read_json(self.spark, self._successor_note(table))
        )
        return self.spark.read.parquet(self.path(staged_table or table))

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Overwrite ``table`` with ``df`` as Zstandard-compressed Parquet and return the written table.

        A replacement is written to a staging path and renamed only once complete, so a failed write loses no data
        and ``df`` may read from the same table. The previous version is backed up.
        """
        target = f"_staging/{uuid.uuid4().hex}" if self.has(table) else table
        df.write.parquet(self.path(target), compression="zstd")
        if target != table:
            # If the job fails between the two moves, this pointer file redirects readers to the staged version.
            files.write_json(self.spark, self._successor_note(table), target)
            self.set_aside(table)
            files.move(self.spark, self.path(target), self.path(table))
        return self.spark.read.schema(df.schema).parquet(self.path(table))

    def set_aside(self, name: str) -> None:
        """Move ``name``, if it exists, to a backup path under ``_replaced/``."""
        if self.has(name):
            files.move(
                self.spark,
                self.path(name),
                self.path(f"{BACKUP_SUFFIX}/{name}/{uuid.uuid4().hex}"),
            )

    def _successor_note(self, table: str) -> str:
        return self.path(f"_stages/successors/{table}.json")

    def report(self, name: str, content: Any) -> Any:
        """Log a report and save it as ``reports/NAME.json``. A DataFrame must have a small, bounded row count."""
        if isinstance(content, DataFrame):
            content = [row.asDict() for row in content.collect()]
        _log.info("%s: %s", name, json.dumps(content, default=str))
        files.write_json(self.spark, self.path(f"reports/{name}.json"), content)
        return content

    def read_report(self, name: str) -> Any | None:
        """Read a report saved by :meth:`report`."""
        return files.read_json(self.spark, self.path(f"reports/{name}.json"))
