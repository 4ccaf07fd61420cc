"""Scratch space that outlives any executor: intermediate tables and checkpoints under ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark import RDD
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from muletrace.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Stack of folders under the scratch root. New scratch tables are written to the last one.
_scratch_folders = [f"muletrace-{uuid.uuid4().hex}"]
_setup_lock = threading.RLock()


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="muletrace-", ignore_cleanup_errors=True)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the configured shared checkpoint directory. Only local mode falls back to a temporary directory."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach."
        )
    with _setup_lock:
        return _get_local_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this process's scratch folder."""
    return (
        f"{get_scratch_root(spark)}/{_scratch_folders[-1]}/{prefix}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables from all threads to a temporary folder that is deleted on exit.

    DataFrames built inside the block may depend on those tables, so write their results to a lake before it exits.
    """
    with files.temporary_folder(spark, get_scratch_root(spark)) as name:
        _scratch_folders.append(name)
        try:
            yield
        finally:
            _scratch_folders.remove(name)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch Parquet table, and return that table.

    Downstream steps benefit from column pruning, and Spark plans their joins using the table's actual size.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Run :func:`materialize` and collect the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    table = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items())),
        prefix,
    )
    return table, observation.get


def enable_checkpoints(spark: SparkSession) -> None:
    """Set Spark's reliable checkpoint directory to the scratch root, unless one is already set."""
    with _setup_lock:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(get_scratch_root(spark))


def checkpoint[Data: (DataFrame, RDD)](data: Data) -> Data:
    """Truncate the lineage of ``data`` with a reliable checkpoint, preserving partitioning. Persist an RDD first."""
    if isinstance(data, DataFrame):
        enable_checkpoints(data.sparkSession)
        return data.checkpoint()
    enable_checkpoints(SparkSession.active())
    data.checkpoint()
    data.count()
    return data
