"""Spark session utilities: recommended settings, session cloning, partition sizing and concurrent jobs."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2.0",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # With thousands of partitions Spark keeps only average block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates hundreds of small query plans, so keep planning and codegen overhead low.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "muletrace",
    master: str | None = None,
    settings: Mapping[str, Any] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> SparkSession:
    """Clone ``spark`` with the given SQL config overrides, leaving the caller's session unchanged."""
    cloned_session = spark.newSession()
    initial_conf = cloned_session.conf.getAll
    for name, value in spark.conf.getAll.items() - initial_conf.items():
        # Application-level configs cannot be set on a session, but they already apply to the clone.
        with suppress(AnalysisException):
            cloned_session.conf.set(name, value)
    for name, value in settings.items():
        cloned_session.conf.set(name, value)
    return cloned_session


def move_to_session(session: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``session``. A union runs in its left input's session, and an empty input adds no cost."""
    columns = [lit(None).cast(field.dataType).alias(field.name) for field in df.schema]
    return session.range(0).select(columns).limit(0).union(df)


def choose_partition_count(
    spark: SparkSession, row_count: int, min_task_rows: int, max_task_rows: int
) -> int:
    """Choose a partition count (at least two) for an iterative job over ``row_count`` rows.

    Use one partition per ``min_task_rows`` rows up to the default parallelism, and add more only if partitions would
    exceed ``max_task_rows`` rows.
    """
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / min_task_rows)
    )
    return max(2, useful_parallelism, math.ceil(row_count / max_task_rows))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
