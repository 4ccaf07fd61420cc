"""Utilities for small control files (markers, reports) and folders on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent``, yield its name, and delete only that folder on exit."""
    name = f"muletrace-{uuid.uuid4().hex}"
    file_system, temp_path = _resolve_hadoop_path(spark, f"{parent}/{name}")
    file_system.mkdirs(temp_path)
    try:
        yield name
    finally:
        file_system.delete(temp_path, True)


def move(spark: SparkSession, path: str, destination: str) -> None:
    """Move the file or folder at ``path`` to ``destination``, which must not already exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, destination)
    file_system.mkdirs(target.getParent())
    if file_system.exists(target):
        raise FileExistsError(destination)
    if not file_system.rename(source, target):
        raise OSError(f"{path} could not be moved to {destination}.")


def get_modified_millis(spark: SparkSession, path: str) -> int:
    """Return the modification time of the file at ``path`` in epoch milliseconds."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def list_input_uris(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of ``df``, without transferring the list from the JVM to Python."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toSeq()
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def names_last_first(
    spark: SparkSession, folder: str, glob: str = "*"
) -> Iterator[str]:
    """Return the names in ``folder`` that match ``glob`` in descending order. A missing folder yields no names."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{glob}")
    return (
        status.getPath().getName()
        for status in reversed(file_system.globStatus(pattern))
    )


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write ``content`` as a single JSON document. Dates and times are serialized as ISO strings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(json.dumps(content, indent=2, default=str), "utf-8"))
    finally:
        stream.close()


def write_json_if_absent(spark: SparkSession, path: str, content: Any) -> bool:
    """Write JSON atomically via a temporary file, unless ``path`` exists. Return whether ``path`` was written."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, content)
    try:
        move(spark, temp_path, path)
    except FileExistsError:
        return False
    return True


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read the JSON document at ``path``. Return ``None`` if it is missing or malformed, e.g. after a partial write."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(
            bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream))
        )
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
