"""File listings as DataFrames. Spark lists the folders, in parallel if there are many, without opening any files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.sources import files


def decode_uri(uri: Column) -> Column:
    """Percent-decode a URI or URI segment, preserving plus signs."""
    return url_decode(replace(uri, lit("+"), lit("%2B")))


def file_name(uri: Column | str) -> Column:
    """Extract the decoded file name from a URI."""
    return decode_uri(substring_index(uri, "/", -1))


def list_objects(spark: SparkSession, path: str, recursive: bool = False) -> DataFrame:
    """Return ``uri``, ``length`` and ``modified`` for the file at ``path``, or for each file in that folder.

    Names that start with a dot or an underscore are ignored. Spark lists empty files but produces no rows for them, so
    they are added back by URI with a null modification time.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(files.escape_glob(path))
    )

    def normalize(uri_col: str) -> Column:
        return regexp_replace(uri_col, r"\A([^:]+):///", "$1:/").alias("uri")

    non_empty = files_df.select(
        normalize("_metadata.file_path"),
        "length",
        col("modificationTime").alias("modified"),
    )
    all_uris = files.list_input_uris(files_df).select(normalize("uri"))
    return all_uris.join(non_empty, "uri", "left").withColumn(
        "length", zero_if_null("length")
    )
