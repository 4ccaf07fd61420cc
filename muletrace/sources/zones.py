"""A data-skipping index for sequential IDs in Parquet folders that are not clustered by those IDs.

IDs are bucketed into fixed-width zones, and a small index records the zones present in each file. IDs issued together
are stored together, so each file has few zones and each zone spans few files. Unlike per-file min/max statistics, the
index stays selective when a few old rows are rewritten alongside new ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, shiftright, substring_index

from muletrace.sources import files
from muletrace.sources.listing import decode_uri

_ZONE_BITS = 12


def _zone_id(id_col: str) -> Column:
    return shiftright(col(id_col).cast("long"), _ZONE_BITS).alias("zone")


def _index_path(folder: str) -> str:
    return f"{folder}/_index/zones"


def write_zone_index(
    df: DataFrame, folder: str, id_col: str, partition_depth: int = 0
) -> None:
    """Write an index of the ``id_col`` zones in each file. ``df`` must be a plain scan of ``folder``."""
    relative_path = substring_index("_metadata.file_path", "/", -1 - partition_depth)
    zones = df.select(relative_path.alias("name"), _zone_id(id_col)).distinct()
    zones.withColumn("name", decode_uri(col("name"))).write.parquet(_index_path(folder))


def find_candidate_paths(ids: DataFrame, folders: Sequence[str]) -> list[str]:
    """Return the files that may contain a value from the single-column ``ids``, plus any unindexed ``folders``."""
    spark = ids.sparkSession

    def read_zone_index(folder: str) -> DataFrame:
        index_df = spark.read.schema("name string, zone bigint").parquet(
            _index_path(folder)
        )
        return index_df.select(concat(lit(f"{folder}/"), "name").alias("path"), "zone")

    unindexed_folders = [
        folder for folder in folders if not files.exists(spark, _index_path(folder))
    ]
    if not (
        indexes := [
            read_zone_index(folder)
            for folder in folders
            if folder not in unindexed_folders
        ]
    ):
        return unindexed_folders
    matches = reduce(DataFrame.union, indexes).join(
        ids.select(_zone_id(*ids.columns)).distinct(), "zone", "left_semi"
    )
    return [
        *unindexed_folders,
        *(path for (path,) in matches.select("path").distinct().collect()),
    ]
