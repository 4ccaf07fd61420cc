"""Data profiling for a raw feed before cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from muletrace.functions.arithmetic import percent
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import materialize

PROFILED_COLUMNS = ("is_laundering", "receiving_currency", "payment_format")


def describe_schema(df: DataFrame) -> DataFrame:
    """Return the name and type of each column."""
    return create_literal_df(df.sparkSession, df.dtypes, "column string, type string")


def profile_values(
    transfers: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Compute the row count, percentage of rows and time range, overall and for each value of each of ``columns``.

    A single scan counts the value combinations, and every section is rolled up from that small result.
    """
    combinations = transfers.groupBy(*columns).agg(
        count("*").alias("n"), F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts")
    )
    combinations = materialize(combinations, "combinations")
    items = {"rows": lit("all")} | {
        column: col(column).cast("string") for column in columns
    }
    entries = array(
        *(
            struct(lit(section).alias("section"), item.alias("item"))
            for section, item in items.items()
        )
    )
    unpivoted = combinations.select(inline(entries), "n", "min_ts", "max_ts")
    default_total_row = create_literal_df(
        transfers.sparkSession, [("rows", "all", 0, None, None)], unpivoted.schema
    )
    return (
        unpivoted.union(default_total_row)
        .groupBy("section", "item")
        .agg(
            F.sum("n").alias("n"),
            F.min("min_ts").alias("min_ts"),
            F.max("max_ts").alias("max_ts"),
        )
        .withColumn("all_rows", combinations.agg(F.sum("n")).scalar())
        .select(
            "section",
            "item",
            "n",
            percent(col("n"), col("all_rows")).alias("pct"),
            "min_ts",
            "max_ts",
        )
    )
