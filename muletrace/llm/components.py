"""Connected components of linked documents, using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnotnull, lit

from muletrace.llm.corpus import materialize_with_metrics
from muletrace.operators.joins import lookup


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = links.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    is_relinked = isnotnull("smallest").alias("moved")
    return lookup(links, min_neighbours, "low", "left").select(
        "high", coalesce("smallest", "low").alias("low"), is_relinked
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = links.groupBy("high").agg(F.min("low").alias("smallest"))
    non_min_links = lookup(links, min_neighbours, "high").where(
        col("low") != col("smallest")
    )
    min_links = min_neighbours.select(
        "high", col("smallest").alias("low"), lit(False).alias("moved")
    )
    return min_links.union(non_min_links.select("low", "smallest", lit(True)))


def find_connected_components(links: DataFrame) -> DataFrame:
    """Given ``links`` from a ``high`` id to a ``low`` id, map each ``high`` id to the lowest id in its component.

    The graph has converged to stars once neither step changes any link. The link count never grows, and even a chain
    of n nodes takes only about log n steps.
    """
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        links, metrics = materialize_with_metrics(
            next(steps)(links.select("high", "low")), "links", moved=count_if("moved")
        )
        unchanged_steps = 0 if metrics["moved"] else unchanged_steps + 1
    return links.drop("moved")
