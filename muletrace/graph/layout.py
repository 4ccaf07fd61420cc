"""A materialized graph with numeric vertex ids, used as input to the iterative algorithms."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    shiftrightunsigned,
    when,
    xxhash64,
)

from muletrace.functions.arithmetic import zero_if_null, total
from muletrace.graph.edges import compute_degrees
from muletrace.operators.joins import lookup
from muletrace.sources.scratch import materialize, materialize_measured

# Ids leave the high bits of a long unused so that algorithms can store a priority there.
ID_BITS = 56


@dataclass(frozen=True, eq=False)
class Graph:
    """Materialized ``edges`` (``src_id``, ``dst_id``, ...) and ``vertices`` (``id``, ``in_degree``, ``out_degree``, ...)."""

    edges: DataFrame
    vertices: DataFrame
    vertex_count: int
    edge_count: int
    max_degree: int

    @classmethod
    def of(cls, materialized_edges: DataFrame, vertices: DataFrame) -> Graph:
        """Build a graph from ``materialized_edges``, collecting size metrics while materializing their ``vertices``."""
        vertices, metrics = materialize_measured(
            vertices,
            "vertices",
            vertex_count=count("*"),
            edge_count=total("out_degree"),
            max_degree=zero_if_null(F.max(col("in_degree") + col("out_degree"))),
        )
        return cls(materialized_edges, vertices, **metrics)

    @property
    def spark(self) -> SparkSession:
        """The Spark session that built the graph."""
        return self.edges.sparkSession

    def named(self, vertex_df: DataFrame, how: str = "inner") -> DataFrame:
        """Replace ``id`` with ``account_id`` in ``vertex_df``. With ``how="left"``, every account gets a row."""
        return (
            self.vertices.select("account_id", "id")
            .join(vertex_df, "id", how)
            .drop("id")
        )


def graph_of(edges: DataFrame, keep_vertex: Column | None = None) -> Graph:
    """Build a graph from ``edges`` that already have vertex ids, optionally filtering vertices by ``keep_vertex``."""
    edges = materialize(edges, "edges")
    vertices = (
        edges.select(posexplode(array("src_id", "dst_id")).alias("end", "id"))
        .groupBy("id")
        .agg(
            count_if(col("end") == 1).alias("in_degree"),
            count_if(col("end") == 0).alias("out_degree"),
        )
    )
    return Graph.of(
        edges, vertices if keep_vertex is None else vertices.where(keep_vertex)
    )


def build_account_graph(edges: DataFrame, id_bits: int = ID_BITS) -> Graph:
    """Build a graph from the output of ``account_edges``.

    Vertex ids are hashes of account ids, so they are stable across runs and can be added to edges without a join.
    The few accounts with hash collisions are rehashed until all ids are unique.
    """

    def hash_account(column: str, attempt: int = 0) -> Column:
        return shiftrightunsigned(xxhash64(lit(attempt), column), 64 - id_bits)

    edges = materialize(edges, "edges").withColumns(
        {"src_id": hash_account("src"), "dst_id": hash_account("dst")}
    )
    graph = Graph.of(
        edges,
        compute_degrees(edges, packed=True).withColumn(
            "id", hash_account("account_id")
        ),
    )

    vertices, attempt = graph.vertices, 0
    while not (
        collisions := vertices.groupBy("id").count().where(col("count") > 1)
    ).isEmpty():
        attempt += 1
        new_id = when(col("count").isNull(), col("id")).otherwise(
            hash_account("account_id", attempt)
        )
        vertices = materialize(
            vertices.join(collisions, "id", "left")
            .withColumn("id", new_id)
            .drop("count"),
            "vertices",
        )
    if not attempt:
        return graph

    rehashed = materialize(
        vertices.where(col("id") != hash_account("account_id")).select(
            "account_id", "id"
        ),
        "rehashed",
    )
    for endpoint in ("src", "dst"):
        edges = lookup(edges, rehashed.toDF(endpoint, "id"), endpoint, "left")
        edges = edges.withColumn(
            f"{endpoint}_id", coalesce("id", f"{endpoint}_id")
        ).drop("id")
    return replace(graph, edges=materialize(edges, "edges"), vertices=vertices)
