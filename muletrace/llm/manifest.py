"""Merkle manifest of a dataset: a root digest that commits to every row, plus a short inclusion proof per row.

Rows are the leaves of one subtree per dataset partition, such as a language, and the subtree roots are the leaves of a
top-level tree. A partition can therefore be verified, or shown to be unchanged, independently of the others. Every
digest is the lowercase hex SHA-256 of its concatenated inputs, so other tools can reproduce it. Texts are read once and
never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bool_and,
    bool_or,
    coalesce,
    concat,
    concat_ws,
    count,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from muletrace.functions.arithmetic import zero_if_null
from muletrace.llm.corpus import (
    materialize_with_metrics,
    repartition_small_input,
    materialize_table,
)
from muletrace.llm.time_forward import PROOF_SCHEMA, TreeShape, sweep
from muletrace.operators.joins import lookup
from muletrace.operators.ordering import with_row_number

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column | str] = FIELDS) -> Column:
    """Return the SHA-256 of a row, encoding each field as ``<byte length>:<text>``, or as "-" if it is null."""
    string_cols = (
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    )
    encoded_cols = (
        concat(octet_length(col).cast("string"), lit(":"), col) for col in string_cols
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded_cols)), 256)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """Recompute the Merkle root from ``leaf`` and ``proof``. It matches the manifest root only for the original leaf."""
    return aggregate(
        proof,
        leaf,
        lambda node, step: sha2(concat(step["before"], node, step["after"]), 256),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in ``proof``, ordered from leaf to root and from left to right."""
    return sha2(
        concat_ws(
            "", transform(proof, lambda step: concat(step["before"], step["after"]))
        ),
        256,
    )


def build_merkle_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    partition_col: str = "lang",
    carry: Sequence[str] = (),
    arity: int = 8,
    task_levels: int = 4,
) -> DataFrame:
    """Return each row's ``doc_id``, partition column, ``leaf``, partition ``subroot``, ``root`` and ``proof``.

    Leaves are sorted by ``doc_id`` and partitions by byte order. Each run of ``arity`` nodes (the last may be shorter)
    is hashed into a parent until one node remains. A task holds ``task_levels`` levels at once, regardless of partition
    size. Columns in ``carry`` are passed through with their leaves to avoid a later join against the large proofs.

    Null is a valid id and partition value, and sorts first. Null and empty texts have different leaves. Duplicate
    rows each get their own leaf, and ties on id are broken by leaf. A single row is its own root, with an empty
    proof. Empty input returns no rows.
    """
    if arity < 2 or task_levels < 1:
        raise ValueError("A node needs two children at least, and a task one level.")
    shape = TreeShape(arity, task_levels)
    carry_cols = [f"carried_{i}" for i in range(len(carry))]
    leaves = (
        repartition_small_input(docs)
        .select(partition_col, "doc_id", leaf_digest(fields), *carry)
        .toDF("part", "doc_id", "digest", *carry_cols)
    )
    ranked = with_row_number(
        materialize_table(leaves, "leaves"), leaves.columns, "rank", start=0
    )
    # Wrap the join key in a struct to make the join null-safe.
    ranked = ranked.withColumn("part_key", struct("part"))
    trees, tree_metrics = materialize_with_metrics(
        ranked.groupBy("part_key").agg(
            F.min("rank").alias("tree"), count("*").alias("width")
        ),
        "trees",
        trees=count("*"),
        widest=zero_if_null(F.max("width")),
    )

    def init_root_proof(root_node: DataFrame) -> DataFrame:
        return root_node.withColumns(
            {
                "subroot": F.col("digest"),
                "root": F.col("digest"),
                "proof": array().cast(PROOF_SCHEMA),
            }
        )

    def build_subroot_proofs(subroots: DataFrame) -> DataFrame:
        indexed = with_row_number(
            subroots.withColumnRenamed("tree", "below").drop("index"),
            ["below"],
            "index",
            start=0,
        )
        top_tree_leaves = indexed.withColumns(
            {
                "tree": lit(0).cast("long"),
                "width": lit(tree_metrics["trees"]).cast("long"),
            }
        )
        with_proofs = sweep(
            top_tree_leaves, tree_metrics["trees"], shape, init_root_proof
        )
        return with_proofs.withColumns(
            {
                "tree": F.col("below"),
                "index": lit(0).cast("long"),
                "subroot": F.col("digest"),
            }
        )

    nodes = lookup(ranked, trees, "part_key").withColumn(
        "index", F.col("rank") - F.col("tree")
    )
    with_proofs = sweep(
        nodes.drop("rank", "part_key"),
        tree_metrics["widest"],
        shape,
        build_subroot_proofs,
    )
    manifest = with_proofs.select(
        "doc_id", "part", "digest", "subroot", "root", "proof", *carry_cols
    )
    return manifest.toDF(
        "doc_id", partition_col, "leaf", "subroot", "root", "proof", *carry
    )


def verify_against_manifest(
    docs: DataFrame, manifest: DataFrame, root: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Verify a copy of a dataset against its ``manifest``, trusting only the published ``root``.

    The ``state`` of each ``doc_id`` is ``unproven`` if any of its proofs fails to reproduce ``root``, ``missing`` if it
    is only in the manifest, ``added`` if it is only in the copy, ``changed`` if its rows differ in content or count, and
    ``intact`` otherwise. A row deleted from both can only be detected by recomputing the root of the copy.
    """
    expected = manifest.select(
        "doc_id",
        "leaf",
        lit(1).alias("listed"),
        (fold("leaf") == root).alias("is_proven"),
    )
    actual = docs.select("doc_id", leaf_digest(fields), lit(0), lit(True))
    leaf_counts = (
        expected.union(actual)
        .groupBy("doc_id", "leaf")
        .agg(
            F.sum("listed").alias("listed"),
            F.sum(1 - F.col("listed")).alias("held"),
            bool_and(coalesce("is_proven", lit(False))).alias("is_proven"),
        )
    )
    state = (
        when(~bool_and("is_proven"), "unproven")
        .when(F.sum("held") == 0, "missing")
        .when(F.sum("listed") == 0, "added")
        .when(bool_or(F.col("listed") != F.col("held")), "changed")
        .otherwise("intact")
    )
    return leaf_counts.groupBy("doc_id").agg(state.alias("state"))
