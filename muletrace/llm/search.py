"""Exact top-k BM25 search over a sharded inverted index.

Documents are partitioned evenly, and each partition is split into shards of similar documents. Every shard is searched
with the corpus-wide document count, mean length and document frequencies, so its scores are final. Each task runs a
few query batches against a series of shards, carrying their score thresholds from one shard to the next. Thresholds
start at corpus-wide lower bounds, and no task emits a hit below them. Merging the per-task top k gives the exact top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    greatest,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
    when,
)

from muletrace.llm.arrays import count_unique, count_unique_per_segment
from muletrace.llm.corpus import (
    coalesce_by_size,
    materialize_with_metrics,
    repartition_small_input,
)
from muletrace.llm.text import iter_text_chunks, select_id_and_text
from muletrace.llm.wand import Bm25, QueryBatch, Shard, search_shard
from muletrace.operators.ordering import top_n_per_group
from muletrace.session import move_to_session, clone_session
from muletrace.sources.scratch import materialize, new_scratch_path

_HITS_SCHEMA = "batch long, place long, query_id long, doc_id long, score double"
_TEXT_BYTES_PER_POSTING = 8
_MAX_SHARDS_PER_TASK = 200
_BATCHES_PER_TASK = 10
_SECTION_BYTES = 512 << 20
_LONG_TEXT_TERMS = 1024
_LEADING_WORDS = 8
_IDS_PER_PARTITION = 1 << 33

_SPARK_CONF = {
    # Avoid very large Arrow batches, which both the JVM and Python would buffer several times.
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    # An isolated session starts its own Python workers while those of earlier sessions still hold their memory.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Write one row per page and row group, and avoid extra copies for compression, dictionary encoding or statistics.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(1 << 20),
}


def _materialize_large_rows(df: DataFrame, purpose: str) -> DataFrame:
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**_LARGE_ROW_WRITE_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_language_marker_words(
    hashes: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Pick a word as a proxy for each text's language: one that is frequent in it and is the top word of many texts."""

    def get_top_words(weights: np.ndarray) -> np.ndarray:
        packed_keys = np.minimum(weights, 1 << 30) << 32 | np.arange(len(weights))
        return hashes[np.maximum.reduceat(packed_keys, offsets[:-1]) & 0xFFFFFFFF]

    words, votes = count_unique(get_top_words(counts))
    weights = counts.copy()
    for word_idx in np.argsort(-votes)[:_LEADING_WORDS]:
        weights[np.flatnonzero(hashes == words[word_idx])] *= votes[word_idx]
    return get_top_words(weights)


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode the segments of ``values`` as a binary column, which Spark copies much faster than an array column."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_bags_of_words(texts: DataFrame) -> DataFrame:
    """Return the ``hashes`` and ``counts`` of the distinct words in each non-blank text, evenly partitioned."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, chunk in iter_text_chunks(batches):
            hashes, counts, offsets = count_unique_per_segment(
                chunk.words.hashes.view(np.int64), chunk.words.offsets
            )
            ids = rows["doc_id"].to_numpy()[np.diff(offsets) > 0]
            offsets = np.unique(offsets)
            keys = {
                "doc_id": ids,
                "word": _get_language_marker_words(hashes, counts, offsets),
                "terms": np.diff(offsets),
            }
            bags = {
                "hashes": _to_binary_array(hashes, offsets),
                "counts": _to_binary_array(counts.astype(np.int32), offsets),
            }
            yield pa.record_batch(keys | bags)

    bags = texts.mapInArrow(
        count_terms, "doc_id long, word long, terms long, hashes binary, counts binary"
    )
    return bags.repartition("doc_id", "terms")


def _build_shards(bags: DataFrame, target_postings: int) -> DataFrame:
    """Group ``bags`` into shards of about ``target_postings`` postings, returning one row per shard.

    Each partition is sorted so that adjacent documents tend to have the same language and a similar length, which
    tightens the per-block score bounds. Long texts come first because they raise the score thresholds the most.
    """

    def flush_shard(buffer: list[tuple]) -> pa.RecordBatch:
        columns = [np.concatenate(parts) for parts in zip(*buffer)]
        buffer.clear()
        shard = Shard.of(*columns)
        sizes = {
            "documents": [len(shard.ids)],
            "words": [int(shard.text_lengths.sum())],
        }
        return pa.record_batch(sizes | {"postings": [shard.to_bytes()]})

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, num_postings = [], 0
        for rows in batches:
            hashes = np.frombuffer(b"".join(rows["hashes"].to_pylist()), np.int64)
            counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.int32)
            buffer.append(
                (np.array(rows["doc_id"]), hashes, counts, np.array(rows["terms"]))
            )
            num_postings += len(hashes)
            if num_postings >= target_postings:
                yield flush_shard(buffer)
                num_postings = 0
        if num_postings:
            yield flush_shard(buffer)

    sorted_bags = bags.sortWithinPartitions(
        col("terms") < _LONG_TEXT_TERMS, "word", desc("terms"), "doc_id"
    )
    shards = sorted_bags.mapInArrow(
        index_partition, "documents long, words long, postings binary"
    )
    return shards.withColumn("shard", monotonically_increasing_id())


def _compute_shard_term_stats(shards: DataFrame, bm25: Bm25, k: int) -> DataFrame:
    """Return the document ``frequency`` and the ``least`` and ``kth`` BM25 saturation per ``shard`` and ``term``."""

    def extract_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            shard = Shard.from_bytes(row["postings"].as_buffer())
            shard_ids, (min_saturation, kth_saturation) = pa.repeat(
                row["shard"], len(shard.vocabulary)
            ), shard.saturations(bm25, k)
            columns = {
                "shard": shard_ids,
                "term": shard.vocabulary,
                "frequency": shard.frequencies(),
            }
            yield pa.record_batch(
                columns | {"least": min_saturation, "kth": kth_saturation}
            )

    schema = "shard long, term long, frequency long, least float, kth float"
    return shards.select("shard", "postings").mapInArrow(extract_term_stats, schema)


def _build_query_batches(
    shards: DataFrame, queries: DataFrame, batch_postings: int, bm25: Bm25, k: int
) -> DataFrame:
    """Build bounded-size query batches with their terms' corpus-wide ``frequencies`` and lower bounds (``floors``)."""
    texts = select_id_and_text(queries).where(isnotnull("doc_id"))
    texts, metrics = materialize_with_metrics(
        texts, "queries", size=F.sum(octet_length("text"))
    )
    num_tasks = (metrics["size"] or 0) // (
        _BATCHES_PER_TASK * batch_postings * _TEXT_BYTES_PER_POSTING
    ) + 1
    batches = _materialize_large_rows(
        _build_shards(_build_bags_of_words(texts).coalesce(num_tasks), batch_postings),
        "batches",
    )

    lower_bound = greatest(F.max("kth"), when(F.sum("frequency") >= k, F.min("least")))
    corpus_stats = _compute_shard_term_stats(shards, bm25, k).groupBy("term")
    corpus_stats = corpus_stats.agg(
        F.sum("frequency").alias("frequencies"), lower_bound.alias("floors")
    )
    query_terms = (
        _compute_shard_term_stats(batches, bm25, k)
        .select("shard", "term")
        .join(corpus_stats, "term", "left")
        .fillna(0)
    )
    sorted_stats = sort_array(collect_list(struct(*corpus_stats.columns)))
    batch_stats = query_terms.groupBy("shard").agg(
        *(sorted_stats[name].alias(name) for name in ("frequencies", "floors"))
    )
    batches = batches.join(batch_stats, "shard").withColumnsRenamed(
        {"shard": "batch", "postings": "queries"}
    )
    return _materialize_large_rows(
        batches.select("batch", "queries", "frequencies", "floors"), "asked"
    )


def _deserialize_query_batch(pair: pa.StructScalar, bm25: Bm25, k: int) -> QueryBatch:
    frequencies, lower_bounds = (
        pair[column].values.to_numpy() for column in ("frequencies", "floors")
    )
    return QueryBatch(
        Shard.from_bytes(pair["queries"].as_buffer()),
        frequencies,
        bm25,
        k,
        lower_bounds,
    )


def _search_pairs(
    bm25: Bm25, k: int, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards. Each shard must arrive once, and all query batches before the second shard."""
    batches: dict[int, QueryBatch] = {}
    shard = None
    # Python workers are reused, and Arrow's pool would otherwise retain the memory used to emit shards during indexing.
    pa.default_memory_pool().release_unused()
    for pair in (row for rows in pairs for row in rows.to_struct_array()):
        if (batch_id := pair["batch"].as_py()) not in batches:
            batches[batch_id] = _deserialize_query_batch(pair, bm25, k)
        if pair["postings"].is_valid:
            if shard:
                search_shard(shard, list(batches.values()))
            shard = Shard.from_bytes(pair["postings"].as_buffer())
    if shard:
        search_shard(shard, list(batches.values()))
    for batch_id, batch in batches.items():
        hits = batch.hits()
        yield pa.record_batch({"batch": np.full(len(hits["place"]), batch_id)} | hits)


@dataclass(frozen=True)
class SearchIndex:
    """An inverted index of lowercased words. Write ``shards`` to persist it; indexes can be merged with a union."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, shard_postings: int = 1_300_000) -> SearchIndex:
        """Index every row of ``docs`` with a non-null ``doc_id`` and non-blank text. Rows are not deduplicated."""
        session = clone_session(docs.sparkSession, _SPARK_CONF)
        texts = move_to_session(
            session,
            select_id_and_text(repartition_small_input(docs)).where(
                isnotnull("doc_id")
            ),
        )
        shards = _build_shards(
            coalesce_by_size(_build_bags_of_words(texts), _SECTION_BYTES),
            shard_postings,
        )
        return cls(
            move_to_session(docs.sparkSession, _materialize_large_rows(shards, "index"))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        k1: float = 1.2,
        b: float = 0.75,
        batch_postings: int = 500_000,
    ) -> DataFrame:
        """Return the top ``k`` documents for each row of ``queries``, whose ``doc_id`` becomes the ``query_id``.

        The result has ``query_id``, a 1-based ``rank``, ``doc_id`` and ``score``. A query is treated as a set of words,
        and only documents that share a word with it match. Queries with null or blank text or a null id return no
        hits. Ties are broken by ascending ``doc_id``. Duplicate queries each get their own results.
        """
        if k < 1:
            raise ValueError("At least one hit must be asked for.")
        spark = queries.sparkSession
        num_shards, num_docs, num_words = self.shards.agg(
            count("*"), F.sum("documents"), F.sum("words")
        ).first()
        bm25 = Bm25(num_docs or 0, num_words / num_docs if num_docs else 1.0, k1, b)
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_shards / _MAX_SHARDS_PER_TASK),
        )
        session = clone_session(spark, _SPARK_CONF)
        index = move_to_session(session, self.shards)
        # Every query batch must run against every shard. Tasks read both from storage to avoid a shuffle or
        # broadcast, and each row pairs one shard with one batch, both of bounded size.
        batches = _build_query_batches(
            index, move_to_session(session, queries), batch_postings, bm25, k
        )
        is_first_in_partition = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        coalesced_shards = (
            index.select("postings")
            .coalesce(num_partitions)
            .withColumn("first_shard", is_first_in_partition)
        )
        coalesced_batches = batches.coalesce(
            math.ceil(batches.count() / _BATCHES_PER_TASK) or 1
        )
        coalesced_batches = coalesced_batches.withColumn(
            "first_batch", is_first_in_partition
        ).hint("shuffle_replicate_nl")
        # A task needs each payload only once: send the batches with its first shard, the shards with its first batch.
        payload_cols = {
            name: when(col("first_shard"), col(name))
            for name in ("queries", "frequencies", "floors")
        }
        payload_cols["postings"] = when(col("first_batch"), col("postings"))
        pairs = (
            coalesced_shards.crossJoin(coalesced_batches)
            .where(col("first_shard") | col("first_batch"))
            .withColumns(payload_cols)
        )
        hits = move_to_session(
            spark,
            materialize(
                pairs.mapInArrow(partial(_search_pairs, bm25, k), _HITS_SCHEMA), "hits"
            ),
        )
        top_hits = top_n_per_group(
            hits, ["batch", "place"], [desc("score"), "doc_id"], k, "rank"
        )
        return top_hits.select("query_id", "rank", "doc_id", "score")
