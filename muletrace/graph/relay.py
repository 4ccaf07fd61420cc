"""Message-passing loops shared by the graph algorithms: row-based for sparse state, block-based for dense state."""

from __future__ import annotations

import logging
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import Self
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    stack,
)
from pyspark.sql.pandas.types import to_arrow_schema

from muletrace.graph.blocks import GraphBlock, Columns, Exchange
from muletrace.graph.layout import Graph
from muletrace.graph.records import (
    addressed,
    deal,
    concat_batches,
    packed_rows,
    deserialize_state,
    take_steps,
    unpack,
)
from muletrace.session import move_to_session, clone_session, choose_partition_count
from muletrace.sources.literal import create_literal_df
from muletrace.sources.scratch import checkpoint, materialize

# Vertices with a degree below this setting are never sharded, regardless of their share of the graph.
MIN_HUB_DEGREE_SETTING = "spark.muletrace.graph.smallestHub"
_DEFAULT_MIN_HUB_DEGREE = 20_000
_SHARDS_PER_FAIR_SHARE = 8

# Overrides the partition count, which is otherwise derived from the graph size.
PARTITIONS_SETTING = "spark.muletrace.graph.partitions"

_LOOP_SETTINGS = {
    # Fixed partitioning keeps the state co-partitioned with the cached arcs and lets chained steps run as one job.
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    # Each sweep ends in a checkpoint, so its shuffle files can be deleted without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # These features do not help in a loop, and their planning overhead would exceed the runtime of the later steps.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Generate identical code for every step so that it is compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    # Use large Arrow batches, since each one is split across the blocks.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500000",
}

Step = Callable[[DataFrame], DataFrame]

_log = logging.getLogger("muletrace")
_router_cache_lock = threading.Lock()
_bidirectional_routers: WeakKeyDictionary[Graph, BlockMessageRouter] = (
    WeakKeyDictionary()
)


def is_own() -> Column:
    """Return a predicate matching the self-loop rows in the output of :meth:`MessageRouter.send`."""
    return col("id") == col("to")


class MessageRouter:
    """Iteratively propagates per-vertex state along a graph's arcs, which are cached and partitioned by sender.

    Each step joins the state to the arcs and groups the result by receiver. The arcs are never reshuffled, and the
    grouped state is already partitioned for the next join, so a step costs one shuffle, with map-side aggregation.
    Every vertex also has a self-loop, so a step reads the state only once and steps can be chained lazily.

    A hub is a vertex with more arcs than the per-task average. To mitigate skew, its arcs are split into much smaller
    shards and its state is replicated to each, at the cost of a second state shuffle. There are fewer hubs than tasks.

    Use the router as a context manager: the cache is reference-counted and unpersisted when the last user exits.
    """

    _ARCS_PER_TASK = (40_000, 16_000_000)

    def __init__(
        self, graph: Graph, carry: Sequence[str] = (), both_ways: bool = False
    ):
        """``carry`` lists the edge columns to retain. ``both_ways`` adds reverse edges with ``forward`` set to false."""
        arc_count = graph.edge_count * (2 if both_ways else 1) + graph.vertex_count
        num_partitions = self._task_count(graph, arc_count)
        num_partitions = int(
            graph.spark.conf.get(PARTITIONS_SETTING, str(num_partitions))
        )
        self._home = graph.spark
        self._tasks = num_partitions
        self._session = clone_session(
            graph.spark,
            {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": num_partitions},
        )
        self._hubs = self._find_hubs(
            graph, both_ways, fair_share=arc_count // num_partitions
        )
        self._arcs = self._lay_out(graph, carry, both_ways)
        self._users = 0

    def _task_count(self, graph: Graph, arc_count: int) -> int:
        return choose_partition_count(graph.spark, arc_count, *self._ARCS_PER_TASK)

    def _lay_out(
        self, graph: Graph, carry: Sequence[str], both_ways: bool
    ) -> DataFrame:
        def select_arcs(
            df: DataFrame, src_col: str, dst_col: str, *extra_cols: Column | str
        ) -> DataFrame:
            return df.select(
                col(src_col).alias("id"), col(dst_col).alias("to"), *extra_cols
            )

        arcs = select_arcs(graph.edges, "src_id", "dst_id", *carry)
        if both_ways:
            reverse_arcs = select_arcs(
                graph.edges, "dst_id", "src_id", *carry, lit(False)
            )
            arcs = arcs.withColumn("forward", lit(True)).union(reverse_arcs)
        arcs = move_to_session(
            self._session,
            arcs.unionByName(
                select_arcs(graph.vertices, "id", "id"), allowMissingColumns=True
            ),
        )
        self._key = ["id"]
        if self.has_hubs:
            arcs = self._sharded(
                arcs, lambda num_shards: pmod(F.hash("to", *carry), num_shards)
            )
            self._key.append("shard")
        return arcs.repartition(*self._key).sortWithinPartitions(*self._key)

    def __enter__(self) -> Self:
        with _router_cache_lock:
            self._users += 1
            if self._users == 1:
                self._arcs.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *exc_info) -> None:
        with _router_cache_lock:
            self._users -= 1
            if self._users == 0:
                self._arcs.unpersist()

    @property
    def has_hubs(self) -> bool:
        """Whether any vertex has too many arcs for a single task."""
        return self._hubs is not None

    def send(self, state: DataFrame) -> DataFrame:
        """Join each arc (``id``, ``to`` and the ``carry`` columns) to the ``state`` of its sender ``id``."""
        if self.has_hubs:
            state = self._sharded(
                state, lambda num_shards: explode(sequence(lit(0), num_shards - 1))
            )
        return self._arcs.join(state, self._key)

    def advance(
        self, state: DataFrame, sweep: Step, is_active: Column, max_sweeps: float
    ) -> tuple[DataFrame, bool]:
        """Apply ``sweep`` until no vertex is active or ``max_sweeps`` is reached, and return ``(state, converged)``.

        A sweep is a chain of several steps. Its result is checkpointed, so losing an executor costs one sweep at most.
        """
        sweep_count, converged = 0, False
        while sweep_count < max_sweeps and not converged:
            observation = Observation()
            state = checkpoint(
                sweep(state).observe(
                    observation, count_if(is_active).alias("unsettled")
                )
            )
            sweep_count = sweep_count + 1
            active_count = observation.get["unsettled"]
            converged = active_count == 0
            _log.debug(
                "sweep %d leaves %d vertices unsettled", sweep_count, active_count
            )
        return move_to_session(self._home, state), converged

    def _find_hubs(
        self, graph: Graph, both_ways: bool, fair_share: int
    ) -> DataFrame | None:
        threshold = max(
            fair_share,
            int(
                graph.spark.conf.get(
                    MIN_HUB_DEGREE_SETTING, str(_DEFAULT_MIN_HUB_DEGREE)
                )
            ),
            1,
        )
        if graph.max_degree <= threshold:
            return None
        degree = (
            col("out_degree") + col("in_degree") if both_ways else col("out_degree")
        )
        hubs = (
            graph.vertices.where(degree > threshold)
            .select("id", ceil(degree / threshold * _SHARDS_PER_FAIR_SHARE))
            .collect()
        )
        return (
            create_literal_df(self._session, hubs, "id bigint, shards int")
            if hubs
            else None
        )

    def _sharded(
        self, df: DataFrame, shard_fn: Callable[[Column], Column]
    ) -> DataFrame:
        with_shard_counts = df.join(broadcast(self._hubs), "id", "left")
        return with_shard_counts.withColumn(
            "shard", shard_fn(coalesce("shards", lit(1)))
        ).drop("shards")


class BlockMessageRouter(MessageRouter):
    """A message router for algorithms in which all vertices stay active for dozens of steps.

    Arcs are cached as one :class:`GraphBlock` per partition, with the state co-located as arrays. A step shuffles
    only the message values, once per receiving block and without vertex ids.
    """

    _ARCS_PER_TASK = (300_000, 3_000_000)

    @classmethod
    def two_way(cls, graph: Graph) -> BlockMessageRouter:
        """Return the bidirectional router shared by algorithms on ``graph``, weighted by ``tx_count`` if present."""
        with _router_cache_lock:
            if graph not in _bidirectional_routers:
                weight_cols = [
                    column for column in graph.edges.columns if column == "tx_count"
                ]
                _bidirectional_routers[graph] = cls(graph, weight_cols, both_ways=True)
            return _bidirectional_routers[graph]

    def _task_count(self, graph: Graph, arc_count: int) -> int:
        return (
            1
            if arc_count <= self._ARCS_PER_TASK[0]
            else super()._task_count(graph, arc_count)
        )

    def _lay_out(self, graph: Graph, carry: Sequence[str], both_ways: bool) -> RDD:
        num_blocks = self._tasks
        hub_ids = np.array(
            sorted(hub.id for hub in self._hubs.collect()) if self.has_hubs else [],
            np.int64,
        )
        endpoints = stack(
            lit(2), "src_id", "dst_id", lit(True), "dst_id", "src_id", lit(False)
        )
        arcs = graph.edges.select(
            endpoints.alias("id", "to", "forward"),
            coalesce(*carry, lit(0)).alias("weight"),
        )
        if self.has_hubs:
            arcs = arcs.where(
                ~col("id").isin(hub_ids.tolist()) | col("to").isin(hub_ids.tolist())
            )
        schema = to_arrow_schema(arcs.schema)

        def build_block(block_id: int, records: Iterable[tuple]) -> Iterator[tuple]:
            columns = concat_batches([payload for _, (_, payload) in records], schema)
            yield block_id, (
                "block",
                tuple(GraphBlock.of(block_id, num_blocks, hub_ids, columns)),
            )

        return self._dealt(arcs).mapPartitionsWithIndex(
            build_block, preservesPartitioning=True
        )

    def _dealt(self, df: DataFrame) -> RDD:
        serialized_batches = move_to_session(self._session, df).mapInArrow(
            partial(deal, self._tasks), "block long, piece binary"
        )
        return serialized_batches.rdd.map(
            lambda row: (row.block, ("rows", row.piece))
        ).partitionBy(self._tasks)

    def iterate(
        self,
        initial_state: DataFrame,
        sweep: Sequence[Exchange],
        is_active: Callable[[Columns], np.ndarray],
        max_sweeps: float,
        keep: Sequence[str],
    ) -> tuple[DataFrame, bool]:
        """Repeat the steps in ``sweep`` until no vertex is active or ``max_sweeps`` is reached.

        ``initial_state`` must not contain nulls. Returns ``id`` and the ``keep`` columns for its vertices, and whether
        the state converged. The state is checkpointed after every sweep.
        """
        num_blocks = self._tasks
        schema = to_arrow_schema(initial_state.schema)
        cached_rdds = []

        def apply_steps(
            steps: Sequence[Exchange], next_step: Exchange, *inputs: RDD
        ) -> RDD:
            # All inputs are already partitioned by block, so this does not shuffle.
            combined = reduce(RDD.union, inputs, self._arcs).partitionBy(num_blocks)
            next_state = combined.mapPartitionsWithIndex(
                partial(take_steps, steps, next_step, schema), True
            )
            cached_rdds.append(next_state.persist(StorageLevel.MEMORY_AND_DISK))
            return next_state

        # A single block needs no synchronization between steps, so the whole sweep runs as one stage.
        stages = [sweep] if num_blocks == 1 else [[step] for step in sweep]
        try:
            state, sweep_count, converged = (
                apply_steps([], sweep[0], self._dealt(initial_state)),
                0,
                False,
            )
            while sweep_count < max_sweeps and not converged:
                for steps, next_steps in zip(stages, [*stages[1:], stages[0]]):
                    state = apply_steps(
                        steps,
                        next_steps[0],
                        state,
                        state.flatMap(addressed).partitionBy(num_blocks),
                    )
                state = checkpoint(state)
                while len(cached_rdds) > 1:
                    cached_rdds.pop(0).unpersist()
                sweep_count, active_count = (
                    sweep_count + 1,
                    state.map(
                        lambda record: int(is_active(deserialize_state(record)).sum())
                    ).sum(),
                )
                converged = active_count == 0
                _log.debug(
                    "sweep %d leaves %d vertices unsettled", sweep_count, active_count
                )
            output_schema = initial_state.select("id", *keep).schema
            serialized_batches = (
                self._arcs.union(state)
                .partitionBy(num_blocks)
                .mapPartitions(partial(packed_rows, keep))
            )
            result = self._home.createDataFrame(
                serialized_batches, "piece binary"
            ).mapInArrow(unpack, output_schema)
            return materialize(result, "state"), converged
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()


def repeated(step: Step, num_steps: int) -> Step:
    """Return a function that applies ``step`` ``num_steps`` times in a single lazy plan."""
    return lambda state: reduce(
        lambda current, _: step(current), range(num_steps), state
    )
