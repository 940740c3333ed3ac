"""Iterative graph computation that updates each node's value from its neighbours' values."""

from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
)

from rinkstats.operators.joins import MAX_BROADCAST_ROWS
from rinkstats.operators.stack import union_by_name
from rinkstats.session import materialize

# Below the minimum, scheduling overhead dominates; above the maximum, a task risks spilling.
MIN_LINKS_PER_TASK = 10_000
MAX_LINKS_PER_TASK = 2_000_000
STEPS_PER_CHECKPOINT = 3


def choose_partition_count(
    links: DataFrame, size: int, min_links_per_task: int = MIN_LINKS_PER_TASK
) -> int:
    """Return the partition count for caching ``size`` links that are read repeatedly."""
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    return max(
        2, min(parallelism, size // min_links_per_task), size // MAX_LINKS_PER_TASK
    )


class PartitionedGraph:
    """A graph partitioned and cached for iteration. Use a ``with`` block to unpersist it on exit.

    Each link (edge) has a destination ``node``, a source ``neighbour`` and any other columns.
    The nodes are counted first. With at most ``broadcast_limit`` nodes, links are partitioned by
    node and each step broadcasts the values without a shuffle. Otherwise, links are partitioned by
    neighbour and each step takes one shuffle, which leaves the values partitioned for the next.

    Every node also gets a self-loop that carries its own value. A step therefore reads the values
    only once, and query plans grow linearly between checkpoints.

    To limit skew, the links of a hub (a node with a large fraction of a task's links) are sharded.
    The hub's value is replicated to each shard, and a small extra shuffle combines their results.
    """

    def __init__(
        self,
        links: DataFrame,
        min_links_per_task: int = MIN_LINKS_PER_TASK,
        broadcast_limit: int = MAX_BROADCAST_ROWS,
    ):
        self.links = materialize(links)
        endpoints = self.links.selectExpr("explode(array(node, neighbour)) AS node")
        degrees = materialize(endpoints.groupBy("node").agg(count("*").alias("degree")))
        self.size, link_count, max_degree = degrees.selectExpr(
            "count(*)", "coalesce(sum(degree) DIV 2, 0)", "coalesce(max(degree), 0)"
        ).first()

        self._tasks = choose_partition_count(links, link_count, min_links_per_task)
        shard_size = max(min_links_per_task, link_count // self._tasks // 2)
        # Maps each hub to its shard count. At most about four nodes per task can be hubs.
        self.hubs: dict[object, int] = {}
        if max_degree > shard_size:
            hubs = degrees.filter(col("degree") > shard_size).collect()
            self.hubs = {hub: degree // shard_size + 1 for hub, degree in hubs}

        self._broadcast = self.size <= broadcast_limit
        self._receiver = ["node", "_node_shard"] if self.hubs else ["node"]
        self._sender = ["neighbour", "_neighbour_shard"] if self.hubs else ["neighbour"]
        partition_columns = self._receiver if self._broadcast else self._sender
        self._nodes = degrees.select("node")
        partitioned_links = self._with_loops().repartition(
            self._tasks, *partition_columns
        )
        self._layout = partitioned_links.sortWithinPartitions(
            *partition_columns
        ).persist()
        # Spark only uses a cache's partitioning and sort order once it has been materialized.
        self._layout.count()
        self._unsettled_steps = 0

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._layout.unpersist()

    def start(self, initial_value: Column) -> DataFrame:
        """Return every ``node`` with its initial ``value``."""
        return self._nodes.select("node", initial_value.alias("value"))

    def step(
        self,
        values: DataFrame,
        value_agg: Column,
        *extra_aggs: Column,
        only: Column | None = None,
    ) -> DataFrame:
        """Return every ``node`` with its next ``value``, computed by ``value_agg`` over its links.

        Aggregates can reference the link columns, the node's value as ``own`` and the neighbour's
        as ``theirs``. Every node has at least one row in which all but ``own`` are null.
        ``extra_aggs`` are additional aggregates to return, and ``only`` filters the links.
        """
        if self._unsettled_steps == STEPS_PER_CHECKPOINT:
            values = self.settle(values)
        self._unsettled_steps += 1

        links = (
            self._layout if only is None else self._layout.filter(col("_loop") | only)
        )
        own_value_sql = f"max(if(_loop, _sent, NULL)) OVER (PARTITION BY {', '.join(self._receiver)})"
        return (
            self._deliver(
                values.selectExpr("node AS neighbour", "value AS _sent"), links
            )
            .selectExpr(
                "*", f"{own_value_sql} AS own", "if(_loop, NULL, _sent) AS theirs"
            )
            .groupBy("node")
            .agg(value_agg.alias("value"), *extra_aggs)
        )

    def settle(self, values: DataFrame) -> DataFrame:
        """Materialize ``values`` so they can be read repeatedly or after the ``with`` block exits."""
        self._unsettled_steps = 0
        return materialize(values)

    def _deliver(self, messages: DataFrame, links: DataFrame) -> DataFrame:
        """Join links to their neighbours' values, leaving the result partitioned by receiver."""
        if self._broadcast:
            return links.join(broadcast(messages), "neighbour")
        if self.hubs:
            messages = messages.withColumn(
                "_neighbour_shard", self._each_shard("neighbour")
            )
        joined_df = links.join(messages.hint("shuffle_hash"), self._sender)
        return joined_df.repartition(self._tasks, *self._receiver)

    def _with_loops(self) -> DataFrame:
        links = self.links.withColumns(
            {
                "_node_shard": pmod(F.hash("neighbour"), self._shards("node")),
                "_neighbour_shard": pmod(F.hash("node"), self._shards("neighbour")),
                "_loop": lit(False),
            }
        )
        self_loops = self._nodes.withColumn(
            "_node_shard", self._each_shard("node")
        ).selectExpr(
            "*", "node AS neighbour", "_node_shard AS _neighbour_shard", "true AS _loop"
        )
        return union_by_name([links, self_loops])

    def _shards(self, node_column: str) -> Column:
        if not self.hubs:
            return lit(1)
        shard_counts = create_map(
            *[lit(x) for entry in self.hubs.items() for x in entry]
        )
        node_type = self.links.schema["node"].dataType.simpleString()
        return coalesce(
            try_element_at(shard_counts.cast(f"map<{node_type}, int>"), node_column),
            lit(1),
        )

    def _each_shard(self, node_column: str) -> Column:
        return explode(sequence(lit(0), self._shards(node_column) - 1))
