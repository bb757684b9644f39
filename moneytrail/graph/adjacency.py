"""Pre-partitioned, cached edges for iterative message-passing algorithms."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.session import cached, estimate_num_partitions
from moneytrail.storage.scratch import ScratchSpace

MIN_EDGES_PER_SHARD = 50_000
# Each iteration's output is already partitioned for the next, so state is only checkpointed periodically.
CHECKPOINT_INTERVAL = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap ``src`` and ``dst`` on every edge."""
    return edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge's endpoints in both directions, using a single scan."""
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")


def get_vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``vertex``."""
    return edges.selectExpr("stack(2, src, dst) AS vertex").distinct()


class Adjacency:
    """Cached edges, partitioned and sorted by ``src``, so that an iteration shuffles only vertex values.

    To limit skew, a hub's edges are salted into shards spread across partitions, and its value is
    replicated to each shard.
    """

    def __init__(self, edges: DataFrame, hubs: DataFrame | None):
        self._edges = edges
        self._hubs = hubs

    def send(self, values: DataFrame) -> DataFrame:
        """Join each ``vertex`` in ``values`` to its outgoing edges, keeping the columns of both sides."""
        values = values.withColumnRenamed("vertex", "src")
        if self._hubs is None:
            return self._edges.join(values.hint("merge"), "src")
        shard_ids = F.explode(
            F.sequence(F.lit(0), F.coalesce(F.col("_shards") - 1, F.lit(0)))
        )
        replicated = (
            values.join(self._hubs, "src", "left")
            .withColumn("_shard", shard_ids)
            .drop("_shards")
        )
        return self._edges.join(replicated.hint("merge"), ["src", "_shard"]).drop(
            "_shard"
        )


@contextmanager
def adjacency(
    edges: DataFrame, scratch: ScratchSpace, min_shard_size: int | None = None
) -> Iterator[Adjacency]:
    """Repartition ``edges`` to suit their count and cache them. The input should be cheap to rescan.

    Set ``min_shard_size`` below the default when each row represents many edges.
    """
    edge_count = edges.count()
    num_partitions = estimate_num_partitions(edges.sparkSession, edge_count)
    # A hub has more than half a partition's edges, so there are fewer than two hubs per partition to broadcast.
    shard_size = max(
        min_shard_size or MIN_EDGES_PER_SHARD, edge_count // (2 * num_partitions)
    )
    hubs = _find_hubs(edges, shard_size, scratch) if edge_count > shard_size else None
    join_keys = ["src"]
    if hubs is not None:
        shard_id = F.coalesce(F.pmod(F.hash(*edges.columns), "_shards"), F.lit(0))
        edges = (
            edges.join(hubs, "src", "left")
            .withColumn("_shard", shard_id)
            .drop("_shards")
        )
        join_keys = ["src", "_shard"]
    with cached(
        edges.repartition(num_partitions, *join_keys).sortWithinPartitions(*join_keys)
    ) as partitioned_edges:
        yield Adjacency(partitioned_edges, hubs)


def _find_hubs(
    edges: DataFrame, shard_size: int, scratch: ScratchSpace
) -> DataFrame | None:
    shard_counts = edges.groupBy("src").agg(
        F.ceil(F.count("*") / shard_size).cast("int").alias("_shards")
    )
    hubs, hub_count = scratch.save_and_count(shard_counts.filter(F.col("_shards") > 1))
    return F.broadcast(hubs) if hub_count else None
