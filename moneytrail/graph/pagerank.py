"""Weighted PageRank."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import adjacency
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex`` from distinct edges with a positive ``weight``.

    Each vertex distributes its score in proportion to its edge weights. Sinks (vertices with no
    outgoing edges) distribute theirs uniformly across all vertices. The scores sum to 1.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges.select("src", "dst", "weight"))
        endpoints = edges.selectExpr("stack(2, src, weight, dst, 0D) AS (src, weight)")
        out_weights, num_vertices = scratch.save_and_count(
            endpoints.groupBy("src").agg(F.sum("weight").alias("total"))
        )
        if not num_vertices:
            return materialize(out_weights.toDF("vertex", "score"))

        normalized = join_lookup(edges, out_weights, "src").selectExpr(
            "src", "dst", "weight / total AS share", "false"
        )
        # Zero-weight self-loops preserve vertices with no incoming edges and carry the sink flag.
        self_loops = out_weights.selectExpr("src", "src", "0D", "total = 0")
        transitions = normalized.union(self_loops).toDF(
            "src", "dst", "share", "is_sink"
        )
        transitions, num_sinks = scratch.save_and_measure(
            transitions, F.count_if("is_sink")
        )

        scores = out_weights.select(
            F.col("src").alias("vertex"), F.lit(1 / num_vertices).alias("score")
        )
        sink_mass = num_sinks / num_vertices
        with adjacency(transitions, scratch) as graph:
            for _ in range(iterations):
                base_score = (1 - damping + damping * sink_mass) / num_vertices
                contributions = graph.send(scores.select("vertex", "score")).groupBy(
                    F.col("dst").alias("vertex")
                )
                updated = contributions.agg(
                    (
                        base_score + damping * F.sum(F.col("score") * F.col("share"))
                    ).alias("score"),
                    F.bool_or("is_sink").alias("is_sink"),
                )
                sink_mass_agg = F.sum(
                    F.when(F.col("is_sink"), F.col("score")).otherwise(0.0)
                )
                scores, sink_mass = scratch.save_and_measure(updated, sink_mass_agg)
        return materialize(scores.select("vertex", "score"))
