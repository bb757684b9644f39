"""Community detection by label propagation.

In each iteration, every vertex adopts the label with the most votes among its neighbours. With equal
votes, the label of a hub that nearly everyone pays dominates the graph. Damped votes down-weight hubs
and add a half-weight self-vote to keep labels from oscillating between neighbours.
Each iteration shuffles one label per edge, so vertices are encoded as integer ids that preserve name order.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import Adjacency, adjacency
from moneytrail.operators.joins import join_lookup
from moneytrail.session import run_concurrently
from moneytrail.storage.scratch import ScratchSpace, materialize

PROPAGATION_ITERATIONS = 10
# A vertex's total vote weight is capped at this multiple of the mean degree.
HUB_FACTOR = 4
# Votes are scaled to integers so that ties do not depend on summation order.
VOTE_SCALE = 1_000_000


def detect_communities(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``community``, identified by the smallest member, and ``community_size``.

    Runs with both damped and equal votes and returns the assignment with the higher modularity.
    """
    with ScratchSpace(edges.sparkSession) as scratch, _build_voting_graph(
        edges, scratch
    ) as (graph, vertices):

        def run_lpa(vote_col: str) -> tuple[float, DataFrame]:
            assignment = _propagate_labels(graph, vertices, vote_col, scratch)
            return _compute_modularity(graph, assignment), assignment

        results = run_concurrently(
            edges.sparkSession,
            partial(run_lpa, "damped_vote"),
            partial(run_lpa, "equal_vote"),
        )
        _, labels = max(results, key=itemgetter(0))
        labels = scratch.save(_restore_vertex_names(labels, vertices))
        communities = labels.groupBy("label").agg(
            F.min("vertex").alias("community"), F.count("*").alias("community_size")
        )
        return materialize(join_lookup(labels, communities, "label").drop("label"))


def propagate_damped_labels(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``vertex`` with its community ``label``, using damped votes only."""
    with _build_voting_graph(edges, scratch) as (graph, vertices):
        labels = _propagate_labels(graph, vertices, "damped_vote", scratch)
        label_names = vertices.selectExpr("vertex AS label", "name")
        joined = join_lookup(
            _restore_vertex_names(labels, vertices),
            label_names,
            "label",
            frequencies_from=labels,
        )
        return scratch.save(joined.selectExpr("vertex", "name AS label"))


@contextmanager
def _build_voting_graph(
    edges: DataFrame, scratch: ScratchSpace
) -> Iterator[tuple[Adjacency, DataFrame]]:
    """Yield the vote-weighted graph over integer ids and a lookup from each ``vertex`` id to its ``name``."""
    pairs = scratch.save(
        edges.selectExpr(
            "least(src, dst) AS src", "greatest(src, dst) AS dst"
        ).distinct()
    )
    endpoints = pairs.select(
        F.explode(F.array_distinct(F.array("src", "dst"))).alias("name")
    )
    degrees, mean_degree = scratch.save_and_measure(
        endpoints.groupBy("name").count(), F.avg("count")
    )
    vote_weight = F.ceil(
        VOTE_SCALE
        * F.least(F.lit(1.0), HUB_FACTOR * (mean_degree or 0) / F.col("count"))
    )
    # Names are unique and sorted, so the ids are deterministic across task retries.
    indexed = degrees.orderBy("name").withColumn(
        "vertex", F.monotonically_increasing_id()
    )
    vertices = scratch.save(indexed.withColumn("vote", vote_weight))
    for key in ("src", "dst"):
        lookup = vertices.selectExpr(
            f"name AS {key}", f"vertex AS {key}_vertex", f"vote AS {key}_vote", "count"
        )
        pairs = join_lookup(
            pairs,
            lookup.drop("count"),
            key,
            frequencies_from=lookup,
            weight=F.max("count"),
        ).drop(key)
    pairs = scratch.save(pairs)
    forward = pairs.selectExpr(
        "src_vertex AS src",
        "dst_vertex AS dst",
        "src_vote AS damped_vote",
        "1 AS equal_vote",
    )
    backward = pairs.filter("src_vertex <> dst_vertex").selectExpr(
        "dst_vertex", "src_vertex", "dst_vote", "1"
    )
    self_loops = vertices.selectExpr("vertex", "vertex", "vote div 2", "0")
    with adjacency(forward.union(backward).union(self_loops), scratch) as graph:
        yield graph, vertices


def _restore_vertex_names(labels: DataFrame, vertices: DataFrame) -> DataFrame:
    return labels.join(vertices, "vertex").selectExpr("name AS vertex", "label")


def _propagate_labels(
    graph: Adjacency, vertices: DataFrame, vote_col: str, scratch: ScratchSpace
) -> DataFrame:
    labels = vertices.selectExpr("vertex", "vertex AS label")
    for _ in range(PROPAGATION_ITERATIONS):
        scores = (
            graph.send(labels)
            .groupBy(F.col("dst").alias("vertex"), "label")
            .agg(F.sum(vote_col).alias("votes"))
        )
        labels = scores.groupBy("vertex").agg(
            F.min(F.struct(-F.col("votes"), "label"))["label"].alias("label")
        )
    return scratch.save(labels)


def _compute_modularity(graph: Adjacency, labels: DataFrame) -> float:
    """Return the fraction of edges within communities minus the fraction expected at random."""
    label_counts = (
        graph.send(labels)
        .groupBy("dst", "label")
        .agg(F.sum("equal_vote").cast("double").alias("links"))
    )
    per_community = (
        join_lookup(label_counts, labels.toDF("dst", "own"), "dst")
        .groupBy("own")
        .agg(
            F.sum("links").alias("ends"),
            F.expr("sum(if(label = own, links, 0)) AS inside"),
        )
    )
    modularity_expr = "sum(inside) / sum(ends) - sum(ends * ends) / pow(sum(ends), 2)"
    return per_community.selectExpr(modularity_expr).first()[0] or 0.0
