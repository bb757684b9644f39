"""Connected components by randomised contraction.

Each iteration merges every vertex into a representative at most two hops away and rewrites the edges
between the representatives. The graph shrinks by a constant factor each time, so even a chain needs
only O(log n) iterations. No step collects a vertex's neighbour list.
See Boegeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import symmetrize_edges
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize


def connected_components(edges: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return each ``vertex`` in ``edges`` with its ``component``, identified by the component's smallest vertex.

    Edge direction is ignored, and a self-loop adds a vertex without connecting it. ``agg_exprs`` are
    aggregates over ``vertex``, computed per component and added as columns.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        return materialize(scoped_connected_components(scratch, edges, *agg_exprs))


def scoped_connected_components(
    scratch: ScratchSpace, edges: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Like ``connected_components``, but the result is readable only while ``scratch`` is open."""
    mappings = []
    edges, edge_count = scratch.save_and_count(_to_undirected(edges))
    while edge_count or not mappings:
        mappings.append(
            scratch.save(_choose_representatives(edges, seed=len(mappings)))
        )
        contracted = relabel_edges(edges, mappings[-1]).filter(
            F.col("src") != F.col("dst")
        )
        edges, edge_count = scratch.save_and_count(_to_undirected(contracted))

    labels = mappings.pop()
    while mappings:
        composed = join_lookup(
            mappings.pop(), labels.toDF("label", "later_label"), "label", "left"
        )
        labels = scratch.save(
            composed.select("vertex", F.coalesce("later_label", "label").alias("label"))
        )
    components = labels.groupBy("label").agg(
        F.min("vertex").alias("component"), *agg_exprs
    )
    return join_lookup(labels, components, "label").drop("label")


def relabel_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel both endpoints using a (vertex, label) mapping. Unmatched endpoints are left unchanged."""
    endpoints = edges.selectExpr("stack(2, src, dst)")
    for key in ("src", "dst"):
        labelled = join_lookup(
            edges,
            labels.toDF(key, "label"),
            key,
            "left",
            frequencies_from=endpoints.toDF(key),
        )
        edges = labelled.withColumnRenamed("label", f"{key}_label")
    return edges.selectExpr(
        "coalesce(src_label, src) AS src", "coalesce(dst_label, dst) AS dst"
    )


def _to_undirected(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    ).distinct()


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each vertex to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever is lower."""

    def hash_vertex(vertex_col: str) -> Column:
        return F.xxhash64(F.lit(seed), vertex_col)

    min_neighbours = (
        symmetrize_edges(edges).groupBy("src").agg(F.min_by("dst", hash_vertex("dst")))
    )
    two_hops = join_lookup(
        min_neighbours.toDF("vertex", "near"),
        min_neighbours.toDF("near", "far"),
        "near",
    )
    representative = F.when(
        hash_vertex("near") < hash_vertex("far"), F.col("near")
    ).otherwise(F.col("far"))
    return two_hops.select("vertex", representative.alias("label"))
