"""Triangle enumeration, vertex degree metrics and directed 3-cycle detection.

Each undirected link is oriented from its lower-degree endpoint to its higher-degree endpoint. This
bounds out-degree by sqrt(2 * links) and leaves hubs with almost no outgoing edges. A link's triangles
are found by intersecting two short adjacency lists, which avoids enumerating pairs of neighbours.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import symmetrize_edges
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize


def compute_vertex_metrics(edges: DataFrame) -> DataFrame:
    """Compute each vertex's degrees, ``triangles`` and ``clustering`` from distinct edges with no self-loops."""
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.save(_to_undirected_links(edges, F.lit(True)))
        endpoints = links.selectExpr(
            "stack(2, src, onward, back, dst, back, onward) AS (vertex, outgoing, incoming)"
        )
        degrees = endpoints.groupBy("vertex").agg(
            F.count("outgoing").alias("out_degree"),
            F.count("incoming").alias("in_degree"),
            F.count_if(F.col("outgoing") & F.col("incoming")).alias("mutual"),
            F.count("*").alias("neighbours"),
        )
        triangle_counts = (
            _find_triangles(links, scratch)
            .select(F.explode("corners").alias("vertex"))
            .groupBy("vertex")
            .count()
        )
        num_pairs = F.col("neighbours") / 2 * (F.col("neighbours") - 1)
        return materialize(
            degrees.join(triangle_counts, "vertex", "left")
            .withColumn("triangles", F.zeroifnull("count"))
            .withColumn(
                "clustering",
                F.when(num_pairs > 0, F.col("triangles") / num_pairs).otherwise(0.0),
            )
            .drop("count", "neighbours")
        )


def find_three_cycles(edges: DataFrame) -> DataFrame:
    """Return directed 3-cycles as ``a``, ``b``, ``c``, where ``a`` is the smallest vertex.

    ``edges`` must be distinct, with no self-loops. ``legs`` holds the remaining columns of the three edges.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        links = scratch.save(
            _to_undirected_links(edges, F.struct(*edges.drop("src", "dst").columns))
        )
        corners = _find_triangles(links, scratch).select(
            F.sort_array("corners").alias("corners")
        )
        triangles = joined = scratch.save(
            corners.selectExpr("corners[0] AS a", "corners[1] AS b", "corners[2] AS c")
        )
        for low, high in ("ab", "bc", "ac"):
            link_lookup = links.toDF(low, high, low + high, high + low)
            joined = join_lookup(
                joined, link_lookup, [low, high], frequencies_from=triangles
            )
        candidates = joined.selectExpr(
            "a",
            "stack(2, b, c, array(ab, bc, ca), c, b, array(ac, cb, ba)) AS (b, c, legs)",
        )
        return materialize(
            candidates.filter(F.forall("legs", lambda leg: leg.isNotNull()))
        )


def _to_undirected_links(edges: DataFrame, value: Column) -> DataFrame:
    """Return one row per adjacent pair ``src < dst``, with each direction's ``value`` in ``onward`` and ``back``."""
    is_forward = F.col("src") < F.col("dst")
    return (
        edges.groupBy(F.least("src", "dst"), F.greatest("src", "dst"))
        .agg(
            F.any_value(F.when(is_forward, value), True),
            F.any_value(F.when(~is_forward, value), True),
        )
        .toDF("src", "dst", "onward", "back")
    )


def _find_triangles(links: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one row per triangle, with its vertices in the ``corners`` array."""
    degrees = scratch.save(symmetrize_edges(links).groupBy("src").count())
    with_degrees = _join_endpoint_values(links.select("src", "dst"), degrees)
    oriented_edges = scratch.save(
        with_degrees.selectExpr(
            "if(at_src <= at_dst, src, dst) AS src",
            "if(at_src <= at_dst, dst, src) AS dst",
        )
    )
    adjacency_lists = scratch.save(
        oriented_edges.groupBy("src").agg(F.collect_list("dst").alias("targets"))
    )
    triangles = _join_endpoint_values(oriented_edges, adjacency_lists).select(
        "src", "dst", F.explode(F.array_intersect("at_src", "at_dst")).alias("third")
    )
    return triangles.select(F.array("src", "dst", "third").alias("corners"))


def _join_endpoint_values(edges: DataFrame, vertex_values: DataFrame) -> DataFrame:
    with_src = join_lookup(edges, vertex_values.toDF("src", "at_src"), "src")
    return join_lookup(
        with_src, vertex_values.toDF("dst", "at_dst"), "dst", frequencies_from=edges
    )
