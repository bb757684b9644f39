"""Strongly connected components by forward-backward label propagation, run on all subgraphs in parallel.

Each vertex is labelled with the minimum rank among its ancestors and among its descendants. If the
two labels match, they identify its component. An edge whose endpoints have different labels cannot
be on a cycle and is dropped, which recursively partitions the remaining graph as in quicksort.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import CHECKPOINT_INTERVAL, adjacency, get_vertices
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace, materialize

_LABELS = ("ancestor", "descendant")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` with its ``component`` (the smallest member's ID) and ``component_size``."""
    with ScratchSpace(edges.sparkSession) as scratch:
        edges, num_edges = scratch.save_and_count(edges)
        assignments = [
            get_vertices(edges).withColumn("root", F.lit(None).cast("string"))
        ]
        while num_edges:
            labels = _propagate_labels(edges, scratch, seed=len(assignments))
            is_resolved = F.col("ancestor") == F.col("descendant")
            assignments.append(
                labels.filter(is_resolved).select(
                    "vertex", F.concat_ws(":", F.lit(len(assignments)), "ancestor")
                )
            )
            edges, num_edges = scratch.save_and_count(
                _filter_same_label_edges(edges, labels.filter(~is_resolved))
            )

        roots = scratch.save(
            reduce(DataFrame.union, assignments)
            .groupBy("vertex")
            .agg(F.max("root").alias("root"))
        )
        components = roots.groupBy("root").agg(
            F.min("vertex").alias("smallest"), F.count("*").alias("size")
        )
        # A vertex with a null root had all its edges pruned before it was resolved, so it is a singleton component.
        vertex_components = join_lookup(roots, components, "root", "left").selectExpr(
            "vertex",
            "coalesce(smallest, vertex) AS component",
            "coalesce(size, 1) AS component_size",
        )
        return materialize(vertex_components)


def _rank_vertices(edges: DataFrame, seed: int) -> DataFrame:
    """Assign each ``vertex`` a unique numeric ``rank`` so that labels are cheap to shuffle and compare.

    Vertices with both high in-degree and high out-degree rank first, as they are likely to be in a large component.
    """
    return (
        edges.selectExpr("stack(2, src, true, dst, false) AS (vertex, is_out)")
        .groupBy("vertex")
        .agg(
            F.least(F.count_if("is_out"), F.count_if(~F.col("is_out"))).alias("traffic")
        )
        .orderBy(F.desc("traffic"), F.xxhash64(F.lit(seed), "vertex"))
        .select("vertex", F.monotonically_increasing_id().alias("rank"))
    )


def _propagate_labels(edges: DataFrame, scratch: ScratchSpace, seed: int) -> DataFrame:
    """Label each vertex with the minimum rank among its ancestors and among its descendants, including itself."""

    def self_loop_value(name: str) -> Column:
        return F.min(
            F.when(F.col("for_ancestor") & F.col("for_descendant"), F.col(name))
        )

    labels = scratch.save(_rank_vertices(edges, seed)).withColumns(
        dict.fromkeys(_LABELS, F.col("rank"))
    )
    message_edges = edges.selectExpr(
        "stack(2, src, dst, true, false, dst, src, false, true) AS (src, dst, for_ancestor, for_descendant)"
    ).union(labels.selectExpr("vertex", "vertex", "true", "true"))
    min_labels = {
        name: F.min(F.when(F.col(f"for_{name}"), F.col(name))) for name in _LABELS
    }
    changed = (min_labels["ancestor"] != self_loop_value("ancestor")) | (
        min_labels["descendant"] != self_loop_value("descendant")
    )
    updates = [
        value.alias(name)
        for name, value in {
            "rank": self_loop_value("rank"),
            **min_labels,
            "changed": changed,
        }.items()
    ]

    with adjacency(message_edges, scratch) as graph:
        while True:
            for _ in range(CHECKPOINT_INTERVAL):
                labels = (
                    graph.send(labels.drop("changed"))
                    .groupBy(F.col("dst").alias("vertex"))
                    .agg(*updates)
                )
            labels, num_changed = scratch.save_and_measure(
                labels, F.count_if("changed")
            )
            if not num_changed:
                return labels.drop("changed")
            labels = _shortcut_labels(labels)


def _shortcut_labels(labels: DataFrame) -> DataFrame:
    """Replace each label with that of the vertex it points to (pointer jumping) to converge faster on long chains."""
    updated = labels
    for name in _LABELS:
        label_lookup = labels.select(F.col("rank").alias("target"), name)
        targets = labels.select(F.col(name).alias("target"))
        keyed_by_target = updated.withColumnRenamed(name, "target")
        updated = join_lookup(
            keyed_by_target, label_lookup, "target", frequencies_from=targets
        ).drop("target")
    return updated


def _filter_same_label_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep edges whose endpoints both appear in ``labels`` with the same pair of labels."""
    label_pairs = labels.select("vertex", F.array(*_LABELS))
    with_src_labels = join_lookup(edges, label_pairs.toDF("src", "part"), "src")
    with_labels = join_lookup(
        with_src_labels,
        label_pairs.toDF("dst", "dst_part"),
        "dst",
        frequencies_from=edges,
    )
    return with_labels.filter(F.col("part") == F.col("dst_part")).select("src", "dst")
