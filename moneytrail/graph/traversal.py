"""Multi-source graph traversals: shortest paths by hop count, earliest arrival, and approximate reach."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import adjacency, reverse_edges, get_vertices
from moneytrail.operators.joins import prefilter_by_batch
from moneytrail.storage.scratch import ScratchSpace, materialize

# 2**11 registers per sketch give a standard error of 2.3%.
REACH_SKETCH_BITS = 11
# Above this cardinality a sketch is dense (full size); a sparse sketch takes 4 bytes per vertex.
HUB_REACH = 2**REACH_SKETCH_BITS // 8
# The hubs reachable from a vertex are stored in a 64-bit bitmask.
MAX_HUBS = 64
# Merge frontiers periodically to keep query plans small during long traversals.
FRONTIERS_PER_MERGE = 12
# Maximum number of candidates used to prefilter the scan of known values (a 400 KB broadcast per iteration).
MAX_BROADCAST_OFFERS = 50_000


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``vertex`` reachable from ``sources`` with its ``hops``, ``nearest_source`` and predecessor ``via``.

    ``sources`` must have a single column. Ties are broken by smallest source, then by smallest predecessor.
    """
    initial = sources.toDF("vertex").distinct()
    initial = initial.selectExpr(
        "vertex", "0 AS hops", "vertex AS nearest_source", "CAST(NULL AS STRING) AS via"
    )
    updates = {
        "hops": F.col("hops") + 1,
        "nearest_source": F.col("nearest_source"),
        "via": F.col("src"),
    }
    return _relax_edges(edges, initial, updates, is_open=F.lit(True))


def find_earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest ``arrival`` at each reachable ``vertex`` over paths with non-decreasing edge ``time``.

    ``sources`` must have ``vertex`` and ``arrival`` columns.
    """
    initial = sources.groupBy("vertex").agg(F.min("arrival").alias("arrival"))
    return _relax_edges(
        edges,
        initial,
        {"arrival": F.col("time")},
        is_open=F.col("time") >= F.col("arrival"),
    )


def _relax_edges(
    edges: DataFrame, initial: DataFrame, updates: dict[str, Column], is_open: Column
) -> DataFrame:
    """Relax edges until convergence, keeping the lexicographically smallest values for each vertex.

    Only the frontier (the vertices that just improved) sends candidate values, computed by ``updates``,
    along edges that satisfy ``is_open``. Each iteration writes only its candidates and the next frontier.
    Candidates are compared with known values in an aggregation, since a join would broadcast one side
    on every iteration.
    """
    with ScratchSpace(edges.sparkSession) as scratch, adjacency(
        scratch.save(edges), scratch
    ) as graph:
        frontier, frontier_size = scratch.save_and_count(
            initial.select("vertex", F.struct(*updates).alias("values"))
        )
        frontiers = [frontier]
        while frontier_size:
            messages = (
                graph.send(frontier.select("vertex", "values.*"))
                .filter(is_open)
                .withColumns(updates)
            )
            candidates = _min_per_vertex(
                [
                    messages.select(
                        F.col("dst").alias("vertex"), F.struct(*updates).alias("values")
                    )
                ]
            )
            candidates, num_candidates = scratch.save_and_count(candidates)
            known_values = reduce(DataFrame.union, frontiers)
            if num_candidates <= MAX_BROADCAST_OFFERS:
                known_values = prefilter_by_batch(known_values, candidates, ["vertex"])
            frontier, frontier_size = scratch.save_and_count(
                _filter_improvements(candidates, known_values)
            )
            frontiers.append(frontier)
            if len(frontiers) > FRONTIERS_PER_MERGE:
                frontiers = [scratch.save(_min_per_vertex(frontiers))]
        return materialize(_min_per_vertex(frontiers).select("vertex", "values.*"))


def _filter_improvements(candidates: DataFrame, known_values: DataFrame) -> DataFrame:
    """Keep candidates that are strictly smaller than all known values for their vertex."""
    combined = candidates.withColumn("is_offer", F.lit(True)).union(
        known_values.withColumn("is_offer", F.lit(False))
    )
    best = combined.groupBy("vertex").agg(
        F.min(F.struct("values", "is_offer")).alias("best")
    )
    return best.filter("best.is_offer").select("vertex", "best.values")


def _min_per_vertex(dfs: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("vertex")
        .agg(F.min("values").alias("values"))
    )


def estimate_reach(edges: DataFrame, max_hops: int = 3) -> DataFrame:
    """Count the vertices within k hops of each ``vertex``, including itself, as ``reach_1`` to ``reach_<max_hops>``.

    ``reach_1`` is exact. Later hops are estimated by merging the HyperLogLog sketches of each vertex's
    successors. A hub's sketch would make all its predecessors' sketches dense, so only one bit per hub is
    propagated and the sketch is merged in at estimation time. ``edges`` must be distinct, with no self-loops.
    See Boldi, Rosa and Vigna, "HyperANF" (WWW 2011).
    """
    sketch_agg = F.hll_sketch_agg(F.xxhash64("dst"), REACH_SKETCH_BITS).alias("sketch")
    with ScratchSpace(edges.sparkSession) as scratch:
        edges = scratch.save(edges)
        with_self_loops = scratch.save(
            edges.union(get_vertices(edges).select("vertex", "vertex"))
        )
        by_vertex = with_self_loops.groupBy(F.col("src").alias("vertex"))
        sketches = scratch.save(
            by_vertex.agg(sketch_agg, F.count("*").alias("reach_1"))
        )
        empty_sketch, full_sketch, mask_cols = (
            F.lit(edges.limit(0).agg(sketch_agg).first()[0]),
            F.col("sketch"),
            [],
        )
        with adjacency(reverse_edges(with_self_loops), scratch) as reversed_graph:
            for hop in range(2, max_hops + 1):
                if hubs := _collect_hub_sketches(sketches, full_sketch):
                    mask_cols.append(f"hubs_{hop}")
                    sketches = _mark_hubs(
                        sketches, list(hubs), mask_cols[-1], empty_sketch
                    )
                    full_sketch = _merge_hub_sketches(
                        full_sketch, list(hubs.values()), mask_cols[-1]
                    )
                reach_cols = [f"reach_{prev_hop}" for prev_hop in range(1, hop)]
                reach_aggs = [
                    F.max(F.when(F.col("src") == F.col("dst"), F.col(name))).alias(name)
                    for name in reach_cols
                ]
                sketches = (
                    reversed_graph.send(sketches)
                    .groupBy(F.col("dst").alias("vertex"))
                    .agg(
                        F.hll_union_agg("sketch").alias("sketch"),
                        *[F.bit_or(c).alias(c) for c in mask_cols],
                        *reach_aggs,
                    )
                    .withColumn(
                        f"reach_{hop}",
                        F.greatest(reach_cols[-1], F.hll_sketch_estimate(full_sketch)),
                    )
                )
                if hop < max_hops:
                    sketches = scratch.save(sketches)
            return materialize(sketches.drop("sketch", *mask_cols))


def _collect_hub_sketches(
    sketches: DataFrame, full_sketch: Column
) -> dict[object, bytes]:
    """Collect ``full_sketch`` for the hubs (the vertices with the highest out-degree), keyed by vertex."""
    hubs = (
        sketches.filter(F.col("reach_1") > HUB_REACH)
        .orderBy(F.desc("reach_1"), "vertex")
        .limit(MAX_HUBS)
    )
    return dict(hubs.select("vertex", full_sketch.alias("sketch")).collect())


def _mark_hubs(
    sketches: DataFrame, hubs: list[object], mask_col: str, empty_sketch: Column
) -> DataFrame:
    """Assign each hub its own bit in ``mask_col`` and replace its sketch with ``empty_sketch``."""
    indexed = sketches.withColumn(
        mask_col, F.array_position(F.lit(hubs), F.col("vertex")).cast("int")
    )
    bit = F.expr(f"if({mask_col} > 0, shiftleft(1L, {mask_col} - 1), 0L)")
    return indexed.withColumns(
        {
            mask_col: bit,
            "sketch": F.when(F.col(mask_col) > 0, empty_sketch).otherwise(
                F.col("sketch")
            ),
        }
    )


def _merge_hub_sketches(
    sketch: Column, hub_sketches: list[bytes], mask_col: str
) -> Column:
    """Merge ``sketch`` with the sketches of the hubs whose bits are set in ``mask_col``."""
    selected_sketches = F.filter(
        F.lit(hub_sketches), lambda _, i: F.getbit(mask_col, i) == 1
    )
    return F.aggregate(
        selected_sketches, sketch, lambda acc, hub_sketch: F.hll_union(acc, hub_sketch)
    )
