"""K-core decomposition by h-index iteration.

Each vertex starts with its degree as an upper bound, then repeatedly takes the largest h such that h
of its neighbours have a bound of at least h. The bounds converge to the core numbers, for all cores
at once. Cascading updates dominate the run time, so vertices are partitioned once into blocks of
limited size, and each task iterates its block to local convergence. For neighbours in other blocks,
a vertex stores only a histogram of their bounds. Later iterations send only the decreased bounds
to update those histograms, so the edges are never reshuffled.
See Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition" (2013).
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.graph.adjacency import adjacency, symmetrize_edges
from moneytrail.session import SHUFFLE_CLEANUP_CONF, configured
from moneytrail.storage.scratch import ScratchSpace, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate maximum number of edges per block. Vertices are hash-partitioned into blocks.
LINKS_PER_BLOCK = 1_000_000
# Serialised Arrow tables that hold a block's state between iterations.
_STATE_COLUMNS = ("members", "inner_links", "tallies")


def compute_core_numbers(
    edges: DataFrame, links_per_block: int = LINKS_PER_BLOCK
) -> DataFrame:
    """Return each ``vertex`` with its degree (``neighbours``) and exact ``core_number``, ignoring edge direction."""
    spark = edges.sparkSession
    vertex_type = edges.schema["src"].dataType.simpleString()
    state_fields = ", ".join(f"{name} binary" for name in _STATE_COLUMNS)
    state_schema = f"block long, {state_fields}, vertex array<{vertex_type}>, before array<long>, bound array<long>"
    with ScratchSpace(spark) as scratch:
        symmetric_edges, edge_count = scratch.save_and_count(
            symmetrize_edges(edges).distinct()
        )
        degrees = symmetric_edges.groupBy(F.col("src").alias("vertex")).agg(
            F.count("*").alias("bound")
        )
        src_block, dst_block = (
            _block_id(key, edge_count // links_per_block + 1) for key in ("src", "dst")
        )

        def count_messages(df: DataFrame, extra_key: Column | str) -> DataFrame:
            return df.groupBy(dst_block.alias("block"), "dst", extra_key, "bound").agg(
                F.count("*").alias("links")
            )

        with adjacency(symmetric_edges, scratch) as graph, configured(
            spark, SHUFFLE_CLEANUP_CONF
        ):
            # Neighbours in other blocks are aggregated by bound, which keeps the row count low even for hubs.
            messages = count_messages(
                graph.send(degrees),
                F.when(src_block == dst_block, F.col("src")).alias("peer"),
            )
            next_state = messages.groupBy("block").applyInArrow(
                _init_block_state, state_schema
            )
            while True:
                blocks, changed_count = scratch.save_and_measure(
                    next_state, F.sum(F.size("vertex"))
                )
                if not changed_count:
                    break
                changed = blocks.select(
                    F.inline(F.arrays_zip("vertex", "before", "bound"))
                )
                updates = count_messages(
                    graph.send(changed).filter(src_block != dst_block), "before"
                )
                rows = updates.unionByName(
                    blocks.select("block", *_STATE_COLUMNS), allowMissingColumns=True
                )
                next_state = rows.groupBy("block").applyInArrow(
                    _update_block_state, state_schema
                )
        members = blocks.select("members").mapInArrow(
            _unpack_members, f"vertex {vertex_type}, neighbours long, bound long"
        )
        return materialize(
            members.selectExpr("vertex", "neighbours", "int(bound) AS core_number")
        )


def _block_id(vertex_col: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(vertex_col), F.lit(num_blocks))


def _init_block_state(rows: pa.Table) -> pa.Table:
    """Build a block's initial state from the edge counts (``links``) per ``dst`` and neighbour ``bound``."""
    vertices = pc.unique(rows["dst"])
    vertex_idx, peer_idx = (
        pc.index_in(rows[name], vertices).fill_null(-1).to_numpy()
        for name in ("dst", "peer")
    )
    degrees = np.bincount(vertex_idx, rows["links"].to_numpy()).astype(np.int64)
    members = pa.table({"vertex": vertices, "neighbours": degrees, "bound": degrees})
    local_edges = pa.table({"vertex": vertex_idx, "peer": peer_idx}).filter(
        peer_idx >= 0
    )
    histogram = pa.table(
        {"vertex": vertex_idx, "heard": rows["bound"], "links": rows["links"]}
    ).filter(peer_idx < 0)
    return _converge_block(rows["block"][0].as_py(), members, local_edges, histogram)


def _update_block_state(rows: pa.Table) -> pa.Table:
    """Update a block's state with remote neighbours' bounds that decreased from ``before`` to ``bound``."""
    members, local_edges, histogram = (
        _deserialize_table(rows[name].drop_null()[0]) for name in _STATE_COLUMNS
    )
    updates = rows.select(["dst", "before", "bound", "links"]).drop_null()
    vertex_idx = pc.index_in(updates["dst"], members["vertex"].combine_chunks())
    retracted = pa.table(
        [vertex_idx, updates["before"], pc.negate(updates["links"])],
        schema=histogram.schema,
    )
    added = pa.table(
        [vertex_idx, updates["bound"], updates["links"]], schema=histogram.schema
    )
    return _converge_block(
        rows["block"][0].as_py(),
        members,
        local_edges,
        pa.concat_tables([histogram, retracted, added]),
    )


def _converge_block(
    block_id: int, members: pa.Table, local_edges: pa.Table, histogram: pa.Table
) -> pa.Table:
    """Lower the bounds of a block's vertices until they converge, holding other blocks' bounds fixed."""
    old_bounds = members["bound"].to_numpy()
    histogram, bounds = _merge_tallies(histogram, old_bounds), old_bounds.copy()
    peer_idx = local_edges["peer"].to_numpy()
    vertex_idx = np.append(
        local_edges["vertex"].to_numpy(), histogram["vertex"].to_numpy()
    )
    edge_counts = np.append(
        np.ones(len(peer_idx), np.int64), histogram["links"].to_numpy()
    )
    while True:
        peer_bounds = np.append(bounds[peer_idx], histogram["heard"].to_numpy())
        needs_update = (
            np.bincount(vertex_idx, edge_counts * (peer_bounds >= bounds[vertex_idx]))
            < bounds
        )
        if not needs_update.any():
            break
        edge_mask = needs_update[vertex_idx]
        bounds[needs_update] = _h_indices(
            vertex_idx[edge_mask], peer_bounds[edge_mask], edge_counts[edge_mask]
        )
    members = members.drop_columns("bound").append_column("bound", [bounds])
    changed = pa.table(
        {"vertex": members["vertex"], "before": old_bounds, "bound": bounds}
    ).filter(bounds < old_bounds)
    list_arrays = [
        pa.ListArray.from_arrays([0, len(changed)], column.combine_chunks())
        for column in changed.columns
    ]
    serialized = [
        [_serialize_table(table)] for table in (members, local_edges, histogram)
    ]
    return pa.table(
        [[block_id], *serialized, *list_arrays],
        ["block", *_STATE_COLUMNS, *changed.column_names],
    )


def _merge_tallies(histogram: pa.Table, bounds: np.ndarray) -> pa.Table:
    """Sum edge counts by vertex and neighbour bound, clipped to the vertex's own bound since bounds never increase."""
    vertex_idx, peer_bounds, edge_counts = (
        column.to_numpy().astype(np.int64) for column in histogram.columns
    )
    num_bins = bounds.max() + 1
    keys, inverse = np.unique(
        vertex_idx * num_bins + np.minimum(peer_bounds, bounds[vertex_idx]),
        return_inverse=True,
    )
    sums = np.bincount(inverse, edge_counts).astype(np.int64)
    merged = pa.table(
        {
            "vertex": (keys // num_bins).astype(np.int32),
            "heard": keys % num_bins,
            "links": sums,
        }
    )
    return merged.filter(sums > 0)


def _h_indices(
    vertex_idx: np.ndarray, peer_bounds: np.ndarray, edge_counts: np.ndarray
) -> np.ndarray:
    """For each vertex in ascending order, return the largest h such that h neighbours have a bound of at least h."""
    order = np.lexsort((-peer_bounds, vertex_idx))
    _, starts, sizes = np.unique(
        vertex_idx[order], return_index=True, return_counts=True
    )
    cumulative_counts = np.cumsum(edge_counts[order])
    ranks = cumulative_counts - np.repeat(
        np.append(0, cumulative_counts)[starts], sizes
    )
    return np.maximum.reduceat(np.minimum(peer_bounds[order], ranks), starts)


def _unpack_members(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch["members"]:
            yield from _deserialize_table(members).to_batches()


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_table(serialized: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_py()).read_all()
