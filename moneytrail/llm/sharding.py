"""Partition an ordered corpus into contiguous shards, minimising the size of the largest shard.

A distributed prefix sum assigns an offset to each group of rows that must share a shard. A binary
search finds the smallest capacity at which greedy packing fits within the requested shard count.
The search only needs the group boundaries near its split points, so only those are collected, in a
few rounds of bounded size. See Pinar and Aykanat, "Fast optimal load balancing algorithms for 1D
partitioning" (JPDC 2004).
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moneytrail.llm.corpus import (
    annotate,
    constant_array,
    text_or_empty,
    working_tables,
)
from moneytrail.llm.ordering import add_running_totals
from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import materialize

# Each round fetches about this many boundaries, or eight per unresolved range for very large shard counts.
BOUNDARIES_PER_ROUND = 16_384


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    order: Column | str = "doc_id",
    group: Column | None = None,
    size: Column | None = None,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its zero-based position within the shard).

    Rows with the same ``group``, by default identical text, share a shard. Groups are sorted by their
    minimum ``order``, nulls first, with ties broken by group value. ``size`` defaults to the text's
    UTF-8 byte length plus 1 for a separator; null sizes and sizes below 1 are set to 1.

    An oversized group gets its own shard, and the other groups are balanced across the remaining
    shards. Shards are empty only if there are fewer groups than shards. Null and empty texts form
    one group, and duplicate rows each get their own slot.
    """
    if n_shards < 1:
        raise ValueError("shards must be positive")
    size = F.greatest(
        F.octet_length(text_or_empty()) + 1 if size is None else size, F.lit(1)
    ).cast("long")
    group = F.unhex(F.sha2(text_or_empty(), 256)) if group is None else group
    order = F.col(order) if isinstance(order, str) else order
    # Wrap values in structs to make joins and comparisons null-safe.
    sort_key = F.struct(order.alias("value"), size.alias("size"))
    join_key = F.struct(
        F.struct(group.alias("value")).alias("group"), sort_key.alias("place")
    )

    with working_tables(docs.sparkSession) as scratch:
        key_counts = (
            docs.select(join_key.alias("key"))
            .groupBy("key")
            .agg(F.count("*").alias("rows"))
        )
        key_counts = scratch.save(key_counts.select("key.*", "rows"))
        min_sort_keys = scratch.save(
            key_counts.groupBy("group").agg(F.min("place").alias("first"))
        )
        is_group_start = F.col("place") == F.col("first")
        cumulative_df, totals = add_running_totals(
            join_lookup(key_counts, min_sort_keys, "group"),
            ["first", "group", "place"],
            {
                "groups": is_group_start.cast("long"),
                "size": F.col("rows") * F.col("place.size"),
                "rows": F.col("rows"),
            },
            scratch,
        )
        offsets_df = scratch.save(
            cumulative_df.withColumn("opens_group", is_group_start)
        )
        size_offsets, row_offsets = _find_shard_boundaries(
            offsets_df.filter("opens_group"), totals, n_shards
        )
        shard = _floor_index(size_offsets, F.col("size_before"))
        slot = (
            F.col("rows_before") - constant_array(row_offsets, "long")[F.col("shard")]
        )
        assigned_df = offsets_df.withColumn("shard", shard).withColumn("slot", slot)
        annotations = materialize(
            assigned_df.select(
                F.struct("group", "place").alias("key"), "rows", "shard", "slot"
            )
        )

    def build_shard_columns(
        annotation: Column, duplicate_index: Column
    ) -> dict[str, Column]:
        return {
            "size": annotation["key"]["place"]["size"],
            "shard": annotation["shard"],
            "slot": annotation["slot"] + duplicate_index,
        }

    return annotate(docs, annotations, build_shard_columns, join_key, counted_in="rows")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _find_shard_boundaries(
    group_starts: DataFrame, totals: dict[str, int], n_shards: int
) -> tuple[list[int], list[int]]:
    """Return the size offset and row offset at which each shard starts."""
    known_offsets = {0: (0, 0), totals["groups"]: (totals["size"], totals["rows"])}
    while True:
        boundaries = _GroupBoundaries(
            {index: offset for index, (offset, _) in known_offsets.items()}
        )
        shard_starts = _minimax_boundaries(boundaries, n_shards)
        if not boundaries.guessed:
            rows_before = dict(known_offsets.values())
            return shard_starts, [rows_before[start] for start in shard_starts]
        indices_to_fetch = constant_array(sorted(boundaries.worth_fetching()), "long")
        indices_df = F.broadcast(
            group_starts.sparkSession.range(1).select(
                F.explode(indices_to_fetch).alias("groups_before")
            )
        )
        boundaries_df = group_starts.select(
            "groups_before", "size_before", "rows_before"
        ).join(indices_df, "groups_before")
        known_offsets.update(
            {
                index: (offset, row_offset)
                for index, offset, row_offset in boundaries_df.collect()
            }
        )


class _GroupBoundaries:
    """A sparse set of group boundary offsets, keyed by group index.

    Between two non-adjacent boundaries, any offset is treated as a boundary, and the unresolved index
    range is recorded in ``guessed``. A result is exact if it did not rely on such an approximation.
    """

    def __init__(self, offsets: dict[int, int]):
        self._numbers = sorted(offsets)
        self._offsets = [offsets[index] for index in self._numbers]
        self.end = self._offsets[-1]
        self.guessed: set[tuple[int, int]] = set()

    def around(self, offset: int) -> tuple[int, int]:
        """Return the nearest boundaries at or below and at or above ``offset``."""
        offset = min(max(offset, 0), self.end)
        below = bisect_right(self._offsets, offset) - 1
        above = bisect_left(self._offsets, offset)
        if self._numbers[above] - self._numbers[below] > 1:
            self.guessed.add((self._numbers[below], self._numbers[above]))
            return offset, offset
        return self._offsets[below], self._offsets[above]

    def fill_from(self, start: int, capacity: int) -> int:
        """Return the end of a shard packed greedily from ``start``, taking at least one group even if oversized."""
        end = self.around(start + capacity)[0]
        return end if end > start else self.around(start + 1)[1]

    def fill_back_from(self, end: int, capacity: int) -> int:
        """Return the start of a shard packed greedily backwards from ``end``."""
        start = self.around(end - capacity)[1]
        return start if start < end else self.around(end - 1)[0]

    def worth_fetching(self) -> set[int]:
        """Return evenly spaced group indices over the unresolved ranges, padded because split points may shift."""
        samples_per_range = max(8, min(1024, BOUNDARIES_PER_ROUND // len(self.guessed)))
        padded_ranges = [
            (low - samples_per_range // 4, high + samples_per_range // 4)
            for low, high in self.guessed
        ]
        return {
            index
            for low, high in padded_ranges
            for index in range(low, high, -((low - high) // samples_per_range))
        }


def _minimax_boundaries(line: _GroupBoundaries, n_shards: int) -> list[int]:
    """Return each shard's start offset at the minimum feasible capacity."""

    def is_feasible(capacity: int) -> bool:
        end_offset = 0
        for _ in range(n_shards):
            end_offset = line.fill_from(end_offset, capacity)
        return end_offset == line.end

    capacity = bisect_left(range(line.end + 1), True, key=is_feasible)
    # Intermediate search steps may be approximate. Optimality only requires that capacity fits and capacity - 1 does not.
    line.guessed.clear()
    is_feasible(capacity)
    is_feasible(capacity - 1)

    # Greedy packing underfills the last shards, so move each boundary towards an even split of the
    # remaining data, as long as the remaining shards can still hold it and each get a group.
    earliest_starts = [line.end]
    latest_starts = [line.end]
    for _ in range(n_shards - 1):
        earliest_starts.append(line.fill_back_from(earliest_starts[-1], capacity))
        latest_starts.append(line.around(latest_starts[-1] - 1)[0])
    shard_starts = [0]
    for n_remaining in range(n_shards - 1, 0, -1):
        even_split = shard_starts[-1] + (line.end - shard_starts[-1]) // (
            n_remaining + 1
        )
        nearest_boundary = min(
            line.around(even_split), key=lambda offset: abs(offset - even_split)
        )
        target_start = max(
            min(nearest_boundary, latest_starts[n_remaining]),
            earliest_starts[n_remaining],
            line.around(shard_starts[-1] + 1)[1],
        )
        shard_starts.append(
            min(target_start, line.fill_from(shard_starts[-1], capacity))
        )
    return shard_starts


def _floor_index(sorted_values: list[int], value: Column) -> Column:
    """Return the index of the last element that does not exceed ``value``, using binary search."""
    sorted_array = constant_array(sorted_values, "long")
    steps = constant_array(
        [1 << power for power in reversed(range(len(sorted_values).bit_length()))],
        "int",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
