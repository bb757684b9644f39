"""Order-dependent operators that avoid sorting an entire key or table in a single task.

Each operator splits the sort range into blocks, processes the blocks in parallel, and combines
them per key using one summary row per block.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.joins import join_lookup
from moneytrail.storage.scratch import ScratchSpace

# A block covers 2**21 consecutive integers, so three levels of blocks cover all 63 bits.
BLOCK_BITS = 21
# Number of hash buckets used to break ties in a ranking.
TIE_BREAK_BUCKETS = 256
# Maximum number of rows per key to collect into an array.
MAX_FOLDED_ROWS = 10_000


def block_index(position: Column) -> Column:
    """Return the index of the block containing an integer position."""
    return F.shiftright(position.cast("long"), BLOCK_BITS)


def repeat_rows(df: DataFrame, count_col: str, piece: int = 1 << 16) -> DataFrame:
    """Repeat each row by its positive ``count_col``. Large counts are first split into chunks of size ``piece``."""
    chunks = df.withColumn(
        "_left", F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-piece)))
    )
    copies = F.explode(F.sequence(F.lit(1), F.least("_left", F.lit(piece))))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("_left", copies)
        .drop("_left", count_col)
    )


def find_gaps(numbers: DataFrame) -> DataFrame:
    """Return the missing ranges between the minimum and maximum of a column of positive integers."""
    ranges = numbers.toDF("low").distinct().withColumn("high", F.col("low"))
    adjacent_bounds = []
    for shift in range(BLOCK_BITS, 64, BLOCK_BITS):
        blocks = ranges.withColumn(
            "block", F.shiftright(F.col("low").cast("long"), shift)
        )
        next_low = F.lead("low").over(Window.partitionBy("block").orderBy("low"))
        adjacent_bounds.append(blocks.select("high", next_low.alias("following")))
        ranges = blocks.groupBy("block").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    return (
        reduce(DataFrame.union, adjacent_bounds)
        .filter("following - high > 1")
        .selectExpr(
            "high + 1 AS first_missing",
            "following - 1 AS last_missing",
            "following - high - 1 AS missing_ids",
        )
    )


def exact_percentiles(
    df: DataFrame, key: str, value_col: str, percentiles: dict[str, int]
) -> DataFrame:
    """Compute each named percentile of the integer ``value_col`` per key, at rank ``ceil(percent * n / 100)``."""
    value_counts = (
        df.groupBy(key, value_col)
        .agg(F.count("*").alias("rows"))
        .withColumn("block", block_index(F.col(value_col)))
    )
    key_window = Window.partitionBy(key)
    block_offsets = (
        value_counts.groupBy(key, "block")
        .agg(F.sum("rows").alias("rows"))
        .select(
            key,
            "block",
            (F.sum("rows").over(key_window.orderBy("block")) - F.col("rows")).alias(
                "before"
            ),
            F.sum("rows").over(key_window).alias("total"),
        )
    )
    cumulative_count = F.col("before") + F.sum("rows").over(
        Window.partitionBy(key, "block").orderBy(value_col)
    )
    percentile_aggs = [
        F.min(
            F.when(
                F.col("position") * 100 >= F.col("total") * percent, F.col(value_col)
            )
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        value_counts.join(block_offsets, [key, "block"])
        .withColumn("position", cumulative_count)
        .groupBy(key)
        .agg(*percentile_aggs)
    )


def rank_by_count(
    df: DataFrame, key: str, item_col: str, count_col: str, scratch: ScratchSpace
) -> DataFrame:
    """Rank rows per key, adding the number of rows ``ahead`` of each, ``tied`` with it, and in total (``size``).

    Rows are ordered by descending count, with ties broken by a hash bucket of ``item_col``. Counts
    have low cardinality, so even the largest key only sorts a small number of rank groups.
    """
    sort_key = F.col(count_col) * TIE_BREAK_BUCKETS + F.pmod(
        F.xxhash64(item_col), F.lit(TIE_BREAK_BUCKETS)
    )
    with_sort_key = scratch.save(df.withColumn("_place", sort_key))
    key_window = Window.partitionBy(key)
    rank_groups = (
        with_sort_key.groupBy(key, "_place")
        .agg(F.count("*").alias("tied"))
        .withColumn(
            "ahead",
            F.sum("tied").over(key_window.orderBy(F.desc("_place"))) - F.col("tied"),
        )
        .withColumn("size", F.sum("tied").over(key_window))
    )
    return join_lookup(with_sort_key, rank_groups, [key, "_place"]).drop("_place")


def asof_join(
    probes: DataFrame, events: DataFrame, key: str, block: Column
) -> DataFrame:
    """As-of join each probe to the ``value`` of its key's latest event at a strictly smaller ``position``.

    Events at the same position resolve to the minimum value. ``block`` must be an order-preserving
    bucketing of ``position``. Probes without an earlier event get a null value.
    """
    events = (
        events.groupBy(key, "position")
        .agg(F.min("value").alias("value"))
        .withColumn("_block", block)
    )
    probes = probes.withColumns({"_block": block, "_is_probe": F.lit(True)})
    combined = probes.unionByName(events, allowMissingColumns=True)

    preceding_frame = (Window.unboundedPreceding, -1)
    last_value = F.last("value", ignorenulls=True)
    event_position = F.when(F.col("_is_probe").isNull(), F.col("position"))
    block_start_values = (
        combined.groupBy(key, "_block")
        .agg(
            F.max_by("value", event_position).alias("value"),
            F.count("_is_probe").alias("_probes"),
        )
        .withColumn(
            "value",
            last_value.over(
                Window.partitionBy(key).orderBy("_block").rowsBetween(*preceding_frame)
            ),
        )
        .filter(F.col("_probes") > 0)
        .drop("_probes")
    )
    block_window = Window.partitionBy(key, "_block").orderBy(
        F.asc_nulls_first("position"), F.desc("_is_probe")
    )
    return (
        combined.unionByName(block_start_values, allowMissingColumns=True)
        .withColumn(
            "value", last_value.over(block_window.rowsBetween(*preceding_frame))
        )
        .filter("_is_probe")
        .drop("_block", "_is_probe")
    )


def throttle(
    df: DataFrame,
    key: str,
    time_col: str,
    min_gap: int,
    scratch: ScratchSpace,
    max_folded_rows: int = MAX_FOLDED_ROWS,
) -> DataFrame:
    """Keep the first row per key, then each row that is at least ``min_gap`` after the last kept row.

    ``df`` must be unique on ``key`` and the integer ``time_col``. Each selection depends on the previous
    one, so small keys use an ordered fold and hot keys use pointer doubling.
    """
    hot_keys, hot_key_count = scratch.save_and_count(
        df.groupBy(key).count().filter(F.col("count") > max_folded_rows)
    )
    if not hot_key_count:
        return _throttle_by_fold(df, key, time_col, min_gap)
    small_key_result = _throttle_by_fold(
        join_lookup(df, hot_keys, key, "left_anti"), key, time_col, min_gap
    )
    hot_key_rows = scratch.save(join_lookup(df, hot_keys, key, "left_semi"))
    return small_key_result.unionByName(
        _throttle_by_doubling(hot_key_rows, key, time_col, min_gap, scratch)
    )


def _throttle_by_fold(
    df: DataFrame, key: str, time_col: str, min_gap: int
) -> DataFrame:
    def append_if_gap_elapsed(acc: Column, row: Column) -> Column:
        gap_elapsed = row[time_col] >= F.element_at(acc, -1)[time_col] + min_gap
        return F.when(gap_elapsed, F.concat(acc, F.array(row))).otherwise(acc)

    other_cols = [name for name in df.columns if name not in (key, time_col)]
    collected = df.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(time_col, *other_cols))).alias("_rows")
    )
    return collected.select(
        key,
        F.inline(F.aggregate("_rows", F.slice("_rows", 1, 1), append_if_gap_elapsed)),
    )


def _throttle_by_doubling(
    df: DataFrame, key: str, time_col: str, min_gap: int, scratch: ScratchSpace
) -> DataFrame:
    # Negate the time so that an as-of join finds the first row at least ``min_gap`` later.
    event_time = F.col(time_col)
    successors = asof_join(
        probes=df.select(key, time_col, (1 - min_gap - event_time).alias("position")),
        events=df.select(
            key, (-event_time).alias("position"), event_time.alias("value")
        ),
        key=key,
        block=block_index(F.col("position")),
    )
    pointers, pointer_count = scratch.save_and_count(
        successors.select(key, time_col, F.col("value").alias("to")).dropna()
    )
    selected_times = df.groupBy(key).agg(F.min(time_col).alias(time_col))
    while pointer_count:
        selected_times = scratch.save(
            selected_times.union(
                pointers.join(selected_times, [key, time_col]).select(key, "to")
            )
        )
        doubled_pointers = join_lookup(
            pointers.toDF(key, time_col, "via"),
            pointers.toDF(key, "via", "to"),
            [key, "via"],
        )
        pointers, pointer_count = scratch.save_and_count(
            doubled_pointers.select(key, time_col, "to")
        )
    return df.join(selected_times, [key, time_col], "left_semi")
