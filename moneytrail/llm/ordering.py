"""Global running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.llm.corpus import constant_array
from moneytrail.storage.scratch import ScratchSpace


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
    scratch: ScratchSpace,
) -> tuple[DataFrame, dict[str, Any]]:
    """Add ``<name>_before``, the sum of each named amount over all preceding rows, and also return the grand totals.

    ``order_by`` must have no ties and amounts must be integers or decimals, so the result does not depend
    on partitioning. The data is range-partitioned and each partition is summed in its own task;
    only one row of sums per partition is collected to the driver.
    """
    partitioned = scratch.save(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    sums = partitioned.groupBy("_block").agg(
        *[F.sum(amount).alias(name) for name, amount in amounts.items()]
    )
    sums_by_partition = {row["_block"]: row for row in sums.collect()}
    partition_ids = range(max(sums_by_partition, default=-1) + 1)

    preceding_rows = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    columns, totals = {}, {}
    for name, amount in amounts.items():
        offsets = list(
            accumulate(
                (
                    sums_by_partition[i][name] if i in sums_by_partition else 0
                    for i in partition_ids
                ),
                initial=0,
            )
        )
        partition_offset = constant_array(offsets, dict(sums.dtypes)[name])[
            F.col("_block")
        ]
        columns[f"{name}_before"] = partition_offset + F.coalesce(
            F.sum(amount).over(preceding_rows), F.lit(0)
        )
        totals[name] = offsets[-1]
    return partitioned.withColumns(columns).drop("_block"), totals
