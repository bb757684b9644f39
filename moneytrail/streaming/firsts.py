"""Streaming deduplication that keeps the first row for each key.

``dropDuplicates`` keeps an arbitrary duplicate within a micro-batch and sends all rows for a key to
one task. This module tracks the first delivery in a streaming aggregation instead, which uses partial
aggregation before the shuffle, stores no payloads, and reads state only for keys in the current batch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moneytrail.operators.dedup import RECEIPT_ORDER


def with_first_delivery_markers(
    stream: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a marker row for each key in a batch, identifying that key's first delivery across all batches.

    Run the query in update mode and pass each batch to ``keep_first_deliveries``. Earlier batches take
    precedence, so each key has exactly one first delivery even if the source is out of receipt order.
    """
    markers = (
        stream.dropna(subset=list(key_columns))
        .withColumn("_batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(F.min(F.struct("_batch_time", *RECEIPT_ORDER)).alias("first"))
        .select("first.delivery_id", F.lit(True).alias("_is_marker"))
    )
    return stream.withColumn("_is_marker", F.lit(False)).unionByName(
        markers, allowMissingColumns=True
    )


def keep_first_deliveries(batch: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Filter a marked batch to the first delivery of each key, plus all rows with a null key column."""
    has_marker = F.max("_is_marker").over(Window.partitionBy("delivery_id"))
    should_keep = F.greatest(
        has_marker, *[F.col(name).isNull() for name in key_columns]
    )
    return (
        batch.withColumn("_is_kept", should_keep)
        .filter("_is_kept AND NOT _is_marker")
        .drop("_is_kept", "_is_marker")
    )
