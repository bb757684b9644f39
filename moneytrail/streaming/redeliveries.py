"""Streaming deduplication of redelivered messages, with unbounded or time-bounded state."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.clock import to_micros
from moneytrail.operators.dedup import MESSAGE_KEY, extract_message_id, message_id
from moneytrail.operators.sequences import throttle
from moneytrail.schemas import LONG, STRING, build_schema
from moneytrail.storage.scratch import ScratchSpace
from moneytrail.streaming.carryover import StateSnapshotStore
from moneytrail.streaming.firsts import (
    keep_first_deliveries,
    with_first_delivery_markers,
)


class UnboundedDeduplicator:
    """Tracks every message id, so duplicates are dropped however late they arrive. State is never evicted."""

    def plan(self, deliveries: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to ``admit``. Run it in update mode."""
        return with_first_delivery_markers(extract_message_id(deliveries), MESSAGE_KEY)

    @contextmanager
    def admit(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the deduplicated deliveries of a micro-batch, including ``message_id``."""
        yield keep_first_deliveries(batch, MESSAGE_KEY)


class HorizonDeduplicator(StateSnapshotStore):
    """Tracks a message id for ``horizon`` after it was emitted, which keeps the state bounded.

    ``dropDuplicatesWithinWatermark`` evicts ids only between micro-batches, so its result depends on
    batch boundaries. This implementation expires ids exactly by ``received_time``.
    """

    def __init__(self, spark: SparkSession, path: str, horizon: timedelta):
        super().__init__(spark, path, build_schema(message_id=STRING, received=LONG))
        self._horizon = to_micros(horizon)

    def plan(self, deliveries: DataFrame) -> DataFrame:
        """Build the stream whose micro-batches are passed to ``admit``."""
        return deliveries.withColumn("message_id", message_id())

    @contextmanager
    def admit(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield the deduplicated deliveries of a micro-batch, including ``message_id``."""
        received_df = batch.select(
            "message_id",
            F.unix_micros("received_time").alias("received"),
            "delivery_id",
        )
        max_received = received_df.agg(F.max("received")).first()[0]
        is_new = F.every(F.col("delivery_id").isNotNull())
        arrivals = (
            received_df.dropna(subset="message_id")
            .unionByName(self.before(batch_id), allowMissingColumns=True)
            .groupBy("message_id", "received")
            .agg(F.min("delivery_id").alias("delivery_id"), is_new.alias("is_new"))
        )
        with ScratchSpace(batch.sparkSession) as scratch:
            deduped = scratch.save(
                throttle(arrivals, "message_id", "received", self._horizon, scratch)
            )
            self.leave(
                (
                    deduped
                    if max_received is None
                    else deduped.filter(
                        F.col("received") > max_received - self._horizon
                    )
                ),
                batch_id,
            )
            new_deliveries = batch.join(
                deduped.filter("is_new").select("delivery_id"),
                "delivery_id",
                "left_semi",
            )
            yield new_deliveries.unionByName(batch.filter(F.col("message_id").isNull()))
