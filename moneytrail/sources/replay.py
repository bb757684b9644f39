"""Replay retained deliveries to streaming jobs in the order they were received."""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.session import configured, build_shuffle_conf
from moneytrail.sources.messages import FolderSource
from moneytrail.storage import files

# Even a small replay uses two batches, so that state is carried across micro-batches.
MIN_BATCHES = 2
# A batch is cached while it is written, so it is sized to the cluster. This many deliveries take about 200 MB.
BATCH_ROWS_PER_CORE = 500_000


class Replay:
    """Splits deliveries into batches by ``received_time`` and publishes them to an inbox directory one at a time.

    Splitting takes a single pass with no shuffle. By default, batches are roughly equal in size and
    their number scales with the input. Pass ``cuts`` to set explicit batch start times instead.
    """

    def __init__(
        self,
        deliveries: DataFrame,
        folder: str,
        min_batches: int = MIN_BATCHES,
        cuts: Sequence[datetime] | None = None,
    ):
        self.spark = deliveries.sparkSession
        self.rows = deliveries.count()
        self.source = FolderSource(f"{folder}/inbox")
        self._waiting_folder = f"{folder}/waiting"

        received_micros = F.unix_micros("received_time")
        if cuts is None:
            rows_per_batch = (
                BATCH_ROWS_PER_CORE * self.spark.sparkContext.defaultParallelism
            )
            num_batches = max(min_batches, math.ceil(self.rows / rows_per_batch))
            probabilities = [i / num_batches for i in range(1, num_batches)]
            quantiles = deliveries.select(received_micros.alias("at")).approxQuantile(
                "at", probabilities, 0.05 / num_batches
            )
            boundaries = [F.lit(int(quantile)) for quantile in quantiles]
        else:
            boundaries = [F.unix_micros(F.lit(start_time)) for start_time in cuts]
        batch_index = F.size(
            F.filter(
                F.array(*boundaries).cast("array<long>"),
                lambda start: start <= received_micros,
            )
        )
        deliveries.withColumn("part", batch_index).write.parquet(
            self._waiting_folder, partitionBy="part"
        )

        files.make_dirs(self.spark, self.source.path)
        self._waiting = [f"part={i}" for i in range(len(boundaries) + 1)]

    def sized(self) -> AbstractContextManager[None]:
        """Return a context manager in which new streams use a state partition count sized for this replay.

        A replay is never idle, so no-data micro-batches, which only expire state, are also disabled.
        """
        conf = build_shuffle_conf(self.spark, self.rows) | {
            "spark.sql.streaming.noDataMicroBatches.enabled": "false"
        }
        return configured(self.spark, conf)

    @property
    def remaining(self) -> int:
        """The number of batches not yet published to the inbox."""
        return len(self._waiting)

    def release(self) -> None:
        """Atomically publish the next batch to the inbox. The batch may be empty."""
        partition_dir = self._waiting.pop(0)
        if files.exists(self.spark, f"{self._waiting_folder}/{partition_dir}"):
            files.publish(
                self.spark,
                f"{self._waiting_folder}/{partition_dir}",
                f"{self.source.path}/{partition_dir}",
            )

    def feed(self, query: StreamingQuery, max_batches: int | None = None) -> None:
        """Publish up to ``max_batches`` batches (all by default), waiting for ``query`` to process each one."""
        for _ in range(
            self.remaining if max_batches is None else min(max_batches, self.remaining)
        ):
            self.release()
            query.processAllAvailable()
