"""Ingest job that records per-batch metrics to show whether it keeps up with the trigger interval."""

import time
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moneytrail.functions.clock import floor_div
from moneytrail.schemas import DELIVERY_SCHEMA, LONG, build_schema
from moneytrail.session import cached
from moneytrail.sources.messages import FolderSource
from moneytrail.storage.tables import Table, empty
from moneytrail.streaming.ingest import Ingest, IngestSettings
from moneytrail.streaming.runner import get_batch_label

FIRING_SCHEMA = build_schema(
    firing=LONG,
    started_ms=LONG,
    rows=LONG,
    delay_ms=LONG,
    backlog_rows=LONG,
    backlog_ms=LONG,
)


class InstrumentedIngest(Ingest):
    """Appends a metrics row to ``firings`` after writing each micro-batch from a ``FolderSource``.

    ``rows`` is the number of deliveries read and ``delay_ms`` is the wall-clock time to process
    them. ``backlog_rows`` is the number of deliveries pending afterwards, and ``backlog_ms`` is the
    lag between the latest ``received_time`` in the batch and the latest in the backlog.
    """

    def __init__(self, spark: SparkSession, settings: IngestSettings, firings: str):
        if not isinstance(settings.source, FolderSource):
            raise ValueError(
                "only a message folder has a backlog to count; Kafka reports its own offset lag"
            )
        super().__init__(spark, settings)
        self.firings = Table(spark, firings, FIRING_SCHEMA)
        self._worked_off: set[str] = set()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        start_time = time.time()
        with cached(batch):
            row_count, max_received_micros = batch.agg(
                F.count("received_time"), F.max(F.unix_micros("received_time"))
            ).first()
            super().process(batch, batch_id)
        elapsed_seconds = time.time() - start_time

        metrics = self._waiting(max_received_micros).agg(
            F.lit(batch_id).alias("firing"),
            F.lit(int(start_time * 1000)).alias("started_ms"),
            F.lit(row_count).alias("rows"),
            F.lit(int(elapsed_seconds * 1000)).alias("delay_ms"),
            F.count("*").alias("backlog_rows"),
            F.zeroifnull(
                floor_div(
                    F.max(F.unix_micros("received_time")) - max_received_micros, 1000
                )
            ).alias("backlog_ms"),
        )
        self.firings.append(metrics, get_batch_label(batch, batch_id))

    def _waiting(self, max_received_micros: int | None) -> DataFrame:
        """Return deliveries received after ``max_received_micros``, skipping files listed when the job last caught up."""
        source_files = set(self.settings.source.batch(self.spark).inputFiles())
        candidate_files = [unquote(file) for file in source_files - self._worked_off]
        if max_received_micros is None or not candidate_files:
            return empty(self.spark, DELIVERY_SCHEMA)
        deliveries = self.spark.read.schema(DELIVERY_SCHEMA).parquet(*candidate_files)
        backlog = deliveries.filter(
            F.col("received_time") > F.timestamp_micros(F.lit(max_received_micros))
        )
        if backlog.isEmpty():
            self._worked_off = source_files
        return backlog
