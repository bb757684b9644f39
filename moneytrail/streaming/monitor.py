"""Base class for streaming monitors, and the intake job that feeds them.

A single intake deduplicates and decodes deliveries. Any number of monitors stream from its table, so
deduplication state is stored once and each monitor can use its own stateful operator.
"""

from abc import ABC, abstractmethod
from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moneytrail.functions.amounts import is_positive
from moneytrail.functions.clock import to_interval_string, to_micros, micros_between
from moneytrail.operators.decode import decode
from moneytrail.operators.outcomes import filter_valid
from moneytrail.schemas import (
    DELIVERY_SCHEMA,
    LONG,
    STRING,
    TIMESTAMP,
    TRANSFER,
    build_schema,
)
from moneytrail.session import force_evaluation
from moneytrail.sources.replay import Replay
from moneytrail.storage.tables import KeyedTable, Table
from moneytrail.streaming.carryover import StateSnapshotStore
from moneytrail.streaming.redeliveries import UnboundedDeduplicator, HorizonDeduplicator
from moneytrail.streaming.runner import (
    DEFAULT_TRIGGER,
    CONTINUAL_BATCH_TRIGGER,
    running,
    start_stream,
)

# Transfers that take longer than this to arrive are excluded from alerts.
MAX_ALERT_LAG = timedelta(hours=1)

INTAKE_SCHEMA = build_schema(
    build_schema(
        delivery_id=LONG,
        message_id=STRING,
        publish_time=TIMESTAMP,
        received_time=TIMESTAMP,
        reason=STRING,
    ),
    TRANSFER,
    stated_time=TIMESTAMP,
)


class Monitor(ABC):
    """A streaming job that keeps its checkpoint, state and ``output`` table in one folder."""

    output_mode = "update"
    output: Table | KeyedTable | StateSnapshotStore

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, stream: DataFrame) -> DataFrame:
        """Apply this monitor's streaming transformations."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``plan``. Write ``output`` last, since that marks the batch as committed."""

    def finish(self) -> None:
        """Flush any buffered results once the input has permanently ended. No-op by default."""

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.output.read()

    def start(
        self, stream: DataFrame, trigger: timedelta | None = DEFAULT_TRIGGER
    ) -> StreamingQuery:
        """Start the query on ``stream``, resuming from the checkpoint if one exists."""
        checkpoint_path = f"{self.folder}/progress"
        return start_stream(
            self.plan(stream),
            self._store_once,
            checkpoint_path,
            trigger,
            self.output_mode,
        )

    def _store_once(self, batch: DataFrame, batch_id: int) -> None:
        if self.output.has(batch_id):
            force_evaluation(batch)
        else:
            self.store(batch, batch_id)


class Intake(Monitor):
    """Deduplicates raw deliveries and writes the first of each message, decoded or with a reject ``reason``.

    Only payloads matching ``decode_if`` are read and shuffled; other rows get the reason ``not_decoded``.

    Monitors use ``received_time`` as their clock, so it must not decrease across batches. An
    out-of-order delivery has it clamped to the maximum from earlier batches, with the original value kept
    in ``stated_time``. The monitors' lateness rules then apply to the row, instead of a watermark dropping it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, decode_if: Column | bool = True
    ):
        super().__init__(spark, folder)
        self.remembered = UnboundedDeduplicator()
        self.output = Table(spark, f"{folder}/deliveries", INTAKE_SCHEMA)
        self._decode_if = F.lit(decode_if)
        self._clock: int | None = None
        self._clock_batch: int | None = None

    def plan(self, stream: DataFrame) -> DataFrame:
        decode_columns = {
            "payload": F.when(self._decode_if, F.col("payload")),
            "is_decoded": self._decode_if,
        }
        return self.remembered.plan(stream.withColumns(decode_columns))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        max_received = F.max(F.unix_micros("received_time")).alias("newest")
        observation = Observation()
        if batch_id and self._clock_batch != batch_id - 1:
            self._clock = self.output.read().agg(max_received).first()[0]
        high_water_mark = F.timestamp_micros(F.lit(self._clock).cast("long"))
        corrections = {
            "stated_time": F.when(
                F.col("received_time") < high_water_mark, F.col("received_time")
            ),
            "received_time": F.greatest("received_time", high_water_mark),
            "reason": F.when(F.col("is_decoded"), F.col("reason")).otherwise(
                "not_decoded"
            ),
        }
        with self.remembered.admit(batch, batch_id) as deduplicated:
            self.output.append(
                decode(deduplicated)
                .withColumns(corrections)
                .observe(observation, max_received),
                batch_id,
            )
        self._clock, self._clock_batch = (
            observation.get["newest"] or self._clock,
            batch_id,
        )

    def out_of_order(self) -> DataFrame:
        """Return the out-of-order deliveries whose ``received_time`` was clamped."""
        return self.output.read().filter(F.col("stated_time").isNotNull())


class HorizonDedup(Monitor):
    """Writes raw deliveries unchanged, dropping any whose message id was accepted less than ``horizon`` earlier."""

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        horizon: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self.remembered = HorizonDeduplicator(spark, f"{folder}/remembered", horizon)
        self.output = Table(
            spark,
            f"{folder}/deliveries",
            build_schema(DELIVERY_SCHEMA, message_id=STRING),
        )

    def plan(self, stream: DataFrame) -> DataFrame:
        return self.remembered.plan(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with self.remembered.admit(batch, batch_id) as deduplicated:
            self.output.append(deduplicated, batch_id)


def filter_on_time_payments(
    intake: DataFrame, max_lag: timedelta = MAX_ALERT_LAG
) -> DataFrame:
    """Return valid transfers with a positive amount and a non-null sender that arrived within ``max_lag``."""
    is_on_time = micros_between("publish_time", "received_time") <= to_micros(max_lag)
    return filter_valid(intake).filter(
        F.col("nameOrig").isNotNull() & is_positive(F.col("amount")) & is_on_time
    )


def with_receipt_watermark(stream: DataFrame, allowed_lateness: timedelta) -> DataFrame:
    """Add a watermark on ``publish_time`` that trails the latest ``received_time`` by at least ``allowed_lateness``.

    With a plain watermark, one future-dated message would make all legitimate messages late. Spark uses
    the minimum of a query's watermarks, so an empty branch adds a second one based on ``received_time``.
    """
    delay = to_interval_string(allowed_lateness + timedelta(milliseconds=1))
    # Keep the real columns in this branch. With null literals, a downstream filter or join would let
    # the optimizer prune it, and its watermark would then stall the global watermark indefinitely.
    receipt_branch = stream.withColumn(
        "publish_time", F.col("received_time")
    ).withWatermark("publish_time", delay)
    return stream.withWatermark("publish_time", delay).union(
        receipt_branch.filter(F.col("publish_time").isNull())
    )


def run_monitors_on_replay(
    replay: Replay,
    upstream: Monitor,
    *downstream_monitors: Monitor,
    batches: int | None = None,
) -> None:
    """Run ``upstream`` on a replay and ``downstream_monitors`` on its output, stopping after ``batches`` batches.

    Calling this again resumes all monitors. Once the replay is exhausted, ``finish`` is called on each.
    """
    with replay.sized(), ExitStack() as stack:
        for downstream in downstream_monitors:
            stack.enter_context(
                running(
                    downstream.start(upstream.output.follow(), CONTINUAL_BATCH_TRIGGER)
                )
            )
        upstream_query = stack.enter_context(
            running(
                upstream.start(
                    replay.source.stream(replay.spark), CONTINUAL_BATCH_TRIGGER
                )
            )
        )
        replay.feed(upstream_query, batches)
    if not replay.remaining:
        for monitor in (upstream, *downstream_monitors):
            monitor.finish()
